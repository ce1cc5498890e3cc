"""Ranks over a whole table without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. Here the rows are
range-partitioned on the ordering, numbered inside each partition, and shifted by the
row counts of all earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallsense.functions.joins import per_user

_LOW_BITS = (1 << 33) - 1

#: A group with more rows than this is ranked over many tasks instead of one.
LARGE_GROUP = 100_000


def global_row_number(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order).

    The range-partitioned, sorted rows are checkpointed once, so the per-partition counts
    and the numbering see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    ordered = (ordered.withColumn("_pid", F.shiftright("_mid", 33))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so one window and a broadcast are safe.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = ordered.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("int"))
            .drop("_mid", "_pid", "_local", "_off"))


def global_dense_rank(df: DataFrame, col: str, name: str, ascending: bool = True) -> DataFrame:
    """Dense rank of ``col`` over the whole table, via a global row number of its distinct values."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    order = [F.col(col).asc()] if ascending else [F.col(col).desc()]
    ranked = global_row_number(values, order, name)
    return df.join(per_user(ranked), col, "left")


def grouped_row_number(df: DataFrame, group_cols: list[str], order: list, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Row number within each group, without putting a whole group into one task.

    ``Window.partitionBy(group)`` sends each group to one task, which stalls when a few
    groups hold most rows. Here rows are range-partitioned on (group, order), so a large
    group spans several partitions; each row's number is its position inside its
    partition plus the group's row counts in earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    ordered = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
               .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    ordered = (ordered.withColumn("_pid", F.shiftright("_mid", 33))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    parts = ordered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_lo"))
    # One row per (partition, group): each group's window holds only the partitions it spans.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ordered.join(parts, ["_pid", *group_cols])
    return (out.withColumn(name, (F.col("_off") + F.col("_local") - F.col("_lo") + 1).cast("int"))
            .drop("_mid", "_pid", "_local", "_lo", "_off"))


def grouped_prefix(df: DataFrame, group_cols: list[str], order: list, weight: str, name: str,
                   partitions: int | None = None) -> DataFrame:
    """Sum of ``weight`` over the rows before each row in its group (in ``order``), skew-safe.

    Rows are range-partitioned on (group, order) and pinned with a checkpoint, so a group
    that holds most rows spans many partitions. The running sum is taken per (partition,
    group), which is at most one partition's rows, and shifted by the group's totals in
    earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    ordered = (df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_loc", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = ordered.groupBy("_pid", *group_cols).agg(F.sum(weight).alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    out = local.join(offsets, ["_pid", *group_cols])
    return out.withColumn(name, F.col("_off") + F.col("_loc")).drop("_pid", "_loc", "_off")


def grouped_rank(df: DataFrame, group_col: str, value_cols: list[str], order: list, name: str) -> DataFrame:
    """``rank()`` (ties share a rank, gaps follow) within ``group_col``, without one task per group.

    Distinct (group, value) pairs are counted (a map-side reduced aggregate); a value's rank
    is 1 plus the rows of strictly better values in its group, from :func:`grouped_prefix`.
    ``order`` sorts the value columns best first, with NULLs where they should rank.
    """
    counts = df.groupBy(group_col, *value_cols).agg(F.count(F.lit(1)).alias("_c"))
    ranked = grouped_prefix(counts, [group_col], order, "_c", "_before")
    ranked = ranked.select(group_col, *value_cols, (F.col("_before") + 1).cast("int").alias(name))
    cond = [df[group_col] == ranked[group_col]] + [df[c].eqNullSafe(ranked[c]) for c in value_cols]
    return df.join(ranked, cond, "left").select(df["*"], ranked[name])


def large_groups(df: DataFrame, group_col: str, limit: int = LARGE_GROUP) -> list:
    """The groups with more than ``limit`` rows: at most one for every ``limit`` rows of the table."""
    sizes = df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in sizes.where(F.col("_n") > limit).select(group_col).collect()]


def _by_size(df: DataFrame, group_col: str, large: list, ordinary, spread) -> DataFrame:
    """``ordinary`` of the rows outside the groups ``large``, with ``spread`` of the rows in them."""
    if not large:
        return ordinary(df)
    inside = F.coalesce(F.col(group_col).isin(large), F.lit(False))
    return ordinary(df.where(~inside)).unionByName(spread(df.where(inside).checkpoint(eager=True)))


def grouped_ranks(df: DataFrame, group_col: str, specs: list, large: list) -> DataFrame:
    """Several ``rank()`` columns within ``group_col``, each spec being (value columns, order, name).

    All ranks share one shuffle of the rows by group. The groups ``large`` (see
    :func:`large_groups`) are ranked by :func:`grouped_rank` over many tasks.
    """
    def ordinary(rows: DataFrame) -> DataFrame:
        group = Window.partitionBy(group_col)
        return rows.select("*", *(F.rank().over(group.orderBy(*order)).alias(name) for _, order, name in specs))

    def spread(rows: DataFrame) -> DataFrame:
        for values, order, name in specs:
            rows = grouped_rank(rows, group_col, values, order, name).checkpoint(eager=True)
        return rows

    return _by_size(df, group_col, large, ordinary, spread)


def grouped_numbers(df: DataFrame, group_col: str, order: list, name: str, large: list) -> DataFrame:
    """Row number within ``group_col``; the groups ``large`` are numbered by :func:`grouped_row_number`."""
    return _by_size(df, group_col, large,
                    lambda rows: rows.withColumn(name, F.row_number().over(Window.partitionBy(group_col).orderBy(*order))),
                    lambda rows: grouped_row_number(rows, [group_col], order, name))
