"""Loaders: raw and staged inputs to typed tables.

Each loader is a pure function from the raw frame to the typed frame; the ``write_*``
helpers in :mod:`mallsense.sources.sinks` store them, replacing only the partitions loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql import SparkSession

from mallsense.schemas import (CALL_CELL_DAILY_COLUMNS, CALL_CELL_DAILY_FILE, CUSTOMER_FIELDS, FAMILY_FILE,
                               MALL_LIST, SIGNAL_FILE, SIGNAL_TRACE)

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def load_signal_trace(trace: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Connection rows of the delivery days ``first_day..last_day``, unchanged and with the fixed schema.

    Nothing is removed or repaired here: repeated rows, odd ids and reversed times pass
    through, so a load is an exact copy of the delivered days.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SIGNAL_TRACE.fields]
    return trace.where(F.col("part_date").between(first_day, last_day)).select(*cols)


def load_month(df: DataFrame, month: str) -> DataFrame:
    """Rows of one ``part_month`` with every column unchanged (subscribers, call tables)."""
    return df.where(F.col("part_month") == month)


def trace_partition_audit(trace: DataFrame) -> DataFrame:
    """Rows and distinct users per delivery day, ids compared exactly as stored."""
    return partition_profile(trace, ["part_date"])


def load_cells(cells: DataFrame) -> DataFrame:
    """Cells with an id and both coordinates, exact repeats removed."""
    return (cells.where((F.col("baseid") != "") & F.col("lng").isNotNull() & F.col("lat").isNotNull())
            .select("baseid", "lng", "lat", "city").distinct())


def clean_anchor_list(raw: DataFrame, mall: str) -> DataFrame:
    """The hand-made anchor cell list: byte-order mark and blanks stripped, numbers parsed, mall tagged."""
    def strip(c):
        return F.regexp_replace(F.col(c), r"^[\s\x{FEFF}]+|\s+$", "")
    return (raw.select(F.lit(mall).alias("mall"), strip("baseid").alias("baseid"),
                       strip("lng").try_cast("double").alias("lng"), strip("lat").try_cast("double").alias("lat"))
            .dropDuplicates(["mall", "baseid"]))


def merge_anchor_list(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows of ``new`` not yet stored for their mall, so a rerun appends nothing."""
    if existing is None:
        return new
    return new.join(existing.select("mall", "baseid"), ["mall", "baseid"], "left_anti")


def parse_home_lines(lines: DataFrame) -> DataFrame:
    """``userid|lng|lat|days`` lines to typed rows; adds ``ok`` (False where a field is missing or does not parse)."""
    parts = F.split(F.col("value"), r"\|", -1)
    f = [F.trim(F.get(parts, i)) for i in range(4)]
    ok = (F.size(parts) >= 4) & f[1].rlike(DECIMAL_TEXT) & f[2].rlike(DECIMAL_TEXT) & f[3].rlike(INTEGER_TEXT)
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(
        F.col("value"),
        f[0].alias("userid"),
        F.when(ok, f[1].cast("double")).alias("lng"),
        F.when(ok, f[2].cast("double")).alias("lat"),
        F.when(ok, f[3].try_cast("int")).alias("days"),
        ok.alias("ok"))


def load_home_locations(lines: DataFrame) -> DataFrame:
    """Accepted home-location rows (``userid, lng, lat, days``)."""
    parsed = parse_home_lines(lines)
    return parsed.where(F.col("ok") & F.col("days").isNotNull()).select("userid", "lng", "lat", "days")


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Raw customer lines to the 13 typed fields, repairing addresses that contain ``|``.

    A line of 13 fields maps in order. With more fields the first 5 and last 7 keep their
    places and the middle becomes the address, joined by ``/``. Adds ``ok``: False for fewer
    than 13 fields or an age that is not an integer.
    """
    parts = F.split(F.col("value"), r"\|", -1)
    n = F.size(parts)
    head = [F.get(parts, i) for i in range(5)]
    tail = [F.get(parts, n - 7 + i) for i in range(7)]
    addr = F.array_join(F.slice(parts, 6, n - 12), "/")
    age_text = F.get(parts, n - 1)
    ok = F.coalesce((n >= 13) & age_text.rlike(INTEGER_TEXT), F.lit(False))
    fields = head + [addr] + tail
    cols = [F.when(ok, v).alias(name) for v, name in zip(fields, CUSTOMER_FIELDS)]
    cols[-1] = F.when(ok, age_text.try_cast("int")).alias("age")
    return lines.select(F.col("value"), F.col("file_date"), *cols, ok.alias("ok"))


def load_customer_snapshot(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer rows (partitioned by ``part_date = stat_date``) and the rejected lines."""
    parsed = parse_customer_lines(lines)
    good = parsed.where(F.col("ok") & F.col("age").isNotNull()).select(*CUSTOMER_FIELDS, F.col("stat_date").alias("part_date"))
    bad = parsed.where(~(F.col("ok") & F.col("age").isNotNull())).select("value", "file_date")
    return good, bad


def customer_text_staging(lines: DataFrame) -> DataFrame:
    """Customer lines as 13 raw text columns, without repair or typing, for inspection."""
    parts = F.split(F.col("value"), r"\|", -1)
    cols = [F.get(parts, i).alias(name) for i, name in enumerate(CUSTOMER_FIELDS)]
    return lines.select(*cols, "file_date")


def redate_app_traffic(traffic: DataFrame, source_month: str, target_month: str) -> DataFrame:
    """Move a month of app traffic onto another month: same day of month, all else unchanged."""
    return (traffic.where(F.col("part_date").startswith(source_month))
            .withColumn("part_date", F.concat(F.lit(target_month), F.substring(F.col("part_date"), -2, 2))))


def trace_text_lines(trace: DataFrame, day: str) -> DataFrame:
    """One day of connections as ``|``-separated lines, NULL as an empty field."""
    cols = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in SIGNAL_TRACE.fields]
    return trace.where(F.col("part_date") == day).select(F.concat_ws("|", *cols).alias("line"))


# ---- raw delimited files -------------------------------------------------------------


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "|", header: bool = False) -> DataFrame:
    """Delimited text with a fixed schema in file order; no quoting, malformed numbers become NULL."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "").option("header", header)
            .option("mode", "PERMISSIVE").csv(path))


def register_delimited(spark: SparkSession, path: str, schema, name: str, sep: str = "|") -> DataFrame:
    """Expose delimited text as a temporary view ``name`` for inspection with SQL."""
    df = read_delimited(spark, path, schema, sep)
    df.createOrReplaceTempView(name)
    return df


def load_signalling_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw connection files (a leading ``day`` field, then the nine columns) as ``s1mm_trace`` rows."""
    raw = read_delimited(spark, path, SIGNAL_FILE)
    return raw.withColumnRenamed("day", "part_date").select(*[f.name for f in SIGNAL_TRACE.fields])


def merge_daily_traces(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Connection tables delivered per day (with ``day`` for ``part_date``) as one, matched by column name.

    All rows pass through as they are. Without tables the result is empty.
    """
    if not tables:
        return spark.createDataFrame([], SIGNAL_TRACE)
    fields = [T.StructField("day", f.dataType) if f.name == "part_date" else f for f in SIGNAL_TRACE.fields]
    rows = spark.read.schema(T.StructType(fields)).parquet(*tables)
    return rows.withColumnRenamed("day", "part_date").select(*SIGNAL_TRACE.fieldNames())


def load_call_cell_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily call counters per number and cell, reordered from file order to table order, by ``stat_date``."""
    raw = read_delimited(spark, path, CALL_CELL_DAILY_FILE)
    return raw.select(*CALL_CELL_DAILY_COLUMNS).withColumn("part_date", F.col("stat_date"))


def load_family_members(spark: SparkSession, path: str) -> DataFrame:
    """Family membership records with their three dates parsed (unparseable dates become NULL)."""
    raw = read_delimited(spark, path, FAMILY_FILE)
    dates = ("offnet_date", "family_create_date", "family_dismis_date")
    out = raw.withColumns({c: F.coalesce(F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd")),
                                         F.try_to_timestamp(F.col(c), F.lit("yyyyMMdd"))).cast("date") for c in dates})
    return out.withColumn("part_date", F.col("stat_date"))


def load_monthly_file(spark: SparkSession, path: str, schema, month_col: str) -> DataFrame:
    """A monthly file (subscribers, call counters, SMS counts) with ``part_month`` from ``month_col``."""
    return read_delimited(spark, path, schema).withColumn("part_month", F.col(month_col))


def parse_cell_csv(lines: DataFrame) -> DataFrame:
    """Cell-site CSV lines: fields 14, 12, 13 and 7 (from 0) are ``baseid, lng, lat, city``; bad rows dropped."""
    parts = F.split(F.col("value"), ",", -1)
    cells = lines.select(F.get(parts, 14).alias("baseid"), F.get(parts, 12).try_cast("float").alias("lng"),
                         F.get(parts, 13).try_cast("float").alias("lat"), F.get(parts, 7).alias("city"))
    return load_cells(cells.where(F.col("baseid").isNotNull()))


def load_malls(spark: SparkSession, path: str) -> DataFrame:
    """Malls of a comma-separated file with a header; texts exactly as written, an empty one as ``''``."""
    raw = spark.read.schema(MALL_LIST).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return raw.select(*(F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name
                        for f in MALL_LIST.fields))


def partition_profile(df: DataFrame, keys: list[str], user_col: str = "userid") -> DataFrame:
    """Rows and distinct users per partition value, as a load audit."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(user_col).alias("users"))
