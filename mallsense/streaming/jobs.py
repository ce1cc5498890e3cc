"""Streaming footfall: the anchor mall's daily dwell, its arriving prospects, and live visitors per mall and hour.

All jobs read connection files as they land in a folder, keep per-key aggregates in the
streaming state store (checkpointed, so a restart resumes exactly where it stopped), and
upsert the changed keys into a Parquet table with ``foreachBatch``. Replaying a batch
after a failure rewrites the same values, so no row is counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import local_clock, local_day, local_ms, trunc_int
from mallsense.operators.anchor import earliest_level
from mallsense.operators.visits import tag_mall_traces
from mallsense.plans.store import path_exists
from mallsense.schemas import SIGNAL_TRACE
from mallsense.sources.sinks import write_partitions

DWELL_SCHEMA = ("userid string, dura int, dura_sum int, dura_avg int, dura_avg_s int, enter string, leave string, "
                "base_conn_cnt int, base_uniq_cnt int, level int, part_date string")
USERS_SCHEMA = "mall string, hour int, userid string, rows bigint, day string"
OFFERS_SCHEMA = "userid string, arrival string, day string"
VISITORS_SCHEMA = "mall string, hour int, visitors bigint, rows bigint, day string"


def connection_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Connection rows from Parquet files landing in ``source_dir``, oldest files first."""
    return (spark.readStream.schema(SIGNAL_TRACE).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source_dir))


def upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], partition: str, schema: str) -> None:
    """Replace the rows of ``keys`` found in ``batch`` inside the partitions it touches."""
    if batch.isEmpty():
        return
    batch = batch.checkpoint(eager=True)
    if path_exists(spark, path):
        # The few days of a batch as literals, so that only their partitions are read.
        parts = [r[0] for r in batch.select(partition).distinct().collect()]
        current = spark.read.schema(schema).parquet(path).where(F.col(partition).isin(parts))
        merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*current.columns))
        # The merge reads the table it replaces: pin it first.
        merged = merged.checkpoint(eager=True)
    else:
        merged = batch
    write_partitions(merged, path, [partition])


def anchor_dwell_stream(spark: SparkSession, source_dir: str, anchor_ids: DataFrame, table: str, checkpoint: str,
                        config: Config = DEFAULT, files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``table`` (the anchor's daily dwell per user and delivery day) current; returns the started query.

    There is no watermark: a row updates its day however late it arrives. The state holds
    one small row per visitor of the anchor mall and day.
    """
    tz = config.tz_offset_hours
    ids = F.broadcast(anchor_ids.select("baseid").distinct())
    rows = connection_stream(spark, source_dir, files_per_batch).join(ids, "baseid", "left_semi")
    t = (F.col("endt") - F.col("startt")).cast("double")
    agg = rows.groupBy("userid", "part_date").agg(
        F.min("startt").alias("_first"), F.max("endt").alias("_last"), F.sum(t).alias("_tsum"),
        F.count(F.lit(1)).alias("_n"), F.collect_set("baseid").alias("_cells"), earliest_level("startt").alias("level"))
    out = agg.select(
        "userid",
        trunc_int((F.col("_last") - F.col("_first")) / 60000.0).alias("dura"),
        trunc_int(F.col("_tsum") / 60000.0).alias("dura_sum"),
        trunc_int(F.col("_tsum") / (F.col("_n") * 60000.0)).alias("dura_avg"),
        trunc_int(F.col("_tsum") / (F.col("_n") * 1000.0)).alias("dura_avg_s"),
        local_clock("_first", tz).alias("enter"), local_clock("_last", tz).alias("leave"),
        F.col("_n").cast("int").alias("base_conn_cnt"), F.size("_cells").cast("int").alias("base_uniq_cnt"),
        "level", "part_date")
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda b, _: upsert(spark, b, table, ["userid", "part_date"], "part_date", DWELL_SCHEMA))
            .trigger(availableNow=True).start())


def hourly_visitors_stream(spark: SparkSession, source_dir: str, match: DataFrame, table: str, checkpoint: str,
                           config: Config = DEFAULT, files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``table`` (distinct visitors and rows per mall, local day and hour of the connection) current.

    Rows are tagged as in the batch job; the hour is the connection's own local hour, so a
    row delivered late still counts in its true hour. The state has a row per mall, hour and
    visitor, so a popular mall is spread over many tasks; these rows are kept in the table
    ``<table>_users``, from which the days that changed are counted again.
    """
    tz = config.tz_offset_hours
    tagged = tag_mall_traces(connection_stream(spark, source_dir, files_per_batch), match, None, None, config)
    hour_ms = F.floor(local_ms("startt", tz) / 3_600_000) * 3_600_000
    agg = tagged.groupBy("mall", F.timestamp_millis(hour_ms.cast("long") - tz * 3_600_000).alias("_hour_ts"),
                         F.coalesce("userid", F.lit("")).alias("userid")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("startt").alias("_t"))
    out = agg.select("mall", ((F.pmod(F.floor(local_ms("_t", tz) / 1000), F.lit(86_400))) / 3600).cast("int").alias("hour"),
                     "userid", F.col("rows").cast("long").alias("rows"), local_day("_t", tz).alias("day"))

    def count_again(batch: DataFrame, _: int) -> None:
        upsert(spark, batch, f"{table}_users", ["mall", "day", "hour", "userid"], "day", USERS_SCHEMA)
        days = [r[0] for r in batch.select("day").distinct().collect()]
        if days:
            users = spark.read.schema(USERS_SCHEMA).parquet(f"{table}_users").where(F.col("day").isin(days))
            # A row without a user counts as a row and not as a visitor.
            write_partitions(users.groupBy("mall", "hour", "day").agg(
                F.count(F.nullif("userid", F.lit(""))).alias("visitors"), F.sum("rows").alias("rows")), table, ["day"])

    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(count_again).trigger(availableNow=True).start())


def arrival_offers_stream(spark: SparkSession, source_dir: str, match: DataFrame, audience: DataFrame, table: str,
                          checkpoint: str, first_day: str, config: Config = DEFAULT, files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``table`` (when each prospect of ``audience`` arrived at the anchor mall, by local day) current.

    A new row is the sign to send an offer. A row delivered late counts on its true day: it may
    make the arrival earlier, but never adds a second one. The state holds a time per arrival.
    """
    tz = config.tz_offset_hours
    anchor = match.where(F.col("store") == config.anchor_mall)
    day = local_day("startt", tz)
    rows = tag_mall_traces(connection_stream(spark, source_dir, files_per_batch), anchor, None, None, config)
    arrived = rows.where(day >= first_day).join(audience.select("userid").distinct(), "userid", "left_semi")
    out = arrived.groupBy("userid", day.alias("day")).agg(F.min("startt").alias("_first")).select(
        "userid", local_clock("_first", tz).alias("arrival"), "day")
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda b, _: upsert(spark, b, table, ["userid", "day"], "day", OFFERS_SCHEMA))
            .trigger(availableNow=True).start())


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table)
