"""Loading a delivery of text files into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.plans.store import StageStore, path_exists, remove_own
from mallsense.sources import sinks
from mallsense.sources.deliveries import FEEDS, LOADED, parse_delivery

REJECTS = "text string, reason string, feed string, delivery string"


def load_delivery_files(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Load the feeds of the folder ``delivery`` into the tables below ``output``; how many lines went where.

    A feed's files are in the subfolder of its name; a feed without one is left out. Its table
    is partitioned by day or month, and only the delivered partitions are replaced. Bad lines
    go to ``output/rejects`` with their text and reason, by feed and delivery (the folder's
    name), so loading a delivery again replaces its own.

    Returns a row per feed, part (the day or month; NULL for bad lines) and status, with the
    number of lines.
    """
    delivery, output, store = delivery.rstrip("/"), output.rstrip("/"), StageStore(spark)
    counts = []
    for feed, schema in FEEDS.items():
        if not path_exists(spark, f"{delivery}/{feed}"):
            continue
        part = schema.names[-1]
        # Lines are parsed once; tables, rejects and counts come from the stored result.
        parsed = store.put(feed, parse_delivery(spark.read.text(f"{delivery}/{feed}"), schema), ["status"])
        good, bad = parsed.where(F.col("status") == LOADED), parsed.where(F.col("status") != LOADED)
        sinks.write_partitions(good.select(*schema.names), f"{output}/{feed}", [part])
        sinks.write_partitions(bad.select(
            F.col("value").alias("text"), F.col("status").alias("reason"), F.lit(feed).alias("feed"),
            F.lit(delivery.rsplit("/", 1)[-1]).alias("delivery")), f"{output}/rejects", ["feed", "delivery"])
        counts.append(parsed.groupBy(F.lit(feed).alias("feed"), F.col(part).alias("part"), "status").agg(
            F.count("*").alias("lines")))
    if not counts:
        return spark.createDataFrame([], "feed string, part string, status string, lines bigint")
    # A few rows per delivered day: pinned, as the parsed lines are removed.
    report = reduce(DataFrame.unionByName, counts).checkpoint(eager=True)
    remove_own(spark, store.root)
    return report
