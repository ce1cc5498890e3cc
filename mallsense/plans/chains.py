"""Carried-state chains: each batch of days starts from the previous day's stored rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.functions.periods import add_days, day_range
from mallsense.operators import apps as AP
from mallsense.plans.store import path_exists, touch
from mallsense.sources import sinks

PORTRAIT_SCHEMA = ("userid string, shop_score double, pay_score double, fin_score double, shop_incr double, "
                   "pay_incr double, fin_incr double, act_hour int, part_type string, part_date string")


def consumption_chain(spark: SparkSession, cat: DataFrame, peak: DataFrame, path: str, first_day: str,
                      last_day: str, batch_days: int = 14,
                      before: Callable[[str], DataFrame] | None = None) -> list[str]:
    """Write ``flow_app_portrait`` day batches in date order, each starting from yesterday's stored portrait.

    Days already marked done under ``path`` are skipped, so a stopped chain resumes at its
    first unfinished day. ``before`` gives the portrait of the day before the first one if
    it isn't stored here. Returns the days written.
    """
    days = day_range(first_day, last_day)
    todo = [d for d in days if not path_exists(spark, f"{path}/_done/{d}")]
    if todo:
        todo = days[days.index(todo[0]):]
    done: list[str] = []
    for i in range(0, len(todo), batch_days):
        batch = todo[i:i + batch_days]
        b0, b1 = batch[0], batch[-1]
        yesterday = add_days(b0, -1)
        previous = None
        if path_exists(spark, f"{path}/_done/{yesterday}"):
            previous = spark.read.schema(PORTRAIT_SCHEMA).parquet(path).where(F.col("part_date") == yesterday)
        elif before is not None:
            previous = before(yesterday)
        if previous is not None:
            previous = previous.select(
                "userid", "part_type", "part_date", "shop_score", "pay_score", "fin_score", "act_hour")
            previous = previous.checkpoint(eager=True)
        in_batch = F.col("part_date").between(b0, b1)
        portrait = AP.consumption_history(cat.where(in_batch), peak.where(in_batch), b0, b1, previous)
        sinks.write_partitions(portrait, path, ["part_type", "part_date"])
        for d in batch:
            touch(spark, f"{path}/_done/{d}")
        done.extend(batch)
    return done


def read_portrait(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    cols = ["userid", "part_type", "part_date", "shop_score", "pay_score", "fin_score", "shop_incr", "pay_incr",
            "fin_incr", "act_hour"]
    return (spark.read.schema(PORTRAIT_SCHEMA).parquet(path)
            .where(F.col("part_date").between(first_day, last_day)).select(*cols))
