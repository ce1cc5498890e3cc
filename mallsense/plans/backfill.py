"""Backfill of the daily jobs over a date range, resumable after a stop.

The daily jobs are: load the connection rows, tag them with malls, daily prospect
activity, hourly and daily app traffic, and the consumption portrait (which carries
yesterday's portrait forward). Days run in batches in date order; every batch is one
plan per job with the day as a grouping column, and a marker file per finished day lets
a restarted run continue at the first unfinished day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.periods import add_days, day_range
from mallsense.operators import apps as AP
from mallsense.operators import visits as V
from mallsense.plans.chains import consumption_chain, read_portrait
from mallsense.plans.pipeline import footfall
from mallsense.plans.store import path_exists, touch
from mallsense.sources import loaders as L
from mallsense.sources import sinks

TABLES = {
    "trace": "s1mm_trace",
    "tagged": "mall_target_trace_info",
    "activity": "mall_target_act_d",
    "hourly": "flow_app_stat_h",
    "daily": "flow_app_stat_d",
    "portrait": "flow_app_portrait",
}


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def run_backfill(spark: SparkSession, data_dir: str, root: str, first_day: str, last_day: str,
                 batch_days: int = 14, config: Config = DEFAULT, stop_after: int | None = None) -> list[str]:
    """Run every unfinished day of ``first_day..last_day`` into tables under ``root``; returns the days run.

    ``stop_after`` ends the run after that many batches (to exercise a restart).
    """
    ff = footfall(spark, data_dir, config)
    c = ff.cfg
    days = day_range(first_day, last_day)
    todo = [d for d in days if not path_exists(spark, f"{root}/_done/{d}")]
    if todo:
        todo = days[days.index(todo[0]):]
    done: list[str] = []

    def before(day: str) -> DataFrame | None:
        """The carried portrait of a day of the history that this run doesn't cover."""
        return ff.consumption().where(F.col("part_date") == day) if day >= c.history_start else None

    paths = {k: f"{root}/{v}" for k, v in TABLES.items()}
    for n, i in enumerate(range(0, len(todo), batch_days)):
        if stop_after is not None and n >= stop_after:
            break
        batch = todo[i:i + batch_days]
        b0, b1 = batch[0], batch[-1]
        trace = L.load_signal_trace(ff.inputs("signal_trace"), b0, b1)
        sinks.write_partitions(trace, paths["trace"], ["part_date"])
        loaded = _read(spark, paths["trace"], trace).where(F.col("part_date").between(b0, b1))

        tagged = V.tag_mall_traces(loaded, ff.mall_cell_match(), b0, b1, c)
        sinks.write_partitions(tagged, paths["tagged"], ["part_date"])
        month_start = b0[:6] + "01"
        history = _read(spark, paths["tagged"], tagged).where(F.col("part_date").between(max(month_start, first_day), b1))
        if month_start < first_day:
            # The month began before the range: its earlier days come from the source.
            eve = add_days(first_day, -1)
            earlier = L.load_signal_trace(ff.inputs("signal_trace"), month_start, eve)
            history = history.unionByName(V.tag_mall_traces(earlier, ff.mall_cell_match(), month_start, eve, c))
        activity = V.daily_activity(history, ff.target_totals().select("userid", "period_idx"),
                                    c.period_origin, c.period_days)
        # Windows run per user and month, so a batch across a month boundary starts the new month afresh.
        activity = activity.where(F.col("part_date").between(b0, b1))
        sinks.write_partitions(activity, paths["activity"], ["part_date", "part_dtype"])

        traffic = ff.inputs("app_traffic").where(F.col("part_date").between(b0, b1))
        hourly = AP.app_traffic_hourly(traffic, ff.cohorts())
        sinks.write_partitions(hourly, paths["hourly"], ["part_type", "part_date"])
        hourly = _read(spark, paths["hourly"], hourly).where(F.col("part_date").between(b0, b1))
        daily = AP.app_traffic_daily(hourly)
        sinks.write_partitions(daily, paths["daily"], ["part_type", "part_date"])
        daily = _read(spark, paths["daily"], daily).where(F.col("part_date").between(b0, b1))

        apps = list(c.shopping_apps) + list(c.payment_apps) + list(c.finance_apps)
        cat = AP.category_scores(AP.app_usage_score(daily, apps, c.app_score_swap_tails), c)
        peak = AP.peak_hour(hourly, ["userid", "part_type", "part_date"], c.peak_app_prefix)
        consumption_chain(spark, cat, peak, paths["portrait"], b0, b1, len(batch), before)
        for d in batch:
            touch(spark, f"{root}/_done/{d}")
        done.extend(batch)
    return done


def daily_backfill(spark: SparkSession, data_dir: str, first_day: str = "20230301", last_day: str = "20230409",
                   output: str | None = None, batch_days: int = 14, config: Config = DEFAULT) -> DataFrame:
    """Backfill the daily jobs and return the consumption portrait of every day of the range."""
    ff = footfall(spark, data_dir, config)
    root = output or ff.store.path("backfill")
    run_backfill(spark, data_dir, root, first_day, last_day, batch_days, config)
    return read_portrait(spark, f"{root}/{TABLES['portrait']}", first_day, last_day)
