"""The monthly jobs over a range of months, as stored tables that later sessions read."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.periods import month_range
from mallsense.plans.pipeline import Footfall, footfall
from mallsense.plans.versions import VersionedTable
from mallsense.schemas import INPUTS

#: Each monthly table and the stage that makes it, in the order in which they build on each other.
TABLES = {
    "basic_info_m": Footfall.demographics,
    "basic_info_target_m": Footfall.cohort_info,
    "basic_loc_target": Footfall.cohort_homes,
    "social_gsm_stat_m": Footfall.call_stats,
    "social_gsm_circle_info_m": Footfall.call_edges,
    "social_pagerank_m": Footfall.influence,
    "social_distance_m": Footfall.closeness,
    "social_user_portrait": Footfall.social_users,
    "social_mutual_portrait": Footfall.social_mutual,
}


def monthly_table(spark: SparkSession, output: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{output.rstrip('/')}/{name}", ("part_month",))


def monthly_backfill(spark: SparkSession, data_dir: str, first_month: str = "202303", last_month: str = "202304",
                     output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Run all monthly jobs for each month of the range; the social portraits of these months.

    ``output`` gets a table for each job, partitioned by ``part_month``. A table's month is
    replaced in one step, and only if the input files changed since it was written, so a
    stopped run goes on where it was. Other months stay as they are; one without calls is empty.
    """
    ff = footfall(spark, data_dir, config)
    output, months = output or ff.store.path("monthly"), month_range(first_month, last_month)
    files = [repr(config), *(f"{name} {ff.inputs.files(name)}" for name in sorted(INPUTS))]
    stamp = hashlib.sha256("|".join(files).encode()).hexdigest()[:24]
    for month in months:
        for name, build in TABLES.items():
            table = monthly_table(spark, output, name)
            if table.state()["parts"].get(month, {}).get("stamp") != stamp:
                table.replace(build(ff, month).withColumn("part_month", F.lit(month)), {month: stamp})
    portraits = monthly_table(spark, output, "social_user_portrait").read()
    return portraits.where(F.col("part_month").isin(months)).select(
        "userid", "part_type", "part_month", "score_dur", "score_cnt", "score_pr", "rank_l", "rank_g")
