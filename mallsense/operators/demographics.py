"""Demographics and home locations of the audience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import keyed_fraction
from mallsense.functions.joins import per_user

_SUB_COLS = ["serv_no", "user_id", "cust_id", "cust_gender", "cust_age", "cust_birth_date"]


def latest_subscription(subscribers: DataFrame, month: str, config: Config = DEFAULT) -> DataFrame:
    """Per local 11-character number of the month, the subscription with the highest ``user_id``.

    An aggregate (``max_by``) instead of a window, so each number is reduced map-side.
    """
    rows = subscribers.where((F.col("part_month") == month) & (F.length("serv_no") == 11)
                             & (F.col("city_code") == config.city_code))
    best = F.max_by(F.struct(*[F.col(c) for c in _SUB_COLS]), F.col("user_id"))
    return rows.groupBy("serv_no").agg(best.alias("_s")).select("_s.*")


def demographics(latest: DataFrame, customers: DataFrame, month: str) -> DataFrame:
    """``basic_info_m``: subscription joined to the customer record; subscription values win when present."""
    cust = customers.distinct().select(
        "cust_id", F.col("gender").alias("_g"), F.col("age").alias("_a"), F.col("birth_month").alias("_b"),
        "nation", "language")
    j = latest.withColumn("cust_id", F.col("cust_id").cast("string")).join(per_user(cust), "cust_id")
    return j.select(
        F.col("serv_no").alias("userid"), F.col("user_id").cast("string").alias("user_id"), "cust_id",
        F.coalesce("cust_gender", "_g").alias("gender"), F.coalesce("cust_age", "_a").cast("int").alias("age"),
        F.coalesce("cust_birth_date", "_b").alias("birth_date"), "nation", "language",
        F.lit(month).alias("part_month"))


def cohort_demographics(info: DataFrame, cohort: DataFrame) -> DataFrame:
    """``basic_info_target_m``: demographics of each audience member, per cohort."""
    return cohort.select("userid", "part_type").join(per_user(info), "userid").select(
        "userid", "part_type", "gender", "age", "birth_date", "nation", "language")


def cohort_home_locations(homes: DataFrame, cohort: DataFrame) -> DataFrame:
    """``basic_loc_target``: home coordinates of audience members (a user with two homes gets two rows)."""
    return cohort.select("userid", "part_type").join(per_user(homes), "userid").select(
        "userid", "part_type", "lng", "lat", "days")


def home_coverage(homes: DataFrame, cohort_homes: DataFrame) -> DataFrame:
    """Per observed-days value: home lines, distinct users, and audience rows per cohort."""
    base = homes.groupBy("days").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userid").alias("users"))
    aud = cohort_homes.groupBy("days").agg(F.count_if(F.col("part_type") == "vip").alias("vip_rows"),
                                           F.count_if(F.col("part_type") == "target").alias("target_rows"))
    return base.join(aud, "days", "left").select(
        "days", "rows", "users", F.coalesce("vip_rows", F.lit(0)).cast("long").alias("vip_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"))


def audience_sample(cohort_info: DataFrame, homes: DataFrame, share: float, salt: str) -> DataFrame:
    """Every anchor customer with a home, plus a keyed-hash sample of prospects with a home.

    The sample is decided per userid by a fixed hash, so reruns agree and a user's rows stay together.
    """
    cand = cohort_info.join(homes, "userid", "left").where(F.col("days").isNotNull())
    keep = (F.col("part_type") == "vip") | ((F.col("part_type") == "target") & (keyed_fraction("userid", salt) < share))
    return cand.where(keep).select("userid", "gender", "age", "birth_date", "nation", "language", "lng", "lat", "days",
                                   "part_type")


def main_home(homes: DataFrame) -> DataFrame:
    """Each user's home with the most observed days; ties go to the smaller longitude, then latitude."""
    best = F.min(F.struct((-F.col("days")).alias("d"), "lng", "lat")).alias("h")
    return homes.groupBy("userid").agg(best).select("userid", "h.lng", "h.lat")


def member_profiles(cohort: DataFrame, vip: DataFrame, target: DataFrame, consumption: DataFrame, influence: DataFrame,
                    info: DataFrame, homes: DataFrame) -> DataFrame:
    """One row per user of ``cohort``, with the traits that the other tables have of them; NULL where they have none.

    ``vip`` and ``target`` are portraits of one period, ``homes`` has one row per user. Of
    several demographic records the lowest age counts, then the lowest gender.
    """
    kind = F.col("part_type")
    users = cohort.groupBy("userid").agg(F.max(kind == "vip").alias("vip"), F.max(kind == "target").alias("target"))
    scores = ("shop_score", "pay_score", "fin_score")
    person = F.min(F.struct(F.col("age").isNull().alias("_a"), "age", F.col("gender").isNull().alias("_g"), "gender"))
    traits = [
        vip.groupBy("userid").agg(F.max("loyalty").alias("loyalty"), F.max("cnt_m").alias("anchor_visits")),
        target.groupBy("userid").agg(F.max("cnt_m").alias("mall_visits")),
        consumption.groupBy("userid").agg(*(F.max(c).alias(c) for c in scores)),
        influence.select("userid", F.col("score").alias("influence")),
        info.groupBy("userid").agg(person.alias("_p")).select("userid", "_p.gender", "_p.age"),
        homes.select("userid", "lng", "lat")]
    for own in traits:
        users = users.join(per_user(own), "userid", "left")
    return users.select("userid", "vip", "target", "gender", F.col("age").cast("int"), "lng", "lat", "loyalty",
                        F.col("anchor_visits").cast("int"), F.col("mall_visits").cast("int"), *scores, "influence")
