"""App use and shopping intention.

App traffic of audience members becomes hourly and daily totals, a busiest hour, a
per-app usage score standardized within each app and day, daily category scores with
their change since yesterday, and a weekly intention portrait joining offline visits
with online shopping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import safe_div, zscore
from mallsense.functions.joins import per_user
from mallsense.functions.periods import add_days, day_range


def app_traffic_hourly(traffic: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Traffic of audience members per user, cohort, day, app and hour.

    ``cohorts`` has ``userid, part_type, month``; a traffic row joins the cohort of its own
    month, once per cohort. Hours '8' and '08' merge; rows without a numeric hour are dropped.
    """
    t = (traffic.withColumn("hour", F.col("hour").try_cast("int")).where(F.col("hour").isNotNull())
         .withColumn("month", F.substring("part_date", 1, 6)))
    joined = t.join(per_user(cohorts).select("userid", "part_type", "month"), ["userid", "month"])
    # The month follows from the day; with it among the keys, the rows stay where the join put them.
    return joined.groupBy("userid", "month", "part_type", "part_date", "appid", "appname", "hour").agg(
        F.sum("flow").alias("flow")).drop("month")


def app_traffic_daily(hourly: DataFrame) -> DataFrame:
    """Hourly totals summed over the day."""
    return hourly.groupBy("userid", "part_type", "part_date", "appid", "appname").agg(F.sum("flow").alias("flow"))


def peak_hour(hourly: DataFrame, keys: list[str], prefix: str = "C") -> DataFrame:
    """Busiest hour per ``keys`` (e.g. user, cohort and period) over apps whose id starts with ``prefix``.

    Ties go to the earlier hour; keys whose hourly sums are all NULL get no row. The
    hours of each key move once, for the sums and for the busiest of them.
    """
    sums = (hourly.where(F.col("appid").startswith(prefix)).select(*keys, "hour", "flow").repartition(*keys)
            .groupBy(*keys, "hour").agg(F.sum("flow").alias("flow"))
            .where(F.col("flow").isNotNull()))
    best = F.max(F.struct(F.col("flow"), (-F.col("hour")).alias("_nh")))
    return sums.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, (-F.col("_b._nh")).cast("int").alias("hour"), F.col("_b.flow").cast("long").alias("flow"))


def app_usage_score(daily: DataFrame, apps: list[str], swap_tails: bool = False) -> DataFrame:
    """Score 1..5 of each listed app's daily traffic: z of ln(flow) within the app and day, plus 3, clamped.

    With ``swap_tails`` the tails are reversed (heaviest users get 1), as an older scoring did.
    """
    d = daily.where(F.col("appid").isin(*apps) & (F.col("flow") > 0)).withColumn("_x", F.log(F.col("flow")))
    keys = ["appid", "appname", "part_date"]
    moments = d.groupBy(*keys).agg(F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))
    m = moments.withColumnRenamed("appname", "_an").withColumnRenamed("appid", "_ai").withColumnRenamed("part_date", "_pd")
    cond = (d["appid"] == m["_ai"]) & d["appname"].eqNullSafe(m["_an"]) & (d["part_date"] == m["_pd"])
    z = zscore("_x", "_mu", "_sd")
    score = z + 3.0
    if swap_tails:
        score = F.when(z > 2, 1.0).when(z < -2, 5.0).otherwise(score)
    else:
        score = F.least(F.greatest(score, F.lit(1.0)), F.lit(5.0))
    # One row per listed app and day.
    return d.join(F.broadcast(m), cond).select("userid", "part_type", "part_date", "appid", score.alias("score"))


def category_scores(scores: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Best app score per user, cohort and day in each category (shopping, payment, finance); 0 if none."""
    def best(apps) -> Column:
        return F.coalesce(F.max(F.when(F.col("appid").isin(*apps), F.col("score"))), F.lit(0.0))
    return scores.groupBy("userid", "part_type", "part_date").agg(
        best(config.shopping_apps).alias("shop_score"), best(config.payment_apps).alias("pay_score"),
        best(config.finance_apps).alias("fin_score"))


def _incr(today: Column, yesterday: Column) -> Column:
    return F.when((today == 0) | yesterday.isNull() | (yesterday == 0), F.lit(0.0)).otherwise(today - yesterday)


_SCORES = "struct<shop_score: double, pay_score: double, fin_score: double>"


def consumption_history(cat: DataFrame, peak: DataFrame, first_day: str, last_day: str,
                        previous: DataFrame | None = None) -> DataFrame:
    """``flow_app_portrait`` of every day ``first_day..last_day``, equal to the day-by-day chain.

    ``cat`` has daily category scores, ``peak`` daily peak hours (``part_date`` column). A
    (user, cohort) enters on its first day with a score or peak hour and keeps a row every
    later day; each ``*_incr`` compares with yesterday's row. ``previous`` is the stored
    portrait of the day before ``first_day``, when resuming a chain.
    """
    keys, names = ["userid", "part_type", "part_date"], ("shop_score", "pay_score", "fin_score")
    in_range = F.col("part_date").between(first_day, last_day)
    scores = F.struct(*(F.coalesce(c, F.lit(0.0)).alias(c) for c in names))
    known = cat.where(in_range).select(*keys, scores.alias("_s"), F.lit(None).cast("int").alias("_h")).unionByName(
        peak.where(in_range).select(*keys, F.lit(None).cast(_SCORES).alias("_s"), F.col("hour").cast("int").alias("_h")))
    if previous is not None:
        known = known.unionByName(previous.select(*keys, scores.alias("_s"), F.col("act_hour").alias("_h")))

    def by_day(value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col(value).isNotNull(), F.struct("part_date", value))))

    # A (user, cohort) has at most one entry per day, so its days fit into one row. The shuffle
    # keeps the number of tasks, and so of files per day, in line with the rows.
    users = known.repartition("userid", "part_type").groupBy("userid", "part_type").agg(
        F.min("part_date").alias("_first"), by_day("_s").alias("_scores"), by_day("_h").alias("_hours"))
    days = F.array(*(F.struct(F.lit(d).alias("part_date"), F.lit(add_days(d, -1)).alias("_y")) for d in day_range(first_day, last_day)))
    rows = users.select("*", F.inline(days)).where(F.col("part_date") >= F.col("_first"))
    rows = rows.withColumn("_now", F.try_element_at("_scores", "part_date")).withColumn("_old", F.try_element_at("_scores", "_y"))
    # A user's rows go without gaps from the first day on, so yesterday has a row unless this is the first.
    out = rows.select(
        *keys, *(F.coalesce(F.col("_now")[c], F.lit(0.0)).alias(c) for c in names),
        *(F.when(F.col("_y") >= F.col("_first"), F.coalesce(F.col("_old")[c], F.lit(0.0))).alias(f"_old_{c}") for c in names),
        F.coalesce(F.try_element_at("_hours", "part_date"), F.lit(-1)).alias("act_hour"))
    return out.select(*keys, *names, *(_incr(F.col(c), F.col(f"_old_{c}")).alias(c.replace("score", "incr")) for c in names),
                      "act_hour")


def consumption_step(cat: DataFrame, peak: DataFrame, previous: DataFrame | None, day: str) -> DataFrame:
    """One day of ``flow_app_portrait`` from the day's scores and peak hours and yesterday's portrait."""
    keys = ["userid", "part_type"]
    today = (cat.where(F.col("part_date") == day).select(*keys, "shop_score", "pay_score", "fin_score")
             .join(peak.where(F.col("part_date") == day).select(*keys, F.col("hour").alias("act_hour")), keys, "full"))
    if previous is None:
        prev = today.select(*keys).limit(0).withColumns({f"_p_{c}": F.lit(None).cast("double") for c in ("shop", "pay", "fin")})
    else:
        prev = previous.select(*keys, *[F.col(f"{c}_score").alias(f"_p_{c}") for c in ("shop", "pay", "fin")])
    rows = today.join(prev, keys, "full")
    out = rows.select(*keys, F.lit(day).alias("part_date"),
                      *[F.coalesce(f"{c}_score", F.lit(0.0)).alias(f"{c}_score") for c in ("shop", "pay", "fin")],
                      F.coalesce("act_hour", F.lit(-1)).cast("int").alias("act_hour"),
                      *[F.col(f"_p_{c}") for c in ("shop", "pay", "fin")])
    for c in ("shop", "pay", "fin"):
        out = out.withColumn(f"{c}_incr", _incr(F.col(f"{c}_score"), F.col(f"_p_{c}")))
    return out.select(*keys, "part_date", "shop_score", "pay_score", "fin_score", "shop_incr", "pay_incr", "fin_incr",
                      "act_hour")


def _last_period(value: str) -> Column:
    """``value`` of the same user and cohort one period before; NULL without a row there."""
    periods = Window.partitionBy("userid", "part_type").orderBy("period_idx")
    return F.when(F.lag("period_idx").over(periods) == F.col("period_idx") - 1, F.lag(value).over(periods))


def online_intention(consumption: DataFrame, peak: DataFrame) -> DataFrame:
    """Per user, cohort and period: mean daily shop score, its change since last period, period peak hour.

    ``consumption`` rows carry ``period_idx``; ``peak`` has ``userid, part_type, period_idx, hour``.
    """
    keys = ["userid", "part_type", "period_idx"]
    # A user's days move once, for the means and for their change.
    m = consumption.select(*keys, "shop_score").repartition("userid", "part_type").groupBy(*keys).agg(
        F.avg("shop_score").alias("shop_score")).withColumn("_prev", _last_period("shop_score"))
    return (m.join(per_user(peak).select(*keys, F.col("hour").alias("_h")), keys, "left")
            .select(*keys, "shop_score",
                    F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(0.0))
                    .otherwise(F.col("shop_score") - F.col("_prev")).alias("shop_incr"),
                    F.coalesce("_h", F.lit(-1)).cast("int").alias("act_hour")))


def _growth(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(F.coalesce(safe_div(cur, prev) - 1.0, F.lit(0.0)))


def offline_intention(vip: DataFrame, target: DataFrame) -> DataFrame:
    """Visits, mean visit length and growth of duration and activity, for both cohorts and every period.

    Inputs carry ``period_idx``. Activity is ``loyalty_cur`` for anchor customers and
    ``act_w`` for prospects; growth is ``current / previous - 1``, 0 when undefined.
    """
    cols = ["userid", "period_idx", "start_date", "end_date", "cnt_w", "duration_w", "duration_avg_w"]
    rows = (vip.select(*cols, F.col("loyalty_cur").alias("_act"), F.lit("vip").alias("part_type"))
            .unionByName(target.select(*cols, F.col("act_w").alias("_act"), F.lit("target").alias("part_type"))))
    j = rows.withColumns({"_pd": _last_period("duration_w"), "_pa": _last_period("_act")})
    return j.select(
        "userid", "part_type", "period_idx", "start_date", "end_date",
        F.col("cnt_w").cast("int").alias("visit_cnt"), F.col("duration_avg_w").cast("int").alias("visit_avg"),
        _growth(F.col("duration_w"), F.col("_pd")).alias("visit_incr"),
        _growth(F.col("_act"), F.col("_pa")).alias("act_incr"))


def intention_portrait(offline: DataFrame, online: DataFrame) -> DataFrame:
    """``mall_intention_portrait``: offline rows with online columns left-joined (NULL without app use)."""
    keys = ["userid", "part_type", "period_idx"]
    return offline.join(per_user(online), keys, "left").select(
        "userid", "part_type", "start_date", "end_date", "visit_cnt", "visit_avg", "visit_incr", "act_incr",
        "shop_score", "shop_incr", "act_hour", "period_idx")
