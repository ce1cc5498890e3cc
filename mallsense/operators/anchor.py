"""Anchor-mall customers and their loyalty.

The chain is: connections at the anchor's cells, one dwell row per user and day, valid
visit days, weekly statistics with staff removed, a loyalty score per period, and a
loyalty that decays by half each period the customer stays away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import date_to_day, day_to_date, int_mean, local_clock, trunc_int, zscore
from mallsense.functions.ranking import global_row_number


def anchor_traces(trace: DataFrame, anchor_ids: DataFrame, start: str | None, end: str | None, mall: str) -> DataFrame:
    """Connections to the anchor's cells on delivery days ``start..end`` (every day when None), repeats kept."""
    ids = anchor_ids.select("baseid").distinct()
    rows = trace if start is None else trace.where(F.col("part_date").between(start, end))
    return (rows.join(ids, "baseid", "left_semi")
            .select("userid", "baseid", "startt", "endt", "level", "part_date", F.lit(mall).alias("part_mall")))


def earliest_level(time_col: str) -> Column:
    """``level`` of the row with the smallest ``time_col``; ties go to the smallest non-NULL level."""
    key = F.struct(F.col(time_col).alias("t"), F.col("level").isNull().alias("n"), F.col("level").alias("level"))
    return F.min(key).getField("level")


def daily_dwell(traces: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """One row per user, day and mall: span, connected time, arrival, departure and counts.

    Minutes and seconds are truncated toward zero, as stored in integer columns.
    """
    t = (F.col("endt") - F.col("startt")).cast("double")
    # A user's day moves once, as its distinct cells need all of its rows.
    g = traces.repartition("userid", "part_date").groupBy("userid", "part_date", "part_mall").agg(
        F.min("startt").alias("_first"), F.max("endt").alias("_last"),
        F.sum(t).alias("_tsum"), F.count(F.lit(1)).alias("_n"),
        F.count_distinct("baseid").alias("base_uniq_cnt"),
        earliest_level("startt").alias("level"))
    tz = config.tz_offset_hours
    return g.select(
        "userid", "part_date",
        trunc_int((F.col("_last") - F.col("_first")) / 60000.0).alias("dura"),
        trunc_int(F.col("_tsum") / 60000.0).alias("dura_sum"),
        trunc_int(F.col("_tsum") / (F.col("_n") * 60000.0)).alias("dura_avg"),
        trunc_int(F.col("_tsum") / (F.col("_n") * 1000.0)).alias("dura_avg_s"),
        local_clock("_first", tz).alias("enter"),
        local_clock("_last", tz).alias("leave"),
        F.col("_n").cast("int").alias("base_conn_cnt"),
        F.col("base_uniq_cnt").cast("int").alias("base_uniq_cnt"),
        "level", "part_mall")


def valid_day_rule(config: Config = DEFAULT) -> Column:
    """Record rules of a real visit day: an 11-character id, opening hours, 20..600 minutes, several cells."""
    return (
        (F.length("userid") == 11)
        & F.col("enter").between(config.open_clock, config.close_clock)
        & F.col("leave").between(config.open_clock, config.close_clock)
        & F.col("dura").between(config.anchor_min_span_min, config.anchor_max_span_min)
        & (F.col("dura_avg") > 0)
        & (F.col("base_uniq_cnt") > 1))


def valid_visit_days(dwell: DataFrame, config: Config = DEFAULT) -> DataFrame:
    return dwell.where(valid_day_rule(config))


def vip_period_stats(days: DataFrame, threshold: int) -> DataFrame:
    """Per user and period (``start_date``, ``end_date`` columns on ``days``): visit statistics, staff removed.

    A user seen on more than ``threshold`` days of the period is treated as staff.
    """
    g = days.groupBy("userid", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("enter").alias("enter_min"), F.max("leave").alias("leave_max"),
        F.sum("dura").alias("_dura"), F.sum("dura_sum").alias("_dsum"),
        F.sum("base_conn_cnt").alias("_conn"), F.sum("base_uniq_cnt").alias("_uniq"),
        earliest_level("part_date").alias("level"))
    return g.where(F.col("_cnt") <= threshold).select(
        "userid", F.col("_cnt").cast("int").alias("cnt"), "enter_min", "leave_max",
        int_mean("_dura", "_cnt").alias("timespan_avg"), int_mean("_dsum", "_cnt").alias("durasum_avg"),
        F.col("_dsum").cast("int").alias("durasum_sum"),
        int_mean("_conn", "_cnt").alias("base_conn_cnt_avg"), int_mean("_uniq", "_cnt").alias("base_uniq_cnt_avg"),
        "level", "start_date", "end_date")


def count_score(cnt: Column) -> Column:
    """Score of the number of visit days: 2 for one, 3 for two, 3.5 for more."""
    return F.when(cnt == 1, 2.0).when(cnt == 2, 3.0).otherwise(3.5)


def loyalty_score(weekly: DataFrame) -> DataFrame:
    """Adds ``loyalty_cur`` = count score + clamp(z + 2, 0, 4), z of ln(timespan_avg + 1) within each period."""
    x = F.log(F.col("timespan_avg") + 1.0)
    w = weekly.withColumn("_x", x)
    moments = w.groupBy("start_date", "end_date").agg(F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))
    z = zscore("_x", "_mu", "_sd")
    clamp = F.least(F.greatest(z + 2.0, F.lit(0.0)), F.lit(4.0))
    # One row per period: bounded by the number of periods, so broadcasting is safe.
    return (w.join(F.broadcast(moments), ["start_date", "end_date"])
            .withColumn("loyalty_cur", count_score(F.col("cnt")) + clamp)
            .drop("_x", "_mu", "_sd"))


_HISTORY = T.ArrayType(T.StructType([
    T.StructField("idx", T.IntegerType()), T.StructField("cur", T.DoubleType()), T.StructField("loyalty", T.DoubleType())]))


def loyalty_history(scores: DataFrame, last_index: int, floor: float = 0.3) -> DataFrame:
    """Decayed loyalty of every user in every period, equal to chaining the weekly step period by period.

    ``scores`` has ``userid, period_idx, loyalty_cur``. Per user the periods from the first
    score up to ``last_index`` are folded in order: loyalty = current + previous / 2, rows at
    or below ``floor`` are dropped and the next period restarts from 0. Each user's state is
    one short array, so the fold runs inside one row with no shuffle beyond the grouping.
    """
    per_user = scores.groupBy("userid").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("period_idx"), F.col("loyalty_cur")))).alias("_m"),
        F.min("period_idx").alias("_first"))
    steps = F.sequence(F.col("_first"), F.lit(last_index))
    init = F.struct(F.lit(0.0).alias("prev"), F.array().cast(_HISTORY).alias("out"))

    def step(acc, i):
        cur = F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0))
        loy = cur + acc.getField("prev") / 2.0
        keep = loy > floor
        out = F.when(keep, F.array_append(acc.getField("out"), F.struct(i.alias("idx"), cur.alias("cur"), loy.alias("loyalty")))
                     ).otherwise(acc.getField("out"))
        return F.struct(F.when(keep, loy).otherwise(F.lit(0.0)).alias("prev"), out.alias("out"))

    folded = per_user.select("userid", F.aggregate(steps, init, step).getField("out").alias("_h"))
    return folded.select("userid", F.explode("_h").alias("_e")).select(
        "userid", F.col("_e.idx").alias("period_idx"), F.col("_e.cur").alias("loyalty_cur"),
        F.col("_e.loyalty").alias("loyalty"))


def decay_step(current: DataFrame, previous: DataFrame | None, floor: float = 0.3) -> DataFrame:
    """One weekly step of the decay: ``current`` (userid, loyalty_cur) and last period's portrait (userid, loyalty)."""
    cur = current.select("userid", "loyalty_cur")
    if previous is None:
        joined = cur.withColumn("_prev", F.lit(0.0))
    else:
        prev = previous.where(F.col("loyalty").isNotNull()).select("userid", F.col("loyalty").alias("_prev"))
        joined = cur.join(prev, "userid", "full")
    out = joined.select("userid", F.coalesce("loyalty_cur", F.lit(0.0)).alias("loyalty_cur"),
                        (F.coalesce("loyalty_cur", F.lit(0.0)) + F.coalesce("_prev", F.lit(0.0)) / 2.0).alias("loyalty"))
    return out.where(F.col("loyalty") > floor)


def month_to_date(weekly: DataFrame, periods: DataFrame) -> DataFrame:
    """Per user and period: sums over the periods that start in the same month and end by this one.

    ``weekly`` has ``userid, period_idx, cnt, duration`` (duration = timespan_avg * cnt);
    ``periods`` lists ``period_idx, start_date, end_date`` of every period to report. A user
    gets a row in each later period of the month even without a visit in it.
    """
    p = periods.select("period_idx", F.substring("start_date", 1, 6).alias("_month"))
    w = weekly.join(F.broadcast(p), "period_idx")
    first = w.groupBy("userid", "_month").agg(F.min("period_idx").alias("_first"))
    spine = first.join(F.broadcast(p.withColumnRenamed("period_idx", "_pidx")), "_month").where(
        F.col("_pidx") >= F.col("_first")).select("userid", "_month", F.col("_pidx").alias("period_idx"))
    filled = spine.join(w.select("userid", "period_idx", "cnt", "duration"), ["userid", "period_idx"], "left")
    run = Window.partitionBy("userid", "_month").orderBy("period_idx").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "userid", "period_idx",
        F.sum(F.coalesce("cnt", F.lit(0))).over(run).alias("cnt_m"),
        F.sum(F.coalesce("duration", F.lit(0))).over(run).alias("duration_m"))


def vip_portrait(weekly: DataFrame, history: DataFrame, mtd: DataFrame, periods: DataFrame) -> DataFrame:
    """``mall_vip_portrait`` for every period in ``periods``.

    ``weekly`` is the period statistics with ``period_idx``; ``history`` the decayed loyalty;
    ``mtd`` the month-to-date sums. Users found only month to date have NULL loyalty.
    """
    wk = weekly.select("userid", "period_idx", F.col("cnt").alias("cnt_w"),
                       (F.col("timespan_avg") * F.col("cnt")).alias("duration_w"),
                       F.col("timespan_avg").alias("duration_avg_w"))
    joined = (history.join(wk, ["userid", "period_idx"], "full")
              .join(mtd, ["userid", "period_idx"], "full")
              .join(F.broadcast(periods.select("period_idx", "start_date", "end_date")), "period_idx"))
    return joined.select(
        "userid",
        F.coalesce("cnt_w", F.lit(0)).cast("int").alias("cnt_w"),
        F.coalesce("cnt_m", F.lit(0)).cast("int").alias("cnt_m"),
        F.coalesce("duration_w", F.lit(0)).cast("int").alias("duration_w"),
        F.coalesce("duration_m", F.lit(0)).cast("int").alias("duration_m"),
        F.coalesce("duration_avg_w", F.lit(0)).cast("int").alias("duration_avg_w"),
        F.coalesce(int_mean("duration_m", "cnt_m"), F.lit(0)).alias("duration_avg_m"),
        F.col("loyalty_cur").cast("double").alias("loyalty_cur"),
        F.col("loyalty").cast("double").alias("loyalty"),
        "start_date", "end_date")


def cleaning_funnel(dwell: DataFrame, start: str, end: str, threshold: int, config: Config = DEFAULT) -> DataFrame:
    """User-days before cleaning, after the record rules and after the staff rule, as one row."""
    per_user = (dwell.where(F.col("part_date").between(start, end))
                .groupBy("userid").agg(F.count(F.lit(1)).alias("_raw"),
                                       F.count_if(F.coalesce(valid_day_rule(config), F.lit(False))).alias("_valid")))
    return per_user.agg(
        F.coalesce(F.sum("_raw"), F.lit(0)).alias("raw_days"),
        F.coalesce(F.sum("_valid"), F.lit(0)).alias("valid_days"),
        F.coalesce(F.sum(F.when(F.col("_valid") <= threshold, F.col("_valid"))), F.lit(0)).alias("kept_days"),
    ).select(F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
             F.col("raw_days").cast("long"), F.col("valid_days").cast("long"), F.col("kept_days").cast("long"))


def loyalty_ranking(scored: DataFrame) -> DataFrame:
    """Users of one period ranked by ``loyalty_cur`` (highest first, then userid)."""
    base = scored.select("userid", "cnt", "timespan_avg", "loyalty_cur")
    return global_row_number(base, [F.col("loyalty_cur").desc(), F.col("userid").asc()], "rank")


def retention(weekly: DataFrame, last_day: str, length: int = 7) -> DataFrame:
    """Per first period of customers and each whole period from it on: new customers, those who came, their share."""
    seen = weekly.where(F.col("end_date") <= last_day).select("userid", "start_date")
    first = seen.groupBy("userid").agg(F.min("start_date").alias("first_start"))
    cohorts = first.groupBy("first_start").agg(F.count(F.lit(1)).alias("customers"))
    last_start = F.date_sub(day_to_date(F.lit(last_day)), length - 1)
    starts = F.sequence(day_to_date("first_start"), last_start, F.expr(f"interval {length} days"))
    pairs = cohorts.select("first_start", "customers", F.explode(starts).alias("_d")).select(
        "first_start", "customers", date_to_day("_d").alias("start_date"))
    came = seen.join(first, "userid").groupBy("first_start", "start_date").agg(F.count(F.lit(1)).alias("_n"))
    returned = F.coalesce("_n", F.lit(0))
    return pairs.join(came, ["first_start", "start_date"], "left").select(
        "first_start", "start_date", "customers", returned.alias("returned"), (returned / F.col("customers")).alias("share"))
