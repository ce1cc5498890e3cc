"""Visits to every matched mall, prospects and their activity.

Tagged connections become one visit per user, mall and day; visits that overlap a later
visit are dropped; staff (too many visit days at one mall) are blacklisted; daily and
period summaries, daily activity and the weekly prospect portrait follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import clock_seconds, day_to_date, int_mean, local_clock, local_hour, trunc_int
from mallsense.functions.joins import per_user
from mallsense.functions.periods import day_type
from mallsense.operators.anchor import earliest_level


def tag_mall_traces(trace: DataFrame, match: DataFrame, start: str | None, end: str | None,
                    config: Config = DEFAULT) -> DataFrame:
    """Daytime connections of plausible length, one row per mall their cell serves (every day when None)."""
    tz = config.tz_offset_hours
    secs = (F.col("endt") - F.col("startt")) / 1000.0
    rows = trace if start is None else trace.where(F.col("part_date").between(start, end))
    rows = (rows.where(F.length("userid") == 11)
            .where(local_hour("startt", tz).between(config.open_hour, config.close_hour)
                   & local_hour("endt", tz).between(config.open_hour, config.close_hour))
            .where(secs.between(config.min_conn_sec, config.max_conn_sec)))
    cells = match.select("baseid", F.col("store").alias("mall"), "area")
    return rows.join(cells, "baseid").select(
        "userid", F.floor((F.col("endt") - F.col("startt")) / 1000).cast("int").alias("dura_sec"),
        "mall", "area", "startt", "endt", "level", "part_date")


def mall_visits(tagged: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """One visit per user, mall, area and day from distinct tagged rows, kept when long enough.

    Keeps internal ``_first``/``_last`` epoch bounds for the overlap rule.
    """
    tz = config.tz_offset_hours
    # A user's day moves once; repeats, visits and the overlap rule are then found where it is.
    days = tagged.repartition("userid", "part_date")
    g = days.distinct().groupBy("userid", "mall", "area", "part_date").agg(
        F.min("startt").alias("_first"), F.max("endt").alias("_last"),
        F.sum("dura_sec").alias("_dsum"), F.count(F.lit(1)).alias("_n"),
        earliest_level("startt").alias("level"))
    span = (F.col("_last") - F.col("_first")) / 60000.0
    connected = F.col("_dsum") / 60.0
    mean = F.col("_dsum") / F.col("_n").cast("double")
    return (g.where(span.between(config.visit_min_span_min, config.visit_max_span_min)
                    & (connected > config.visit_min_connected_min))
            .select("userid", "mall", "area", "part_date",
                    trunc_int(span).alias("timespan"), trunc_int(connected).alias("dura_sum_min"),
                    trunc_int(mean / 60.0).alias("dura_avg_min"), trunc_int(mean).alias("dura_avg_sec"),
                    local_clock("_first", tz).alias("enter"), local_clock("_last", tz).alias("leave"),
                    "level", "_first", "_last"))


def resolve_overlaps(visits: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Drop a visit when the next one that day starts within the gap after it starts, or ends before it ends.

    Each visit is compared with its original next neighbour only; the day's last visit stays.
    """
    w = Window.partitionBy("userid", "part_date").orderBy("enter", "mall", "area")
    nxt_first, nxt_last = F.lead("_first").over(w), F.lead("_last").over(w)
    flagged = visits.withColumn("_nf", nxt_first).withColumn("_nl", nxt_last)
    drop = F.col("_nf").isNotNull() & (((F.col("_nf") - F.col("_first")) < config.overlap_gap_sec * 1000)
                                       | (F.col("_nl") < F.col("_last")))
    return flagged.where(~drop).drop("_nf", "_nl", "_first", "_last")


def staff_blacklist(visits: DataFrame, threshold: int) -> DataFrame:
    """(user, mall) pairs seen on more than ``threshold`` days of a period (``start_date``/``end_date`` on rows)."""
    return (visits.groupBy("userid", "mall", "start_date", "end_date")
            .agg(F.count_distinct("part_date").alias("visit_cnt"), F.min("part_date").alias("min_date"))
            .where(F.col("visit_cnt") > threshold)
            .select("userid", "mall", F.col("visit_cnt").cast("int").alias("visit_cnt"), "min_date",
                    "start_date", "end_date"))


def without_staff(visits: DataFrame, blacklist: DataFrame, cumulative: bool) -> DataFrame:
    """Visits minus blacklisted pairs; both carry ``period_idx``.

    ``cumulative`` removes a pair from its first blacklisted period onwards; otherwise only
    within the period where it was blacklisted.
    """
    if cumulative:
        first = blacklist.groupBy("userid", "mall").agg(F.min("period_idx").alias("_bl"))
        return (visits.join(first, ["userid", "mall"], "left")
                .where(F.col("_bl").isNull() | (F.col("_bl") > F.col("period_idx"))).drop("_bl"))
    return visits.join(blacklist.select("userid", "mall", "period_idx"), ["userid", "mall", "period_idx"], "left_anti")


def area_counts(area: Column, config: Config = DEFAULT) -> list[Column]:
    return [F.count_if(area == box).alias(f"area_{box}_cnt") for box in ("center", "songbei", "shida")]


def daily_visit_summary(visits: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per user and day: first arrival, last departure, durations, malls and visits per area.

    Untruncated means are kept in ``_timespan_total``, ``_timespan_avg`` and ``_dura_sum_avg``
    for the period summary, which averages the exact daily values.
    """
    g = visits.groupBy("userid", "part_date").agg(
        F.min("enter").alias("start_time"), F.max("leave").alias("end_time"),
        F.avg("timespan").alias("_timespan_avg"),
        F.sum("dura_sum_min").alias("_dss"), F.avg("dura_sum_min").alias("_dura_sum_avg"),
        F.count(F.lit(1)).alias("_mc"),
        F.sort_array(F.collect_list("mall")).alias("mall_list"),
        *area_counts(F.col("area"), config),
        earliest_level("enter").alias("level"))
    total = (clock_seconds("end_time") - clock_seconds("start_time")) / 60.0
    return g.select(
        "userid", "part_date", "start_time", "end_time",
        trunc_int(total).alias("timespan_total"), trunc_int("_timespan_avg").alias("timespan_avg"),
        F.col("_dss").cast("int").alias("dura_sum_sum"), trunc_int("_dura_sum_avg").alias("dura_sum_avg"),
        F.col("_mc").cast("int").alias("mall_cnt"), "mall_list",
        *[F.col(f"area_{b}_cnt").cast("int").alias(f"area_{b}_cnt") for b in ("center", "songbei", "shida")],
        "level", total.alias("_timespan_total"), "_timespan_avg", "_dura_sum_avg")


def period_visit_summary(daily: DataFrame) -> DataFrame:
    """Per user and period (``start_date``/``end_date`` on the daily rows): days, times, means and a mall histogram."""
    keys = ["userid", "start_date", "end_date"]
    g = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("start_time").alias("start_min"), F.max("end_time").alias("end_max"),
        F.avg("_timespan_total").alias("_tda"), F.avg("_timespan_avg").alias("_tma"),
        F.avg("dura_sum_sum").alias("_dda"), F.sum("dura_sum_sum").alias("_dss"), F.sum("mall_cnt").alias("_mc"),
        *[F.sum(f"area_{b}_cnt").alias(f"_a_{b}") for b in ("center", "songbei", "shida")])
    hist = (daily.select(*keys, F.explode("mall_list").alias("mall"))
            .groupBy(*keys, "mall").agg(F.count(F.lit(1)).cast("int").alias("_c"))
            .groupBy(*keys).agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("mall", "_c")))).alias("mall_list")))
    return g.join(per_user(hist), keys, "left").select(
        "userid", "start_date", "end_date",
        F.col("_days").cast("int").alias("visit_cnt"), "start_min", "end_max",
        trunc_int("_tda").alias("timespan_day_avg"), trunc_int("_tma").alias("timespan_mall_avg"),
        trunc_int("_dda").alias("dura_day_avg"), int_mean("_dss", "_mc").alias("dura_mall_avg"),
        F.col("_mc").cast("int").alias("mall_cnt"), "mall_list",
        *[F.col(f"_a_{b}").cast("int").alias(f"area_{b}_cnt") for b in ("center", "songbei", "shida")])


def daily_activity(tagged: DataFrame, members: DataFrame, origin: str, length: int = 7) -> DataFrame:
    """Daily activity of prospects: tagged rows per day, and means over recent active days.

    ``members`` lists ``userid, period_idx``: a user is reported on day d when a member of
    the period containing d or d - 6. ``act_w`` averages active days among d-6..d of d's
    month; ``act_m`` active days from the month's first day.
    """
    act = tagged.groupBy("userid", "part_date").agg(F.count(F.lit(1)).alias("act_d"))
    dnum = F.datediff(day_to_date("part_date"), F.to_date(F.lit(origin), "yyyyMMdd"))
    act = act.withColumn("_dn", dnum).withColumn("_month", F.substring("part_date", 1, 6))
    week = Window.partitionBy("userid", "_month").orderBy("_dn").rangeBetween(-6, 0)
    month = Window.partitionBy("userid", "_month").orderBy("_dn").rangeBetween(Window.unboundedPreceding, 0)
    act = (act.withColumn("act_w", F.avg("act_d").over(week)).withColumn("act_m", F.avg("act_d").over(month))
           .withColumn("_p1", F.floor(F.col("_dn") / length).cast("int"))
           .withColumn("_p0", F.when(F.col("_dn") >= 6, F.floor((F.col("_dn") - 6) / length).cast("int"))))
    m = members.select(F.col("userid").alias("_u"), F.col("period_idx").alias("_pi")).distinct()
    cond = (act["userid"] == m["_u"]) & ((m["_pi"] == act["_p1"]) | (m["_pi"] == act["_p0"]))
    return act.join(per_user(m), cond, "left_semi").select(
        "userid", "part_date", F.col("act_d").cast("int").alias("act_d"), "act_w", "act_m",
        day_type(F.col("part_date")).alias("part_dtype"))


def target_totals(summary: DataFrame, periods: DataFrame, month_to_date) -> DataFrame:
    """Visit part of the prospect portrait for every period: week values, month to date, 0 defaults."""
    wk = summary.join(F.broadcast(periods), ["start_date", "end_date"]).select(
        "userid", "period_idx", F.col("mall_cnt").alias("cnt"),
        (F.col("timespan_mall_avg") * F.col("mall_cnt")).alias("duration"), "timespan_mall_avg")
    mtd = month_to_date(wk.select("userid", "period_idx", "cnt", "duration"), periods)
    return (mtd.join(per_user(wk), ["userid", "period_idx"], "full")
            .join(F.broadcast(periods), "period_idx")
            .select("userid", "period_idx", "start_date", "end_date",
                    F.coalesce("cnt", F.lit(0)).cast("int").alias("cnt_w"),
                    F.coalesce("cnt_m", F.lit(0)).cast("int").alias("cnt_m"),
                    F.coalesce("duration", F.lit(0)).cast("int").alias("duration_w"),
                    F.coalesce("duration_m", F.lit(0)).cast("int").alias("duration_m"),
                    F.coalesce("timespan_mall_avg", F.lit(0)).cast("int").alias("duration_avg_w"),
                    F.coalesce(int_mean("duration_m", "cnt_m"), F.lit(0)).alias("duration_avg_m")))


def activity_by_period(activity: DataFrame, origin: str, length: int = 7) -> DataFrame:
    """Per user and period: mean weekday and weekend ``act_d``, the period's sum and the month-to-end sum.

    The month sum of period P covers days from the first day of P's starting month to P's
    end; each day is sent to the few periods whose month sum includes it.
    """
    dn = F.datediff(day_to_date("part_date"), F.to_date(F.lit(origin), "yyyyMMdd"))
    last_in_month = F.floor(F.datediff(F.last_day(day_to_date("part_date")), F.to_date(F.lit(origin), "yyyyMMdd")) / length)
    a = activity.withColumn("_p", F.floor(dn / length).cast("int"))
    own = a.groupBy("userid", F.col("_p").alias("period_idx")).agg(
        F.avg(F.when(F.col("part_dtype") == "weekday", F.col("act_d"))).alias("act_weekday"),
        F.avg(F.when(F.col("part_dtype") == "weekend", F.col("act_d"))).alias("act_weekend"),
        F.sum("act_d").cast("double").alias("act_w"))
    spread = a.select("userid", "act_d", "part_date",
                      F.explode(F.sequence(F.col("_p"), last_in_month.cast("int"))).alias("period_idx"))
    # Keep only periods whose starting month began on or before the day.
    start_of = F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), F.col("period_idx") * length)
    spread = spread.where(F.trunc(start_of, "month") <= day_to_date("part_date"))
    month = spread.groupBy("userid", "period_idx").agg(F.sum("act_d").cast("double").alias("act_m"))
    return month.join(per_user(own), ["userid", "period_idx"], "left")


def target_portrait(totals: DataFrame, activity: DataFrame) -> DataFrame:
    """``mall_target_portrait``: visit totals with activity left-joined."""
    return totals.join(per_user(activity), ["userid", "period_idx"], "left").select(
        "userid", "start_date", "end_date", "cnt_w", "cnt_m", "duration_w", "duration_m", "duration_avg_w",
        "duration_avg_m", "act_weekday", "act_weekend", "act_w", "act_m", "period_idx")


def cohort(vip: DataFrame, target: DataFrame, month: str) -> DataFrame:
    """The month's audience: distinct (userid, part_type) of portraits of periods starting in the month."""
    v = vip.where(F.col("start_date").startswith(month)).select("userid", F.lit("vip").alias("part_type"))
    t = target.where(F.col("start_date").startswith(month)).select("userid", F.lit("target").alias("part_type"))
    return v.unionByName(t).distinct()


def daily_footfall(visits: DataFrame) -> DataFrame:
    """Per mall and day: distinct visitors, total and mean visit minutes."""
    g = visits.groupBy("mall", "part_date").agg(F.count_distinct("userid").alias("visitors"),
                                                 F.sum("timespan").cast("long").alias("minutes"))
    return g.select("mall", "part_date", "visitors", "minutes",
                    (F.col("minutes") / F.col("visitors")).alias("avg_minutes"))


def cross_shopping(customers: DataFrame, visits: DataFrame, anchor_mall: str) -> DataFrame:
    """Other malls visited by the anchor's customers in the same period, with their share of the customers.

    Both inputs carry ``period_idx``; the customer count is joined back per period.
    """
    users = customers.select("userid", "period_idx").distinct()
    n = users.groupBy("period_idx").agg(F.count(F.lit(1)).alias("_n"))
    shop = (visits.where(F.col("mall") != anchor_mall).join(users, ["userid", "period_idx"], "left_semi")
            .groupBy("period_idx", "mall").agg(F.count_distinct("userid").alias("shoppers")))
    # One row per period: bounded by the number of periods.
    return shop.join(F.broadcast(n), "period_idx").select(
        "period_idx", "mall", "shoppers", (F.col("shoppers") / F.col("_n")).alias("share"))


def approx_reach(tagged: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Estimated distinct visitors per mall and day (HyperLogLog++), one pass over the history."""
    return tagged.groupBy("mall", "part_date").agg(
        F.approx_count_distinct("userid", rsd).cast("double").alias("users_est"))


def approx_dwell_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Visit count and approximate median and 90th percentile of visit minutes per mall."""
    q = F.percentile_approx("timespan", [0.5, 0.9], accuracy)
    return visits.groupBy("mall").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "mall", "visits", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def loyalty_mix(visits: DataFrame, periods: DataFrame) -> DataFrame:
    """Per mall and period, visitors by number of visit days, with their share of the mall's visitors."""
    days = visits.groupBy("mall", "period_idx", "userid").agg(F.count_distinct("part_date").cast("int").alias("visit_days"))
    mix = days.groupBy("mall", "period_idx", "visit_days").agg(F.count(F.lit(1)).alias("visitors"))
    # At most one row per day of the period.
    total = F.sum("visitors").over(Window.partitionBy("mall", "period_idx"))
    return mix.withColumn("share", F.col("visitors") / total).join(F.broadcast(periods), "period_idx").select(
        "mall", "start_date", "end_date", "visit_days", "visitors", "share")


def area_reach(summary: DataFrame) -> DataFrame:
    """Per city area and period, prospects with a visit there and their visits, from the period summary."""
    areas = F.array(*[F.struct(F.lit(b).alias("area"), F.col(f"area_{b}_cnt").alias("n")) for b in ("center", "songbei", "shida")])
    return (summary.select("start_date", "end_date", F.inline(areas)).where(F.col("n") > 0)
            .groupBy("area", "start_date", "end_date").agg(F.count(F.lit(1)).alias("prospects"), F.sum("n").alias("visits")))


def catchment(visits: DataFrame, homes: DataFrame) -> DataFrame:
    """Per mall and tile of a hundredth of a degree: visitors living there, residents and their ratio.

    ``homes`` has one row (userid, lng, lat) per user. Decimals keep a coordinate on a tile's edge in its tile.
    """
    def tile(c: str) -> Column:
        return F.floor(F.col(c).cast("decimal(20,12)") * 100).cast("int")

    living = homes.select("userid", tile("lng").alias("tile_x"), tile("lat").alias("tile_y"))
    residents = living.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("residents"))
    visitors = (visits.select("mall", "userid").distinct().join(living, "userid")
                .groupBy("mall", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("visitors")))
    return visitors.join(residents, ["tile_x", "tile_y"]).select(
        "mall", "tile_x", "tile_y", "visitors", "residents", (F.col("visitors") / F.col("residents")).alias("share"))
