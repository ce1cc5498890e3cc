"""Jobs: one function per published table or report, each ``(spark, data_dir, ...) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs share the stage tables of
:func:`mallsense.plans.pipeline.footfall`, so running many jobs over the same folder reads
and matches the raw connection data once.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.periods import staff_threshold
from mallsense.functions.ranking import global_row_number
from mallsense.operators import anchor as A
from mallsense.operators import audiences as Q
from mallsense.operators import demographics as D
from mallsense.operators import lookalike as LK
from mallsense.operators import models as M
from mallsense.operators import apps as AP
from mallsense.operators import places as P
from mallsense.operators import social as S
from mallsense.operators import text as TX
from mallsense.operators import visits as V
from mallsense.plans.chains import consumption_chain, read_portrait
from mallsense.plans.pipeline import Footfall, footfall
from mallsense.plans.store import children, path_exists
from mallsense.plans.weekly import WeeklyTables
from mallsense.sources import loaders as L
from mallsense.sources import sinks

# ---- places -------------------------------------------------------------------------


def clean_pois(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Distinct shopping points of interest with a real address, with their second and third category labels."""
    return P.clean_pois(footfall(spark, data_dir, config).inputs("poi_places"))


def poi_category_counts(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """POI counts and shares by top category, by second-level category and by category pair."""
    return P.poi_category_counts(footfall(spark, data_dir, config).inputs("poi_places"))


def select_retail_pois(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Shopping POIs that pass the retail category rules (wholesalers excluded)."""
    return P.select_retail_pois(P.clean_pois(footfall(spark, data_dir, config).inputs("poi_places")))


def assign_mall_area(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Malls tagged with the city area whose box contains them; malls outside every area are dropped."""
    return footfall(spark, data_dir, config).malls()


def load_cells(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Usable cells: an id and both coordinates, exact repeats removed."""
    return footfall(spark, data_dir, config).cells()


def mall_cell_match(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """``mall_cell_match``: cells of each mall by distance and adaptive radius, plus the anchor's own list."""
    return footfall(spark, data_dir, config).mall_cell_match()


# ---- anchor mall --------------------------------------------------------------------


def anchor_mall_traces(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                       config: Config = DEFAULT) -> DataFrame:
    """``mall_user_trace_info``: the anchor's connections of the days, written by day and mall."""
    ff = footfall(spark, data_dir, config)
    return ff.store.get(f"mall_user_trace_info_{start}_{end}", lambda: ff.anchor_traces(start, end),
                        partition_by=["part_date", "part_mall"])


def anchor_daily_dwell(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                       config: Config = DEFAULT) -> DataFrame:
    """``mall_user_trace_stat`` of the days: stay span, connected time and arrival/departure per user and day."""
    return footfall(spark, data_dir, config).anchor_dwell(start, end).drop("part_mall")


def vip_weekly_info(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                    config: Config = DEFAULT) -> DataFrame:
    """``mall_vip_info_week`` of one date range, written by period and mall."""
    ff = footfall(spark, data_dir, config)
    return ff.store.get(f"vip_info_week_{start}_{end}", lambda: ff.vip_weekly_range(start, end).withColumn(
        "part_mall", F.lit(ff.cfg.anchor_mall)), partition_by=["start_date", "end_date", "part_mall"]).drop("part_mall")


def vip_cleaning_funnel(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                        config: Config = DEFAULT) -> DataFrame:
    """Anchor user-days before cleaning, after the record rules and after the staff rule."""
    ff = footfall(spark, data_dir, config)
    return A.cleaning_funnel(ff.anchor_dwell(start, end), start, end, staff_threshold(start, end), ff.cfg)


def anchor_loyalty_ranking(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                           config: Config = DEFAULT) -> DataFrame:
    """The week's anchor customers ranked by current loyalty score."""
    ff = footfall(spark, data_dir, config)
    return A.loyalty_ranking(A.loyalty_score(ff.vip_weekly_range(start, end)))


def vip_portrait(spark: SparkSession, data_dir: str, start: str = "20230308", end: str = "20230314",
                 output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """``mall_vip_portrait`` of one period, from the stored weekly tables below ``output``.

    Periods without a stored portrait, or whose connections changed since, are renewed with
    all later ones; each starts from the previous period's stored loyalty.
    """
    ff = footfall(spark, data_dir, config)
    ff.period_index(start, end)
    tables = WeeklyTables(ff, output or ff.store.path("weekly"), ff.history_end())
    return tables.vip_portraits().where((F.col("start_date") == start) & (F.col("end_date") == end))


def vip_loyalty_history(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Current and decayed loyalty of every anchor customer in every whole weekly period."""
    ff = footfall(spark, data_dir, config)
    whole = [i for i, (s, e) in enumerate(ff.period_list()) if e <= ff.history_end()]
    return (ff.loyalty_history().where(F.col("period_idx").isin(whole))
            .join(F.broadcast(ff.periods()), "period_idx")
            .select("userid", "start_date", "end_date", "loyalty_cur", "loyalty"))


# ---- all malls ----------------------------------------------------------------------


def tag_mall_traces(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230409",
                    config: Config = DEFAULT) -> DataFrame:
    """``mall_target_trace_info``: daytime connections of plausible length tagged with mall and area."""
    return footfall(spark, data_dir, config).tagged().where(F.col("part_date").between(start, end))


def mall_visit_stats(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230409",
                     config: Config = DEFAULT) -> DataFrame:
    """``mall_target_trace_stat``: one visit per user, mall and day, overlapping visits removed."""
    return (footfall(spark, data_dir, config).visits().where(F.col("part_date").between(start, end))
            .drop("period_idx"))


def _free_range(ff, table: str, start: str, end: str, build) -> DataFrame:
    """Rows of a date range that is no standard period, written as a partition of the table for such ranges."""
    return ff.store.get(f"{table}_{start}_{end}", build, partition_by=["start_date", "end_date"],
                        table=f"{table}_ranges", where={"start_date": start, "end_date": end})


def staff_blacklist(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                    config: Config = DEFAULT) -> DataFrame:
    """``mall_target_blacklist`` of a period (stored by period for every standard period)."""
    ff = footfall(spark, data_dir, config)
    if (start, end) in ff.period_list():
        b = ff.blacklist()
        return b.where((F.col("start_date") == start) & (F.col("end_date") == end)).select(
            "userid", "mall", "visit_cnt", "min_date", "start_date", "end_date")
    visits = (ff.visits().where(F.col("part_date").between(start, end))
              .withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end)))
    return _free_range(ff, "mall_target_blacklist", start, end, lambda: V.staff_blacklist(visits, staff_threshold(start, end)))


def daily_visit_summary(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230409",
                        config: Config = DEFAULT) -> DataFrame:
    """``mall_target_visit_daily``: per prospect and day, times, durations, malls and visits per area."""
    d = footfall(spark, data_dir, config).daily_summary().where(F.col("part_date").between(start, end))
    return d.select("userid", "part_date", "start_time", "end_time", "timespan_total", "timespan_avg",
                    "dura_sum_sum", "dura_sum_avg", "mall_cnt", "mall_list", "area_center_cnt",
                    "area_songbei_cnt", "area_shida_cnt", "level")


def period_visit_summary(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                         config: Config = DEFAULT) -> DataFrame:
    """``mall_target_visit_weekly``: per prospect and period, days, times, durations and a mall histogram."""
    ff = footfall(spark, data_dir, config)
    if (start, end) in ff.period_list():
        return ff.period_summary().where((F.col("start_date") == start) & (F.col("end_date") == end))
    daily = (ff.daily_summary().where(F.col("part_date").between(start, end)).drop("start_date", "end_date")
             .withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end)))
    return _free_range(ff, "mall_target_visit_weekly", start, end, lambda: V.period_visit_summary(daily))


def target_daily_activity(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230409",
                          config: Config = DEFAULT) -> DataFrame:
    """``mall_target_act_d``: daily tagged-connection counts of recent prospects with 7-day and month means."""
    return footfall(spark, data_dir, config).target_activity().where(F.col("part_date").between(start, end))


def target_portrait(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                    config: Config = DEFAULT) -> DataFrame:
    """``mall_target_portrait``: weekly and month-to-date visits of prospects with their activity."""
    t = footfall(spark, data_dir, config).target_portrait_all()
    return t.where((F.col("start_date") == start) & (F.col("end_date") == end)).drop("period_idx")


def monthly_cohort(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """The month's audience: anchor customers (vip) and prospects (target)."""
    return footfall(spark, data_dir, config).cohort(month)


def mall_daily_footfall(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Daily distinct non-staff visitors and visit minutes per mall."""
    ff = footfall(spark, data_dir, config)
    kept = V.without_staff(ff.visits(), ff.blacklist(), cumulative=False)
    return V.daily_footfall(kept)


def anchor_cross_shopping(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                          config: Config = DEFAULT) -> DataFrame:
    """Other malls that the anchor's weekly customers visit in the same period, with shares."""
    ff = footfall(spark, data_dir, config)
    k = ff.period_index(start, end)
    customers = ff.vip_weekly().where(F.col("period_idx") == k)
    visits = ff.visits().where(F.col("period_idx") == k)
    return V.cross_shopping(customers, visits, ff.cfg.anchor_mall).drop("period_idx")


def mall_weekly_loyalty_mix(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per mall and weekly period, non-staff visitors by their number of visit days, with shares."""
    ff = footfall(spark, data_dir, config)
    return V.loyalty_mix(V.without_staff(ff.visits(), ff.blacklist(), cumulative=False), ff.periods())


def prospect_reach_by_area(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per city area and weekly period, prospects who visited it and their visits."""
    return V.area_reach(footfall(spark, data_dir, config).period_summary())


def anchor_customer_retention(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """How many of the anchor's new customers of each whole period are customers again in each later one."""
    ff = footfall(spark, data_dir, config)
    return A.retention(ff.vip_weekly(), ff.last_day("signal_trace"), ff.cfg.period_days)


def infer_home_locations(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Where each phone spends most nights, from its night-time connections."""
    ff = footfall(spark, data_dir, config)
    return P.night_homes(ff.inputs("signal_trace"), ff.cells(), ff.cfg)


def mall_catchment(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per mall and neighbourhood tile, residents who visit the mall and their share of all residents."""
    ff = footfall(spark, data_dir, config)
    return V.catchment(V.without_staff(ff.visits(), ff.blacklist(), cumulative=False), D.main_home(ff.homes()))


def approx_daily_mall_reach(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Estimated distinct visitors per mall and delivery day over every day of tagged connections."""
    return V.approx_reach(footfall(spark, data_dir, config).tagged())


def approx_dwell_quantiles(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Visit count and approximate median and 90th percentile of visit minutes per mall."""
    return V.approx_dwell_quantiles(footfall(spark, data_dir, config).visits())


# ---- apps ---------------------------------------------------------------------------


def app_traffic_hourly(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                       config: Config = DEFAULT) -> DataFrame:
    """Hourly app traffic of audience members; every day unless a day range is given."""
    h = footfall(spark, data_dir, config).app_hourly()
    return h if start is None else h.where(F.col("part_date").between(start, end or start))


def app_traffic_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                      config: Config = DEFAULT) -> DataFrame:
    """Daily app traffic of audience members; every day unless a day range is given."""
    d = footfall(spark, data_dir, config).app_daily()
    return d if start is None else d.where(F.col("part_date").between(start, end or start))


def app_peak_hour(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                  config: Config = DEFAULT) -> DataFrame:
    """``flow_app_act_w``: each audience member's busiest app hour over a period."""
    ff = footfall(spark, data_dir, config)
    if (start, end) in ff.period_list():
        k = ff.period_index(start, end)
        return ff.peak_periods().where(F.col("period_idx") == k).select(
            "userid", "part_type", "start_date", "end_date", "hour", "flow")
    h = (ff.app_hourly().where(F.col("part_date").between(start, end))
         .withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end)))
    return _free_range(ff, "flow_app_act_w", start, end, lambda: AP.peak_hour(
        h, ["userid", "part_type", "start_date", "end_date"], ff.cfg.peak_app_prefix))


def consumption_portrait(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230409",
                         output: str | None = None, batch_days: int = 14, config: Config = DEFAULT) -> DataFrame:
    """``flow_app_portrait`` of each day, chained in date order from the first history day.

    Each batch of days starts from the previous day's stored portrait (the carried state)
    and writes its partitions; days already stored are not recomputed.
    """
    ff = footfall(spark, data_dir, config)
    if output is None:
        return ff.consumption().where(F.col("part_date").between(start, end)).drop("period_idx")
    consumption_chain(spark, ff.category_scores(), ff.peak_daily(), output, ff.cfg.history_start, end, batch_days)
    return read_portrait(spark, output, start, end)


def intention_portrait(spark: SparkSession, data_dir: str, start: str = "20230308", end: str = "20230314",
                       config: Config = DEFAULT) -> DataFrame:
    """``mall_intention_portrait``: offline visits and growth with online shopping score and peak hour."""
    i = footfall(spark, data_dir, config).intention_all()
    return i.where((F.col("start_date") == start) & (F.col("end_date") == end)).drop("period_idx")


def redate_app_traffic(spark: SparkSession, data_dir: str, source_month: str = "202303", target_month: str = "202401",
                       config: Config = DEFAULT) -> DataFrame:
    """App traffic of one month moved onto another month's days, written by day."""
    ff = footfall(spark, data_dir, config)
    return ff.store.get(f"ts_hit_app_{source_month}_{target_month}", lambda: L.redate_app_traffic(
        ff.inputs("app_traffic"), source_month, target_month), partition_by=["part_date"])


# ---- call graph ---------------------------------------------------------------------


def call_stats_monthly(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``social_gsm_stat_m``: monthly calling statistics per local number, abnormal numbers flagged."""
    return footfall(spark, data_dir, config).call_stats(month)


def call_threshold_counts(spark: SparkSession, data_dir: str, month: str = "202303", column: str = "calling_cnt",
                          config: Config = DEFAULT) -> DataFrame:
    """Numbers above mean plus k standard deviations of a log calling statistic, per k."""
    return S.threshold_counts(footfall(spark, data_dir, config).call_stats_raw(month), column)


def call_edges_monthly(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``social_gsm_circle_info_m``: directed call ties between valid local numbers."""
    return footfall(spark, data_dir, config).call_edges(month).drop("part_month")


def influence_pagerank(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``social_pagerank_m``: PageRank influence of every number in the call graph, with degrees."""
    return footfall(spark, data_dir, config).influence(month).drop("part_month")


def social_closeness(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``social_distance_m``: closeness of each call tie from both sides' rankings."""
    return footfall(spark, data_dir, config).closeness(month).drop("part_month")


def social_user_portrait(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``social_user_portrait``: standardized talk time and call volume of the audience, with influence."""
    return footfall(spark, data_dir, config).social_users(month).drop("part_month")


def social_mutual_portrait(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``social_mutual_portrait``: the audience's call ties with caller-side ranks and closeness."""
    return footfall(spark, data_dir, config).social_mutual(month).drop("part_month")


def customer_word_of_mouth(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """Per week, how many people become anchor customers, by how many of their call contacts already are.

    The call ties are those of ``month``; weeks are the whole periods of the history.
    """
    ff = footfall(spark, data_dir, config)
    last = ff.last_day("signal_trace")
    return S.word_of_mouth(ff.call_edges(month), ff.vip_weekly(), [start for start, end in ff.period_list() if end <= last])


# ---- demographics -------------------------------------------------------------------


def demographics_monthly(spark: SparkSession, data_dir: str, month: str = "202303", snapshot: str | None = None,
                         config: Config = DEFAULT) -> DataFrame:
    """``basic_info_m``: latest subscription of each local number joined to its customer record."""
    return footfall(spark, data_dir, config).demographics(month, snapshot)


def cohort_demographics(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``basic_info_target_m``: demographics of the month's audience, by cohort."""
    return footfall(spark, data_dir, config).cohort_info(month)


def cohort_home_locations(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """``basic_loc_target``: home coordinates of the month's audience, by cohort."""
    return footfall(spark, data_dir, config).cohort_homes(month)


def member_profiles(spark: SparkSession, data_dir: str, month: str = "202303", output: str | None = None,
                    config: Config = DEFAULT) -> DataFrame:
    """One wide row per audience member of the month with traits from all portraits, to choose audiences by.

    Weekly traits are those of the month's last period that has begun. The table is partitioned by ``part_month``.
    """
    ff = footfall(spark, data_dir, config)
    last = ff.last_day("signal_trace")
    begun = [p for p in ff.period_list() if p[0][:6] == month and p[0] <= last]
    period = F.col("start_date") == (begun[-1][0] if begun else "")
    rows = D.member_profiles(
        ff.cohort(month), ff.vip_portrait_all().where(period), ff.target_portrait_all().where(period),
        ff.consumption().where(F.col("part_date").startswith(month)), ff.influence(month), ff.demographics(month),
        D.main_home(ff.homes())).withColumn("part_month", F.lit(month))
    path = _out(ff, output, "member_profiles")
    sinks.write_partitions(rows, path, ["part_month"])
    return spark.read.schema(rows.schema).parquet(path).where(F.col("part_month") == month).drop("part_month")


def home_coverage(spark: SparkSession, data_dir: str, month: str = "202303", config: Config = DEFAULT) -> DataFrame:
    """Home-location lines and users per observed-days value, with audience rows per cohort."""
    ff = footfall(spark, data_dir, config)
    return D.home_coverage(ff.homes(), ff.cohort_homes(month))


def audience_sample_export(spark: SparkSession, data_dir: str, month: str = "202303", output: str | None = None,
                           config: Config = DEFAULT) -> DataFrame:
    """Every anchor customer with a home plus a one-in-five prospect sample, written as one CSV file."""
    ff = footfall(spark, data_dir, config)
    c = ff.cfg
    out = D.audience_sample(ff.cohort_info(month), ff.homes(), c.prospect_sample_share, c.sample_salt)
    sinks.export_csv(out, output or ff.store.path(f"exports/audience_{month}"))
    return out


# ---- look-alike ---------------------------------------------------------------------

_SEED_START, _SEED_END, _SEED_MONTH = "20230301", "20230307", "202303"


def seed_clusters(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                  month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_vip_cluster``: the most loyal dual-cohort customers, by age-band and gender segment."""
    s = footfall(spark, data_dir, config).seeds(start, end, month)
    return s.withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end))


def seed_age_similarity(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                        month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_cluster_age_sim``: the seeds' age profile per segment, gaps filled, scaled to 0..1."""
    return footfall(spark, data_dir, config).age_sim(start, end, month)


def seed_mall_histogram(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                        month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_mall_his``: the seeds' visits per segment and mall."""
    return footfall(spark, data_dir, config).mall_hist(start, end, month)


def seed_hour_similarity(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                         month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_act_hour_sim``: the seeds' peak app hours per segment, scaled to 0..1."""
    return footfall(spark, data_dir, config).hour_sim(start, end, month)


def seed_social_ties(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                     month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_social_inti``: each seed's call contacts with closeness and segment."""
    return footfall(spark, data_dir, config).seed_ties(start, end, month)


def seed_shop_descriptor(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                         month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_shop_des``: mean and spread of the seeds' shopping score per segment."""
    return footfall(spark, data_dir, config).shop_des(start, end, month)


def seed_activity_descriptor(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                             month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_act_des``: mean and spread of the seeds' log weekday and weekend activity per segment."""
    return footfall(spark, data_dir, config).act_des(start, end, month)


def prospect_mall_similarity(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                             month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """Projection of each seed's and prospect's mall visits on its segment's seed histogram."""
    return footfall(spark, data_dir, config).mall_sim(start, end, month)


def prospect_social_similarity(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                               month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """Each contact's strongest call tie to any seed."""
    return footfall(spark, data_dir, config).social_sim(start, end, month)


def lookalike_features(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                       month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """``reco_sim_input``: nine likeness features of every seed and eligible prospect."""
    return footfall(spark, data_dir, config).features(start, end, month)


def train_forest_lookalike(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                           month: str = _SEED_MONTH, output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Held-out users with the saved forest's class-1 probability; metrics via :func:`forest_metrics`.

    With ``output`` the forest is also saved there, for :func:`score_prospects` in later sessions.
    """
    path, held = footfall(spark, data_dir, config).forest(start, end, month)
    if output and path:
        M.save_model(M.load_model(spark, path), output, f"{start}..{end}")
    return held.select("userid", F.col("label").cast("int"), "probability", F.col("predict").cast("int"))


def forest_metrics(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                   month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """Confusion matrix, precision, recall and F1 of class 1 of the forest on held-out users."""
    ff = footfall(spark, data_dir, config)
    ff.forest(start, end, month)
    return ff.store.get(f"forest_{start}_{month}_metrics", None)


def train_logistic_lookalike(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                             month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """Weights of the logistic look-alike model; held-out metrics via :func:`logistic_metrics`."""
    return _logistic(spark, data_dir, start, end, month, config)[0]


def _logistic(spark, data_dir, start, end, month, config):
    ff = footfall(spark, data_dir, config)
    c = ff.cfg
    key = f"logistic_{start}_{month}"
    data = ff.store.get(f"{key}_set", lambda: M.undersampled_set(
        ff.features(start, end, month), c.sample_salt, c.holdout_share, c.undersample_share))
    if not ff.store.has(key):
        weights = ff.store.put(key, M.fit_logistic(data.where(~F.col("holdout")), c.logistic_reg)[0])
        # The held-out report: overall and support-weighted precision, recall and F1.
        ff.store.put(f"{key}_metrics", M.weighted_metrics(M.score_logistic(data.where(F.col("holdout")), weights)))
    return ff.store.get(key, None), data


def logistic_metrics(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                     month: str = _SEED_MONTH, config: Config = DEFAULT) -> DataFrame:
    """Overall and support-weighted precision, recall and F1 of the logistic model on held-out users."""
    _logistic(spark, data_dir, start, end, month, config)
    return footfall(spark, data_dir, config).store.get(f"logistic_{start}_{month}_metrics", None)


def score_prospects(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                    month: str = _SEED_MONTH, model: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """``reco_items``: every eligible prospect scored by the saved forest, written by period.

    ``model`` is a forest that an earlier session saved; without one, the period's own is trained.
    """
    return _scored(footfall(spark, data_dir, config), start, end, month, model)


def _scored(ff: Footfall, start: str, end: str, month: str, model: str | None = None) -> DataFrame:
    def build() -> DataFrame:
        path = model or ff.forest(start, end, month)[0]
        prospects = ff.features(start, end, month).where(F.col("kind") == "target").drop("kind")
        if path is None:
            # No model could be trained; prospects keep their features with no score.
            scored = prospects.select("userid", F.lit(None).cast("double").alias("probability"),
                                      F.lit(None).cast("double").alias("predict"), *LK.FEATURES)
        else:
            scored = M.score(M.load_model(ff.spark, path), prospects).select("userid", "probability", "predict", *LK.FEATURES)
        return scored.withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end))

    name = f"reco_items_{start}_{month}" + (f"_{zlib.crc32(model.encode())}" if model else "")
    return ff.store.get(name, build, partition_by=["start_date", "end_date"]).drop("start_date", "end_date")


def recommendation_backtest(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                            month: str = _SEED_MONTH, output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Did the prospects scored highest come? Tenths of the period's new prospects, and who became a customer later.

    Everything that scores them is computed from the days up to ``end`` alone. Later customers
    are those of whole periods after it. ``output`` gets the model (``model``) and every prospect
    with probability, tenth and outcome (``prospects``).
    """
    ff, then = footfall(spark, data_dir, config), Footfall(spark, data_dir, config, until=end)
    output = output or then.store.path("backtest")
    path = then.forest(start, end, month)[0]
    if path:
        M.save_model(M.load_model(spark, path), f"{output}/model", f"{start}..{end}")
    weekly = ff.vip_weekly().where(F.col("end_date") <= ff.last_day("signal_trace"))
    known = ff.vip_weekly_range(start, end).select("userid")
    came = weekly.where(F.col("start_date") > end).select("userid", F.lit(True).alias("came")).distinct()
    new = _scored(then, start, end, month).groupBy("userid").agg(F.max("probability").alias("probability")).join(
        known, "userid", "left_anti")
    ranked = global_row_number(new, [F.col("probability").desc_nulls_last(), F.col("userid").asc()], "rank")
    rows = LK.tenths(ranked, ranked.count()).join(came, "userid", "left").select(
        "userid", "probability", "decile", F.coalesce("came", F.lit(False)).alias("converted"))
    sinks.write_table(rows, f"{output}/prospects")
    return LK.lift_by_group(spark.read.schema(rows.schema).parquet(f"{output}/prospects"), "decile")


def campaign_target_list(spark: SparkSession, data_dir: str, start: str = _SEED_START, end: str = _SEED_END,
                         month: str = _SEED_MONTH, output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Scored prospects who aren't anchor customers yet, most promising first, exported as one CSV file."""
    ff = footfall(spark, data_dir, config)
    vips = ff.cohort(month).where(F.col("part_type") == "vip")
    new = score_prospects(spark, data_dir, start, end, month, config=config).join(vips, "userid", "left_anti")
    ranked = global_row_number(new.select("userid", "probability", "cid"), [F.col("probability").desc(), F.col("userid").asc()],
                               "rank")
    out = ranked.join(D.main_home(ff.homes()), "userid", "left").select(
        "rank", "userid", "probability", "cid", "lng", "lat").orderBy("rank")
    return _export(ff, out, f"campaign_{month}", output)


# ---- audience queries ---------------------------------------------------------------


def _export(ff, df: DataFrame, name: str, output: str | None) -> DataFrame:
    sinks.export_csv(df, output or ff.store.path(f"exports/{name}"))
    return df


def query_vip(spark: SparkSession, data_dir: str, start: str = "20230308", end: str = "20230314",
              conditions=(("loyalty", ">", 3),), limit: int = 1000, output: str | None = None,
              config: Config = DEFAULT) -> DataFrame:
    """Anchor customers of every period covering ``start..end``, filtered and exported."""
    ff = footfall(spark, data_dir, config)
    rows = ff.vip_portrait_all().where((F.col("start_date") <= start) & (F.col("end_date") >= end))
    out = Q.audience(rows, conditions, Q.VIP_OPTIONS, ["userid", "start_date", "end_date"], limit)
    return _export(ff, out, "query_vip", output)


def query_target(spark: SparkSession, data_dir: str, start: str = "20230301", end: str = "20230307",
                 conditions=(("cnt", ">=", 2),), limit: int = 1000, output: str | None = None,
                 config: Config = DEFAULT) -> DataFrame:
    """Prospects of one period filtered by visits, mean duration and activity, exported as CSV."""
    ff = footfall(spark, data_dir, config)
    rows = ff._period_rows(ff.target_portrait_all(), start, end).drop("period_idx")
    out = Q.audience(rows, conditions, Q.TARGET_OPTIONS, ["userid", "start_date"], limit)
    return _export(ff, out, "query_target", output)


def query_consumption(spark: SparkSession, data_dir: str, date: str = "20230310", kind: str = "both",
                      conditions=(("shop", ">=", 3),), limit: int = 1000, output: str | None = None,
                      config: Config = DEFAULT) -> DataFrame:
    """Audience members of one day filtered by app scores and peak hour, exported as CSV."""
    ff = footfall(spark, data_dir, config)
    rows = Q.cohort_filter(ff.consumption().where(F.col("part_date") == date).drop("period_idx"), kind)
    out = Q.audience(rows, conditions, Q.CONSUMPTION_OPTIONS, ["userid", "part_type"], limit)
    return _export(ff, out, "query_consumption", output)


def query_intention(spark: SparkSession, data_dir: str, start: str = "20230308", end: str = "20230314",
                    kind: str = "both", conditions=(("cnt", ">=", 2),), limit: int = 1000,
                    output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Audience members of one period filtered by visits, growth and shopping score, exported as CSV."""
    ff = footfall(spark, data_dir, config)
    rows = Q.cohort_filter(ff._period_rows(ff.intention_all(), start, end).drop("period_idx"), kind)
    out = Q.audience(rows, conditions, Q.INTENTION_OPTIONS, ["userid", "part_type"], limit)
    return _export(ff, out, "query_intention", output)


def query_social_user(spark: SparkSession, data_dir: str, month: str = "202303", kind: str = "both",
                      conditions=(("rank", "<=", 100),), limit: int = 1000, output: str | None = None,
                      config: Config = DEFAULT) -> DataFrame:
    """Audience members of a month filtered by talk time, calls and influence, exported as CSV."""
    ff = footfall(spark, data_dir, config)
    rows = Q.cohort_filter(ff.social_users(month).drop("part_month"), kind)
    out = Q.audience(rows, conditions, Q.SOCIAL_USER_OPTIONS, ["userid", "part_type"], limit)
    return _export(ff, out, "query_social_user", output)


def query_social_mutual(spark: SparkSession, data_dir: str, month: str = "202303", kind: str = "both",
                        conditions=(("sim", ">=", 0.5),), limit: int = 1000, output: str | None = None,
                        config: Config = DEFAULT) -> DataFrame:
    """Audience members' call ties of a month filtered by closeness, exported as CSV."""
    ff = footfall(spark, data_dir, config)
    rows = Q.cohort_filter(ff.social_mutual(month).drop("part_month"), kind)
    out = Q.audience(rows, conditions, Q.SOCIAL_MUTUAL_OPTIONS, ["userid", "part_type", "opp_userid"], limit)
    return _export(ff, out, "query_social_mutual", output)


def query_demographics(spark: SparkSession, data_dir: str, month: str = "202303", kind: str = "both",
                       conditions=(("age", ">=", 30), ("age", "<", 40)), gender: str | None = "m",
                       output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Demographics of the audience (or of every local number with ``kind='all'``) by age and gender; no limit."""
    ff = footfall(spark, data_dir, config)
    if kind == "all":
        rows = ff.demographics(month).select("userid", F.lit("all").alias("part_type"), "gender", "age", "birth_date",
                                              "nation", "language")
    else:
        rows = Q.cohort_filter(ff.cohort_info(month), kind)
    if gender is not None:
        if gender not in Q.GENDER_CODES:
            raise ValueError(f"unknown gender {gender!r}; allowed: {sorted(Q.GENDER_CODES)}")
        rows = rows.where(F.col("gender") == Q.GENDER_CODES[gender])
    out = Q.audience(rows, conditions, Q.DEMOGRAPHIC_OPTIONS, ["userid", "part_type"], None)
    return _export(ff, out, "query_demographics", output)


# ---- loads, exports and audits ------------------------------------------------------


def _out(ff, output: str | None, name: str) -> str:
    return output or ff.store.path(f"tables/{name}")


def load_signal_trace(spark: SparkSession, data_dir: str, first_day: str = "20230301", last_day: str = "20230409",
                      output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Load delivery days into ``s1mm_trace`` (partitioned by ``part_date``), replacing only those days."""
    ff = footfall(spark, data_dir, config)
    path = _out(ff, output, "s1mm_trace")
    rows = L.load_signal_trace(ff.inputs("signal_trace"), first_day, last_day)
    sinks.reload_partitions(rows, path, "part_date", first_day, last_day)
    return spark.read.schema(rows.schema).parquet(path).where(F.col("part_date").between(first_day, last_day))


def merge_daily_traces(spark: SparkSession, deliveries: str, output: str, first_day: str | None = None,
                       last_day: str | None = None) -> DataFrame:
    """Merge connection tables delivered per day into ``output``, partitioned by ``part_date``.

    ``deliveries`` is a folder of Parquet tables whose names end in their day (``yyyyMMdd``).
    The days ``first_day..last_day``, by default all that are there, are replaced; a day
    without a table has no rows.
    """
    tables = {m[1]: f"{deliveries.rstrip('/')}/{m[0]}" for m in (
        re.match(r".*?([0-9]{8})(?:\.parquet)?$", name) for name in children(spark, deliveries)) if m}
    first, last = first_day or min(tables, default=""), last_day or max(tables, default="")
    rows = L.merge_daily_traces(spark, [path for day, path in sorted(tables.items()) if first <= day <= last])
    sinks.reload_partitions(rows, output, "part_date", first, last)
    return spark.read.schema(rows.schema).parquet(output).where(F.col("part_date").between(first, last))


def load_malls(spark: SparkSession, file: str, output: str) -> DataFrame:
    """Load the mall list from its comma-separated file into the typed table ``output``."""
    rows = L.load_malls(spark, file)
    sinks.write_table(rows, output)
    return spark.read.schema(rows.schema).parquet(output)


def trace_partition_audit(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Rows and distinct users per delivery day of the connection table."""
    return L.trace_partition_audit(footfall(spark, data_dir, config).inputs("signal_trace"))


def export_trace_text(spark: SparkSession, data_dir: str, day: str = "20230305", output: str | None = None,
                      config: Config = DEFAULT) -> DataFrame:
    """One day of connections as gzip-compressed ``|``-separated text files without a header."""
    ff = footfall(spark, data_dir, config)
    lines = L.trace_text_lines(ff.inputs("signal_trace"), day)
    path = output or ff.store.path(f"exports/s1mm_trace_{day}")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").option("compression", "gzip").text(path)
    return lines


def customer_text_staging(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Raw customer lines as 13 text columns, without repair, for inspection."""
    return L.customer_text_staging(footfall(spark, data_dir, config).inputs("customer_lines"))


def load_customer_snapshot(spark: SparkSession, data_dir: str, output: str | None = None,
                           quarantine: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Typed customer rows by snapshot date; rejected lines go to a quarantine table with their text."""
    ff = footfall(spark, data_dir, config)
    good, bad = L.load_customer_snapshot(ff.inputs("customer_lines"))
    path = _out(ff, output, "ti_ib_indiv_base_d")
    sinks.write_partitions(good, path, ["part_date"])
    sinks.write_partitions(bad, quarantine or _out(ff, None, "ti_ib_indiv_base_d_rejected"), ["file_date"])
    return spark.read.schema(good.schema).parquet(path).select(*good.columns)


def load_home_locations(spark: SparkSession, data_dir: str, output: str | None = None,
                        config: Config = DEFAULT) -> DataFrame:
    """Typed home locations into ``basic_loc``; the count of rejected lines is available from :func:`home_rejects`."""
    ff = footfall(spark, data_dir, config)
    rows = L.load_home_locations(ff.inputs("home_lines"))
    path = _out(ff, output, "basic_loc")
    sinks.write_table(rows, path)
    # The load report: how many lines were rejected.
    sinks.write_table(home_rejects(spark, data_dir, config), f"{path}_rejects")
    return spark.read.schema(rows.schema).parquet(path)


def home_rejects(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Number of home-location lines that did not parse."""
    parsed = L.parse_home_lines(footfall(spark, data_dir, config).inputs("home_lines"))
    return parsed.agg(F.count_if(~(F.col("ok") & F.col("days").isNotNull())).alias("rejected"))


def load_anchor_cells(spark: SparkSession, data_dir: str, mall: str | None = None, output: str | None = None,
                      config: Config = DEFAULT) -> DataFrame:
    """Append the anchor mall's hand-made cell list to ``mall_cell_info``; a rerun appends nothing."""
    ff = footfall(spark, data_dir, config)
    mall = mall or ff.cfg.anchor_mall
    path = _out(ff, output, "mall_cell_info")
    new = L.clean_anchor_list(ff.inputs("anchor_cells"), mall)
    existing = spark.read.schema(new.schema).parquet(path) if path_exists(spark, path) else None
    fresh = L.merge_anchor_list(existing, new)
    if existing is not None:
        # The new rows are computed from the table itself; pin them before appending to it.
        fresh = fresh.checkpoint(eager=True)
    sinks.append_table(fresh, path)
    return spark.read.schema(new.schema).parquet(path).where(F.col("mall") == mall)


def _load_month(spark, data_dir, table, stored, month, output, config):
    ff = footfall(spark, data_dir, config)
    rows = L.load_month(ff.inputs(table), month)
    path = _out(ff, output, stored)
    sinks.reload_partitions(rows, path, "part_month", month, month)
    return spark.read.schema(rows.schema).parquet(path).where(F.col("part_month") == month).select(*rows.columns)


def load_subscribers(spark: SparkSession, data_dir: str, month: str = "202303", output: str | None = None,
                     config: Config = DEFAULT) -> DataFrame:
    """Load one month of the subscription snapshot, replacing only that month."""
    return _load_month(spark, data_dir, "subscribers", "ti_ue_basic_info_m", month, output, config)


def load_call_pairs(spark: SparkSession, data_dir: str, month: str = "202303", output: str | None = None,
                    config: Config = DEFAULT) -> DataFrame:
    """Load one month of call-pair counters, replacing only that month."""
    return _load_month(spark, data_dir, "call_pairs", "ti_ur_gsm_circle_m", month, output, config)


def load_call_cells(spark: SparkSession, data_dir: str, month: str = "202303", output: str | None = None,
                    config: Config = DEFAULT) -> DataFrame:
    """Load one month of call counters per number and cell, replacing only that month."""
    return _load_month(spark, data_dir, "call_cells", "ti_ub_gsm_bs_m", month, output, config)


# ---- bank texts ---------------------------------------------------------------------


def extract_payments(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Payment flag, bank name and amount of every bank text message."""
    return TX.extract_payments(footfall(spark, data_dir, config).inputs("bank_messages"))


def message_character_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                             config: Config = DEFAULT) -> DataFrame:
    """Character counts over all bank texts, appended to a table; returns this run's counts."""
    ff = footfall(spark, data_dir, config)
    counts = TX.character_counts(ff.inputs("bank_messages"), "msg")
    stored = ff.store.put(f"char_counts_{ff.store.root.rsplit('-', 1)[-1]}", counts)
    sinks.append_table(stored, _out(ff, output, "char_counts"))
    return stored


def daily_backfill(spark: SparkSession, data_dir: str, first_day: str = "20230301", last_day: str = "20230409",
                   output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Run the daily jobs over a date range, resumable; returns the consumption portrait of every day."""
    from mallsense.plans import backfill
    return backfill.daily_backfill(spark, data_dir, first_day, last_day, output, config=config)
