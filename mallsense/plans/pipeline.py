"""The footfall pipeline over one input folder.

:class:`Footfall` exposes every intermediate table of the footfall workflow as a method.
A stage is computed on first use, written to the run's stage folder and read back, so
each expensive step (reading the connection table, matching malls, building visits)
runs once however many jobs consume it. Stages that cover the whole history use the
period or day as an ordinary grouping column instead of looping over dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.periods import (day_range, month_last_day, period_end, period_index, period_start, periods_until,
                                         staff_threshold, with_period)
from mallsense.operators import anchor as A
from mallsense.operators import apps as AP
from mallsense.operators import demographics as D
from mallsense.operators import lookalike as LK
from mallsense.operators import models as M
from mallsense.operators import places as P
from mallsense.operators import social as S
from mallsense.operators import visits as V
from mallsense.plans.chains import consumption_chain, read_portrait
from mallsense.plans.store import StageStore
from mallsense.sources import loaders as L
from mallsense.sources.inputs import InputTables

# Stage tables cover every delivery day present; jobs filter the days they report.
ALL_DAYS = (None, None)

_PERIODS = "period_idx int, start_date string, end_date string"


class Footfall:
    """Stage tables of the footfall and audience workflow for one input folder.

    With ``until``, everything is computed as on the evening of that day.
    """

    def __init__(self, spark: SparkSession, data_dir: str, config: Config = DEFAULT, store: StageStore | None = None,
                 until: str | None = None):
        self.spark = spark
        self.cfg = config
        self.inputs = InputTables(spark, data_dir, until)
        self.store = store or StageStore(spark)
        self._models: dict[str, str | None] = {}
        self._last_days: dict[str, str] = {}

    # ---- calendar -------------------------------------------------------------------
    def last_day(self, table: str) -> str:
        """Last delivery day in an input table; the first history day if it has none."""
        if table not in self._last_days:
            day = self.inputs(table).where(F.col("part_date").rlike("^[0-9]{8}$")).agg(F.max("part_date")).first()[0]
            self._last_days[table] = max(day or "", self.cfg.history_start)
        return self._last_days[table]

    def history_end(self) -> str:
        """Last day with connections or app traffic."""
        return max(self.last_day("signal_trace"), self.last_day("app_traffic"))

    def period_list(self, whole: bool = False) -> list[tuple[str, str]]:
        c = self.cfg
        return periods_until(c.period_origin, self.history_end(), c.period_days, whole=whole)

    def periods(self) -> DataFrame:
        """Every period from the origin up to the one containing the last history day."""
        rows = [(i, s, e) for i, (s, e) in enumerate(self.period_list())]
        return self.spark.createDataFrame(rows, _PERIODS)

    def period_index(self, start: str, end: str) -> int:
        """The number of the period ``start..end``; an error for any other range."""
        if (start, end) not in self.period_list():
            raise ValueError(f"{start}..{end} is no {self.cfg.period_days}-day period from {self.cfg.period_origin}")
        return self.period_list().index((start, end))

    @property
    def weekly_threshold(self) -> int:
        return max((self.cfg.period_days - 1) // 2 + 1, 1)

    # ---- places ---------------------------------------------------------------------
    def anchor_list(self) -> DataFrame:
        return self.store.get("mall_cell_info", lambda: L.clean_anchor_list(self.inputs("anchor_cells"), self.cfg.anchor_mall))

    def cells(self) -> DataFrame:
        return self.store.get("dm_cell_info", lambda: L.load_cells(self.inputs("cell_sites")))

    def malls(self) -> DataFrame:
        return self.store.get("localname_main_mall", lambda: P.assign_area(self.inputs("mall_list"), self.cfg))

    def mall_cell_match(self) -> DataFrame:
        return self.store.get("mall_cell_match", lambda: P.match_mall_cells(
            self.malls(), self.cells(), self.anchor_list(), self.cfg))

    # ---- connections at malls -------------------------------------------------------
    def mall_connections(self) -> DataFrame:
        """Connection rows at any matched cell, every day, partitioned by ``part_date``.

        All-mall jobs read this much smaller table, with the columns that visits are made from;
        the semi-join side is the small match table.
        """
        ids = self.mall_cell_match().select("baseid").distinct()
        return self.store.get("mall_connections", lambda: self.inputs("signal_trace").select(
            "userid", "baseid", "startt", "endt", "level", "part_date").join(ids, "baseid", "left_semi"),
            partition_by=["part_date"])

    # ---- anchor mall ----------------------------------------------------------------
    def anchor_traces(self, start: str | None, end: str | None) -> DataFrame:
        """Connections at the anchor's listed cells; the days are filtered in the scan."""
        return A.anchor_traces(self.inputs("signal_trace"), self.anchor_list(), start, end, self.cfg.anchor_mall)

    def anchor_dwell(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """``mall_user_trace_stat`` of some delivery days, or of every day."""
        return self.store.get(
            "mall_user_trace_stat" + (f"_{start}_{end}" if start else ""),
            lambda: A.daily_dwell(self.anchor_traces(start, end), self.cfg),
            partition_by=["part_date", "part_mall"])

    def vip_weekly_range(self, start: str, end: str) -> DataFrame:
        """``mall_vip_info_week`` of any date range, from the connections of its days alone."""
        days = (A.valid_visit_days(self.anchor_dwell(start, end), self.cfg)
                .withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end)))
        return A.vip_period_stats(days, staff_threshold(start, end))

    def vip_weekly(self) -> DataFrame:
        """``mall_vip_info_week`` of every period, with ``period_idx``."""
        c = self.cfg

        def build():
            days = with_period(A.valid_visit_days(self.anchor_dwell(), c), "part_date", c.period_origin, c.period_days)
            days = days.where(F.col("part_date") >= c.period_origin)
            stats = A.vip_period_stats(days, self.weekly_threshold)
            return stats.join(F.broadcast(self.periods()), ["start_date", "end_date"])
        return self.store.get("mall_vip_info_week", build, partition_by=["start_date", "end_date"])

    def vip_scored(self) -> DataFrame:
        return A.loyalty_score(self.vip_weekly())

    def loyalty_history(self) -> DataFrame:
        def build():
            n = len(self.period_list())
            return A.loyalty_history(self.vip_scored().select("userid", "period_idx", "loyalty_cur"), n - 1,
                                     self.cfg.loyalty_floor)
        return self.store.get("vip_loyalty_history", build)

    def vip_portrait_all(self) -> DataFrame:
        """``mall_vip_portrait`` of every period."""
        def build():
            weekly = self.vip_weekly()
            mtd = A.month_to_date(
                weekly.select("userid", "period_idx", "cnt", (F.col("timespan_avg") * F.col("cnt")).alias("duration")),
                self.periods())
            return A.vip_portrait(weekly, self.loyalty_history(), mtd, self.periods())
        return self.store.get("mall_vip_portrait", build, partition_by=["start_date", "end_date"])

    # ---- all malls ------------------------------------------------------------------
    def _with_period(self, df: DataFrame, day_col: str = "part_date") -> DataFrame:
        c = self.cfg
        return with_period(df, day_col, c.period_origin, c.period_days)

    def tagged(self) -> DataFrame:
        """``mall_target_trace_info`` over the whole history."""
        c = self.cfg
        return self.store.get("mall_target_trace_info", lambda: V.tag_mall_traces(
            self.mall_connections(), self.mall_cell_match(), *ALL_DAYS, c),
            partition_by=["part_date"])

    def visits(self) -> DataFrame:
        """``mall_target_trace_stat`` over the whole history, with ``period_idx``."""
        c = self.cfg

        def build():
            v = V.resolve_overlaps(V.mall_visits(self.tagged(), c), c)
            return self._with_period(v).drop("start_date", "end_date")
        return self.store.get("mall_target_trace_stat", build, partition_by=["part_date"])

    def blacklist(self) -> DataFrame:
        """``mall_target_blacklist`` of every period, with ``period_idx``."""
        def build():
            v = self._with_period(self.visits().drop("period_idx"))
            return V.staff_blacklist(v, self.weekly_threshold).join(
                F.broadcast(self.periods()), ["start_date", "end_date"])
        return self.store.get("mall_target_blacklist", build, partition_by=["start_date", "end_date"])

    def daily_summary(self) -> DataFrame:
        """``mall_target_visit_daily``: staff pairs removed from their first blacklisted period on."""
        def build():
            kept = V.without_staff(self.visits(), self.blacklist(), cumulative=True)
            return self._with_period(V.daily_visit_summary(kept, self.cfg))
        return self.store.get("mall_target_visit_daily", build, partition_by=["part_date"])

    def period_summary(self) -> DataFrame:
        """``mall_target_visit_weekly`` of every period."""
        return self.store.get("mall_target_visit_weekly", lambda: V.period_visit_summary(self.daily_summary()),
                              partition_by=["start_date", "end_date"])

    def target_totals(self) -> DataFrame:
        return self.store.get("target_visit_totals", lambda: V.target_totals(
            self.period_summary(), self.periods(), A.month_to_date))

    def target_activity(self) -> DataFrame:
        """``mall_target_act_d`` of every day."""
        c = self.cfg
        return self.store.get("mall_target_act_d", lambda: V.daily_activity(
            self.tagged(), self.target_totals().select("userid", "period_idx"), c.period_origin, c.period_days),
            partition_by=["part_date", "part_dtype"])

    def target_portrait_all(self) -> DataFrame:
        """``mall_target_portrait`` of every period."""
        c = self.cfg
        return self.store.get("mall_target_portrait", lambda: V.target_portrait(
            self.target_totals(), V.activity_by_period(self.target_activity(), c.period_origin, c.period_days)),
            partition_by=["start_date", "end_date"])

    def cohort(self, month: str) -> DataFrame:
        """The month's audience (``userid, part_type``)."""
        return self.store.get(f"cohort_{month}", lambda: V.cohort(
            self.vip_portrait_all(), self.target_portrait_all(), month))

    def new_prospects(self, month: str) -> DataFrame:
        """Prospects of the month who aren't anchor customers (``userid``)."""
        kind, members = F.col("part_type"), self.cohort(month)
        return members.where(kind == "target").select("userid").join(members.where(kind == "vip"), "userid", "left_anti")

    # ---- apps -----------------------------------------------------------------------
    def months(self) -> list[str]:
        c = self.cfg
        return sorted({d[:6] for d in day_range(c.history_start, self.history_end())})

    def cohorts(self) -> DataFrame:
        """Audience of every month of the history, with ``month``."""
        out = None
        for m in self.months():
            one = self.cohort(m).withColumn("month", F.lit(m))
            out = one if out is None else out.unionByName(one)
        return out

    def app_hourly(self) -> DataFrame:
        """``flow_app_stat_h`` of every day."""
        c = self.cfg

        def build():
            return AP.app_traffic_hourly(self.inputs("app_traffic"), self.cohorts())
        return self.store.get("flow_app_stat_h", build, partition_by=["part_type", "part_date"])

    def app_daily(self) -> DataFrame:
        """``flow_app_stat_d`` of every day."""
        return self.store.get("flow_app_stat_d", lambda: AP.app_traffic_daily(self.app_hourly()),
                              partition_by=["part_type", "part_date"])

    def peak_daily(self) -> DataFrame:
        return AP.peak_hour(self.app_hourly(), ["userid", "part_type", "part_date"], self.cfg.peak_app_prefix)

    def peak_periods(self) -> DataFrame:
        """``flow_app_act_w`` of every period, with ``period_idx``."""
        c = self.cfg

        def build():
            h = self.app_hourly().withColumn("period_idx", period_index("part_date", c.period_origin, c.period_days))
            peaks = AP.peak_hour(h, ["userid", "part_type", "period_idx"], c.peak_app_prefix)
            return (peaks.withColumn("start_date", period_start("period_idx", c.period_origin, c.period_days))
                    .withColumn("end_date", period_end("period_idx", c.period_origin, c.period_days)))
        return self.store.get("flow_app_act_w", build, partition_by=["part_type", "start_date", "end_date"])

    def category_scores(self) -> DataFrame:
        c = self.cfg
        apps = list(c.shopping_apps) + list(c.payment_apps) + list(c.finance_apps)
        # Only the scored apps are summed by day, and a user's rows move once for all that follows.
        scored = self.app_hourly().where(F.col("appid").isin(apps)).repartition("userid")
        return AP.category_scores(AP.app_usage_score(AP.app_traffic_daily(scored), apps, c.app_score_swap_tails), c)

    def consumption(self) -> DataFrame:
        """``flow_app_portrait`` of every day, with ``period_idx``.

        Written as the daily chain: batches of days in date order, each starting from the
        previous day's stored portrait, into ``tables/flow_app_portrait`` of the run.
        """
        c = self.cfg
        if not self.store.has("flow_app_portrait"):
            path = self.store.path("tables/flow_app_portrait")
            last = self.last_day("app_traffic")
            consumption_chain(self.spark, self.category_scores(), self.peak_daily(), path, c.history_start, last)
            table = read_portrait(self.spark, path, c.history_start, last)
            self.store.remember("flow_app_portrait", self._with_period(table).drop("start_date", "end_date"))
        return self.store.get("flow_app_portrait", None)

    def intention_all(self) -> DataFrame:
        """``mall_intention_portrait`` of every period."""
        def build():
            off = AP.offline_intention(self.vip_portrait_all().join(F.broadcast(self.periods()), ["start_date", "end_date"]),
                                       self.target_portrait_all())
            on = AP.online_intention(self.consumption(), self.peak_periods())
            return AP.intention_portrait(off, on)
        return self.store.get("mall_intention_portrait", build, partition_by=["part_type", "start_date", "end_date"])

    # ---- call graph -----------------------------------------------------------------
    def call_stats_raw(self, month: str) -> DataFrame:
        return S.call_stats(self.inputs("call_cells"), month, self.cfg)

    def call_stats(self, month: str) -> DataFrame:
        """``social_gsm_stat_m`` of a month."""
        return self.store.get(f"social_gsm_stat_m_{month}", lambda: S.flag_call_outliers(self.call_stats_raw(month)),
                              partition_by=["part_month", "part_valid"], table="social_gsm_stat_m", where={"part_month": month})

    def call_edges(self, month: str) -> DataFrame:
        """``social_gsm_circle_info_m`` of a month."""
        return self.store.get(f"social_gsm_circle_info_m_{month}", lambda: S.call_edges(
            self.inputs("call_pairs"), self.call_stats(month), month, self.cfg).withColumn("part_month", F.lit(month)),
            partition_by=["part_month"], table="social_gsm_circle_info_m", where={"part_month": month})

    def influence(self, month: str) -> DataFrame:
        """``social_pagerank_m`` of a month."""
        c = self.cfg

        def build():
            edges = self.call_edges(month)
            ranks = S.pagerank(edges, c.pagerank_iterations, c.pagerank_reset, c.pagerank_checkpoint_every)
            return S.influence_ranking(ranks, S.degrees(edges)).withColumn("part_month", F.lit(month))
        return self.store.get(f"social_pagerank_m_{month}", build, partition_by=["part_month"], table="social_pagerank_m",
                              where={"part_month": month})

    def closeness(self, month: str) -> DataFrame:
        """``social_distance_m`` of a month."""
        return self.store.get(f"social_distance_m_{month}", lambda: S.closeness(
            self.call_edges(month), self.cfg.busy_dur_factor).withColumn("part_month", F.lit(month)),
            partition_by=["part_month"], table="social_distance_m", where={"part_month": month})

    def social_users(self, month: str) -> DataFrame:
        """``social_user_portrait`` of a month."""
        return self.store.get(f"social_user_portrait_{month}", lambda: S.social_user_portrait(
            self.call_stats(month), self.influence(month), self.cohort(month)).withColumn("part_month", F.lit(month)),
            partition_by=["part_type", "part_month"], table="social_user_portrait", where={"part_month": month})

    def social_mutual(self, month: str) -> DataFrame:
        """``social_mutual_portrait`` of a month."""
        return self.store.get(f"social_mutual_portrait_{month}", lambda: S.social_mutual_portrait(
            self.closeness(month), self.cohort(month)).withColumn("part_month", F.lit(month)),
            partition_by=["part_type", "part_month"], table="social_mutual_portrait", where={"part_month": month})

    # ---- demographics ---------------------------------------------------------------
    def customers(self) -> DataFrame:
        """``ti_ib_indiv_base_d``: every customer snapshot, by ``part_date``."""
        def build():
            good, _ = L.load_customer_snapshot(self.inputs("customer_lines"))
            return good
        return self.store.get("ti_ib_indiv_base_d", build, partition_by=["part_date"])

    def demographics(self, month: str, snapshot: str | None = None) -> DataFrame:
        """``basic_info_m`` of a month, from the customer snapshot of the month's last day by default."""
        snap = snapshot or month_last_day(month)
        return self.store.get(f"basic_info_m_{month}_{snap}", lambda: D.demographics(
            D.latest_subscription(self.inputs("subscribers"), month, self.cfg),
            self.customers().where(F.col("part_date") == snap).drop("part_date"), month),
            partition_by=["part_month"], table=f"basic_info_m/snapshot={snap}", where={"part_month": month})

    def cohort_info(self, month: str) -> DataFrame:
        """``basic_info_target_m`` of a month."""
        return self.store.get(f"basic_info_target_m_{month}", lambda: D.cohort_demographics(
            self.demographics(month), self.cohort(month)).withColumn("part_month", F.lit(month)),
            partition_by=["part_type", "part_month"], table="basic_info_target_m", where={"part_month": month}
        ).drop("part_month")

    def homes(self) -> DataFrame:
        """``basic_loc``: parsed home locations."""
        return self.store.get("basic_loc", lambda: L.load_home_locations(self.inputs("home_lines")))

    def cohort_homes(self, month: str) -> DataFrame:
        """``basic_loc_target`` of a month."""
        return self.store.get(f"basic_loc_target_{month}", lambda: D.cohort_home_locations(
            self.homes(), self.cohort(month)).withColumn("part_month", F.lit(month)),
            partition_by=["part_type", "part_month"], table="basic_loc_target", where={"part_month": month}
        ).drop("part_month")

    # ---- look-alike -----------------------------------------------------------------
    def _reco(self, table: str, start: str, end: str, month: str, build, extra_keys: tuple = ()) -> DataFrame:
        """A look-alike table of one period, stored in ``table`` partitioned by ``part_month, start_date, end_date``."""
        def stamped():
            return build().withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end))
        return self.store.get(f"{table}_{start}_{end}_{month}", stamped,
                              partition_by=[*extra_keys, "start_date", "end_date"], table=f"{table}/part_month={month}",
                              where={"start_date": start, "end_date": end}).drop("start_date", "end_date")

    def _period_rows(self, df: DataFrame, start: str, end: str) -> DataFrame:
        return df.where((F.col("start_date") == start) & (F.col("end_date") == end))

    def seeds(self, start: str, end: str, month: str) -> DataFrame:
        """``reco_vip_cluster``: seed customers of the period, with segment."""
        c = self.cfg

        def build():
            members = LK.segment_members(
                self.cohort(month), self.cohort_info(month).where(F.col("part_type") == "vip"),
                self._period_rows(self.vip_portrait_all(), start, end),
                self.social_users(month).where(F.col("part_type") == "vip"), c)
            return LK.select_seeds(members, c.seed_share)
        return self._reco("reco_vip_cluster", start, end, month, build)

    def intention_rows(self, start: str, end: str, kind: str) -> DataFrame:
        return self._period_rows(self.intention_all(), start, end).where(F.col("part_type") == kind)

    def age_sim(self, start: str, end: str, month: str) -> DataFrame:
        return self._reco("reco_cluster_age_sim", start, end, month, lambda: LK.age_similarity(
            LK.age_histogram(self.seeds(start, end, month), self.cfg), self.cfg))

    def hour_sim(self, start: str, end: str, month: str) -> DataFrame:
        return self._reco("reco_act_hour_sim", start, end, month, lambda: LK.hour_similarity(
            self.seeds(start, end, month), self.intention_rows(start, end, "vip")))

    def mall_hist(self, start: str, end: str, month: str) -> DataFrame:
        return self._reco("reco_mall_his", start, end, month, lambda: LK.segment_mall_histogram(
            self.seeds(start, end, month), self._period_rows(self.period_summary(), start, end), self.cfg))

    def seed_ties(self, start: str, end: str, month: str) -> DataFrame:
        return self._reco("reco_social_inti", start, end, month, lambda: LK.seed_ties(
            self.seeds(start, end, month), self.social_mutual(month)))

    def shop_des(self, start: str, end: str, month: str) -> DataFrame:
        return self._reco("reco_shop_des", start, end, month, lambda: LK.shop_descriptor(
            self.seeds(start, end, month), self.intention_rows(start, end, "vip")))

    def act_des(self, start: str, end: str, month: str) -> DataFrame:
        return self._reco("reco_act_des", start, end, month, lambda: LK.activity_descriptor(
            self.seeds(start, end, month), self._period_rows(self.target_portrait_all(), start, end)))

    def prospects(self, month: str) -> DataFrame:
        """Prospects of the month with a usable age and gender, with their segment."""
        c = self.cfg
        info = self.cohort_info(month).where((F.col("part_type") == "target") & LK.eligible(F.col("age"), F.col("gender"), c))
        return info.select("userid", LK.segment_id(F.col("age"), F.col("gender"), c).alias("cid"),
                           F.when(F.col("gender") == "1", "m").otherwise("w").alias("gender"), "age")

    def mall_sim(self, start: str, end: str, month: str) -> DataFrame:
        def build():
            users = (self.seeds(start, end, month).select("userid", F.lit("vip").alias("kind"), "cid")
                     .unionByName(self.prospects(month).select("userid", F.lit("target").alias("kind"), "cid")))
            return LK.mall_similarity(users, self._period_rows(self.period_summary(), start, end),
                                      self.mall_hist(start, end, month), self.cfg)
        return self.store.get(f"mall_sim_{start}_{month}", build)

    def social_sim(self, start: str, end: str, month: str) -> DataFrame:
        return self.store.get(f"social_sim_{start}_{month}", lambda: LK.social_similarity(self.seed_ties(start, end, month)))

    def features(self, start: str, end: str, month: str) -> DataFrame:
        """``reco_sim_input``: likeness features of seeds and prospects."""
        def build():
            return LK.feature_table(
                self.seeds(start, end, month), self.prospects(month), self.intention_rows(start, end, "vip"),
                self.intention_rows(start, end, "target"), self._period_rows(self.target_portrait_all(), start, end),
                self.age_sim(start, end, month), self.hour_sim(start, end, month), self.shop_des(start, end, month),
                self.act_des(start, end, month), self.mall_sim(start, end, month), self.social_sim(start, end, month))
        return self._reco("reco_sim_input", start, end, month, build, extra_keys=("kind",))

    def forest(self, start: str, end: str, month: str) -> tuple[str, DataFrame]:
        """Trains and saves the look-alike forest; returns its path and the held-out predictions."""
        key = f"forest_{start}_{month}"
        path = self.store.path(f"models/{key}")
        if not self.store.has(key):
            c = self.cfg
            data = M.oversampled_set(self.features(start, end, month), c.sample_salt, c.holdout_share)
            data = self.store.put(f"{key}_set", data)
            train = data.where(~F.col("holdout"))
            held = data.where(F.col("holdout")).dropDuplicates(["userid", "label"])
            if train.isEmpty():
                # Nothing to learn from (no seeds in the period): no model, no held-out scores.
                path = None
                scored = held.withColumn("probability", F.lit(None).cast("double")).withColumn(
                    "predict", F.lit(None).cast("double")).limit(0)
            else:
                M.save_model(M.fit_forest(train, c.forest_trees, c.forest_depth), path, f"{start}..{end}")
                scored = M.score(M.load_model(self.spark, path), held)
            scored = self.store.put(key, scored)
            # The held-out report: confusion matrix, precision, recall and F1 of class 1.
            self.store.put(f"{key}_metrics", M.binary_metrics(scored))
            self._models[key] = path
        return self._models[key], self.store.get(key, None)


_PIPELINES: dict = {}


def footfall(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> Footfall:
    """The pipeline of ``data_dir`` in this session, created once and reused by every job."""
    inputs = InputTables(spark, data_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), inputs.signature(), config)
    if key not in _PIPELINES:
        _PIPELINES[key] = Footfall(spark, data_dir, config)
    return _PIPELINES[key]
