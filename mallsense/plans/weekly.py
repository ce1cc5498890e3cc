"""The weekly jobs over the whole history, as stored tables that every later run continues.

Below one folder lies a table for each weekly job, partitioned by period: customers of the
anchor mall and their loyalty, staff at the malls, visits and activity of prospects, their
portraits, peak hours of app use and the shopping intention.

A run brings them up to date and does no more. Each stored period has a stamp of its input
days and of everything before them, since loyalty, staff lists and month totals carry over.
Where a day was delivered anew with other rows, its period and all later ones are out of date;
where a week was added, only that week is. The stored rows of the period before are what the
first renewed one continues from. A stopped run leaves whole tables behind, and the next one
takes up the first table that is out of date.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.periods import day_range, periods_until, with_period
from mallsense.operators import anchor as A
from mallsense.operators import visits as V
from mallsense.plans.pipeline import Footfall, footfall
from mallsense.plans.store import children, create_text
from mallsense.plans.versions import VersionedTable


def trace_days(ff: Footfall, folder: str) -> dict[str, str]:
    """For each delivery day of the connections a text that changes with its rows.

    The texts are kept below ``folder``; only days whose files changed are read again.
    """
    files, names = ff.inputs.day_files("signal_trace"), children(ff.spark, f"{folder}/trace_days")
    names = [n for n in names if n.endswith(".json")]
    known = json.loads(ff.spark.read.text(f"{folder}/trace_days/{names[-1]}", wholetext=True).first()[0]) if names else {}
    changed = [day for day, text in files.items() if known.get(day, [None])[0] != text]
    if changed or known.keys() != files.keys():
        contents = ff.inputs.contents("signal_trace", changed) if changed else {}
        known = {day: [text, contents.get(day) or known[day][1]] for day, text in files.items()}
        create_text(ff.spark, f"{folder}/trace_days/{len(names):06}.json", json.dumps(known))
    return {day: content for day, (_, content) in known.items()}


def _digest(*parts: str) -> str:
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


class WeeklyTables:
    """The stored weekly tables of one input folder, up to ``last_day``."""

    def __init__(self, ff: Footfall, folder: str, last_day: str):
        self.ff, self.cfg, self.folder = ff, ff.cfg, folder.rstrip("/")
        self.periods = periods_until(self.cfg.period_origin, last_day, self.cfg.period_days)
        self.calendar = ff.spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(self.periods)],
                                                 "period_idx int, start_date string, end_date string")
        self.days = trace_days(ff, self.folder)
        self.renewed: dict[str, list[str]] = {}

    def stamps(self, *fixed: str) -> dict[str, str]:
        """A stamp for each period: of the tables ``fixed``, its own days and all before."""
        stamp = _digest(repr(self.cfg), *(self.ff.inputs.contents(name).get("", "") for name in fixed))
        out = {}
        for start, end in self.periods:
            out[start] = stamp = _digest(stamp, *(self.days.get(day, "") for day in day_range(start, end)))
        return out

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.ff.spark, f"{self.folder}/{name}")

    def current(self, name: str, stamps: dict[str, str], build: Callable[[int, DataFrame | None], DataFrame]) -> DataFrame:
        """The stored table after ``build`` has renewed its first period that is out of date and all later ones.

        ``build`` is given that period's number and the stored rows, or None if there are none.
        """
        table = self.table(name)
        parts = table.state()["parts"]
        stale = [i for i, (start, _) in enumerate(self.periods) if parts.get(start, {}).get("stamp") != stamps[start]]
        if stale:
            again = [start for start, _ in self.periods[stale[0]:]]
            table.replace(build(stale[0], table.read()), {start: stamps[start] for start in again})
            self.renewed[name] = again
        return table.read()

    def indexed(self, rows: DataFrame) -> DataFrame:
        """``rows`` of known periods with ``period_idx``; one row per period is broadcast."""
        return rows.join(F.broadcast(self.calendar), ["start_date", "end_date"])

    def _by_period(self, rows: DataFrame) -> DataFrame:
        return with_period(rows, "part_date", self.cfg.period_origin, self.cfg.period_days)

    def _month_start(self, first: int) -> str:
        """First day of the period that opens the month of period ``first``: month totals begin there."""
        month = self.periods[first][0][:6]
        return next(start for start, _ in self.periods if start[:6] == month)

    # ---- the anchor mall ------------------------------------------------------------
    def customers(self) -> DataFrame:
        """Weekly customers of the anchor mall, from the connections of the renewed weeks alone."""
        def build(first: int, _) -> DataFrame:
            dwell = A.daily_dwell(self.ff.anchor_traces(self.periods[first][0], self.periods[-1][1]), self.cfg)
            return A.vip_period_stats(self._by_period(A.valid_visit_days(dwell, self.cfg)), self.ff.weekly_threshold)
        return self.current("mall_vip_info_week", self.stamps("anchor_cells"), build)

    def vip_portraits(self) -> DataFrame:
        """Weekly loyalty portraits; the period before the first renewed one gives the carried loyalty."""
        customers = self.customers()

        def build(first: int, stored: DataFrame | None) -> DataFrame:
            weekly = self.indexed(customers.where(F.col("start_date") >= self._month_start(first)))
            new = F.col("period_idx") >= first
            scores = A.loyalty_score(weekly.where(new)).select("userid", "period_idx", "loyalty_cur")
            if first and stored is not None:
                before = stored.where((F.col("start_date") == self.periods[first - 1][0]) & F.col("loyalty").isNotNull())
                scores = scores.unionByName(before.select("userid", F.lit(first - 1).alias("period_idx"),
                                                          F.col("loyalty").alias("loyalty_cur")))
            history = A.loyalty_history(scores, len(self.periods) - 1, self.cfg.loyalty_floor).where(new)
            month = A.month_to_date(weekly.select("userid", "period_idx", "cnt", (F.col("timespan_avg") * F.col("cnt"))
                                                  .alias("duration")), self.calendar).where(new)
            return A.vip_portrait(weekly.where(new), history, month, self.calendar)
        return self.current("mall_vip_portrait", self.stamps("anchor_cells"), build)

    # ---- all malls ------------------------------------------------------------------
    def tagged(self, first: int) -> DataFrame:
        """Connections at malls from period ``first`` on; the whole history is shared with other jobs."""
        if not first:
            return self.ff.tagged().where(F.col("part_date") >= self.periods[0][0])
        start, end = self.periods[first][0], self.periods[-1][1]
        return self.ff.store.get(f"mall_target_trace_info_{start}_{end}", lambda: V.tag_mall_traces(
            self.ff.inputs("signal_trace"), self.ff.mall_cell_match(), start, end, self.cfg), partition_by=["part_date"])

    def visits(self, first: int) -> DataFrame:
        return self.ff.store.get(f"weekly_visits_{self.periods[first][0]}", lambda: self._by_period(
            V.resolve_overlaps(V.mall_visits(self.tagged(first), self.cfg), self.cfg)))

    def target_portraits(self) -> DataFrame:
        """Weekly portraits of prospects, by way of the tables of staff, visits and active days."""
        stamps = self.stamps("anchor_cells", "cell_sites", "mall_list")
        staff = self.current("mall_target_blacklist", stamps, lambda first, _: V.staff_blacklist(
            self.visits(first), self.ff.weekly_threshold))

        def summarised(first: int, _) -> DataFrame:
            kept = V.without_staff(self.visits(first).drop("start_date", "end_date"), self.indexed(staff), cumulative=True)
            return V.period_visit_summary(self._by_period(V.daily_visit_summary(kept, self.cfg)))

        summary = self.current("mall_target_visit_weekly", stamps, summarised)

        def totals(first: int) -> DataFrame:
            rows = summary.where(F.col("start_date") >= self._month_start(first))
            return V.target_totals(rows, self.calendar, A.month_to_date).where(F.col("period_idx") >= first)

        def active(first: int, _) -> DataFrame:
            members = totals(max(first - 1, 0)).select("userid", "period_idx")
            days = V.daily_activity(self.tagged(first), members, self.cfg.period_origin, self.cfg.period_days)
            return self._by_period(days.select("userid", "part_date", "act_d", "part_dtype")).drop("period_idx")

        days = self.current("mall_target_act_days", stamps, active)

        def portraits(first: int, _) -> DataFrame:
            # A period's month may begin within the period before the month's first one.
            month = days.where(F.col("part_date") >= self.periods[first][0][:6] + "01").drop("start_date", "end_date")
            activity = V.activity_by_period(month, self.cfg.period_origin, self.cfg.period_days)
            return V.target_portrait(totals(first), activity).drop("period_idx")
        return self.current("mall_target_portrait", stamps, portraits)

    # ---- shopping intention ---------------------------------------------------------
    def intentions(self) -> DataFrame:
        """Weekly shopping intention of both audiences, with the peak hours of their app use.

        An audience is that of a whole month, so both tables depend on the portraits of all periods.
        """
        vip, target = self.vip_portraits(), self.target_portraits()
        apps = self.ff.inputs.contents("app_traffic").get("", "")
        last = _digest(apps, self.stamps("anchor_cells", "cell_sites", "mall_list")[self.periods[-1][0]])
        stamps = {start: last for start, _ in self.periods}
        store = self.ff.store
        if not store.has("mall_vip_portrait"):
            store.remember("mall_vip_portrait", vip)
        if not store.has("mall_target_portrait"):
            store.remember("mall_target_portrait", self.indexed(target))
        self.current("flow_app_act_w", stamps, lambda *_: self.ff.peak_periods().drop("period_idx"))
        return self.current("mall_intention_portrait", stamps, lambda *_: self.ff.intention_all().drop("period_idx"))


def whole_periods(rows: DataFrame, first_day: str, last_day: str) -> DataFrame:
    return rows.where((F.col("start_date") >= first_day) & (F.col("end_date") <= last_day))


def weekly_backfill(spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None,
                    output: str | None = None, config: Config = DEFAULT) -> DataFrame:
    """Bring all weekly tables below ``output`` up to date; the shopping intention of the range's whole periods.

    The range is the history up to the last day with connections unless given. It selects the
    periods to return: what they are made from is always the whole history.
    """
    ff = footfall(spark, data_dir, config)
    tables = WeeklyTables(ff, output or ff.store.path("weekly"), ff.history_end())
    return whole_periods(tables.intentions(), first_day or ff.cfg.history_start, last_day or ff.last_day("signal_trace"))


def refresh_portraits(spark: SparkSession, data_dir: str, output: str, config: Config = DEFAULT) -> DataFrame:
    """Renew the stored loyalty portraits whose connections changed; those of all whole periods."""
    ff = footfall(spark, data_dir, config)
    last = ff.last_day("signal_trace")
    return whole_periods(WeeklyTables(ff, output, last).vip_portraits(), ff.cfg.period_origin, last)
