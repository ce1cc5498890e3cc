"""Stored weekly tables: versions, new weeks, corrected days and stopped runs."""

import os

import pytest
from pyspark.sql import functions as F

from mallsense.operators import models
from mallsense.plans import jobs, weekly
from mallsense.plans.pipeline import footfall
from mallsense.plans.store import path_exists
from mallsense.plans.versions import VersionedTable
from mallsense.sources import sinks

VIP = ("mall_vip_info_week", "mall_vip_portrait")


def rows(df):
    return sorted(str(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())


def linked(small_dir, scratch, *but):
    """A folder with the tables of ``small_dir`` except ``but``."""
    folder = f"{scratch}/inputs"
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        if name.removesuffix(".parquet") not in but:
            os.symlink(f"{small_dir}/{name}", f"{folder}/{name}")
    return folder


def test_versions_replace_some_periods_in_one_step(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", ("day",))
    assert table.read() is None
    make = lambda *r: spark.createDataFrame(r, "n int, day string")
    table.replace(make((1, "a"), (2, "b"), (3, "c")), {"a": "1", "b": "1", "c": "1"})
    before = table.read()
    table.replace(make((20, "b"), (9, "a")), {"b": "2", "c": "2"})  # nothing for c, and a isn't asked for
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (20, "b")]
    assert before.count() == 3  # readers of the old version keep it
    assert {day: part["stamp"] for day, part in table.state()["parts"].items()} == {"a": "1", "b": "2", "c": "2"}
    assert VersionedTable(spark.newSession(), f"{scratch}/t", ("day",)).read().count() == 2


def test_two_runs_cannot_write_the_same_version(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t", ("day",))
    one = spark.createDataFrame([(1, "a")], "n int, day string")
    table.replace(one, {"a": "1"})
    monkeypatch.setattr(table, "_states", lambda: [])
    with pytest.raises(FileExistsError):
        table.replace(one, {"a": "2"})


def test_a_corrected_day_renews_its_period_and_later_ones_only(spark, small_dir, scratch):
    folder, day = linked(small_dir, scratch, "signal_trace"), "20230310"
    trace = footfall(spark, small_dir).inputs("signal_trace")
    stored = f"{folder}/signal_trace.parquet"
    sinks.write_partitions(trace.where(F.col("part_date") != day), stored, ["part_date"])
    first = rows(weekly.refresh_portraits(spark, folder, f"{scratch}/out"))
    tables = {name: VersionedTable(spark, f"{scratch}/out/{name}") for name in VIP}
    before = {name: t.state()["parts"] for name, t in tables.items()}

    jobs.load_signal_trace(spark, small_dir, day, day, output=stored)
    after = weekly.refresh_portraits(spark, folder, f"{scratch}/out")
    whole = footfall(spark, small_dir).vip_portrait_all().where(F.col("end_date") <= trace.agg(F.max("part_date")).first()[0])
    assert rows(after) == rows(whole.select(*after.columns)) != first
    for name, table in tables.items():
        now = table.state()["parts"]
        assert {start for start in now if now[start] != before[name][start]} == {start for start in now if start >= "20230308"}

    # The same rows once more, in other files, change nothing.
    states = {name: t.state() for name, t in tables.items()}
    jobs.load_signal_trace(spark, small_dir, day, day, output=stored)
    assert rows(weekly.refresh_portraits(spark, folder, f"{scratch}/out")) == rows(after)
    assert {name: t.state() for name, t in tables.items()} == states


def test_new_weeks_and_stopped_runs_end_like_one_run(spark, small_dir, scratch, monkeypatch):
    folder = linked(small_dir, scratch, "signal_trace")
    trace = footfall(spark, small_dir).inputs("signal_trace")
    stored, out = f"{folder}/signal_trace.parquet", f"{scratch}/out"
    sinks.write_partitions(trace.where(F.col("part_date") <= "20230328"), stored, ["part_date"])
    assert rows(weekly.weekly_backfill(spark, folder, output=out))
    old = VersionedTable(spark, f"{out}/mall_target_portrait").state()["parts"]

    jobs.load_signal_trace(spark, small_dir, "20230329", "20230409", output=stored)
    replace, written = VersionedTable.replace, []

    def stops(self, *args):
        if len(written) == 4:
            raise InterruptedError("stopped for the test")
        written.append(self.path)
        replace(self, *args)

    monkeypatch.setattr(VersionedTable, "replace", stops)
    with pytest.raises(InterruptedError):
        weekly.weekly_backfill(spark, folder, output=out)
    monkeypatch.setattr(VersionedTable, "replace", replace)
    got = weekly.weekly_backfill(spark, folder, output=out)
    new = VersionedTable(spark, f"{out}/mall_target_portrait").state()["parts"]
    assert {start for start in new if new[start] != old[start]} == {start for start in new if start >= "20230329"}

    ff = footfall(spark, small_dir)
    last = trace.agg(F.max("part_date")).first()[0]
    assert rows(got) == rows(ff.intention_all().where(F.col("end_date") <= last).select(*got.columns))
    later = weekly.weekly_backfill(spark, folder, "20230315", "20230330", output=out)
    assert rows(later) == rows(got.where(F.col("start_date").isin("20230315", "20230322")))
    for name, whole in (("mall_vip_portrait", ff.vip_portrait_all()), ("mall_target_blacklist", ff.blacklist()),
                        ("mall_target_visit_weekly", ff.period_summary()), ("mall_target_portrait", ff.target_portrait_all()),
                        ("flow_app_act_w", ff.peak_periods())):
        table = VersionedTable(spark.newSession(), f"{out}/{name}").read()
        assert rows(table) == rows(whole.select(*table.columns)), name


def test_other_date_ranges_are_written_or_refused(spark, small_dir):
    got = jobs.period_visit_summary(spark, small_dir, "20230302", "20230312")
    path = footfall(spark, small_dir).store.path("mall_target_visit_weekly_ranges")
    assert got.count() and path_exists(spark, f"{path}/start_date=20230302/end_date=20230312")
    for job in (jobs.vip_portrait, jobs.anchor_cross_shopping):
        with pytest.raises(ValueError, match="no 7-day period"):
            job(spark, small_dir, "20230301", "20230309")


def test_a_later_session_scores_with_a_saved_model(spark, data_root, scratch, monkeypatch):
    folder, model = os.path.join(data_root, "sf0.01"), f"{scratch}/forest"
    jobs.train_forest_lookalike(spark, folder, output=model)
    want = rows(jobs.score_prospects(spark, folder))
    ff = footfall(spark, folder)
    monkeypatch.setattr(ff, "forest", lambda *_: pytest.fail("trained again"))
    assert rows(jobs.score_prospects(spark, folder, model=model)) == want
    assert models.model_facts(spark, model)["period"] == "20230301..20230307"
    monkeypatch.setattr(models, "FEATURES", ["age_sim"])
    with pytest.raises(ValueError, match="needs the features"):
        models.load_model(spark, model)
