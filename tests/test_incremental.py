"""Resumable backfill and restartable streams give the same rows as one uninterrupted run."""

import os

from pyspark.sql import functions as F

from mallsense.plans import jobs
from mallsense.plans.backfill import run_backfill
from mallsense.plans.pipeline import footfall
from mallsense.streaming import jobs as S


def test_backfill_resumes_after_stop(spark, small_dir, scratch):
    root = f"{scratch}/bf"
    first = run_backfill(spark, small_dir, root, "20230325", "20230405", batch_days=4, stop_after=1)
    assert first == ["20230325", "20230326", "20230327", "20230328"]
    rest = run_backfill(spark, small_dir, root, "20230325", "20230405", batch_days=4)
    assert rest[0] == "20230329" and rest[-1] == "20230405"
    from mallsense.plans.chains import PORTRAIT_SCHEMA
    resumed = spark.read.schema(PORTRAIT_SCHEMA).parquet(f"{root}/flow_app_portrait")
    whole = jobs.daily_backfill(spark, small_dir, "20230325", "20230405", output=f"{scratch}/bf_whole")
    cols = whole.columns
    a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in resumed.select(*cols).collect())
    b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in whole.collect())
    assert a == b
    # The range starts mid-history and mid-month, yet equals the same days of the whole history.
    full = jobs.consumption_portrait(spark, small_dir).where(F.col("part_date").between("20230325", "20230405"))
    c = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in full.select(*cols).collect())
    assert a == c
    activity = jobs.target_daily_activity(spark, small_dir).where(F.col("part_date").between("20230325", "20230405"))
    stored = spark.read.schema(activity.schema).parquet(f"{root}/mall_target_act_d").select(*activity.columns)
    assert stored.count() == activity.count() > 0 and stored.exceptAll(activity).count() == 0
    assert run_backfill(spark, small_dir, root, "20230325", "20230405", batch_days=4) == []


def test_anchor_stream_restart_equals_batch(spark, small_dir, scratch):
    ff = footfall(spark, small_dir)
    trace = ff.inputs("signal_trace")
    days = sorted(r["part_date"] for r in trace.select("part_date").distinct().collect())
    days = days[9:] + days[:9]  # the first days arrive last
    src = f"{scratch}/arrivals"
    half = len(days) // 2
    for d in days[:half]:
        trace.where(F.col("part_date") == d).coalesce(1).write.mode("append").parquet(src)
    table, ckpt = f"{scratch}/dwell", f"{scratch}/ckpt"
    S.anchor_dwell_stream(spark, src, ff.anchor_list(), table, ckpt, files_per_batch=5).awaitTermination()
    for d in days[half:]:
        trace.where(F.col("part_date") == d).coalesce(1).write.mode("append").parquet(src)
    S.anchor_dwell_stream(spark, src, ff.anchor_list(), table, ckpt, files_per_batch=5).awaitTermination()
    got = S.read_table(spark, table, S.DWELL_SCHEMA)
    want = jobs.anchor_daily_dwell(spark, small_dir, "00000000", "99999999")
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert os.path.isdir(ckpt)
