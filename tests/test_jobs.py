"""Whole jobs over the sample folders: keys, cross-job identities and approximation bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from mallsense.plans import jobs
from mallsense.plans.pipeline import footfall

KEYS = {
    "anchor_loyalty_ranking": ["userid"], "anchor_daily_dwell": ["userid", "part_date"],
    "vip_weekly_info": ["userid", "start_date"], "vip_portrait": ["userid", "start_date"],
    "vip_loyalty_history": ["userid", "start_date"], "vip_cleaning_funnel": ["start_date"],
    "staff_blacklist": ["userid", "mall"], "daily_visit_summary": ["userid", "part_date"],
    "period_visit_summary": ["userid", "start_date"], "target_daily_activity": ["userid", "part_date"],
    "target_portrait": ["userid", "start_date"], "monthly_cohort": ["userid", "part_type"],
    "app_traffic_hourly": ["userid", "part_type", "part_date", "appid", "appname", "hour"],
    "app_traffic_daily": ["userid", "part_type", "part_date", "appid", "appname"],
    "app_peak_hour": ["userid", "part_type"], "consumption_portrait": ["userid", "part_type", "part_date"],
    "intention_portrait": ["userid", "part_type", "start_date"], "call_stats_monthly": ["userid"],
    "call_threshold_counts": ["k"], "call_edges_monthly": ["userid", "opp_userid"], "influence_pagerank": ["userid"],
    "social_closeness": ["userid", "opp_userid"], "social_user_portrait": ["userid", "part_type"],
    "social_mutual_portrait": ["userid", "part_type", "opp_userid"], "demographics_monthly": ["userid"],
    "cohort_demographics": ["userid", "part_type"], "home_coverage": ["days"], "seed_clusters": ["userid"],
    "seed_age_similarity": ["gender", "age"], "seed_mall_histogram": ["cid", "mall"],
    "seed_hour_similarity": ["cid", "act_hour"], "seed_social_ties": ["userid", "opp_userid"],
    "seed_shop_descriptor": ["cid"], "seed_activity_descriptor": ["cid"], "prospect_mall_similarity": ["userid", "kind"],
    "prospect_social_similarity": ["userid"], "extract_payments": ["msg_id"], "message_character_counts": ["ch"],
    "approx_daily_mall_reach": ["mall", "part_date"], "approx_dwell_quantiles": ["mall"],
    "mall_daily_footfall": ["mall", "part_date"], "anchor_cross_shopping": ["mall"],
    "poi_category_counts": ["level", "category"], "load_anchor_cells": ["baseid"], "mall_cell_match": ["baseid", "store"],
    "load_subscribers": ["user_id"], "query_vip": ["userid", "start_date"], "query_target": ["userid", "start_date"],
    "query_consumption": ["userid", "part_type"], "query_intention": ["userid", "part_type"],
    "query_social_user": ["userid", "part_type"], "query_social_mutual": ["userid", "part_type", "opp_userid"],
    "query_demographics": ["userid", "part_type"], "train_forest_lookalike": ["userid", "label"],
    "train_logistic_lookalike": ["feature"], "score_prospects": ["userid"],
}


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, data_root, folder_name, name):
    df = getattr(jobs, name)(spark, _folder(data_root, folder_name))
    key = KEYS[name]
    dupes = df.groupBy(*key).count().where("count > 1").limit(3).collect()
    assert not dupes, dupes


def test_flagship_has_rows(spark, small_dir):
    assert jobs.anchor_loyalty_ranking(spark, small_dir).count() > 0


def test_one_week_at_the_anchor_needs_its_own_tables_only(spark, small_dir, scratch):
    for name in ("signal_trace", "anchor_cells"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    for job in (jobs.anchor_mall_traces, jobs.anchor_daily_dwell, jobs.vip_weekly_info, jobs.vip_cleaning_funnel,
                jobs.anchor_loyalty_ranking):
        assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, small_dir).collect()))
    first = jobs.anchor_mall_traces(spark, scratch, "20230301", "20230303")
    jobs.anchor_mall_traces(spark, scratch, "20230302", "20230305").collect()
    assert first.count() > 0  # an overlapping range leaves its files alone


def test_area_reach_adds_up_the_period_summary(spark, small_dir):
    got = {r["area"]: (r["prospects"], r["visits"]) for r in jobs.prospect_reach_by_area(spark, small_dir).where(
        "start_date = '20230301'").collect()}
    rows = jobs.period_visit_summary(spark, small_dir).collect()
    counts = {a: [r[f"area_{a}_cnt"] for r in rows if r[f"area_{a}_cnt"]] for a in ("center", "songbei", "shida")}
    assert got == {a: (len(c), sum(c)) for a, c in counts.items() if c}


def test_campaign_lists_every_new_prospect_by_score(spark, small_dir):
    got = jobs.campaign_target_list(spark, small_dir).collect()
    vips = {r["userid"] for r in jobs.monthly_cohort(spark, small_dir).where("part_type = 'vip'").collect()}
    scored = {r["userid"]: r["probability"] for r in jobs.score_prospects(spark, small_dir).collect()}
    want = sorted((u for u in scored if u not in vips), key=lambda u: (-(scored[u] or 0), u))
    assert [r["userid"] for r in got] == want and [r["rank"] for r in got] == list(range(1, len(want) + 1))


def test_approximate_reach_within_bounds(spark, data_root):
    folder = _folder(data_root, "sf0.01")
    est = jobs.approx_daily_mall_reach(spark, folder)
    exact = jobs.tag_mall_traces(spark, folder, "00000000", "99999999").groupBy("mall", "part_date").agg(
        F.count_distinct("userid").alias("n"))
    rows = est.join(exact, ["mall", "part_date"], "full").collect()
    assert all(r["n"] is not None and r["users_est"] is not None for r in rows)
    errors = [abs(r["users_est"] - r["n"]) / r["n"] for r in rows]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_quantiles_rank_bounds(spark, data_root):
    folder = _folder(data_root, "sf0.01")
    q = {r["mall"]: r for r in jobs.approx_dwell_quantiles(spark, folder).collect()}
    visits = jobs.mall_visit_stats(spark, folder, "00000000", "99999999").groupBy("mall").agg(
        F.sort_array(F.collect_list("timespan")).alias("t")).collect()
    for r in visits:
        t, n = r["t"], len(r["t"])
        assert q[r["mall"]]["visits"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            v = q[r["mall"]][col]
            lo = sum(x < v for x in t)
            hi = sum(x <= v for x in t)
            assert lo - 0.01 * n <= p * n + 1 and hi + 0.01 * n + 1 >= p * n


def test_vip_portrait_chain_equals_history(spark, data_root):
    folder = _folder(data_root, "sf0.01")
    hist = {(r["userid"], r["start_date"]): r["loyalty"] for r in jobs.vip_loyalty_history(spark, folder).collect()}
    for start, end in (("20230301", "20230307"), ("20230308", "20230314"), ("20230315", "20230321")):
        p = jobs.vip_portrait(spark, folder, start, end).where(F.col("loyalty").isNotNull()).collect()
        got = {(r["userid"], r["start_date"]): r["loyalty"] for r in p}
        want = {k: v for k, v in hist.items() if k[1] == start}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k]) for k in got)
        chained = jobs.vip_portrait(spark, folder, start, end)
        one_plan = footfall(spark, folder).vip_portrait_all().where(F.col("start_date") == start)
        a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in chained.collect())
        b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in one_plan.collect())
        assert a == b


def test_audience_sample_share(spark, small_dir):
    out = jobs.audience_sample_export(spark, small_dir)
    cand = jobs.cohort_demographics(spark, small_dir).join(jobs.load_home_locations(spark, small_dir), "userid")
    n = cand.where(F.col("part_type") == "target").count()
    kept = out.where(F.col("part_type") == "target").count()
    assert abs(kept - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert out.where(F.col("part_type") == "vip").count() == cand.where(F.col("part_type") == "vip").count()


def test_consumption_chain_equals_one_plan(spark, data_root):
    folder = _folder(data_root, "sf0.01")
    from mallsense.operators import apps as AP
    chained = jobs.consumption_portrait(spark, folder)
    ff = footfall(spark, folder)
    one_plan = AP.consumption_history(ff.category_scores(), ff.peak_daily(), "20230301", "20230409").select(*chained.columns)
    a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in chained.collect())
    b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in one_plan.collect())
    assert a == b


def test_audience_query_exports_ordered_limited_csv(spark, data_root, scratch):
    import glob
    folder = _folder(data_root, "sf0.01")
    out = f"{scratch}/vip_csv"
    rows = jobs.query_vip(spark, folder, conditions=[("loyalty", ">", 2)], limit=7, output=out).collect()
    keys = [(r["userid"], r["start_date"], r["end_date"]) for r in rows]
    assert len(rows) <= 7 and keys == sorted(keys)
    assert all(r["loyalty"] is not None and r["loyalty"] > 2 for r in rows)
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[0] == "userid" and len(lines) == len(rows) + 1
    with pytest.raises(ValueError):
        jobs.query_vip(spark, folder, conditions=[("visits", ">", 2)])


def test_scoring_app_use_reads_hourly_traffic_alone(spark, small_dir):
    files = footfall(spark, small_dir).category_scores().inputFiles()
    assert files and all("flow_app_stat_h" in f for f in files)


def test_mall_connections_keep_only_what_visits_need(spark, small_dir):
    assert sorted(footfall(spark, small_dir).mall_connections().columns) == [
        "baseid", "endt", "level", "part_date", "startt", "userid"]
