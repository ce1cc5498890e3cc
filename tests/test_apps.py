from pyspark.sql import functions as F

from mallsense.operators import apps as AP

HOURLY = "userid string, part_type string, part_date string, appid string, appname string, hour int, flow bigint"


def test_hourly_merges_hour_text_and_joins_cohort_of_the_month(spark):
    traffic = spark.createDataFrame(
        [("u", 5, "C1", "a", None, None, "8", "20230301"), ("u", 7, "C1", "a", None, None, "08", "20230301"),
         ("u", None, "C1", "a", None, None, "x", "20230301"), ("u", 2, "C1", None, None, None, "9", "20230401")],
        "userid string, flow int, appid string, appname string, lon double, lat double, hour string, part_date string")
    cohorts = spark.createDataFrame([("u", "vip", "202303"), ("u", "target", "202303")],
                                    "userid string, part_type string, month string")
    rows = sorted((r["part_type"], r["hour"], r["flow"]) for r in AP.app_traffic_hourly(traffic, cohorts).collect())
    assert rows == [("target", 8, 12), ("vip", 8, 12)]


def test_peak_hour_ties_to_earlier_hour_and_skips_null(spark):
    rows = [("u", "vip", "d", "C1", "a", 10, 5), ("u", "vip", "d", "C2", "b", 9, 5), ("u", "vip", "d", "W1", "c", 3, 99),
            ("v", "vip", "d", "C1", "a", 4, None)]
    df = spark.createDataFrame(rows, HOURLY)
    got = [(r["userid"], r["hour"], r["flow"]) for r in AP.peak_hour(df, ["userid", "part_type"]).collect()]
    assert got == [("u", 9, 5)]


def test_usage_score_clamps_and_swaps(spark):
    import math
    # Flows whose logs are -3, 0, 3 standard deviations from the mean.
    flows = [math.exp(1.0), math.exp(2.0), math.exp(3.0)]
    rows = [(f"u{i}", "vip", "d", "C874", "app", float(f)) for i, f in enumerate(flows)]
    df = spark.createDataFrame(rows, "userid string, part_type string, part_date string, appid string, appname string, flow double")
    got = sorted(round(r["score"], 6) for r in AP.app_usage_score(df, ["C874"]).collect())
    z = 1 / math.sqrt(2 / 3)
    assert got == sorted(round(min(max(3 + s * z, 1), 5), 6) for s in (-1, 0, 1))
    one = spark.createDataFrame([("u", "vip", "d", "C874", None, 5.0)], df.schema)
    assert AP.app_usage_score(one, ["C874"]).first()["score"] == 3.0


def test_consumption_history_equals_daily_chain(spark):
    cat = spark.createDataFrame(
        [("u", "vip", "20230301", 3.0, 0.0, 0.0), ("u", "vip", "20230303", 4.0, 2.0, 0.0), ("v", "vip", "20230302", 4.0, 0.0, 0.0),
         ("v", "vip", "20230303", 5.0, 0.0, 0.0)],
        "userid string, part_type string, part_date string, shop_score double, pay_score double, fin_score double")
    peak = spark.createDataFrame([("w", "target", "20230302", 7)], "userid string, part_type string, part_date string, hour int")
    hist = AP.consumption_history(cat, peak, "20230301", "20230304")
    prev = None
    chained = []
    for day in ("20230301", "20230302", "20230303", "20230304"):
        step = AP.consumption_step(cat, peak, prev, day).cache()
        chained.extend(step.collect())
        prev = step
    assert sorted(map(tuple, hist.collect()), key=lambda t: t[:3]) == sorted(map(tuple, chained), key=lambda t: t[:3])
    u = {r["part_date"]: (r["shop_score"], r["shop_incr"], r["pay_incr"]) for r in hist.where(F.col("userid") == "u").collect()}
    assert u == {"20230301": (3.0, 0.0, 0.0), "20230302": (0.0, 0.0, 0.0), "20230303": (4.0, 0.0, 0.0),
                 "20230304": (0.0, 0.0, 0.0)}
    v = {r["part_date"]: r["shop_incr"] for r in hist.where(F.col("userid") == "v").collect()}
    assert v == {"20230302": 0.0, "20230303": 1.0, "20230304": 0.0}


def test_intention_growth_rules(spark):
    cols = ("userid string, period_idx int, start_date string, end_date string, cnt_w int, duration_w int, "
            "duration_avg_w int")
    vip = spark.createDataFrame(
        [("a", 0, "s0", "e0", 2, 100, 50, 4.0), ("a", 1, "s1", "e1", 1, 150, 150, 5.0),
         ("b", 1, "s1", "e1", 0, 0, 0, 0.0), ("b", 0, "s0", "e0", 1, 0, 0, 2.0)],
        cols + ", loyalty_cur double")
    target = spark.createDataFrame([("a", 1, "s1", "e1", 1, 30, 30, None), ("a", 0, "s0", "e0", 1, 60, 60, 8.0)],
                                   cols + ", act_w double")
    off = {(r["userid"], r["part_type"], r["period_idx"]): (r["visit_incr"], r["act_incr"])
           for r in AP.offline_intention(vip, target).collect()}
    assert off[("a", "vip", 1)] == (0.5, 0.25)
    assert off[("a", "vip", 0)] == (0.0, 0.0)
    assert off[("b", "vip", 1)] == (0.0, -1.0)
    assert off[("a", "target", 1)] == (-0.5, 0.0)
    cons = spark.createDataFrame(
        [("a", "vip", 0, 2.0), ("a", "vip", 0, 0.0), ("a", "vip", 1, 3.0), ("b", "vip", 1, 4.0), ("c", "vip", 0, 0.0),
         ("c", "vip", 1, 2.0)], "userid string, part_type string, period_idx int, shop_score double")
    peak = spark.createDataFrame([("a", "vip", 1, 13)], "userid string, part_type string, period_idx int, hour int")
    on = {(r["userid"], r["period_idx"]): (r["shop_score"], r["shop_incr"], r["act_hour"])
          for r in AP.online_intention(cons, peak).collect()}
    assert on[("a", 1)] == (3.0, 2.0, 13)
    assert on[("a", 0)] == (1.0, 0.0, -1)
    assert on[("b", 1)] == (4.0, 0.0, -1)
    assert on[("c", 1)] == (2.0, 0.0, -1)


def test_resumed_consumption_compares_with_the_stored_day(spark):
    keys = "userid string, part_type string, part_date string"
    cat = spark.createDataFrame([("a", "vip", "20230303", 4.0, 1.0, 0.0), ("b", "vip", "20230304", 2.0, 0.0, 0.0)],
                                f"{keys}, shop_score double, pay_score double, fin_score double")
    peak = spark.createDataFrame([("a", "vip", "20230304", 9, 5)], f"{keys}, hour int, flow long")
    before = spark.createDataFrame([("a", "vip", "20230302", 3.0, 2.0, 0.0, 7)],
                                   f"{keys}, shop_score double, pay_score double, fin_score double, act_hour int")
    out = AP.consumption_history(cat, peak, "20230303", "20230304", before)
    got = {(r["userid"], r["part_date"]): (r["shop_score"], r["shop_incr"], r["pay_incr"], r["act_hour"]) for r in out.collect()}
    assert got == {("a", "20230303"): (4.0, 1.0, -1.0, -1), ("a", "20230304"): (0.0, 0.0, 0.0, 9),
                   ("b", "20230304"): (2.0, 0.0, 0.0, -1)}
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_growth_skips_periods_without_a_row_and_reads_portraits_once(spark):
    cols = ("userid string, period_idx int, start_date string, end_date string, cnt_w int, duration_w int, "
            "duration_avg_w int")
    vip = spark.createDataFrame([("a", i, f"s{i}", f"e{i}", 1, d, d, 2.0) for i, d in ((0, 10), (2, 40), (3, 60))],
                                cols + ", loyalty_cur double")
    off = AP.offline_intention(vip, spark.createDataFrame([], cols + ", act_w double"))
    assert "Join" not in off._jdf.queryExecution().executedPlan().toString()
    assert {r["period_idx"]: r["visit_incr"] for r in off.collect()} == {0: 0.0, 2: 0.0, 3: 0.5}


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange")


def test_peak_hours_move_once(spark):
    rows = [("u", "vip", "d", "C1", "a", 10, 5), ("u", "vip", "d", "C2", "b", 10, 1), ("u", "vip", "d", "C1", "a", 9, 5)]
    peak = AP.peak_hour(spark.createDataFrame(rows, HOURLY), ["userid", "part_type", "part_date"])
    assert _exchanges(peak) == 1
    assert [(r["hour"], r["flow"]) for r in peak.collect()] == [(10, 6)]
