from pyspark.sql import functions as F

from mallsense.functions.periods import staff_threshold
from mallsense.operators import anchor as A

DWELL = ("userid string, part_date string, dura int, dura_sum int, dura_avg int, dura_avg_s int, enter string, "
         "leave string, base_conn_cnt int, base_uniq_cnt int, level int, part_mall string")


def test_daily_dwell_truncates_and_uses_local_clock(spark):
    # 2023-03-01 10:00:00 local is 02:00:00 UTC.
    t0 = 1677636000000
    rows = [("13000000001", "c1", t0, t0 + 59_999, 3, "20230301", "outlets"),
            ("13000000001", "c2", t0 + 120_000, t0 + 180_500, None, "20230301", "outlets"),
            ("13000000001", "c2", t0 + 120_000, t0 + 180_500, None, "20230301", "outlets")]
    df = spark.createDataFrame(rows, "userid string, baseid string, startt long, endt long, level int, part_date string, part_mall string")
    r = A.daily_dwell(df).first()
    assert (r["dura"], r["dura_sum"], r["dura_avg"], r["dura_avg_s"]) == (3, 3, 1, 60)
    assert (r["enter"], r["leave"], r["base_conn_cnt"], r["base_uniq_cnt"], r["level"]) == ("10:00:00", "10:03:00", 3, 2, 3)


def test_valid_day_boundaries(spark):
    base = ["13000000001", "20230301", 30, 10, 1, 60, "10:00:00", "21:59:59", 3, 2, 1, "outlets"]
    late = list(base)
    late[0], late[7] = "13000000002", "22:00:00"
    short = list(base)
    short[0], short[4] = "13000000003", 0
    one_cell = list(base)
    one_cell[0], one_cell[9] = "13000000004", 1
    df = spark.createDataFrame([tuple(base), tuple(late), tuple(short), tuple(one_cell)], DWELL)
    assert [r["userid"] for r in A.valid_visit_days(df).collect()] == ["13000000001"]


def test_staff_threshold_and_period_stats(spark):
    assert staff_threshold("20230301", "20230307") == 4
    rows = [(f"1300000000{u}", f"2023030{d}", 30, 10, 1, 60, "10:00:00", "11:00:00", 3, 2, d, "outlets")
            for u, days in ((1, 4), (2, 5)) for d in range(1, days + 1)]
    df = spark.createDataFrame(rows, DWELL).withColumn("start_date", F.lit("20230301")).withColumn("end_date", F.lit("20230307"))
    out = A.vip_period_stats(df, 4).collect()
    assert [(r["userid"], r["cnt"], r["level"]) for r in out] == [("13000000001", 4, 1)]


def test_loyalty_score_values(spark):
    rows = [("a", 1, 10, "s", "e"), ("b", 3, 10, "s", "e")]
    df = spark.createDataFrame(rows, "userid string, cnt int, timespan_avg int, start_date string, end_date string")
    got = {r["userid"]: r["loyalty_cur"] for r in A.loyalty_score(df).collect()}
    assert got == {"a": 4.0, "b": 5.5}


def _chain(spark, scores_by_period, n):
    prev = None
    out = []
    for i in range(n):
        cur = spark.createDataFrame([(u, s) for u, p, s in scores_by_period if p == i] or [("_", 0.0)],
                                    "userid string, loyalty_cur double").where(F.col("userid") != "_")
        step = A.decay_step(cur, prev).collect()
        out.extend((r["userid"], i, round(r["loyalty_cur"], 9), round(r["loyalty"], 9)) for r in step)
        prev = spark.createDataFrame([(r["userid"], r["loyalty"]) for r in step] or [("_", None)],
                                     "userid string, loyalty double").where(F.col("userid") != "_")
    return sorted(out)


def test_loyalty_history_equals_weekly_chain(spark):
    scores = [("u", 0, 3.0), ("u", 5, 2.0), ("v", 1, 7.5), ("v", 2, 2.0), ("w", 3, 2.0)]
    df = spark.createDataFrame(scores, "userid string, period_idx int, loyalty_cur double")
    hist = sorted((r["userid"], r["period_idx"], round(r["loyalty_cur"], 9), round(r["loyalty"], 9))
                  for r in A.loyalty_history(df, 6).collect())
    assert hist == _chain(spark, scores, 7)
    u = [(p, lo) for name, p, _, lo in hist if name == "u"]
    assert u == [(0, 3.0), (1, 1.5), (2, 0.75), (3, 0.375), (5, 2.0), (6, 1.0)]


def test_loyalty_history_random_equals_python_fold(spark):
    import random
    rnd = random.Random(9)
    scores = []
    for u in range(40):
        for p in range(8):
            if rnd.random() < 0.35:
                scores.append((f"u{u}", p, rnd.choice([2.0, 3.0, 3.5]) + rnd.uniform(0, 4)))
    df = spark.createDataFrame(scores, "userid string, period_idx int, loyalty_cur double")
    got = {(r["userid"], r["period_idx"]): (r["loyalty_cur"], r["loyalty"]) for r in A.loyalty_history(df, 9).collect()}
    want = {}
    by_user = {}
    for u, p, sc in scores:
        by_user.setdefault(u, {})[p] = sc
    for u, per in by_user.items():
        prev = 0.0
        for p in range(min(per), 10):
            cur = per.get(p, 0.0)
            loy = cur + prev / 2
            if loy > 0.3:
                want[(u, p)] = (cur, loy)
                prev = loy
            else:
                prev = 0.0
    assert got.keys() == want.keys()
    assert all(abs(got[k][1] - want[k][1]) < 1e-12 and got[k][0] == want[k][0] for k in got)
