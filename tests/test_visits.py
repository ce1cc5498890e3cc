from pyspark.sql import functions as F

from mallsense.operators import visits as V

VISITS = ("userid string, mall string, area string, part_date string, timespan int, dura_sum_min int, "
          "dura_avg_min int, dura_avg_sec int, enter string, leave string, level int, _first long, _last long")
H = 3_600_000


def _clock(minutes):
    return f"{minutes // 60:02d}:{minutes % 60:02d}:00"


def _v(user, mall, start_min, end_min):
    base = 1677628800000  # 2023-03-01 00:00 local
    return (user, mall, "center", "20230301", 60, 30, 5, 300, _clock(start_min), _clock(end_min), 1,
            base + start_min * 60_000, base + end_min * 60_000)


def test_resolve_overlaps(spark):
    # A 10:00-11:00, B 10:10-12:00: B starts within 20 minutes, so A goes.
    # A 10:00-14:00, B 11:00-12:00: B ends before A ends, so A goes.
    rows = [_v("u1", "A", 600, 660), _v("u1", "B", 610, 720), _v("u2", "A", 600, 840), _v("u2", "B", 660, 720)]
    df = spark.createDataFrame(rows, VISITS)
    got = sorted((r["userid"], r["mall"]) for r in V.resolve_overlaps(df).collect())
    assert got == [("u1", "B"), ("u2", "B")]


def test_daily_and_period_summary(spark):
    rows = [("u", "A", "center", "20230301", 30, 20, 5, 300, "10:00:00", "10:30:30", 1, 0, 0),
            ("u", "B", "songbei", "20230301", 45, 25, 5, 300, "11:00:00", "11:45:00", 2, 0, 0),
            ("u", "A", "center", "20230302", 60, 40, 5, 300, "12:00:00", "13:00:00", 3, 0, 0)]
    df = spark.createDataFrame(rows, VISITS).drop("_first", "_last")
    daily = V.daily_visit_summary(df)
    d1 = daily.where(F.col("part_date") == "20230301").first()
    assert (d1["timespan_total"], d1["timespan_avg"], d1["dura_sum_sum"], d1["mall_cnt"]) == (105, 37, 45, 2)
    assert d1["mall_list"] == ["A", "B"] and (d1["area_center_cnt"], d1["area_songbei_cnt"]) == (1, 1)
    p = V.period_visit_summary(daily.withColumn("start_date", F.lit("s")).withColumn("end_date", F.lit("e"))).first()
    assert p["visit_cnt"] == 2 and p["mall_cnt"] == 3 and p["mall_list"] == {"A": 2, "B": 1}
    # Means of the exact daily values: (37.5 + 60) / 2 = 48.75 -> 48; (45 + 40) / 3 = 28.3 -> 28.
    assert p["timespan_mall_avg"] == 48 and p["dura_mall_avg"] == 28


def test_staff_blacklist_threshold(spark):
    rows = [("u", "A", f"2023030{d}", "s", "e") for d in range(1, 6)] + [("v", "A", f"2023030{d}", "s", "e") for d in range(1, 5)]
    df = spark.createDataFrame(rows, "userid string, mall string, part_date string, start_date string, end_date string")
    got = [(r["userid"], r["visit_cnt"], r["min_date"]) for r in V.staff_blacklist(df, 4).collect()]
    assert got == [("u", 5, "20230301")]


def test_without_staff_cumulative_and_per_period(spark):
    visits = spark.createDataFrame([("u", "A", 0), ("u", "A", 1), ("u", "A", 2), ("u", "B", 1), ("v", "A", 1)],
                                   "userid string, mall string, period_idx int")
    black = spark.createDataFrame([("u", "A", 1)], "userid string, mall string, period_idx int")
    cum = sorted(tuple(r) for r in V.without_staff(visits, black, cumulative=True).collect())
    assert cum == [("u", "A", 0), ("u", "B", 1), ("v", "A", 1)]
    per = sorted(tuple(r) for r in V.without_staff(visits, black, cumulative=False).collect())
    assert per == [("u", "A", 0), ("u", "A", 2), ("u", "B", 1), ("v", "A", 1)]


def test_visits_and_overlaps_move_the_connections_once(spark):
    tagged = spark.createDataFrame([("u", 900, "a", "center", 0, 1_800_000, 1, "20230301")],
                                   "userid string, dura_sec int, mall string, area string, startt long, endt long, level int, "
                                   "part_date string")
    plan = V.resolve_overlaps(V.mall_visits(tagged))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
