"""Word of mouth, profiles, the backtest, monthly tables and arriving prospects."""

from collections import Counter

from pyspark.sql import functions as F

from mallsense.functions.columns import local_clock, local_day
from mallsense.functions.periods import month_range
from mallsense.operators import demographics as D
from mallsense.operators import lookalike as LK
from mallsense.operators import social as S
from mallsense.plans import jobs, monthly
from mallsense.plans.pipeline import Footfall, footfall
from mallsense.streaming import jobs as ST


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_word_of_mouth_by_hand_and_by_force(spark):
    ties = [("a", "b"), ("b", "a"), ("a", "c"), ("c", "d"), ("e", "a"), ("e", "b"), ("e", "c")]
    came = [("b", 0), ("a", 1), ("a", 2), ("c", 2), ("z", 0), ("d", 5)]
    starts = ["w0", "w1", "w2"]
    got = S.word_of_mouth(spark.createDataFrame(ties, "userid string, opp_userid string"),
                          spark.createDataFrame(came, "userid string, period_idx int"), starts)
    contacts, first = {}, {}
    for a, b in ties:
        contacts.setdefault(a, set()).add(b)
        contacts.setdefault(b, set()).add(a)
    for user, week in came:
        if week < len(starts):
            first[user] = min(week, first.get(user, week))
    people, converted = Counter(), Counter()
    for week in range(1, len(starts)):
        for user, others in contacts.items():
            if first.get(user, week) >= week:
                key = starts[week], sum(first.get(o, week) < week for o in others)
                people[key] += 1
                converted[key] += first.get(user) == week
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == {k: (n, converted[k]) for k, n in people.items()}
    assert people["w1", 1] == 2 and converted["w1", 1] == 1  # a and e know b; a comes


def test_profiles_take_one_value_of_each_trait(spark):
    make = spark.createDataFrame
    got = D.member_profiles(
        make([("u", "vip"), ("u", "target"), ("v", "target")], "userid string, part_type string"),
        make([("u", 2.5, 3)], "userid string, loyalty double, cnt_m int"), make([("v", 4)], "userid string, cnt_m int"),
        make([("u", 1.0, None, 2.0), ("u", 3.0, None, 1.0)], "userid string, shop_score double, pay_score double, fin_score double"),
        make([("v", 0.15)], "userid string, score double"),
        make([("u", None, "1"), ("u", 30, None), ("u", 30, "2")], "userid string, age int, gender string"),
        make([("u", 126.5, 45.7)], "userid string, lng double, lat double"))
    assert sorted(map(tuple, got.collect())) == [
        ("u", True, True, "2", 30, 126.5, 45.7, 2.5, 3, None, 3.0, None, 2.0, None),
        ("v", False, True, None, None, None, None, None, None, 4, None, None, None, 0.15)]


def test_tenths_and_lift(spark):
    for n in (3, 10, 23):
        ranked = spark.range(1, n + 1).select(F.col("id").cast("int").alias("rank"))
        sizes = Counter(r["decile"] for r in LK.tenths(ranked, n).collect())
        assert [sizes[i + 1] for i in range(10)] == [n // 10 + (i < n % 10) for i in range(10)]
    outcomes = spark.createDataFrame([(1, True), (1, True), (2, True), (2, False)], "decile int, converted boolean")
    assert sorted(map(tuple, LK.lift_by_group(outcomes, "decile").collect())) == [(1, 2, 2, 1.0, 1 / 0.75), (2, 2, 1, 0.5, 0.5 / 0.75)]
    assert LK.lift_by_group(outcomes.withColumn("converted", F.lit(False)), "decile").where("lift is not null").isEmpty()


def test_no_later_day_reaches_the_backtest(spark, small_dir, scratch):
    end = "20230307"
    then = Footfall(spark, small_dir, until=end)
    assert then.last_day("signal_trace") == then.last_day("app_traffic") == end
    assert then.period_list() == [("20230301", end)]
    got = jobs.recommendation_backtest(spark, small_dir, output=f"{scratch}/out")
    stored = spark.read.parquet(f"{scratch}/out/prospects")
    known = jobs.vip_weekly_info(spark, small_dir)
    later = footfall(spark, small_dir).vip_weekly().where((F.col("start_date") > end) & (F.col("end_date") <= "20230409"))
    assert stored.join(known, "userid").isEmpty()
    assert stored.where("converted").count() == stored.join(later.select("userid").distinct(), "userid").count()
    assert sum(r["prospects"] for r in got.collect()) == stored.count()


def test_monthly_tables_continue_and_keep_other_months(spark, small_dir, scratch):
    assert month_range("202211", "202302") == ["202211", "202212", "202301", "202302"]
    out = f"{scratch}/monthly"
    monthly.monthly_backfill(spark, small_dir, "202303", "202303", out)
    states = {name: monthly.monthly_table(spark, out, name).state() for name in monthly.TABLES}
    both = monthly.monthly_backfill(spark, small_dir, "202303", "202305", out)  # no calls in May
    for name, before in states.items():
        table = monthly.monthly_table(spark.newSession(), out, name)
        assert table.state()["parts"]["202303"] == before["parts"]["202303"]
        assert set(table.state()["parts"]) == {"202303", "202304", "202305"}
    for month in ("202303", "202304"):
        want = jobs.social_user_portrait(spark, small_dir, month)
        assert rows(both.where(F.col("part_month") == month).select(*want.columns)) == rows(want)
    assert both.where("part_month = '202305'").isEmpty()


def test_arrivals_of_a_stopped_and_restarted_stream(spark, small_dir, scratch):
    ff, first = footfall(spark, small_dir), "20230301"
    trace, match = ff.inputs("signal_trace"), ff.mall_cell_match()
    audience = trace.select("userid").distinct()  # the sample has few prospects who never came

    def run():
        ST.arrival_offers_stream(spark, f"{scratch}/in", match, audience, f"{scratch}/offers", f"{scratch}/ckpt", first,
                                 files_per_batch=3).awaitTermination()

    late = F.pmod(F.xxhash64("userid", "startt"), F.lit(3)) == 0
    trace.where(~late).coalesce(1).write.parquet(f"{scratch}/in")
    run()
    trace.where(late).unionByName(trace.limit(50)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run()
    got = ST.read_table(spark, f"{scratch}/offers", ST.OFFERS_SCHEMA).select("userid", "day", "arrival")
    tagged = jobs.tag_mall_traces(spark, small_dir, "00000000", "99999999").where(F.col("mall") == ff.cfg.anchor_mall)
    want = tagged.withColumn("day", local_day("startt", 8)).where(F.col("day") >= first).groupBy("userid", "day").agg(
        local_clock(F.min("startt"), 8).alias("arrival"))
    assert got.count() > 0 and rows(got) == rows(want)
