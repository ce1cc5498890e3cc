import math

from pyspark.sql import functions as F

from mallsense.operators import lookalike as LK
from mallsense.operators import models as M


def test_select_seeds_share(spark):
    rows = [(f"u{c}_{i}", c, "m", 30, float(i)) for c, n in ((1, 3), (3, 4), (5, 10)) for i in range(n)]
    df = spark.createDataFrame(rows, "userid string, cid int, gender string, age int, loyalty double")
    seeds = LK.select_seeds(df)
    counts = {r["cid"]: r["count"] for r in seeds.groupBy("cid").count().collect()}
    assert counts == {3: 1, 5: 5}
    top = sorted(r["loyalty"] for r in seeds.where(F.col("cid") == 5).collect())
    assert top == [5.0, 6.0, 7.0, 8.0, 9.0]


def test_age_histogram_fills_gaps(spark):
    rows = [("m", 20)] * 8 + [("m", 23)] * 2
    df = spark.createDataFrame(rows, "gender string, age int")
    got = {r["age"]: r["cnt"] for r in LK.age_histogram(df).collect()}
    assert got == {18: 4, 19: 6, 20: 8, 21: 5, 22: 3, 23: 2}
    sims = {r["age"]: r["age_sim"] for r in LK.age_similarity(LK.age_histogram(df)).collect()}
    assert sims[20] == 1.0 and sims[23] == 0.0


def test_mall_similarity_is_a_projection(spark):
    users = spark.createDataFrame([("u", "target", 1)], "userid string, kind string, cid int")
    summary = spark.createDataFrame([("u", {"a": 3, "b": 4})], "userid string, mall_list map<string,int>")
    hist = spark.createDataFrame([(1, "a", 10)], "cid int, mall string, mcnt int")
    assert LK.mall_similarity(users, summary, hist).first()["mall_sim"] == 6.0
    assert math.isclose(math.log1p(6.0), math.log(7))


def test_binary_metrics(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    m = M.binary_metrics(spark.createDataFrame(rows, "label int, predict int")).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (3, 1, 2, 4)
    assert m["precision"] == 0.75 and m["recall"] == 0.6 and abs(m["f1"] - 2 / 3) < 1e-12
    w = M.weighted_metrics(spark.createDataFrame(rows, "label int, predict int")).first()
    assert w["precision"] == w["recall"] == 0.7


def _separable(spark, n=60):
    rows = []
    for i in range(n):
        pos = i % 2 == 0
        rows.append((f"u{i}", "vip" if pos else "target", 1 if pos else 0, 1 if pos else 3, 1, 0.9 if pos else 0.1,
                     0.0, 0.0, 0.0, 0.0, 1.0 if pos else 0.0, None))
    return spark.createDataFrame(rows, "userid string, kind string, label int, cid int, gender int, age_sim double, "
                                       "act_online_sim double, shop_dis double, act_weekday_dis double, "
                                       "act_weekend_dis double, mall_sim double, social_sim double")


def test_forest_learns_and_reloads_identically(spark, scratch):
    data = _separable(spark)
    model = M.fit_forest(data, trees=5, depth=3)
    path = f"{scratch}/forest"
    M.save_model(model, path, "20230301..20230307")
    a = {r["userid"]: (r["probability"], r["predict"]) for r in M.score(model, data).collect()}
    b = {r["userid"]: (r["probability"], r["predict"]) for r in M.score(M.load_model(spark, path), data).collect()}
    assert a == b
    assert all(p == (1.0 if u_label else 0.0) for (_, p), u_label in
               zip([a[f"u{i}"] for i in range(60)], [i % 2 == 0 for i in range(60)]))
    kept = M.score(model, data).where(F.col("social_sim").isNull()).count()
    assert kept == 60


def test_logistic_weights_separate(spark):
    weights, _ = M.fit_logistic(_separable(spark), reg=0.01)
    w = {r["feature"]: r["weight"] for r in weights.collect()}
    assert set(w) == set(LK.FEATURES) | {"intercept"}
    scored = M.score_logistic(_separable(spark), weights)
    assert scored.where(F.col("predict") != F.col("label").cast("double")).count() == 0
