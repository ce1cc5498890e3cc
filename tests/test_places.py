import pytest
from pyspark.sql import functions as F

from mallsense.config import DEFAULT
from mallsense.operators import places as P


def test_distance_pairs_worked_examples(spark):
    malls = spark.createDataFrame([("m", "songbei", 126.463625, 45.821972)], "store string, area string, lng double, lat double")
    coords = spark.createDataFrame([(126.466204, 45.822727), (126.458897, 45.821937)], "lng double, lat double")
    rows = P.distance_pairs(malls, coords).collect()
    assert len(rows) == 1
    assert round(rows[0]["d"], 2) == 216.84


def test_distance_pairs_equal_cross_join(spark):
    import random
    rnd = random.Random(3)
    malls = [(f"m{i}", "a", 126.5 + rnd.random() * 0.05, 45.8 + rnd.random() * 0.03) for i in range(15)]
    cells = [(126.5 + rnd.random() * 0.05, 45.8 + rnd.random() * 0.03) for _ in range(300)]
    m = spark.createDataFrame(malls, "store string, area string, lng double, lat double")
    c = spark.createDataFrame(cells, "lng double, lat double")
    got = sorted((r["store"], r["lng"], r["lat"]) for r in P.distance_pairs(m, c).collect())
    want = sorted((s, x, y) for s, _, mx, my in malls for x, y in cells
                  if ((x - mx) * 77.521) ** 2 + ((y - my) * 111.195) ** 2 < 0.09)
    assert got == want


@pytest.mark.parametrize("dists,kept", [
    ([40, 70, 100], [40, 70]),
    ([50, 250], [50, 250]),
    ([50, 180, 180], [50, 180]),
])
def test_adaptive_radius(spark, dists, kept):
    rows = [("s", "a", float(i), 0.0, float(d)) for i, d in enumerate(dists)]
    df = spark.createDataFrame(rows, "store string, area string, lng double, lat double, d double")
    got = sorted(r["d"] for r in P.adaptive_radius(df).collect())
    assert got == sorted(float(k) for k in kept)


def test_adaptive_radius_matches_loop(spark):
    import random
    rnd = random.Random(5)
    stores = {f"s{i}": sorted(rnd.uniform(0, 300) for _ in range(rnd.randint(1, 5))) for i in range(40)}

    def loop(ds):
        out, scope = [], 300
        for d in ds:
            if d < scope:
                out.append(d)
                if d <= 100 and len(out) > 1:
                    scope = 100
                elif 100 < d <= 180:
                    scope = 180
        return out
    rows = [(s, "a", float(i), 0.0, d) for s, ds in stores.items() for i, d in enumerate(ds)]
    df = spark.createDataFrame(rows, "store string, area string, lng double, lat double, d double")
    got = {}
    for r in P.adaptive_radius(df).collect():
        got.setdefault(r["store"], []).append(r["d"])
    for s, ds in stores.items():
        assert sorted(got.get(s, [])) == loop(ds)


def test_assign_area_first_box_wins_and_drops_outside(spark):
    rows = [("a", 126.50, 45.80), ("b", 126.56, 45.70), ("c", 126.65, 45.75), ("d", 127.0, 46.0), ("e", None, None)]
    df = spark.createDataFrame(rows, "store string, lng float, lat float").withColumn("area", F.lit("old"))
    got = {r["store"]: r["area"] for r in P.assign_area(df, DEFAULT).collect()}
    assert got == {"a": "songbei", "b": "shida", "c": "center"}


def test_clean_and_select_pois(spark):
    # Made-up points of interest for the test.
    rows = [("甲商场", "购物服务;商场;购物中心|购物服务;商场;百货", "一路1号", 1.0, 2.0, 1),
            ("甲商场", "购物服务;商场;购物中心|购物服务;商场;百货", "一路1号", 1.0, 2.0, 1),
            ("乙商行", "购物服务;商场;购物中心", "二路2号", 1.0, 2.0, 1),
            ("丙街", "购物服务;特色商业街;步行街", "三路3号", 1.0, 2.0, 1),
            ("丁店", "购物服务;专卖店;眼镜店", "四路4号", 1.0, 2.0, 1),
            ("戊", "购物服务;商场;商场", "[]", 1.0, 2.0, 1),
            ("己", "餐饮服务;中餐厅;火锅", "五路5号", 1.0, 2.0, 1)]
    df = spark.createDataFrame(rows, "store string, labels string, addr string, lng double, lat double, lnum int")
    clean = P.clean_pois(df)
    assert clean.count() == 4
    first = clean.where(F.col("store") == "甲商场").first()
    assert (first["label2"], first["label3"]) == ("商场", "购物中心")
    assert sorted(r["store"] for r in P.select_retail_pois(clean).collect()) == ["丙街", "甲商场"]
    counts = {(r["level"], r["category"]): (r["cnt"], r["share"]) for r in P.poi_category_counts(df).collect()}
    assert counts[("top", "购物服务")] == (5, 5 / 6)
    assert counts[("label2", "商场")][0] == 2
