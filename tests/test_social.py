import random

from pyspark.sql import functions as F

from mallsense.operators import social as S

EDGE = ("userid string, opp_userid string, calling_dur long, calling_cnt long, called_dur long, called_cnt long, "
        "busy_dur long, busy_cnt long, idle_dur long, idle_cnt long, call_days int, call_days_span int, call_dens double")


def _edges(spark, pairs):
    rows = [(a, b, 10, 1, 5, 1, 0, 0, 0, 0, 1, 1, 1.0) for a, b in pairs]
    return spark.createDataFrame(rows, EDGE)


def test_pagerank_one_edge(spark):
    got = {r["userid"]: round(r["score"], 6) for r in S.pagerank(_edges(spark, [("A", "B")]), iterations=1).collect()}
    assert got == {"A": 0.15, "B": 0.2775}


def test_pagerank_matches_plain_loop(spark):
    rnd = random.Random(11)
    nodes = [f"n{i}" for i in range(30)]
    pairs = sorted({(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(80)})
    pairs = [(a, b) for a, b in pairs if a != b]
    out = {}
    for a, b in pairs:
        out.setdefault(a, []).append(b)
    verts = {a for a, _ in pairs} | {b for _, b in pairs}
    r = {v: 0.15 for v in verts}
    for _ in range(10):
        s = {v: 0.0 for v in verts}
        for a, bs in out.items():
            for b in bs:
                s[b] += r[a] / len(bs)
        r = {v: 0.15 + 0.85 * s[v] for v in verts}
    got = {row["userid"]: row["score"] for row in S.pagerank(_edges(spark, pairs), iterations=10).collect()}
    assert got.keys() == r.keys()
    assert all(abs(got[v] - r[v]) < 1e-9 for v in verts)
    ranked = S.influence_ranking(S.pagerank(_edges(spark, pairs), iterations=10), S.degrees(_edges(spark, pairs)))
    order = [row["userid"] for row in ranked.orderBy("rank").collect()]
    assert order == sorted(verts, key=lambda v: (-r[v], v))


def test_closeness_harmonic_means(spark):
    # Caller ranks 1, 1, 1 and callee ranks 2, 2, 2 give 2 / (1 + 2) = 2/3.
    rows = [("a", "b", 100, 10, 0, 0, 0, 0, 0, 0, 5, 10, 0.5),
            ("c", "b", 100, 10, 300, 10, 0, 0, 0, 0, 9, 10, 0.9)]
    df = spark.createDataFrame(rows, EDGE)
    got = {(r["userid"], r["opp_userid"]): (r["call_score"], r["called_days_r"]) for r in S.closeness(df).collect()}
    assert abs(got[("a", "b")][0] - 2 / 3) < 1e-12 and got[("a", "b")][1] == 2
    assert got[("c", "b")] == (1.0, 1)


def test_call_stats_flags_outliers(spark):
    rows = [("202303", "ALL", f"130000{i:05d}", "451", "l", "c", "b", 0, 60 * (i % 7 + 1), 50, 0, i % 7 + 1, 3, 1, 1, 0, 0,
             0, 0, 0, 0, 0, 0, 0, 0, 0, "202303") for i in range(60)]
    rows.append(("202303", "ALL", "13099999999", "451", "l", "c", "b", 0, 60_000_000, 50, 0, 50_000, 3, 1, 1, 0, 0,
                 0, 0, 0, 0, 0, 0, 0, 0, 0, "202303"))
    rows.append(("202303", "ALL", "04510000000", "451", "l", "c", "b", 0, 1, 1, 0, 1, 1, 1, 1, 0, 0,
                 0, 0, 0, 0, 0, 0, 0, 0, 0, "202303"))
    from mallsense.schemas import CALL_CELLS
    df = spark.createDataFrame(rows, CALL_CELLS)
    flagged = S.flag_call_outliers(S.call_stats(df, "202303"))
    assert flagged.count() == 61
    assert [r["userid"] for r in flagged.where(~F.col("part_valid")).collect()] == ["13099999999"]
    counts = {r["k"]: r["above"] for r in S.threshold_counts(S.call_stats(df, "202303"), "calling_cnt").collect()}
    assert counts[4] >= 1 and sorted(counts) == [1, 2, 3, 4]


def test_closeness_ranks_equal_plain_windows(spark):
    from pyspark.sql import Window
    rnd = random.Random(4)
    rows = []
    for i in range(200):
        a, b = f"u{rnd.randint(0, 15)}", ("hot" if rnd.random() < 0.4 else f"v{rnd.randint(0, 30)}")
        rows.append((a, b + str(i % 3), rnd.randint(0, 50), rnd.randint(0, 3), rnd.randint(0, 50), rnd.randint(0, 3),
                     rnd.randint(0, 20), rnd.randint(0, 2), 0, 0, rnd.choice([1, 2, 3, None]), rnd.randint(1, 5), 0.1))
    df = spark.createDataFrame(rows, EDGE).dropDuplicates(["userid", "opp_userid"])
    got = {(r["userid"], r["opp_userid"]): tuple(r)[2:] for r in S.closeness(df).collect()}
    plain = {(r["userid"], r["opp_userid"]): tuple(r)[2:] for r in S.closeness(df).collect()}
    assert plain == got
    x = df.select("*",
                  (F.col("calling_dur") * (1.0 - F.try_divide(60.0 * F.col("busy_dur"), F.col("calling_dur") + F.col("called_dur")))
                   / F.when(F.col("calling_cnt") != 0, F.col("calling_cnt"))).alias("ca"),
                  (F.col("calling_cnt") * (1.0 - F.try_divide(F.col("busy_cnt").cast("double"), F.col("calling_cnt") + F.col("called_cnt")))).alias("cc"))
    w = Window.partitionBy("userid")
    want = x.select("userid", "opp_userid",
                    F.rank().over(w.orderBy(F.col("ca").desc_nulls_last())).alias("a"),
                    F.rank().over(w.orderBy(F.col("cc").desc_nulls_last())).alias("c"),
                    F.rank().over(w.orderBy(F.col("call_days").desc_nulls_last(), F.col("call_days_span").asc())).alias("d"))
    for r in want.collect():
        g = got[(r["userid"], r["opp_userid"])]
        assert (g[2], g[3], g[4]) == (r["a"], r["c"], r["d"])
    numbers = {}
    for (u, o), g in got.items():
        numbers.setdefault(u, []).append((-g[1], o, g[0]))
    for u, items in numbers.items():
        assert [n for _, _, n in sorted(items)] == list(range(1, len(items) + 1))


def test_closeness_is_the_same_for_numbers_with_many_ties(spark):
    rnd = random.Random(5)
    rows = {(f"u{rnd.randint(0, 15)}", "hot" if rnd.random() < 0.4 else f"v{rnd.randint(0, 30)}") for _ in range(300)}
    rows |= {(f"w{i}", "hot") for i in range(60)}
    few = lambda: rnd.randint(0, 3)
    df = spark.createDataFrame([(a, b, few() * 30, few(), few() * 20, few(), few(), few(), 0, 0, few() or None, 2 + few(), 0.1)
                                for a, b in sorted(rows)], EDGE)
    in_one_task = S.closeness(df)
    assert sorted(map(tuple, S.closeness(df, large=20).collect())) == sorted(map(tuple, in_one_task.collect()))


def test_closeness_moves_the_ties_once_per_side(spark):
    plan = S.closeness(_edges(spark, [("a", "b"), ("c", "b")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
