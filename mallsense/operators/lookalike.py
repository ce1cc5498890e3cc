"""Look-alike seeds, segment descriptors and likeness features.

Seeds are the most loyal anchor customers who also visit other malls, split into
age-band and gender segments (``cid``). Each segment is described by its age profile,
peak app hours, visited malls, call ties, shopping score and activity; every seed and
eligible prospect is then compared with its segment in nine features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import minmax, safe_div, starts_with_any
from mallsense.functions.joins import per_user
from mallsense.functions.ranking import grouped_row_number


def band(age: Column, config: Config = DEFAULT) -> Column:
    """Age band index from 0, NULL outside every band."""
    out = None
    for i, (lo, hi) in enumerate(config.age_bands):
        cond = age.between(lo, hi)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def segment_id(age: Column, gender: Column, config: Config = DEFAULT) -> Column:
    """``cid = 2 * band + 1`` for men (gender '1'), ``+ 2`` otherwise."""
    return (band(age, config) * 2 + F.when(gender == "1", 1).otherwise(2)).cast("int")


def eligible(age: Column, gender: Column, config: Config = DEFAULT) -> Column:
    lo, hi = config.age_bands[0][0], config.age_bands[-1][1]
    return age.between(lo, hi) & gender.isNotNull() & (gender != "3")


def segment_members(cohort: DataFrame, vip_info: DataFrame, vip_portrait: DataFrame, social_vip: DataFrame,
                    config: Config = DEFAULT) -> DataFrame:
    """Dual members (both cohorts) with a usable age and gender, loyalty above the minimum and a social row."""
    dual = cohort.groupBy("userid").agg(F.count_distinct("part_type").alias("_k")).where("_k = 2").select("userid")
    info = vip_info.where(eligible(F.col("age"), F.col("gender"), config)).select("userid", "gender", "age")
    loyal = vip_portrait.where(F.col("loyalty") > config.seed_min_loyalty).select("userid", "loyalty")
    social = social_vip.select("userid").distinct()
    m = dual.join(per_user(info), "userid").join(per_user(loyal), "userid").join(per_user(social), "userid", "left_semi")
    return m.select("userid", segment_id(F.col("age"), F.col("gender"), config).alias("cid"),
                    F.when(F.col("gender") == "1", "m").otherwise("w").alias("gender"), "age", "loyalty")


def select_seeds(members: DataFrame, share: float = 0.6) -> DataFrame:
    """Per segment, members numbered by loyalty (highest first, then userid) below ``int(share * n)``."""
    sizes = members.groupBy("cid").agg(F.count(F.lit(1)).alias("_n"))
    numbered = grouped_row_number(members, ["cid"], [F.col("loyalty").desc(), F.col("userid").asc()], "_rn")
    # One row per segment: at most as many rows as age bands times two.
    return (numbered.join(F.broadcast(sizes), "cid")
            .where(F.col("_rn") < F.floor(F.col("_n") * share))
            .select("userid", "cid", "gender", "age", "loyalty"))


def age_histogram(seeds: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Seeds per gender and age from the first band's low age to the oldest seen age, gaps filled.

    An unseen age between two seen ages takes (previous value + next seen count) div 2, in
    order, starting from 0 before the first seen age; the k-th gap after a seen count p
    before a seen count q is ``q + ((p - q) >> k)``.
    """
    low = config.age_bands[0][0]
    seen = seeds.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("cnt"))
    start = seen.select("gender").distinct().select("gender", F.lit(low - 1).alias("age"), F.lit(0).cast("long").alias("cnt"))
    pts = seen.unionByName(start)
    w = Window.partitionBy("gender").orderBy("age")
    pts = pts.withColumn("_na", F.lead("age").over(w)).withColumn("_nc", F.lead("cnt").over(w))
    gaps = (pts.where(F.col("_na") > F.col("age") + 1)
            .select("gender", F.col("age").alias("_a0"), F.col("cnt").alias("_p"), "_nc",
                    F.explode(F.sequence(F.col("age") + 1, F.col("_na") - 1)).alias("age"))
            .select("gender", "age", F.expr("_nc + shiftright(_p - _nc, age - _a0)").alias("cnt")))
    return seen.unionByName(gaps).where(F.col("age") >= low)


def age_similarity(hist: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """``reco_cluster_age_sim``: counts min-max scaled within each segment; NULL when the segment is flat."""
    h = hist.withColumn("cid", segment_id(F.col("age"), F.when(F.col("gender") == "m", "1").otherwise("2"), config))
    w = Window.partitionBy("cid")
    return h.select("cid", "age", "gender",
                    minmax(F.col("cnt"), F.min("cnt").over(w), F.max("cnt").over(w)).alias("age_sim"))


def without_anchor_malls(malls: Column, config: Config = DEFAULT) -> Column:
    """A mall histogram without the anchor site's own stores."""
    return F.map_filter(malls, lambda k, v: ~starts_with_any(k, config.anchor_prefixes))


def segment_mall_histogram(seeds: DataFrame, summary: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """``reco_mall_his``: per segment and mall, the seeds' visit counts in the period."""
    s = seeds.select("userid", "cid").join(per_user(summary).select("userid", "mall_list"), "userid")
    e = s.select("cid", F.explode(without_anchor_malls(F.col("mall_list"), config)).alias("mall", "c"))
    return e.groupBy("cid", "mall").agg(F.sum("c").cast("int").alias("mcnt"))


def hour_similarity(seeds: DataFrame, intention_vip: DataFrame) -> DataFrame:
    """``reco_act_hour_sim``: seeds per segment and peak hour (hours after midnight), min-max scaled."""
    j = seeds.select("userid", "cid").join(per_user(intention_vip).select("userid", "act_hour"), "userid")
    c = j.where(F.col("act_hour") > 0).groupBy("cid", "act_hour").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("cid")
    return c.select("cid", "act_hour", minmax(F.col("_n"), F.min("_n").over(w), F.max("_n").over(w)).alias("act_sim"))


def seed_ties(seeds: DataFrame, mutual: DataFrame) -> DataFrame:
    """``reco_social_inti``: each seed's distinct call contacts with closeness and segment."""
    j = seeds.select("userid", "cid").join(per_user(mutual).select("userid", "opp_userid", "score_dis"), "userid")
    return j.select("userid", "opp_userid", "cid", F.col("score_dis").alias("social_inti")).dropDuplicates(
        ["userid", "opp_userid"])


def shop_descriptor(seeds: DataFrame, intention_vip: DataFrame) -> DataFrame:
    """``reco_shop_des``: mean and spread of the seeds' shop score, and the share with none."""
    j = seeds.select("userid", "cid").join(per_user(intention_vip).select("userid", "shop_score"), "userid", "left")
    return j.groupBy("cid").agg(
        F.avg("shop_score").alias("shop_avg"), F.stddev_pop("shop_score").alias("shop_std"),
        (F.count_if(F.col("shop_score").isNull() | (F.col("shop_score") == 0)) / F.count(F.lit(1))).alias("null_score"))


def activity_descriptor(seeds: DataFrame, target: DataFrame) -> DataFrame:
    """``reco_act_des``: mean and spread of the seeds' log weekday and weekend activity (NULL as 0)."""
    j = seeds.select("userid", "cid").join(per_user(target).select("userid", "act_weekday", "act_weekend"), "userid", "left")
    x = F.log1p(F.coalesce("act_weekday", F.lit(0.0)))
    y = F.log1p(F.coalesce("act_weekend", F.lit(0.0)))
    j = j.withColumn("_x", x).withColumn("_y", y)
    return j.groupBy("cid").agg(F.avg("_x").alias("act_weekday_avg"), F.stddev_pop("_x").alias("act_weekday_std"),
                                F.avg("_y").alias("act_weekend_avg"), F.stddev_pop("_y").alias("act_weekend_std"))


def mall_similarity(users: DataFrame, summary: DataFrame, hist: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Projection of each user's mall visits on the segment's seed histogram: sum(u*s) / sqrt(sum(u^2)).

    ``users`` has ``userid, kind, cid``. Malls missing from the histogram count only in the divisor.
    """
    u = users.join(per_user(summary).select("userid", "mall_list"), "userid")
    e = u.select("userid", "kind", "cid", F.explode(without_anchor_malls(F.col("mall_list"), config)).alias("mall", "u"))
    j = e.join(hist, ["cid", "mall"], "left")
    g = j.groupBy("userid", "kind", "cid").agg(
        F.sum(F.col("u") * F.coalesce("mcnt", F.lit(0))).alias("_dot"), F.sum(F.col("u") * F.col("u")).alias("_uu"))
    return g.select("userid", "kind", "cid", safe_div(F.col("_dot"), F.sqrt("_uu")).alias("mall_sim"))


def social_similarity(ties: DataFrame) -> DataFrame:
    """A contact's strongest tie to any seed."""
    return ties.groupBy(F.col("opp_userid").alias("userid")).agg(F.max("social_inti").alias("social_sim"))


FEATURES = ["cid", "gender", "age_sim", "act_online_sim", "shop_dis", "act_weekday_dis", "act_weekend_dis",
            "mall_sim", "social_sim"]


def _dev(x: Column, mu: Column, sd: Column) -> Column:
    return safe_div(x - mu, sd * 3.0)


def feature_table(seeds: DataFrame, prospects: DataFrame, intention_vip: DataFrame, intention_target: DataFrame,
                  target: DataFrame, age_sim: DataFrame, hour_sim: DataFrame, shop_des: DataFrame,
                  act_des: DataFrame, mall_sim: DataFrame, social_sim: DataFrame) -> DataFrame:
    """``reco_sim_input``: nine likeness features per seed (kind 'vip') and eligible prospect (kind 'target').

    Seeds keep every attribute through left joins; a prospect needs exactly one intention
    row, and is dropped when its peak hour is not among its segment's seed hours.
    """
    def attrs(base: DataFrame, intention: DataFrame, inner: bool) -> DataFrame:
        how = "inner" if inner else "left"
        i = intention.groupBy("userid").agg(F.max("act_hour").alias("_hour"), F.max("shop_score").alias("_shop"),
                                            F.count(F.lit(1)).alias("_rows"))
        a = base.join(per_user(i), "userid", how)
        if inner:
            a = a.where(F.col("_rows") == 1)
        t = target.groupBy("userid").agg(F.max(F.log1p(F.coalesce("act_weekday", F.lit(0.0)))).alias("_x"),
                                        F.max(F.log1p(F.coalesce("act_weekend", F.lit(0.0)))).alias("_y"))
        return (a.join(per_user(t), "userid", "left")
                .select("userid", "cid", "gender", "age",
                        F.coalesce("_hour", F.lit(-1)).alias("act_hour"), F.coalesce("_shop", F.lit(0.0)).alias("shop"),
                        F.coalesce("_x", F.lit(0.0)).alias("x"), F.coalesce("_y", F.lit(0.0)).alias("y")))

    def devs(a: DataFrame, prospect: bool) -> DataFrame:
        gender_code = F.when(F.col("gender") == "m", "m").when(F.col("gender") == "1", "m").otherwise("w")
        ages = age_sim.select(F.col("gender").alias("_g"), F.col("age").alias("age"), F.col("age_sim"))
        j = a.withColumn("_g", gender_code).join(ages, ["_g", "age"], "left")
        hours = hour_sim.select("cid", F.col("act_hour"), "act_sim")
        j = j.join(hours, ["cid", "act_hour"], "inner" if prospect else "left")
        j = j.join(shop_des, "cid", "left").join(act_des, "cid", "left")
        shop_dis = F.when(F.col("shop") == 0, 1.0 - F.col("null_score")).otherwise(
            _dev(F.col("shop"), F.col("shop_avg"), F.col("shop_std")))
        age = F.col("age_sim") if prospect else F.coalesce("age_sim", F.lit(0.0))
        return j.select("userid", "cid", (F.when(F.col("cid") % 2 == 1, 1).otherwise(2)).alias("gender"),
                        age.alias("age_sim"), F.coalesce("act_sim", F.lit(0.0)).alias("act_online_sim"),
                        shop_dis.alias("shop_dis"),
                        _dev(F.col("x"), F.col("act_weekday_avg"), F.col("act_weekday_std")).alias("act_weekday_dis"),
                        _dev(F.col("y"), F.col("act_weekend_avg"), F.col("act_weekend_std")).alias("act_weekend_dis"))

    s = devs(attrs(seeds, intention_vip, inner=False), prospect=False).withColumn("kind", F.lit("vip"))
    p = devs(attrs(prospects, intention_target, inner=True), prospect=True).withColumn("kind", F.lit("target"))
    both = s.unionByName(p)
    ms = mall_sim.select("userid", "kind", F.log1p("mall_sim").alias("mall_sim"))
    out = both.join(per_user(ms), ["userid", "kind"], "left").join(per_user(social_sim), "userid", "left")
    return out.select("userid", "kind", F.col("cid").cast("int"), F.col("gender").cast("int"), "age_sim",
                      "act_online_sim", "shop_dis", "act_weekday_dis", "act_weekend_dis",
                      F.coalesce("mall_sim", F.lit(0.0)).alias("mall_sim"),
                      F.coalesce("social_sim", F.lit(0.0)).alias("social_sim"))


def tenths(ranked: DataFrame, total: int) -> DataFrame:
    """The ``total`` rows numbered by ``rank`` from 1 in ten groups (``decile``) of nearly equal size, larger ones first."""
    size, larger = divmod(total, 10)
    place, head = F.col("rank") - 1, larger * (size + 1)
    group = F.when(place < head, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - head) / max(size, 1)))
    return ranked.withColumn("decile", (group + 1).cast("int"))


def lift_by_group(outcomes: DataFrame, group: str) -> DataFrame:
    """Per group: ``prospects``, how many ``converted``, their share, and how it compares with the share of all."""
    counts = outcomes.groupBy(group).agg(F.count(F.lit(1)).alias("prospects"), F.count_if("converted").alias("converted"))
    # A handful of rows: one window over all of them is cheap.
    every = Window.partitionBy(F.lit(0))
    share = F.col("converted") / F.col("prospects")
    return counts.select(group, "prospects", "converted", share.alias("share"), safe_div(
        share, F.sum("converted").over(every) / F.sum("prospects").over(every)).alias("lift"))
