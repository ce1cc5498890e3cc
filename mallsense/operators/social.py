"""The call graph: calling statistics, outlier flags, ties, influence and closeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import safe_div, trunc_int, zscore
from mallsense.functions.joins import per_user
from mallsense.functions.ranking import (LARGE_GROUP, global_dense_rank, global_row_number, grouped_numbers, grouped_ranks,
                                         large_groups)

_COUNTERS = ("calling_dur", "called_dur", "calling_cnt", "called_cnt", "one_min_calling_cnt", "local_call_cnt",
             "toll_call_cnt", "roam_call_cnt")


def call_stats(call_cells: DataFrame, month: str, config: Config = DEFAULT) -> DataFrame:
    """Per local mobile number and month: location rows, summed counters and mean call lengths."""
    rows = call_cells.where((F.col("part_month") == month) & F.col("serv_no").between("1", "2")
                            & (F.col("home_region_code") == config.home_region))
    g = rows.groupBy(F.col("serv_no").alias("userid"), "part_month").agg(
        F.count(F.lit(1)).alias("loc_cnt"), *[F.sum(c).alias(c) for c in _COUNTERS])
    return (g.withColumn("calling_avg", safe_div("calling_dur", "calling_cnt"))
            .withColumn("called_avg", safe_div("called_dur", "called_cnt"))
            .withColumn("calling_univ", safe_div("calling_avg", "calling_cnt")))


def _ln1(c: str) -> Column:
    return F.log(F.col(c) + 1.0)


_TESTS = {
    "calling_avg_ln": lambda: _ln1("calling_avg"),
    "called_avg_ln": lambda: _ln1("called_avg"),
    "calling_univ_ln": lambda: F.log(F.col("calling_univ")),
    "calling_cnt_ln": lambda: _ln1("calling_cnt"),
    "called_cnt_ln": lambda: _ln1("called_cnt"),
    "one_min_calling_cnt_ln": lambda: _ln1("one_min_calling_cnt"),
    "loc_cnt_ln": lambda: _ln1("loc_cnt"),
}


def flag_call_outliers(stats: DataFrame) -> DataFrame:
    """``social_gsm_stat_m``: numbers with abnormal calling behaviour get ``part_valid = false``.

    Moments of the log statistics are taken per month over all numbers and joined back
    (one row per month). A NULL statistic never triggers a rule.
    """
    x = stats.withColumns({k: f() for k, f in _TESTS.items()})
    moments = x.groupBy("part_month").agg(
        *[F.avg(k).alias(f"{k}_mu") for k in _TESTS], *[F.stddev_pop(k).alias(f"{k}_sd") for k in _TESTS])
    j = x.join(F.broadcast(moments), "part_month")

    # A tiny tolerance keeps rounding noise in the moments of a constant column from flagging it.
    def tol(k):
        return F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col(f"{k}_mu")))

    def above(k, n):
        return F.coalesce(F.col(k) > F.col(f"{k}_mu") + n * F.col(f"{k}_sd") + tol(k), F.lit(False))

    def below(k, n):
        return F.coalesce(F.col(k) < F.col(f"{k}_mu") - n * F.col(f"{k}_sd") - tol(k), F.lit(False))

    invalid = ((above("calling_avg_ln", 3) & above("calling_cnt_ln", 1))
               | (above("called_avg_ln", 3) & above("called_cnt_ln", 1))
               | below("calling_univ_ln", 3)
               | above("calling_cnt_ln", 3) | above("called_cnt_ln", 3)
               | above("one_min_calling_cnt_ln", 3) | above("loc_cnt_ln", 3))
    return j.select(
        "userid", "part_month", F.col("loc_cnt").cast("int").alias("loc_cnt"),
        trunc_int("calling_avg").alias("calling_avg"), trunc_int("called_avg").alias("called_avg"),
        "calling_cnt", "called_cnt", "calling_univ", "one_min_calling_cnt", "local_call_cnt", "toll_call_cnt",
        "roam_call_cnt", (~invalid).alias("part_valid"))


def threshold_counts(stats: DataFrame, column: str, cuts=(1, 2, 3, 4)) -> DataFrame:
    """Numbers whose ln(column + 1) lies above mu + k*sigma, one row per cut k (one pass)."""
    x = stats.withColumn("_x", _ln1(column))
    moments = x.groupBy("part_month").agg(F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))
    j = x.join(F.broadcast(moments), "part_month")
    counts = j.groupBy("part_month").agg(
        *[F.count_if(F.coalesce(F.col("_x") > F.col("_mu") + k * F.col("_sd"), F.lit(False))).alias(f"k{k}")
          for k in cuts])
    pairs = ", ".join(f"{k}, k{k}" for k in cuts)
    return counts.selectExpr(f"stack({len(cuts)}, {pairs}) as (k, above)").select(
        F.col("k").cast("int"), F.col("above").cast("long"))


def call_edges(pairs: DataFrame, valid: DataFrame, month: str, config: Config = DEFAULT) -> DataFrame:
    """``social_gsm_circle_info_m``: directed ties between valid local mobile numbers with summed counters."""
    p = pairs.where(
        (F.col("part_month") == month) & (F.col("serv_no") != F.col("opp_serv_no"))
        & (F.length("serv_no") == 11) & F.col("serv_no").startswith("1")
        & (F.length("opp_serv_no") == 11) & F.col("opp_serv_no").startswith("1")
        & ((F.col("opp_region_code") == config.home_region) | (F.col("opp_region_code") > "I")))
    ok = per_user(valid).where(F.col("part_valid")).select("userid").distinct()
    p = (p.join(ok.withColumnRenamed("userid", "serv_no"), "serv_no", "left_semi")
         .join(ok.withColumnRenamed("userid", "opp_serv_no"), "opp_serv_no", "left_semi"))
    g = p.groupBy(F.col("serv_no").alias("userid"), F.col("opp_serv_no").alias("opp_userid")).agg(
        F.sum("calling_dur").alias("calling_dur"), F.sum("calling_cnt").alias("calling_cnt"),
        F.sum("called_dur").alias("called_dur"), F.sum("called_cnt").alias("called_cnt"),
        F.sum("busy_dur").alias("busy_dur"), F.sum("busy_call_cnt").alias("busy_cnt"),
        F.sum("idle_dur").alias("idle_dur"), F.sum("idle_call_cnt").alias("idle_cnt"),
        F.max("call_days").alias("_days"), F.min("first_call_date").alias("_first"), F.max("last_call_date").alias("_last"))
    day = lambda c: F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date")
    span = F.datediff(day(F.col("_last")), day(F.col("_first"))) + 1
    return g.select(
        "userid", "opp_userid", "calling_dur", "calling_cnt", "called_dur", "called_cnt", "busy_dur", "busy_cnt",
        "idle_dur", "idle_cnt", F.col("_days").cast("int").alias("call_days"), span.cast("int").alias("call_days_span"),
        safe_div(F.col("_days"), span).alias("call_dens"))


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every endpoint of the ties with outgoing calls."""
    e = edges.where((F.col("calling_dur") > 0) & (F.col("calling_cnt") > 0)).select("userid", "opp_userid")
    out_d = e.groupBy("userid").agg(F.count(F.lit(1)).alias("out_d"))
    in_d = e.groupBy(F.col("opp_userid").alias("userid")).agg(F.count(F.lit(1)).alias("in_d"))
    return (out_d.join(per_user(in_d), "userid", "full")
            .select("userid", F.coalesce("in_d", F.lit(0)).cast("int").alias("in_d"),
                    F.coalesce("out_d", F.lit(0)).cast("int").alias("out_d")))


def pagerank(edges: DataFrame, iterations: int = 10, reset: float = 0.15, checkpoint_every: int = 3) -> DataFrame:
    """Unnormalized PageRank: r = reset + (1 - reset) * sum of r(u) / outdeg(u) over in-edges, ``iterations`` times.

    Every vertex starts at ``reset``; rank that reaches a vertex without out-edges is lost.
    Each step is one join and one aggregate; the ranks are checkpointed every few steps so
    the lineage stays short and a lost executor never replays the whole loop.
    """
    e = edges.where((F.col("calling_dur") > 0) & (F.col("calling_cnt") > 0)).select(
        F.col("userid").alias("src"), F.col("opp_userid").alias("dst"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_od"))
    weighted = e.join(per_user(outdeg), "src").select("src", "dst", (1.0 / F.col("_od")).alias("w")).checkpoint(eager=True)
    vertices = (weighted.select(F.col("src").alias("v")).union(weighted.select(F.col("dst").alias("v")))
                .distinct().checkpoint(eager=True))
    ranks = vertices.select("v", F.lit(reset).alias("r"))
    for i in range(iterations):
        contrib = (weighted.join(per_user(ranks).withColumnRenamed("v", "src"), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("r") * F.col("w")).alias("_s")))
        ranks = (vertices.join(per_user(contrib), "v", "left")
                 .select("v", (F.lit(reset) + (1.0 - reset) * F.coalesce("_s", F.lit(0.0))).alias("r")))
        if (i + 1) % checkpoint_every == 0 or i == iterations - 1:
            ranks = ranks.checkpoint(eager=True)
    return ranks.select(F.col("v").alias("userid"), F.col("r").alias("score"))


def influence_ranking(ranks: DataFrame, degree: DataFrame) -> DataFrame:
    """``social_pagerank_m``: every vertex by score (highest first, then userid) with its degrees.

    Scores are compared to ten decimals: the last bits depend on the order of summation.
    """
    ranked = global_row_number(ranks, [F.round("score", 10).desc(), F.col("userid").asc()], "rank")
    return ranked.join(per_user(degree), "userid", "left").select(
        "userid", "score", "rank", F.coalesce("in_d", F.lit(0)).cast("int").alias("in_d"),
        F.coalesce("out_d", F.lit(0)).cast("int").alias("out_d"))


def word_of_mouth(ties: DataFrame, customers: DataFrame, starts: list[str]) -> DataFrame:
    """Per period and number of contacts who were customers before: people who weren't yet, and how many came.

    ``ties`` are call ties, whose two numbers are each other's contacts; ``customers`` has
    ``userid, period_idx``; ``starts`` lists the first day of each period, in order. The first
    period has no row, as nobody was a customer before it.
    """
    one = ties.select("userid", F.col("opp_userid").alias("contact"))
    contacts = one.union(one.select("contact", "userid")).distinct()
    first = customers.where(F.col("period_idx") < len(starts)).groupBy("userid").agg(F.min("period_idx").alias("_first"))
    joined = contacts.join(first.select(F.col("userid").alias("contact"), F.col("_first").alias("_came")), "contact", "left")
    # A person's contacts by their first period: at most one entry per period.
    came = joined.groupBy("userid", "_came").agg(F.count(F.lit(1)).alias("_n")).groupBy("userid").agg(
        F.collect_list(F.struct("_came", "_n")).alias("_contacts"))
    # The periods up to a person's own first one; they are counted before anything is shuffled.
    last = F.least(F.coalesce("_first", F.lit(len(starts) - 1)), F.lit(len(starts) - 1))
    weeks = came.join(first, "userid", "left").where(last > 0).withColumn("_week", F.explode(F.sequence(F.lit(1), last)))
    before = F.aggregate(F.filter("_contacts", lambda c: c["_came"] < F.col("_week")), F.lit(0).cast("long"),
                         lambda total, c: total + c["_n"])
    out = weeks.groupBy("_week", before.cast("int").alias("contacts")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("_first") == F.col("_week")).alias("converted"))
    return out.select(F.element_at(F.array(*map(F.lit, starts or [""])), F.col("_week") + 1).alias("start_date"), "contacts",
                      "people", "converted", (F.col("converted") / F.col("people")).alias("share"))


def _harmonic(a: Column, b: Column, c: Column) -> Column:
    return 3.0 / (1.0 / a + 1.0 / b + 1.0 / c)


def closeness(edges: DataFrame, busy_factor: float = 60.0, large: int = LARGE_GROUP) -> DataFrame:
    """``social_distance_m``: how highly each side of a tie ranks the other among its contacts.

    Caller ranks are within ``userid``, callee ranks within ``opp_userid`` (rank with gaps,
    highest first, NULL last). Each side's distance is the harmonic mean of its three
    ranks and ``call_score = 2 / (d_caller + d_callee)``. The ties are shuffled once by caller
    and once by callee; numbers with more than ``large`` ties are ranked over many tasks.
    """
    total_dur = F.col("calling_dur") + F.col("called_dur")
    total_cnt = F.col("calling_cnt") + F.col("called_cnt")
    busy_share = safe_div(busy_factor * F.col("busy_dur"), total_dur)
    cnt_share = safe_div(F.col("busy_cnt"), total_cnt)
    x = edges.select(
        "userid", "opp_userid", "call_days", "call_days_span",
        safe_div(F.col("calling_dur") * (1.0 - busy_share), F.col("calling_cnt")).alias("_ca"),
        (F.col("calling_cnt") * (1.0 - cnt_share)).alias("_cc"),
        safe_div(F.col("called_dur") * (1.0 - busy_share), F.col("called_cnt")).alias("_da"),
        (F.col("called_cnt") * (1.0 - cnt_share)).alias("_dc"))
    days = [F.col("call_days").desc_nulls_last(), F.col("call_days_span").asc_nulls_last()]
    calling = [(["_ca"], [F.col("_ca").desc_nulls_last()], "calling_avg_r"),
               (["_cc"], [F.col("_cc").desc_nulls_last()], "calling_cnt_r"),
               (["call_days", "call_days_span"], days, "calling_days_r")]
    called = [(["_da"], [F.col("_da").desc_nulls_last()], "called_avg_r"),
              (["_dc"], [F.col("_dc").desc_nulls_last()], "called_cnt_r"),
              (["call_days", "call_days_span"], days, "called_days_r")]
    callers, callees = large_groups(x, "userid", large), large_groups(x, "opp_userid", large)
    r = grouped_ranks(grouped_ranks(x, "opp_userid", called, callees), "userid", calling, callers)
    d1 = _harmonic(F.col("calling_avg_r"), F.col("calling_cnt_r"), F.col("calling_days_r"))
    d2 = _harmonic(F.col("called_avg_r"), F.col("called_cnt_r"), F.col("called_days_r"))
    scored = r.withColumn("call_score", 2.0 / (d1 + d2))
    numbered = grouped_numbers(scored, "userid", [F.col("call_score").desc(), F.col("opp_userid").asc()], "score_r", callers)
    return numbered.select(
        "userid", "opp_userid", "score_r", "call_score", "calling_avg_r", "calling_cnt_r", "calling_days_r",
        "called_avg_r", "called_cnt_r", "called_days_r")


def social_user_portrait(stats: DataFrame, ranking: DataFrame, cohort: DataFrame) -> DataFrame:
    """``social_user_portrait``: standardized talk time and call volume of audience members, with influence.

    z-scores are over all cohort rows of the month joined to the calling statistics;
    ``rank_l`` is the dense rank of the global influence rank across both cohorts.
    """
    s = stats.select("userid", "part_month", "calling_avg", "called_avg", "calling_cnt", "called_cnt")
    rows = cohort.select("userid", "part_type").join(per_user(s), "userid")
    talk = (F.coalesce(F.col("calling_avg"), F.lit(0)) * F.col("calling_cnt")
            + F.coalesce(F.col("called_avg"), F.lit(0)) * F.col("called_cnt"))
    rows = rows.withColumn("_td", F.log(talk + 1.0)).withColumn("_tc", F.log(F.col("calling_cnt") + F.col("called_cnt") + 1.0))
    moments = rows.groupBy("part_month").agg(F.avg("_td").alias("_mu_d"), F.stddev_pop("_td").alias("_sd_d"),
                                             F.avg("_tc").alias("_mu_c"), F.stddev_pop("_tc").alias("_sd_c"))
    z = rows.join(F.broadcast(moments), "part_month").select(
        "userid", "part_type", zscore("_td", "_mu_d", "_sd_d").alias("score_dur"),
        zscore("_tc", "_mu_c", "_sd_c").alias("score_cnt"))
    joined = z.join(per_user(ranking).select("userid", F.col("score").alias("score_pr"), F.col("rank").alias("rank_g")), "userid")
    return global_dense_rank(joined, "rank_g", "rank_l").select(
        "userid", "part_type", "score_dur", "score_cnt", "score_pr", "rank_l", "rank_g")


def social_mutual_portrait(close: DataFrame, cohort: DataFrame) -> DataFrame:
    """``social_mutual_portrait``: each audience member's ties with caller-side ranks and closeness."""
    return per_user(cohort).select("userid", "part_type").join(close, "userid").select(
        "userid", "part_type", "opp_userid", F.col("calling_avg_r").alias("rank_avg"),
        F.col("calling_cnt_r").alias("rank_cnt"), F.col("score_r").alias("rank_dis"),
        F.col("call_score").alias("score_dis"))
