"""URL filter by host rules and, where none fits, by a tree of path templates per host.

1. Each path is cut into segments. A segment with a digit, an extension or more than 20
   characters varies from page to page and becomes ``*``; so does any other that stands at a
   place where its host has more than ``BRANCHES`` different ones. Segments that a rule names
   stay, as its verdicts hold for their branch only. The segments up to a place are a node of
   the host's tree.
2. Pages that a rule has judged are the labels. A node's share of blocked pages is taken over
   all pages below it, where each page without a label, and ``PRIOR`` more, count as blocked
   with a chance of ``BASE``. So labels say nothing about other branches, however many they are.
3. Siblings with labels are put in order of their shares, and neighbours that don't differ
   significantly are merged: their pages are added up, so sparse branches reach a verdict together.
4. A page is blocked if the node of its template has a share above ``REJECT``.

A url that is null or has no ``://`` has an empty host and path, which no rule fits and the
tree allows. All pages of a table stay, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host (with its subdomains) and the beginning of the path.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
BRANCHES = 50
PRIOR = 5.0
REJECT = 0.8
BASE = 0.1
#: Chi-squared with one degree of freedom above which two shares differ, at 5%.
DIFFER = 3.84


def host_of(url: Column) -> Column:
    after = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(after, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does."""
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
               for v, h, p in rules]
    return F.greatest(*fitting) if len(fitting) > 1 else fitting[0]


def named_segments(rules: list[tuple[str, str, str]]) -> Column:
    """The segments in the paths of ``rules``, each as its place, a slash and the segment."""
    named = {f"{i}/{s}" for _, _, path in rules for i, s in enumerate(filter(None, path.split("/")))}
    return F.array(*map(F.lit, sorted(named))).cast("array<string>")


def alike(a: Column, b: Column) -> Column:
    """Whether two nodes' shares of blocked pages pass for equal, by a chi-squared test with Yates's correction."""
    pages, blocked = a["pages"] + b["pages"], a["blocked"] + b["blocked"]
    apart = F.greatest(F.abs(a["blocked"] * b["pages"] - b["blocked"] * a["pages"]) - pages / 2, F.lit(0.0))
    return pages * apart * apart <= DIFFER * blocked * (pages - blocked) * a["pages"] * b["pages"]


def merged(siblings: Column) -> Column:
    """Groups (pages, blocked, nodes) of ``siblings`` (share, node, pages, blocked), which are in order."""

    def step(groups: Column, x: Column) -> Column:
        last, before = F.get(groups, F.size(groups) - 1), F.slice(groups, F.lit(1), F.greatest(F.size(groups) - 1, F.lit(0)))
        group = lambda pages, blocked, nodes: F.array(F.struct(pages.alias("pages"), blocked.alias("blocked"), nodes.alias("nodes")))
        return F.when(alike(last, x), F.concat(before, group(
            last["pages"] + x["pages"], last["blocked"] + x["blocked"], F.concat(last["nodes"], F.array(x["node"]))))).otherwise(
            F.concat(groups, group(x["pages"], x["blocked"], F.array(x["node"]))))

    none = F.array().cast("array<struct<pages:double,blocked:double,nodes:array<array<string>>>>")
    return F.aggregate(siblings, none, step)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule, verdict and the template it was judged by."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    varies = lambda s: s.rlike("[0-9]|[.]") | (F.length(s) > 20)
    named = lambda s, i: F.array_contains(named_segments(rules), F.concat(i.cast("string"), F.lit("/"), s))
    shape = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                        lambda s, i: F.when(varies(s) & ~named(s, i), "*").otherwise(s))
    judged = urls.withColumns({"fit": rule_of(F.col("host"), F.col("path"), rules), "shape": shape})

    # From here to the verdicts there is one row per host and shape, not per page.
    shapes = judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("fit").alias("labels"), F.count_if(F.col("fit.verdict") == "block").alias("blocked"))
    segments = shapes.select("host", "shape", F.posexplode("shape").alias("place", "segment"))
    crowded = segments.groupBy("host", "place").agg(F.count_distinct("segment").alias("branches")).where(
        F.col("branches") > BRANCHES).groupBy("host").agg(F.collect_set("place").alias("crowded"))
    template = F.transform("shape", lambda s, i: F.when(F.array_contains("crowded", i) & ~named(s, i), "*").otherwise(s))
    templates = shapes.join(crowded, "host", "left").withColumn(
        "template", F.when(F.col("crowded").isNull(), F.col("shape")).otherwise(template))

    # Every node on the way from the host to the template.
    nodes = templates.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("template")))).withColumn(
        "node", F.slice("template", 1, F.col("depth")))
    counted = nodes.groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("pages", "labels", "blocked")])
    # A parent has few children, as crowded places have one template.
    pages, blocked = F.col("pages").cast("double"), F.col("blocked") + BASE * (F.col("pages") - F.col("labels"))
    depth = F.size("node")
    siblings = counted.where("labels > 0").groupBy(
        "host", depth.alias("depth"), F.slice("node", F.lit(1), F.greatest(depth - 1, F.lit(0))).alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct((blocked / pages).alias("share"), "node", pages.alias("pages"),
                                             blocked.alias("blocked")))).alias("siblings"))
    groups = siblings.select("host", F.explode(merged(F.col("siblings"))).alias("group"))
    shares = groups.select("host", F.explode("group.nodes").alias("template"), (
        (F.col("group.blocked") + BASE * PRIOR) / (F.col("group.pages") + PRIOR)).alias("share"))
    verdicts = templates.select("host", "shape", "template").join(shares, ["host", "template"], "left").fillna(BASE, "share")
    return judged.join(verdicts, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("share") > REJECT, "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), F.col("share").alias("blocked_share"))
