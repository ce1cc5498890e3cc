"""Connected components of a link table, by repeated shortening of its paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.scratch import stored


def _towards_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and itself, to the least of them all.

    The least neighbour is an aggregate joined back on the node, so a node with very many
    links needs no task of its own.
    """
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    links = pairs.join(least, "a")
    if larger_only:
        links = links.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = links.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return links.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's least node, for all nodes of ``links`` (columns a, b).

    Nodes are long integers; a link counts in both directions. Null ends and links of a
    node with itself are left out, so an isolated node has no row.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_towards_least(_towards_least(both, True), False), "links")
        # Unchanged when every link already points to a least node: the sums over all links agree.
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        seen = now
