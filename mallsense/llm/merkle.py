"""Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

Every document is a leaf. The leaves of a group (such as a language) stand in order of their
ids, every ``FAN`` neighbours have one parent, and so on up to the group's root; the roots of
the groups are the leaves of one more tree. A document's proof is the digests beside its way
to the root: with them, and without the other documents, anyone can tell whether it changed.

No leaf is sorted to find its place. The ids of a group form a bitmap, of which only words
with a bit are kept, and a directory has the number of bits before each word. A leaf's place
is the number of bits before its own. Nodes then meet by their place alone: ``FAN`` x ``FAN``
of them fill the slots of one array, which gives two levels at once.

A null group is one of its own and comes first; a null id comes before all others. Ids are
meant to be unique in a group. Of unlike documents that share one, the least digest enters the
tree and the others don't verify; equal documents share a leaf and all do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallsense.functions.ranking import global_row_number
from mallsense.llm.scratch import stored

FAN = 8
#: Bits of an id within a word, and of the four levels of the directory above it.
WORD, LEVELS = 6, (10, 16, 16, 16)


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts after one another."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows read alike; a null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, ...) with ``place``, their number in the tree, and ``total``, the tree's number of ids."""
    word, bit = F.shiftright("id", WORD), F.col("id").bitwiseAND(F.lit(2**WORD - 1)).cast("int")
    leaves = leaves.withColumn("word", word)
    words = stored(leaves.groupBy("tree", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
                                                      .alias("bits")), "bitmap")
    level, levels = words.select("tree", F.col("word").alias("node"), F.bit_count("bits").cast("long").alias("n")), []
    for bits in LEVELS:
        up = F.shiftright("node", bits) if len(levels) < len(LEVELS) - 1 else F.lit(0).cast("long")
        level = level.withColumn("up", up)
        order = Window.partitionBy("tree", "up").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        levels.append(level.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0))))
        level = level.groupBy("tree", F.col("up").alias("node")).agg(F.sum("n").alias("n"))
    before = level.select("tree", F.col("node").alias("up"), F.col("n").alias("total"), F.lit(0).alias("above"))
    for level in reversed(levels):
        before = level.join(before, ["tree", "up"]).select(
            "tree", F.col("node").alias("up"), "total", (F.col("before") + F.col("above")).alias("above"))
    found = leaves.join(words.join(before.withColumnRenamed("up", "word"), ["tree", "word"]), ["tree", "word"])
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    return found.withColumn("place", F.col("above") + F.bit_count(F.col("bits").bitwiseAND(lower))).drop(
        "word", "bits", "above")


def _beside(nodes: str, place: Column) -> Column:
    """The digests before and after a node among its parent's others."""
    own = (place % FAN).cast("int")
    first = (place - own).cast("int") + 1
    return F.struct(F.array_join(F.slice(nodes, first, own), "").alias("left"),
                    F.array_join(F.slice(nodes, first + own + 1, F.lit(FAN - 1) - own), "").alias("right"))


def _tiers(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of nodes from the leaves to the roots, and the roots; ``most`` is the largest tree's size.

    ``nodes`` has tree, place, hash and total. An array's ``low`` holds its nodes and ``high``
    their parents; a tree ends with the level that has a single node.
    """
    tiers = []
    while True:
        slots = nodes.groupBy("tree", F.shiftright("place", 6).alias("place"), "total").agg(
            F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"].alias("low"))
        parents = F.transform(F.sequence(F.lit(0), F.floor((F.size("low") - 1) / FAN).cast("int")),
                              lambda i: digest(F.array_join(F.slice("low", i * FAN + 1, FAN), "")))
        tiers.append(stored(slots.withColumn("high", F.when(F.col("total") > 1, parents)), "merkle-tier"))
        node = (F.when(F.col("total") > FAN, digest(F.array_join("high", "")))
                .when(F.col("total") > 1, F.col("high")[0]).otherwise(F.col("low")[0]))
        nodes = tiers[-1].select("tree", "place", node.alias("hash"), F.ceil(F.col("total") / FAN**2).alias("total"))
        most = -(-most // FAN**2)
        if most <= 1:
            return tiers, nodes


def _path(place: Column) -> Column:
    """What stands beside a node of a tier on the way up, the tier's own part first."""
    own = F.filter(F.array(F.when(F.col("total") > 1, _beside("low", place)),
                           F.when(F.col("total") > FAN, _beside("high", F.floor(place / FAN)))), lambda x: x.isNotNull())
    return F.concat(own, F.col("path"))


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier with ``path``, from its arrays to the root, given ``above`` (tree, path, ...) of the roots."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers[1:]):
        inner = tier.join(above, ["tree", "place"])
        within = inner.select("*", F.posexplode("low").alias("own", "_")).drop("_")
        above = within.select("tree", (F.col("place") * FAN**2 + F.col("own")).alias("place"),
                              _path(F.col("own")).alias("path"), *[c for c in above.columns if c not in ("tree", "place", "path")])
    return tiers[0].join(above, ["tree", "place"])


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, leaf, others) with subroot, root and ``path``, the digests beside each level.

    ``path`` is an array of (left, right), lowest level first; either is empty at an end.
    """
    # A group's name as a tree: never null, and in the same order.
    keyed = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))).withColumn(
        "id", F.coalesce(F.col("id").cast("long"), F.lit(-2**63).cast("long")))
    placed = stored(_places(keyed), "merkle-leaves")
    nodes = placed.groupBy("tree", "place", "total").agg(F.min("leaf").alias("hash"))
    tiers, roots = _tiers(nodes, placed.agg(F.max("total")).first()[0] or 0)
    groups = roots.count()
    named = stored(global_row_number(roots.select(F.col("tree").alias("name"), "hash"), [F.col("name").asc()], "place"), "merkle-roots")
    over, root = _tiers(named.select(F.lit("").alias("tree"), (F.col("place") - 1).cast("long").alias("place"), "hash",
                                     F.lit(groups).cast("long").alias("total")), groups)
    top = _descend(over, root.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                                     F.col("hash").alias("root")))
    subroots = named.withColumn("at", F.col("place").cast("long") - 1).drop("place").join(
        top.withColumnRenamed("place", "slots"), F.shiftright("at", 6) == F.col("slots")).select(
        F.col("name").alias("tree"), _path(F.col("at") % FAN**2).alias("path"), F.col("hash").alias("subroot"), "root")
    arrays = _descend(tiers, subroots).withColumnRenamed("place", "slots").drop("total")
    found = placed.withColumn("slots", F.shiftright("place", 6)).join(arrays, ["tree", "slots"])
    return found.select(*leaves.columns, "subroot", "root", _path(F.col("place") % FAN**2).alias("path"))


def fold(path: str, leaf: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof(path: str) -> Column:
    """One digest for everything beside a leaf's path, level by level."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))
