"""Mixing sources to target weights by dependent rounding.

Every source has a target number of words, so each of its documents is due a number of
copies that is rarely whole. Pivotal rounding settles the fractions two at a time: mass,
weighed by the documents' sizes, moves from one to the other until one of them is whole,
with chances that leave every expectation as it was. The words of the source thus stay as
they are, up to the one fraction that remains, which goes to the nearer whole number.

That may be a fraction of a huge document. Documents are therefore settled in steps, those with
the largest part of their source's target first, and the others are due what those leave.

The documents of a source are dealt to groups by a hash, a large source to many. Each group
leaves one fraction at most; those are rounded again in groups of ``FAN``, and so on up to
one for each source. The dealing depends on the documents alone, so reruns agree.

Without a size a document has no words to give and its fraction is dropped. Null sources are
one source, the last; rows with equal or null ids are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mallsense.llm.scratch import stored

WEIGHTS = (1, 2, 3)
#: A source gives at most this many times its own words.
MOST = 3
#: The steps: documents with more than an eighth of the target, then those above these parts, then all.
LARGE = (8, 64, 512, None)
GROUP = 10_000
FAN = 64


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame) -> DataFrame:
    """Per source of ``docs`` (source, size): source_size, target and its number of groups.

    Sources weigh 1, 2, 3, repeating, by code point. What one cannot give is shared by the
    others, so there is a level up to which all are filled in proportion to their weights.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    most = (MOST * F.col("source_size")).cast("double")
    all_ = Window.partitionBy()
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    filled = F.sum("most").over(by_fill) - F.col("most")
    unfilled = F.sum("weight").over(all_) - F.sum("weight").over(by_fill) + F.col("weight")
    levels = sources.withColumns({"weight": weight, "most": most}).withColumn(
        "full_at", F.col("most") / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(all_) - filled) / unfilled)
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(all_)
    target = F.least("most", F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"),
                         F.ceil(F.col("n_docs") / GROUP).alias("n_groups"))


def settle(p: float, a: float, q: float, b: float, chance: float) -> tuple[float, float]:
    """New fractions for two documents of sizes ``a`` and ``b`` with fractions ``p`` and ``q``; one is whole."""
    up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
    if chance * (up + down) < down:
        return (1.0, q - up / b) if (1 - p) * a <= q * b else (p + up / a, 0.0)
    return (0.0, q + down / b) if p * a <= (1 - q) * b else (p - down / a, 1.0)


def _rounded(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """``rows`` with the fractions of each (source, part) settled but for one; with ``last``, all of them."""

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, p, size = None, None, 0.0, 0  # ``held``: the row whose fraction is open

        def out(batch: pa.RecordBatch, extra: np.ndarray, open_: list) -> pa.RecordBatch:
            copies = pa.array(batch["copies"].to_numpy() + extra, pa.int32())
            names = batch.schema.names
            columns = [copies if n == "copies" else pa.array(open_, pa.float64()) if n == "fraction" else batch[n]
                       for n in names]
            return pa.RecordBatch.from_arrays(columns, names)

        def close() -> pa.RecordBatch:
            if last:
                return out(held, np.array([int(p >= 0.5)]), [None])
            return out(held, np.zeros(1, np.int64), [p])

        for batch in batches:
            n = batch.num_rows
            extra, ready, at = np.zeros(n, np.int64), np.ones(n, bool), -1  # ``at``: the open row, if it is in this batch
            columns = (batch[c].to_pylist() for c in ("source", "part", "size", "fraction"))
            for i, (source, part, b, q) in enumerate(zip(*columns)):
                if (source, part) != group:
                    if at >= 0:
                        held = batch.slice(at, 1)
                        ready[at] = False
                    if held is not None:
                        yield close()
                    group, held, at = (source, part), None, -1
                    chances = np.random.default_rng([seed, part, *(source or "\0").encode()])
                if not q or not b:
                    continue
                if held is None and at < 0:
                    at, p, size = i, q, b
                    continue
                p, q = settle(p, size, q, b, chances.random())
                if 1e-9 < p < 1 - 1e-9:
                    extra[i] = round(q)
                    continue
                if at >= 0:
                    extra[at] = round(p)
                else:
                    yield out(held, np.array([round(p)]), [None])
                    held = None
                if 1e-9 < q < 1 - 1e-9:
                    at, p, size = i, q, b
                else:
                    extra[i], at = round(q), -1
            if at >= 0:
                held = batch.slice(at, 1)
                ready[at] = False
            yield out(batch, extra, [None] * n).filter(pa.array(ready))
        if held is not None:
            yield close()

    # Large documents first: the fraction that stays open is then a small one.
    order = ["source", "part", F.desc("size"), F.xxhash64("doc_id"), "doc_id"]
    return rows.repartition("source", "part").sortWithinPartitions(*order).mapInArrow(
        rounded, StructType([StructField(f.name, f.dataType) for f in rows.schema]))


def _settled(rows: DataFrame, due: Column, seed: int) -> DataFrame:
    """``rows`` with ``copies``, of which each source's words are ``due`` times its own, up to a part of one document."""
    whole = F.floor(due + 1e-9)
    rows = rows.withColumns({
        "copies": whole.cast("int"), "fraction": F.greatest(due - whole, F.lit(0.0)),
        "part": F.pmod(F.xxhash64("doc_id", "size"), "n_groups")})
    groups = rows.agg(F.max("n_groups")).first()[0] or 1
    rounds = []
    while True:
        rows = stored(_rounded(rows, seed + len(rounds), last=groups == 1), "rounded")
        rounds.append(rows.where("fraction is null"))
        if groups == 1:
            break
        groups = -(-groups // FAN)
        rows = rows.where("fraction is not null").withColumn("part", F.floor(F.col("part") / FAN))
    result = rounds[0]
    for more in rounds[1:]:
        result = result.union(more)
    return result.drop("fraction", "part")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source."""
    few = sources.count() <= 10_000
    return rows.join(F.broadcast(sources) if few else sources, rows["source"].eqNullSafe(sources["source"]), "left").drop(
        sources["source"])


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, source, size and any others) with source_size, target and ``copies``, 0 to 3."""
    rows = _with_source(docs, stored(source_targets(docs), "targets"))
    done = None
    for step, share in enumerate(LARGE):
        size = F.coalesce("size", F.lit(0))
        now = rows.where(size * share > F.col("target")) if share else rows
        given, left = F.lit(0), F.col("source_size")
        if done is not None:
            # What the larger documents of the source have given, or failed to give, changes what the others are due.
            now = now.where(size * LARGE[step - 1] <= F.col("target"))
            sums = done.groupBy("source").agg(F.sum("size").alias("before"), F.sum(F.col("size") * F.col("copies")).alias("given"))
            now = _with_source(now, stored(sums, "given"))
            given, left = F.coalesce("given", F.lit(0)), left - F.coalesce("before", F.lit(0))
        due = F.when(left > 0, (F.col("target") - given) / left).otherwise(F.lit(0.0))
        settled = _settled(now, F.least(F.greatest(due, F.lit(0.0)), F.lit(float(MOST))), seed + 100 * step).drop("given", "before")
        done = settled if done is None else done.union(settled)
    return done.drop("n_groups")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id, source, text) mixed: each row as often as the mix takes it, or not at all.

    Only sizes are dealt and rounded; texts meet their number of copies in one join. Rows of
    equal id, source and text count as one document of their joint size, so all are taken equally often.
    """
    same = F.struct("doc_id", "source", F.xxhash64("text").alias("text")).alias("same")  # nulls in a struct are equal
    sizes = docs.select(same, "doc_id", "source", n_words(F.col("text")).alias("size")).groupBy(
        "same", "doc_id", "source").agg(F.sum("size").alias("size"))
    copies = mix_sources(stored(sizes, "sizes")).where("copies > 0").select("same", "copies")
    return docs.select(same, F.struct("*").alias("row")).join(copies, "same").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
