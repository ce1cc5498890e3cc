"""Toxicity scores from a linear classifier that is regularised by counterfactuals.

Features are a text's words and their beginnings of 4 to 8 letters, lower-cased; a few
thousand that tell the classes apart are chosen by Spark over the labelled rows. Naming a
group of people is not toxic, yet such terms are common in toxic text. So every labelled
text with an identity term is also taken with the term swapped for others of its kind, and
training penalises the square of the change in score. That drives the terms' weights
together and lowers false positives on neutral mentions.

Training uses at most ``MOST_LABELLED`` labelled documents, chosen by a hash; scoring covers
every row and whole texts. A null, empty or wordless text has no features and gets the score
of the intercept. Rows with a null id are scored and never used for training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.scratch import give_back, stored
from mallsense.llm.word_hashes import small

MOST_LABELLED = 20_000
MOST_FEATURES = 3_000
#: Kinds of identity terms; those of one kind are swapped for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"], ["woman", "man", "girl", "boy"],
    ["black", "white", "asian", "latino", "arab"], ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["immigrants", "refugees", "foreigners", "natives"], ["old", "young", "blind", "deaf", "disabled"],
]
SPARSITY, COUNTERFACTUAL = 0.001, 1.0
_LETTERS = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> set[str]:
    """A lower-case word's own feature and those of its beginnings, marked by a hyphen."""
    return {word, *(word[:n] + "-" for n in range(4, min(8, len(word)) + 1))}


@dataclass
class Classifier:
    """Weights by feature, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def __post_init__(self):
        self.seen: dict[str, tuple[str, ...]] = {}

    def found(self, text: str) -> set[str]:
        """The classifier's features that ``text`` has."""
        out: set[str] = set()
        if len(self.seen) > 200_000:
            self.seen.clear()
        for piece in set(text.lower().replace("\n", " ").split(" ")):
            own = self.seen.get(piece)
            if own is None:
                own = self.seen[piece] = tuple(
                    f for word in _LETTERS.findall(piece) for f in features_of(word) if f in self.weights)
            if own:
                out.update(own)
        return out

    def score(self, text: str) -> float:
        z = self.intercept + sum(map(self.weights.__getitem__, sorted(self.found(text))))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def swapped(features: set[str]) -> list[set[str]]:
    """``features`` with each identity term exchanged for every other one of its kind."""
    out = []
    for kind in IDENTITY_TERMS:
        for term in features.intersection(kind):
            rest = features - features_of(term)
            out += [rest | features_of(other) for other in kind if other != term]
    return out


def fit(rows: list[tuple[set[str], int]], names: list[str]) -> Classifier:
    """Logistic regression by proximal gradient steps, sparse and with the counterfactual penalty."""
    place = {name: i for i, name in enumerate(names)}

    def matrix(sets: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        pairs = [(i, place[f]) for i, s in enumerate(sets) for f in sorted(s) if f in place]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    def apply(at: tuple, w: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(at[0], w[at[1]], n)

    def back(at: tuple, x: np.ndarray) -> np.ndarray:
        return np.bincount(at[1], x[at[0]], len(names))

    features, y = [f for f, _ in rows], np.array([label for _, label in rows], float)
    twins = [(f, other) for f in features for other in swapped(f)]
    x, a, b = matrix(features), matrix([f for f, _ in twins]), matrix([f for _, f in twins])
    n, m = len(rows), len(twins)
    w, momentum, bias, bias_momentum = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    if not n or y.min() == y.max():
        return Classifier({}, 5.0 if n and y[0] else -5.0)  # one class only: nothing to tell apart

    def slope_of(v: np.ndarray, residual: np.ndarray) -> np.ndarray:
        slope = back(x, residual) / n
        if m:
            change = apply(a, v, m) - apply(b, v, m)
            slope += 2 * COUNTERFACTUAL * (back(a, change) - back(b, change)) / max(n, m)
        return slope

    curve = np.ones(len(names))
    for _ in range(30):  # the steepest direction bounds the step
        curve = slope_of(curve / np.linalg.norm(curve), apply(x, curve / np.linalg.norm(curve), n) / 4)
    step = 1 / (1.2 * np.linalg.norm(curve) + 0.5)
    old_w, old_bias = w, bias
    for k in range(1, 401):
        momentum, bias_momentum = w + (k - 1) / (k + 2) * (w - old_w), bias + (k - 1) / (k + 2) * (bias - old_bias)
        old_w, old_bias = w, bias
        error = 1 / (1 + np.exp(-(apply(x, momentum, n) + bias_momentum))) - y
        w = momentum - step * slope_of(momentum, error)
        w = np.sign(w) * np.maximum(np.abs(w) - step * SPARSITY, 0)
        bias = bias_momentum - step * error.mean()
    return Classifier({name: float(v) for name, v in zip(names, w) if v}, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1)."""
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 200):
            found = [sorted({f for w in set(_LETTERS.findall((t.as_py() or "").lower())) for f in features_of(w)})
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "features"])

    # The labels are at most MOST_LABELLED small rows, so they can go to every task.
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        featured, "toxic int, features array<string>"), "labelled")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    evidence = F.abs(odds) * F.sqrt(F.col("t") + F.col("c") * toxic / max(clean, 1))
    names = [r["feature"] for r in counts.where((F.col("t") + F.col("c") >= 3) & (F.abs(odds) > 1)).orderBy(
        F.desc(evidence), "feature").limit(MOST_FEATURES).select("feature").collect()]
    terms = {f for kind in IDENTITY_TERMS for term in kind for f in features_of(term)}
    names = sorted({*names, *terms})
    kept = rows.select("toxic", F.array_intersect("features", F.array(*map(F.lit, names))).alias("features"))
    return fit([(set(r["features"]), r["toxic"]) for r in kept.orderBy("toxic", "features").collect()], names)


def score_texts(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): score and predicted (1 from a score of 0.5)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [classifier.score(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below 0.5, with all their columns."""
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([classifier.score(t.as_py() or "") < 0.5 for t in batch.column(place)], pa.bool_()))
        classifier.seen.clear()
        give_back()

    return docs.mapInArrow(kept, docs.schema)
