"""Turns a folder's documents into token ids for training, stage by stage.

Each stage is (name, function of (spark, docs, folder)); its result is written as Parquet
and read back as the documents of the next one. All stages but the last keep the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallsense.llm import byte_pairs, jaccard_join, mixing, queries, repetition, toxicity
from mallsense.llm.scratch import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return repetition.keep_unrepetitive(docs)


def civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, doesn't hold for toxic."""
    labels = queries.table(spark, folder, "labels").where(~queries.held_out("doc_id"))
    return toxicity.keep_civil(docs, toxicity.train(docs, labels))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.repeat_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return byte_pairs.round_trip(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [("quality rules", quality_rules), ("toxicity", civil), ("near-duplicates", distinct),
          ("source mix", mixed), ("byte-pair encoding", encoded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
