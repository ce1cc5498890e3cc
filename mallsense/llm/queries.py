"""The operators of this package over the tables of one data folder."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.llm import (byte_pairs, jaccard_join, learned_partitions, merkle, mixing, repetition, token_counts,
                           token_files, toxicity, url_templates, vector_codes, vector_forest)
from mallsense.llm.scratch import new_path, stored


def tokenizer(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token ids and report each document as read back from the files."""
    path = new_path(spark, "token-files")
    token_files.write_ids(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_ids(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests stand for the ids and the decoded text."""
    coded = byte_pairs.round_trip(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_rules(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule or template verdict on the address of every page."""
    return url_templates.judge_urls(table(spark, folder, "pages"))


def held_out(doc_id: str) -> Column:
    """One document in five, by the checksum of its id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_classifier(spark: SparkSession, folder: str) -> toxicity.Classifier:
    labels = table(spark, folder, "labels").where(~held_out("doc_id"))
    return toxicity.train(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from training."""
    scores = toxicity.score_texts(table(spark, folder, "documents"), toxicity_classifier(spark, folder))
    return scores.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    return mixing.mix_sources(stored(sizes, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of 0.95 or more."""
    return vector_forest.linked_vectors(table(spark, folder, "embeddings"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, tried on a third of them with their letters lower-cased."""
    docs = table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return merkle.digest(*map(merkle.field, (docs.doc_id, docs.source, docs.lang, docs.n_chars, text)))

    changed = F.crc32(docs.doc_id.cast("string").cast("binary")) % 3 == 0
    lowered = F.translate(docs.text, string.ascii_uppercase, string.ascii_lowercase)
    proven = merkle.prove(docs.select(docs.lang.alias("group"), docs.doc_id.alias("id"), leaf(docs.text).alias("leaf"),
                                      F.when(changed, leaf(lowered)).alias("changed"), docs.doc_id))
    folded = merkle.fold("path", F.coalesce("changed", "leaf"))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof("path").alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return learned_partitions.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    codes, books = vector_codes.encode(table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
