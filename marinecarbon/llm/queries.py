"""The training-data jobs over a data folder: each takes (spark, data_dir) and returns its result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marinecarbon.llm import (byte_language, cross_polytope, factorization, hash_tree, impact_search, line_quality,
                              packed_matrix, piece_encoding, repeated_passages, shingle_join, source_divergence, two_fit)
from marinecarbon.sources.tables import table_path

TOXIC_SCORE = 0.3
GOOD_SCORE = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place among 40 shards, and its shard once a 41st is added."""
    return hash_tree.place(read(spark, data_dir, "documents"), hash_tree.even_tree(40), hash_tree.even_tree(41))


def impact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors of highest inner product for every vector whose id is divisible by 100."""
    return impact_search.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.95 or more."""
    return cross_polytope.near_duplicates(read(spark, data_dir, "embeddings"), least=0.95)


def _fold(parts: int) -> Column:
    """A document's part of ``parts``, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from labelled documents outside the held-out third."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    return byte_language.predict(docs, byte_language.fit(docs, ~F.col("held_out")), ["doc_id", "held_out"])


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out quarter."""
    machine = factorization.fit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), _fold(4) != 2)
    docs = read(spark, data_dir, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    return (factorization.score(docs, machine, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def packed_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 1024 token ids with their segment bounds."""
    return packed_matrix.packed_rows(read(spark, data_dir, "documents"), capacity=1024)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_encoding.encoded_digests(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of at most 1024 ids."""
    return two_fit.pack_documents(read(spark, data_dir, "documents"), capacity=1024)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one already holds, and a digest of the rest."""
    return (repeated_passages.without_repeats(read(spark, data_dir, "documents"), ["doc_id"], window=13)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more over their 5-word shingles."""
    return shingle_join.linked_documents(read(spark, data_dir, "documents"), percent=80)


def source_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source's distance from the others of its language, and the ten terms that mark it most."""
    return source_divergence.divergence(read(spark, data_dir, "documents"), least_docs=10, top=10)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by its lines, learned from the labels outside the held-out third."""
    field = line_quality.fit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), _fold(3) != 1)
    docs = read(spark, data_dir, "documents").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    return (line_quality.score(docs, field, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
