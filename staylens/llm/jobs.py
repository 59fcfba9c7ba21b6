"""The training-data operators applied to the tables of a data folder.

Every job is a function of (spark, data_dir) that reads whole tables. Tokenizer
files come from ``tokenizer_dir``, which the environment variable TOKENIZER_DIR
names by default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    byte_bpe, divergence, exact_dedup, fuzzy_lines, maxent, neighbours, packing, repeated_passages, simhash, toxicity,
    whitening)
from staylens.llm import token_counts as counts
from staylens.llm.columns import unused

TOKEN_LIMIT = 4096
SEPARATOR = 0


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and which exceed the context of 4,096."""
    found = counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document; a seventh of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    return maxent.score(docs, F.crc32(docs["doc_id"].cast("string")) % 7 == 2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with an identical text."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents"))


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    vocabulary = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), SEPARATOR)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        documents=docs.count())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document, with its group of near-equal lines and whether it stays."""
    return fuzzy_lines.mark_lines(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, by inner product."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its four leading whitened components."""
    found = whitening.whiten_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages of 20, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the fifth of them that is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` does not call toxic."""
    score = unused(docs, "_score")
    return toxicity.with_toxicity(docs, toxicity.train(docs, labels), score_col=score).where(F.col(score) < 0.5).drop(score)
