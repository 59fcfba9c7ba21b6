"""Cleans the documents table and packs it into training sequences.

Toxic documents go first, then exact copies, then near-copies, of which one
stays; what is left is packed. Each stage reads what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import exact_dedup, jobs, simhash
from staylens.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from the labels table, accepts."""
    return jobs.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: that with the largest doc_id."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the least doc_id."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in the training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``.

    Every stage's result is written to the cluster's shared scratch folder and
    read again, so a lost executor never sends the work back past one stage.
    """
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
