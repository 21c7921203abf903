"""Prepare a training corpus: five stages, each on what the one before it kept.

Run it with ``run(spark, root)``, where root holds the tables documents, labels
and benchmark as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import decontaminate, jobs, mixing, near_dedup, quality, sharding
from rillflow.llm.text import materialize


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text compresses like good text."""
    model = jobs.quality_model(docs, jobs.table(spark, root, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("text"))
    return quality.score_quality(rows, model).filter(F.col("score") >= jobs.GOOD).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to 5 % or more."""
    return decontaminate.without_contaminated(docs, jobs.table(spark, root, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, **jobs.MIX)


def sharded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix in random order, with each document's shard and its slot there."""
    return sharding.write_shards(docs, jobs.SHARDS, stored=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents; each one's result is written before the next reads it."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
