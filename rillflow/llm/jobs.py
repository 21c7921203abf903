"""Corpus jobs: each applies one operator to a whole table below ``root``.

Every job takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document (or page, or finding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import (decontaminate, exact_dedup, licences, line_dedup, merkle, mixing, near_dedup, periodic_runs,
                          quality, secrets, sharding, token_files, url_filter)
from rillflow.llm.text import whole_text
from rillflow.sources.tables import table_path

#: Share of all words that a mix takes, most passes over a source, and the sources' weights in turn.
MIX = {"share": 1.5, "epochs": 2.0, "weights": (3, 1, 2)}
SHARDS = 40
#: From this score on a text counts as good.
GOOD = 0.3
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their ids, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.CompressionClassifier:
    """Learn quality from the labels that aren't held out."""
    return quality.fit_quality(documents, labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.token_digest(*token_files.write_token_files(table(spark, root, "documents"), tokenizer))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document."""
    return mixing.mix_sources(table(spark, root, "documents"), **MIX)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, and whether it counts as good."""
    documents = table(spark, root, "documents")
    model = quality_model(documents, table(spark, root, "labels"))
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every possible credential in the documents, judged by a forest that is trained for them."""
    documents, path = table(spark, root, "documents"), F.col("source")
    return secrets.scan_secrets(documents, secrets.train_on_corpus(documents, path), path)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    return decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by its url."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), shingle_words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return licences.scan_licences(table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in random order as shards, and say where each one lies."""
    return sharding.shard_digest(sharding.write_shards(table(spark, root, "documents"), SHARDS, stored=True))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop every line that ten or more documents hold, and say what is left of each document."""
    documents = table(spark, root, "documents")
    bitmaps = line_dedup.line_bitmaps(documents, min_docs=10, keep_first=False)
    return line_dedup.without_dropped_lines(documents, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(whole_text(), 256).alias("kept_sha256"))


def repetitive_texts(documents: DataFrame) -> DataFrame:
    """Summarize the periodic runs of each document, and the text that is left without the repeats."""
    found = periodic_runs.periodic_runs(documents).withColumn("top", periodic_runs.longest_run(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verified_copy(documents: DataFrame) -> DataFrame:
    """Prove for each document whether a copy's text, received_text, is the one in the manifest."""
    described = ["doc_id", "source", "lang", "n_chars"]
    rows = documents.select("doc_id", "source", merkle.row_digest(*map(F.col, [*described, "text"])).alias("leaf"),
                            merkle.row_digest(*map(F.col, [*described, "received_text"])).alias("received"))
    folded = merkle.fold(F.col("received"), F.col("proof"))
    return merkle.manifest(rows, group="source", order="doc_id").select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
