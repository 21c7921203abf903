"""Batch jobs over the lines of fallback spool files (``spool_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import ordering as O
from rillflow.operators import spool as S
from rillflow.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_lines(read_table(spark, root, "spool_lines"))


def spool_read(spark: SparkSession, root: str) -> DataFrame:
    """Every spool line as key and value, corrupt lines flagged instead of passed on as nulls."""
    return _lines(spark, root).select("spool_file", "line_no", "topic", "file_mtime", "event_key", "value",
                                      "corrupt")


def spool_corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be replayed, verbatim, with the reason."""
    return _lines(spark, root).where(F.col("corrupt")).select("spool_file", "line_no", "topic", "reason", "line")


def extract_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines with the value's integral ``time`` lifted out; the value stays verbatim."""
    valid = S.with_event_time(_lines(spark, root).where(~F.col("corrupt")))
    return valid.select("spool_file", "line_no", "event_key", "event_time", "value")


def spool_backlog_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: files, lines, valid lines, distinct keys and the file time range awaiting replay."""
    lines = _lines(spark, root)
    return (lines.groupBy("topic")
            .agg(F.count_distinct("spool_file").alias("n_files"), F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(~F.col("corrupt")).alias("n_valid_lines"),
                 F.count_distinct("event_key").alias("n_keys"),
                 F.min("file_mtime").alias("oldest_mtime"), F.max("file_mtime").alias("newest_mtime")))


def replay_order(spark: SparkSession, root: str) -> DataFrame:
    """The whole spool as one batch: each key's lines ranked by event time (nulls first)."""
    valid = S.with_event_time(_lines(spark, root).where(~F.col("corrupt")))
    ranked = S.replay_rank(valid)
    return ranked.select("spool_file", "line_no", "topic", "event_key", "event_time", "rank")


def partition_by_key(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Valid spool lines hash-partitioned on their key into ``n`` partitions, sorted for replay.

    Adds ``partition``, the Spark partition that holds the line: every key
    sits in exactly one.
    """
    valid = S.with_event_time(_lines(spark, root).where(~F.col("corrupt")))
    placed = O.order_for_replay(O.partition_by_key(valid, "event_key", n))
    return placed.select("spool_file", "line_no", "topic", "event_key", "event_time", "value",
                         F.spark_partition_id().alias("partition"))


def replay_plan(spark: SparkSession, root: str, max_files: int = 100) -> DataFrame:
    """Replay batches and per-batch ranks for the whole spool, computed as one batch job.

    Each topic's files are taken in (file_mtime, spool_file) order, ``max_files``
    per batch; within a batch each key's lines are ranked by event time. This
    is the order the streaming replay publishes in.
    """
    lines = S.replay_batches(_lines(spark, root), max_files)
    valid = S.with_event_time(lines.where(~F.col("corrupt")))
    ranked = S.replay_rank(valid, keys=("topic", "event_key", "batch_no"))
    return ranked.select("spool_file", "line_no", "topic", "event_key", "value", "event_time", "batch_no", "rank")
