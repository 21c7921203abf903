"""Continuous archive of the change topics into a date-partitioned folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.functions.time import utc_date
from rillflow.schemas import RECORD_ID
from rillflow.session import work_dir
from rillflow.sources.tables import stream_path
from rillflow.sources.topic import read_topic
from rillflow.streaming.common import drain, start

ARCHIVE_COLUMNS = ["topic", "topic_partition", "record_offset", "record_key", "record_value", "produced_at",
                   "produced_date"]


def start_change_archive(spark: SparkSession, source: str, archive: str, checkpoint: str, fmt: str = "parquet",
                         max_files: int | None = None, dedupe_copies: bool | None = None,
                         trigger: str | None = "availableNow") -> StreamingQuery:
    """Append every record, bytes unchanged, to ``archive`` partitioned by topic and UTC date.

    The file sink commits each batch in its metadata log, so after a restart
    the checkpoint resumes at the first record not yet archived and no record
    is written twice.
    """
    records = read_topic(spark, source, None, streaming=True, fmt=fmt, max_files=max_files)
    if dedupe_copies if dedupe_copies is not None else fmt != "kafka":
        records = records.dropDuplicates(RECORD_ID)
    out = records.withColumn("produced_date", utc_date(F.col("produced_at")))
    writer = (out.writeStream.format("parquet").outputMode("append").option("path", archive)
              .partitionBy("topic", "produced_date"))
    return start(writer, checkpoint, trigger)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    df = spark.read.parquet(archive)
    return df.select(*[F.col(c).cast("date") if c == "produced_date" else F.col(c) for c in ARCHIVE_COLUMNS])


def change_topic_archive(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Drain the change topics into a fresh archive and return its contents."""
    base = work_dir(spark, "change-archive")
    drain(start_change_archive(spark, stream_path(root, "visit_changes"), f"{base}/archive",
                               f"{base}/checkpoint", max_files=max_files))
    return read_archive(spark, f"{base}/archive")
