"""Running counts over the change topic: inserts per device type and OS, records per kind.

A micro-batch counts its own records and adds them to the totals that the batch
before it wrote, so the stream keeps no counts in its state. All totals are written
anew each time; there is one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators import cdc
from rillflow.schemas import RECORD_ID, VISITS_TOPIC
from rillflow.session import work_dir
from rillflow.sources.tables import stream_path
from rillflow.sources.topic import read_topic
from rillflow.streaming.common import batch_path, drain, latest_per_group, read_batches, start, write_batch
from rillflow.streaming.offsets import first_copies


def write_updates(rows: DataFrame, dims: list[str], name: str, sink: str, checkpoint: str,
                  trigger: str | None = "availableNow") -> StreamingQuery:
    """Count a stream's rows per group, and emit each micro-batch's changed groups with their new totals.

    ``sink="console"`` prints them untruncated; any other value is a folder that
    receives one sub-folder per batch id, so a retried batch replaces its own output.
    All groups' totals are kept beside the checkpoint.
    """
    totals = f"{checkpoint.rstrip('/')}-totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = cdc.count_by(batch, dims, name).withColumn("changed", F.lit(True))
        if batch_id > 0:
            before = spark.read.parquet(batch_path(totals, batch_id - 1)).withColumn("changed", F.lit(False))
            counts = counts.unionByName(before)
        write_batch(counts.groupBy(*dims).agg(F.sum(name).alias(name), F.bool_or("changed").alias("changed")),
                    totals, batch_id)
        changed = spark.read.parquet(batch_path(totals, batch_id)).where("changed").drop("changed")
        if sink == "console":
            changed.show(changed.count(), truncate=False)
        else:
            write_batch(changed, sink, batch_id)

    return start(rows.writeStream.foreachBatch(add), checkpoint, trigger)


def start_insert_counter(spark: SparkSession, source: str, checkpoint: str, sink: str,
                         topic: str = VISITS_TOPIC, dims=("device_type", "device_os"), fmt: str = "parquet",
                         max_files: int | None = None, dedupe_copies: bool | None = None,
                         trigger: str | None = "availableNow") -> StreamingQuery:
    """Running insert counts per ``dims`` of the after image, from the topic's earliest offset.

    A restart resumes after the last committed batch without recounting, and totals
    never expire. A broker never stores two records at one offset, but a dump may:
    there, copies are dropped (``dedupe_copies``) with a bit of state per record.
    """
    records = read_topic(spark, source, topic, streaming=True, fmt=fmt, max_files=max_files)
    inserts = cdc.filter_ops(cdc.parse_envelope(records)).select(*RECORD_ID, *dims)
    if dedupe_copies if dedupe_copies is not None else fmt != "kafka":
        inserts = first_copies(inserts)
    return write_updates(inserts, list(dims), "n_inserts", sink, checkpoint, trigger)


def running_totals(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals from an update sink: each group's newest row. Updates are never summed."""
    return latest_per_group(read_batches(spark, sink, schema), keys)


def insert_counter_stream(spark: SparkSession, root: str, topic: str = VISITS_TOPIC,
                          dims=("device_type", "device_os"), checkpoint: str | None = None,
                          sink: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drain the change topic through the running insert counter and return the totals."""
    base = work_dir(spark, "insert-counter")
    sink = sink or f"{base}/updates"
    drain(start_insert_counter(spark, stream_path(root, "visit_changes"), checkpoint or f"{base}/checkpoint",
                               sink, topic, dims, max_files=max_files))
    schema = ", ".join(f"{d} string" for d in dims) + ", n_inserts bigint"
    return running_totals(spark, sink, list(dims), schema).select(*dims, "n_inserts")


def write_updates_sink(spark: SparkSession, root: str, topic: str = VISITS_TOPIC, max_files: int | None = None) -> DataFrame:
    """The update log of the insert counter: every micro-batch's changed groups with new totals."""
    base = work_dir(spark, "insert-updates")
    drain(start_insert_counter(spark, stream_path(root, "visit_changes"), f"{base}/checkpoint",
                               f"{base}/updates", topic, max_files=max_files))
    updates = read_batches(spark, f"{base}/updates", "device_type string, device_os string, n_inserts bigint")
    return updates.select(F.col("batch_id").cast("long"), "device_type", "device_os", "n_inserts")


def start_change_op_counter(spark: SparkSession, source: str, checkpoint: str, sink: str, fmt: str = "parquet",
                            max_files: int | None = None, dedupe_copies: bool | None = None,
                            trigger: str | None = "availableNow") -> StreamingQuery:
    """Running record counts per topic and kind over all change topics."""
    records = read_topic(spark, source, None, streaming=True, fmt=fmt, max_files=max_files)
    kinds = cdc.with_kind(records).select(*RECORD_ID, "kind")
    if dedupe_copies if dedupe_copies is not None else fmt != "kafka":
        kinds = first_copies(kinds)
    return write_updates(kinds, ["topic", "kind"], "n_records", sink, checkpoint, trigger)


def change_op_counts_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Drain the change topics through the per-kind counter and return the totals."""
    base = work_dir(spark, "op-counter")
    drain(start_change_op_counter(spark, stream_path(root, "visit_changes"), f"{base}/checkpoint",
                                  f"{base}/updates", max_files=max_files))
    return running_totals(spark, f"{base}/updates", ["topic", "kind"],
                          "topic string, kind string, n_records bigint").select("topic", "kind", "n_records")
