"""Keep a replica of the page-visit table current from the change stream.

What a feed does to a key is a state that merges in any order. So a micro-batch
appends only the states of the keys it changed, as plain Parquet in a folder of its
own, and the table follows from the base export and one merge per key. No
micro-batch reads or rewrites what earlier ones wrote, and the stream itself keeps
no state but its offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators import cdc
from rillflow.schemas import VISIT_COLUMNS, VISITS_TOPIC
from rillflow.session import work_dir
from rillflow.sources.tables import read_table, stream_path
from rillflow.sources.topic import read_topic
from rillflow.streaming.common import drain, start, versions, write_batch


def start_replica(spark: SparkSession, base: DataFrame, source: str, replica: str, checkpoint: str,
                  topic: str = VISITS_TOPIC, fmt: str = "parquet", max_files: int | None = None,
                  trigger: str | None = "availableNow") -> StreamingQuery:
    """Start the replica stream; ``base`` is written below ``replica`` on first start.

    A retried batch replaces its own folder, and merging a state twice changes
    nothing.
    """
    if -1 not in versions(spark, f"{replica}/base", "batch_id="):
        write_batch(base.select(*VISIT_COLUMNS).distinct(), f"{replica}/base", -1)
    records = read_topic(spark, source, topic, streaming=True, fmt=fmt, max_files=max_files)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(cdc.key_changes(cdc.decode_records(batch)), f"{replica}/changes", batch_id)

    return start(records.writeStream.foreachBatch(append), checkpoint, trigger)


def read_replica(spark: SparkSession, replica: str) -> DataFrame:
    """The table as of the last micro-batch."""
    base = spark.read.parquet(f"{replica}/base").select(*VISIT_COLUMNS)
    if not versions(spark, f"{replica}/changes", "batch_id="):
        return base
    changes = cdc.merge_key_changes(spark.read.parquet(f"{replica}/changes").drop("batch_id"))
    return cdc.with_images(base, cdc.final_images(changes))


def change_feed_to_table_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Start a replica from the earlier export, drain the change topic into it, return the replica."""
    base_dir = work_dir(spark, "visits-replica")
    replica = f"{base_dir}/table"
    drain(start_replica(spark, read_table(spark, root, "visit_dump_old"), stream_path(root, "visit_changes"),
                        replica, f"{base_dir}/checkpoint", max_files=max_files))
    return read_replica(spark, replica)
