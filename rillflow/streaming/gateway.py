"""The ingestion gateway as streams: publish at once, and judge a request when its acks have been read.

Neither stream relies on the order in which requests and acks arrive, nor on the
clock. Every micro-batch of requests is held as a table. It is settled, once, when
the acks read so far reach past the gateway's wait for all of its requests, or when
a finite input has been read completely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.functions.time import utc_date
from rillflow.operators import delivery as D
from rillflow.session import work_dir
from rillflow.sources.spool import write_spool
from rillflow.sources.tables import stream_table
from rillflow.sources.topic import to_topic_columns
from rillflow.streaming.common import batch_path, drain, read_batches, start, versions, write_batch

REPORT_DDL = ("request_id string, route string, success boolean, failed_count bigint, total_count bigint, "
              "failed array<struct<key:string,payload:string>>, n_spooled bigint")
FAILED_DDL = "request_id string, id string, event_key string, pos int, payload string"
ACK_DDL = "request_id string, id string, acked_at timestamp"
SECOND, DAY = 1_000_000, 86_400_000_000


class AckLog:
    """The acks that a stream has received, kept by day below ``base``, and how far it has read.

    A broker acknowledges each topic partition's messages in order, but for
    ``disorder_seconds``. So the log has been read up to the newest ack of the
    partition that is furthest behind. Partitions that are ``idle_seconds`` behind
    the newest ack of all count as silent and hold nothing up.
    """

    def __init__(self, spark: SparkSession, base: str, disorder_seconds: float = 0, idle_seconds: float = 3600):
        self.spark, self.base, self.disorder, self.idle = spark, base, disorder_seconds, idle_seconds

    def keep(self, acks: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch of acks, and each partition's newest one."""
        path = batch_path(f"{self.base}/acks", batch_id)
        rows = acks.select("request_id", "id", "acked_at", "topic", "topic_partition",
                           utc_date(F.col("acked_at")).alias("day"))
        rows.write.mode("overwrite").partitionBy("day").parquet(path)
        newest = acks.groupBy("topic", "topic_partition").agg(F.max(F.unix_micros("acked_at")).alias("newest"))
        write_batch(newest, f"{self.base}/ack-progress", batch_id)

    def start(self, acks: DataFrame, trigger: str | None = "availableNow") -> StreamingQuery:
        """Keep every ack of a stream."""
        return start(acks.writeStream.foreachBatch(self.keep), f"{self.base}/checkpoint-acks", trigger)

    def read_up_to(self) -> int | None:
        """The time, in epoch microseconds, up to which all acks have been read; none before the first ack."""
        newest = (read_batches(self.spark, f"{self.base}/ack-progress", "topic string, topic_partition int, newest bigint")
                  .groupBy("topic", "topic_partition").agg(F.max("newest").alias("newest")))
        ends = newest.agg(F.max("newest").alias("most"), F.collect_list("newest").alias("all")).first()
        if ends["most"] is None:
            return None
        return min(t for t in ends["all"] if t >= ends["most"] - self.idle * SECOND) - int(self.disorder * SECOND)

    def received(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """The acks received so far: all, or those of the days from ``first`` to ``last`` (epoch microseconds)."""
        acks = read_batches(self.spark, f"{self.base}/acks", f"{ACK_DDL}, topic string, topic_partition int, day date")
        if first is not None:
            acks = acks.where(F.col("day").between(F.date_from_unix_date(F.lit(first // DAY)),
                                                   F.date_from_unix_date(F.lit(last // DAY))))
        return acks.select("request_id", "id", "acked_at")


class HeldRequests:
    """A stream's unpacked requests below ``base``, held batch by batch until they are settled.

    ``settle_batch(unpacked, acks, base, batch_id)`` writes the outcome of the held
    batches up to ``batch_id``, last of all its folder of that id below
    ``base/outcome``: by this a restart knows what is settled. Batches are settled in
    their order, so a batch is never settled twice, and a settlement that broke off
    is written anew.
    """

    def __init__(self, spark: SparkSession, base: str, outcome: str,
                 settle_batch: Callable[[DataFrame, DataFrame, str, int], None]):
        self.spark, self.base, self.settle_batch = spark, base, settle_batch
        self.settled = max(versions(spark, f"{base}/{outcome}", "batch_id="), default=-1)

    def hold(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Unpack the requests of a micro-batch, keep them, and return them as kept."""
        write_batch(D.unpack_requests(requests), f"{self.base}/held", batch_id)
        return self.spark.read.parquet(batch_path(f"{self.base}/held", batch_id))

    def settle(self, acks: AckLog, complete: bool = False, skew_days: int = 1) -> None:
        """Settle the batches whose acks have been read; all batches if both inputs are ``complete``.

        Before that, only acks from ``skew_days`` before a batch's first request on are
        read, the most by which a broker's clock may be behind the gateway's.
        """
        at = F.unix_micros("received_at")
        held = (read_batches(self.spark, f"{self.base}/held", "received_at timestamp")
                .where(F.col("batch_id") > self.settled).groupBy("batch_id")
                .agg(F.min(at).alias("first"), F.max(at).alias("last")).orderBy("batch_id").collect())
        mark, due = None if complete else acks.read_up_to(), []
        for batch in held:
            if not complete and (mark is None or batch["last"] + D.ACK_WAIT_SECONDS * SECOND >= mark):
                break
            due.append(batch)
        if not due:
            return
        days = () if complete else (min(b["first"] for b in due) - skew_days * DAY,
                                    max(b["last"] for b in due) + D.ACK_WAIT_SECONDS * SECOND)
        rows = self.spark.read.parquet(*[batch_path(f"{self.base}/held", b["batch_id"]) for b in due])
        self.settle_batch(rows, acks.received(*days), self.base, due[-1]["batch_id"])
        self.settled = due[-1]["batch_id"]


def late_acks(failed: DataFrame, acks: DataFrame, requests: DataFrame) -> DataFrame:
    """Acks within the wait whose message had been reported as failed before they came in.

    ``failed`` holds the settled failures. A reported failure is never taken back;
    these rows tell which messages did arrive.
    """
    entries = failed.join(requests.select("request_id", "received_at").distinct(), "request_id")
    a = acks.select("request_id", "id", "acked_at").distinct()
    return a.join(entries, D.counted_acks(entries, a), "left_semi")


# --- the fallback endpoint ---------------------------------------------------------------------------

def settle_reports(unpacked: DataFrame, acks: DataFrame, base: str, batch_id: int) -> None:
    """Spool what could not be delivered and write each request's report."""
    rep = D.reports(unpacked, acks).cache()
    write_spool(D.spooled_rows(rep), batch_path(f"{base}/spool", batch_id), mode="overwrite")
    write_batch(D.fallback_report(rep), f"{base}/reports", batch_id)
    rep.unpersist()


def start_gateway_stream(requests: DataFrame, acks: AckLog, held: HeldRequests,
                         trigger: str | None = "availableNow") -> StreamingQuery:
    """Run the fallback endpoint continuously over a request stream.

    Each micro-batch's messages are published and its rejects written at once,
    below ``held.base``. Reports and spool files follow when the acks that can count
    have been read; ``acks`` is filled by a stream of its own (:meth:`AckLog.start`).
    Every output has a folder per batch id, so a retried batch replaces what it wrote
    before. Repeated requests are dropped by request id; the state keeps one id per
    request. A finite input is settled after both streams have ended, by
    ``held.settle(acks, complete=True)``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        unpacked = held.hold(batch, batch_id)
        published = to_topic_columns(D.published_rows(unpacked))
        published.write.mode("overwrite").partitionBy("topic").parquet(
            batch_path(f"{held.base}/published", batch_id))
        write_batch(D.rejected_rows(unpacked), f"{held.base}/rejects", batch_id)
        if trigger != "availableNow":
            held.settle(acks)

    fallback = requests.where(F.col("endpoint") == D.FALLBACK_ENDPOINT).dropDuplicates(["request_id"])
    return start(fallback.writeStream.foreachBatch(step), f"{held.base}/checkpoint-requests", trigger)


def gateway_ingest_stream(spark: SparkSession, root: str, max_files: int | None = None,
                          base: str | None = None) -> DataFrame:
    """Drain requests and acks through the streaming fallback endpoint and return the reports."""
    base = base or work_dir(spark, "gateway-stream")
    held, acks = HeldRequests(spark, base, "reports", settle_reports), AckLog(spark, base)
    running = [acks.start(stream_table(spark, root, "delivery_acks", max_files)),
               start_gateway_stream(stream_table(spark, root, "gateway_requests", max_files), acks, held)]
    for query in running:
        drain(query)
    held.settle(acks, complete=True)
    return read_batches(spark, f"{base}/reports", REPORT_DDL).drop("batch_id")


# --- reconciliation of two streams -----------------------------------------------------------------

def settle_failures(unpacked: DataFrame, acks: DataFrame, base: str, batch_id: int) -> None:
    """Write the published messages that no ack confirms."""
    entries = D.ledger(unpacked.where(F.col("route_hint") == "publish"))
    write_batch(D.failed_entries(entries, acks).select("request_id", "id", "event_key", "pos", "payload"),
                f"{base}/failed", batch_id)


def start_delivery_reconcile(requests: DataFrame, acks: DataFrame, log: AckLog, held: HeldRequests,
                             trigger: str | None = "availableNow") -> tuple[StreamingQuery, StreamingQuery]:
    """Match requests and acks, both as streams; failures go to ``held.base/failed``.

    One query keeps every ack that arrives in ``log``; the other holds requests, and
    on a live input settles them as the log goes on. Returns both.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        held.hold(batch, batch_id)
        if trigger != "availableNow":
            held.settle(log)

    once = requests.dropDuplicates(["request_id"])
    return (log.start(acks, trigger),
            start(once.writeStream.foreachBatch(step), f"{held.base}/checkpoint-requests", trigger))


def delivery_reconcile_stream(spark: SparkSession, root: str, max_files: int | None = None,
                              base: str | None = None) -> DataFrame:
    """Drain requests and acks as two streams; settle when both are read, and return every failed delivery."""
    base = base or work_dir(spark, "reconcile")
    held, log = HeldRequests(spark, base, "failed", settle_failures), AckLog(spark, base)
    for query in start_delivery_reconcile(stream_table(spark, root, "gateway_requests", max_files),
                                          stream_table(spark, root, "delivery_acks", max_files), log, held):
        drain(query)
    held.settle(log, complete=True)
    return read_batches(spark, f"{base}/failed", FAILED_DDL).drop("batch_id")
