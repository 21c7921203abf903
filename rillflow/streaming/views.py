"""Streams over captured page views: deduplication, windowed counts, client-side batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators.clicks import BATCH_SIZE, distinct_clicks
from rillflow.operators.ordering import sequence_within
from rillflow.schemas import TABLE_SCHEMAS
from rillflow.session import work_dir
from rillflow.sources.tables import stream_table
from rillflow.streaming.common import batch_path, drain, latest_per_group, read_batches, start, write_batch

VIEW_DDL = TABLE_SCHEMAS["page_views"]
HOUR = 3_600_000_000


# --- first arrival per view id ----------------------------------------------------------------

def start_view_dedup(views: DataFrame, base: str, horizon_hours: int = 72,
                     trigger: str | None = "availableNow") -> StreamingQuery:
    """Keep each micro-batch's first arrivals below ``base``, and emit views once their resends are past.

    The stream has no state but its offsets. On a live input, views are emitted
    (:func:`emit_views`) when arrivals ``horizon_hours`` younger have been read.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(distinct_clicks(batch), f"{base}/arrivals", batch_id)
        if trigger != "availableNow":
            emit_views(batch.sparkSession, base, horizon_hours)

    return start(views.writeStream.foreachBatch(keep), f"{base}/checkpoint", trigger)


def emit_views(spark: SparkSession, base: str, horizon_hours: int = 72, complete: bool = False) -> None:
    """Write the views that are final, each once, by the earliest of its arrivals, whatever file that came in.

    Final are views that first arrived ``horizon_hours`` before the newest arrival, or
    all if the input is ``complete``. A resend that comes later than that after its
    view counts as a new one, and an arrival that is read that much too late is lost.
    Each emission has a folder of its own, and the time it reached is written after
    it; so one that broke off is written anew.
    """
    arrivals, at = read_batches(spark, f"{base}/arrivals", VIEW_DDL).drop("batch_id"), F.unix_micros("received_at")
    done = read_batches(spark, f"{base}/emitted-up-to", "time bigint").agg(F.max("time"), F.max("batch_id")).first()
    since, number = (done[0], done[1] + 1) if done[1] is not None else (None, 0)
    newest = arrivals.agg(F.max(at)).first()[0]
    if newest is None:
        return
    until = newest + 1 if complete else newest - horizon_hours * HOUR
    if since is not None and until <= since:
        return
    if since is not None:  # earlier views can't be sent again any more
        arrivals = arrivals.where(at >= since - horizon_hours * HOUR)
    final = distinct_clicks(arrivals).where(at < until)
    if since is not None:
        final = final.where(at >= since)
    write_batch(final, f"{base}/views", number)
    write_batch(spark.range(1).select(F.lit(until).alias("time")), f"{base}/emitted-up-to", number)


def view_dedup_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Drain page views through the deduplicating stream and return what it emitted."""
    base = work_dir(spark, "view-dedup")
    drain(start_view_dedup(stream_table(spark, root, "page_views", max_files), base))
    emit_views(spark, base, complete=True)
    return read_batches(spark, f"{base}/views", VIEW_DDL).drop("batch_id")


# --- windowed counts ----------------------------------------------------------------------------

def windowed_view_counts(views: DataFrame, window: str = "10 minutes", lateness: str = "30 minutes") -> DataFrame:
    """Views per link in tumbling arrival-time windows; views later than the watermark are dropped."""
    return (views.withWatermark("received_at", lateness)
            .groupBy(F.window("received_at", window).alias("w"), "link")
            .agg(F.count(F.lit(1)).alias("n_views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "link", "n_views"))


def start_windowed_view_counts(spark: SparkSession, views: DataFrame, sink: str, checkpoint: str,
                               window: str = "10 minutes", lateness: str = "30 minutes",
                               trigger: str | None = "availableNow") -> StreamingQuery:
    """Update-mode window counts; each batch's changed windows go to their own folder."""
    writer = windowed_view_counts(views, window, lateness).writeStream.outputMode("update") \
        .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id))
    return start(writer, checkpoint, trigger)


def windowed_view_counts_stream(spark: SparkSession, root: str, window: str = "10 minutes",
                                lateness: str = "30 minutes", max_files: int | None = None) -> DataFrame:
    """Drain page views through ten-minute window counts and return each window's latest count."""
    base = work_dir(spark, "view-windows")
    drain(start_windowed_view_counts(spark, stream_table(spark, root, "page_views", max_files), f"{base}/updates",
                                     f"{base}/checkpoint", window, lateness))
    updates = read_batches(spark, f"{base}/updates",
                           "window_start timestamp, window_end timestamp, link string, n_views bigint")
    return latest_per_group(updates, ["window_start", "window_end", "link"])


# --- client-side batching on a stream ------------------------------------------------------------

BUFFER_DDL = "event_key string, view_id string, batch_no bigint, pos int, flushed boolean"
WAITING_DDL = "event_key string, next_batch bigint, waiting array<struct<at:bigint,view_id:string,view_time_ms:bigint>>"


def fill_batches(clicks: DataFrame, held: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Number new clicks (event_key, view_id, view_time_ms) behind those that wait in ``held``.

    ``held`` has a row per key: next_batch, the number of its unfilled batch, and
    waiting, the clicks in it. New clicks follow in order of client time (none
    first) and id. A busy key's clicks are numbered by several tasks. Returns a row
    per click: event_key, view_id, view_time_ms, batch_no, pos, and flushed, whether
    its batch is full now.
    """
    columns = ["event_key", "at", "view_id", "view_time_ms"]
    rows = held.select("event_key", F.inline("waiting")).select(*columns).unionByName(
        clicks.select("event_key", F.lit(size).cast("long").alias("at"), "view_id", "view_time_ms"))
    order = [F.col("at"), F.col("view_time_ms").asc_nulls_first(), F.col("view_id")]
    numbered = sequence_within(rows, ["event_key"], order, name="n", total="of_key")
    place, first = F.col("n") - 1, F.coalesce("next_batch", F.lit(0))
    return numbered.join(held.select("event_key", "next_batch"), "event_key", "left").select(
        "event_key", "view_id", "view_time_ms", (first + F.floor(place / size)).cast("long").alias("batch_no"),
        (place % size).cast("int").alias("pos"), (F.floor(place / size) < F.floor(F.col("of_key") / size)).alias("flushed"))


def start_click_buffer(spark: SparkSession, views: DataFrame, sink: str, checkpoint: str, size: int = BATCH_SIZE,
                       trigger: str | None = "availableNow") -> StreamingQuery:
    """Write full batches of ``size`` clicks per key to ``sink`` as they fill.

    What is left of each key, at most ``size`` - 1 clicks, is a table beside the
    checkpoint that the next micro-batch takes up. Every micro-batch has a folder of
    its own there and in ``sink``, so a retried one replaces what it wrote.
    """
    table = f"{checkpoint.rstrip('/')}-waiting"

    def step(batch: DataFrame, batch_id: int) -> None:
        held = (spark.read.parquet(batch_path(table, batch_id - 1)) if batch_id > 0
                else spark.createDataFrame([], WAITING_DDL))
        filled = fill_batches(batch, held, size).cache()
        write_batch(filled.where("flushed").select("event_key", "view_id", "batch_no", "pos", "flushed"), sink, batch_id)
        click = F.struct(F.col("pos").cast("long").alias("at"), "view_id", "view_time_ms")
        left = filled.groupBy("event_key").agg(
            F.max(F.col("batch_no") + F.when(F.col("flushed"), 1).otherwise(0)).alias("next_batch"),
            F.array_sort(F.collect_list(F.when(~F.col("flushed"), click))).alias("waiting"))
        write_batch(left.unionByName(held.join(left, "event_key", "left_anti")), table, batch_id)
        filled.unpersist()

    clicks = views.select("view_id", "event_key", "view_time_ms").dropDuplicates(["view_id"])
    return start(clicks.writeStream.foreachBatch(step), checkpoint, trigger)


def buffer_clicks_stream(spark: SparkSession, root: str, size: int = BATCH_SIZE,
                         max_files: int | None = None) -> DataFrame:
    """Drain page views through the stream buffer and return the flushed batches."""
    base = work_dir(spark, "click-buffer")
    drain(start_click_buffer(spark, stream_table(spark, root, "page_views", max_files), f"{base}/batches",
                             f"{base}/checkpoint", size))
    return read_batches(spark, f"{base}/batches", BUFFER_DDL).drop("batch_id")
