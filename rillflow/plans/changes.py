"""Batch jobs over the change-feed topic dump (``visit_changes``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions import json as J
from rillflow.functions.time import seconds_between, utc_date, utc_hour
from rillflow.operators import cdc
from rillflow.operators import visits as V
from rillflow.operators.ordering import next_row, running_count, sliced
from rillflow.operators.structure import profile_values
from rillflow.plans.outputs import write_table
from rillflow.schemas import RECORD_ID, VISIT_COLUMNS, VISIT_KEY, VISITS_TOPIC
from rillflow.sources.tables import read_table


def _records(spark: SparkSession, root: str, topic: str | None = None, spread: bool = False) -> DataFrame:
    """The change records (of one topic); ``spread`` for jobs that decode before their first shuffle."""
    records = read_table(spark, root, "visit_changes", spread_on="record_offset" if spread else None)
    return records.where(F.col("topic") == topic) if topic else records


def _distinct(parsed: DataFrame, *columns: str) -> DataFrame:
    """Remove copies of stored records once they are parsed, so that no shuffle carries their values."""
    return cdc.distinct_records(parsed, *columns)


def _as_text(col: str) -> F.Column:
    return F.col(col).cast("string").alias(col)


# --- the insert counter and its building blocks -----------------------------

def parse_envelopes(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Op and after-image device fields of every record of ``topic`` (nulls for bad input)."""
    envelopes = cdc.parse_envelope(_records(spark, root, topic, spread=True))
    columns = ["op", "device_type", "device_os"]
    return _distinct(envelopes, *columns).select("topic_partition", "record_offset", *columns)


def insert_after_images(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Newly inserted page-visit rows: the after image of every insert record."""
    images = cdc.insert_images(_records(spark, root, topic, spread=True))
    return _distinct(images, *VISIT_COLUMNS).select("topic_partition", "record_offset", *VISIT_COLUMNS)


def insert_counter_batch(spark: SparkSession, root: str, topic: str = VISITS_TOPIC,
                         dims=("device_type", "device_os")) -> DataFrame:
    """Inserted page-visit rows per device type and OS, over the topic from its first record."""
    inserts = cdc.filter_ops(cdc.parse_envelope(_records(spark, root, topic, spread=True)))
    return cdc.count_by(_distinct(inserts, *dims), dims, "n_inserts")


def unique_inserts_by_device(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Insert counts with connector re-sends counted once: one insert per (record_key, lsn)."""
    records = J.computed_once(_records(spark, root, topic, spread=True), {"_v": cdc.value_json()})
    v = F.col("_v")
    env = records.select(
        "record_key", "topic_partition", "record_offset",
        J.string_at(v, "$.payload.op").alias("op"),
        J.string_at(v, "$.payload.after.device_type").alias("device_type"),
        J.string_at(v, "$.payload.after.device_os").alias("device_os"),
        J.integer_at(v, "$.payload.source.lsn").alias("lsn"))
    inserts = env.where(F.col("op") == "c")
    # copies of one insert carry the same after image, so a distinct on identity plus
    # the counted fields removes exactly them (as a hash aggregate)
    dims = ["device_type", "device_os"]
    with_lsn = inserts.where(F.col("lsn").isNotNull()).select("record_key", "lsn", *dims).distinct()
    without = inserts.where(F.col("lsn").isNull()).select("topic_partition", "record_offset", *dims).distinct()
    return cdc.count_by(with_lsn.select(*dims).unionByName(without.select(*dims)), dims, "n_inserts")


# --- dumps, decoding and routing ---------------------------------------------

def change_topic_dump(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """The topic from its beginning, keys and values as text, one row per stored record."""
    records = cdc.distinct_records(_records(spark, root, topic))
    return records.select("topic", "topic_partition", "record_offset", _as_text("record_key"),
                          _as_text("record_value"), "produced_at")


def decode_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every record labelled insert, update, delete, tombstone, other or malformed, with both images."""
    decoded = cdc.decode_records(cdc.distinct_records(_records(spark, root), "record_key", "record_value"))
    return decoded.select("topic", "topic_partition", "record_offset", "visit_id", "visit_time",
                          "kind", "op", "before", "after")


def route_changes(spark: SparkSession, root: str, include=("site_tracking",),
                  prefix: str = "replica") -> DataFrame:
    """Changes of the included schemas, renamed to the topic ``prefix.schema.table``."""
    decoded = cdc.decode_records(cdc.distinct_records(_records(spark, root), "record_key", "record_value"))
    return cdc.route_changes(decoded, include, prefix).select(
        "topic", "source_topic", "topic_partition", "record_offset", _as_text("record_key"),
        _as_text("record_value"))


# --- compaction, re-sends ----------------------------------------------------

def compact_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Newest raw record per topic and key; keys whose newest record is a tombstone are dropped."""
    compacted = cdc.compact_log(_records(spark, root))
    return compacted.select("topic", _as_text("record_key"), "topic_partition", "record_offset",
                            _as_text("record_value"))


def redelivered_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change events stored at two or more offsets, with how often each was sent."""
    decoded = cdc.decode_records(_records(spark, root, spread=True))
    events = decoded.where(cdc.event_identity(decoded))
    # visit_id and visit_time are read from record_key, so grouping by them splits nothing
    return (events
            .groupBy("topic", "record_key", "op", "lsn", "visit_id", "visit_time")
            .agg(F.count_distinct("topic_partition", "record_offset").alias("n_copies"),
                 F.min("record_offset").alias("first_offset"))
            .where(F.col("n_copies") >= 2)
            .select("topic", "visit_id", "visit_time", "op", "lsn", "n_copies", "first_offset"))


def dedup_change_feed(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The feed with connector re-sends removed, written as its own table.

    The decision needs only ids, keys, kinds, ops and lsns, so it runs on that
    narrow projection. The stored values are shuffled once, to meet the ids of the
    kept records; copies of a record are dropped there.
    """
    decoded = cdc.decode_records(_records(spark, root, spread=True))
    kept = cdc.without_resends(_distinct(decoded, "record_key", "kind", "op", "lsn")).select(*RECORD_ID)
    out = _records(spark, root).join(kept, RECORD_ID, "left_semi").dropDuplicates(RECORD_ID)
    return write_table(out.select("topic", "topic_partition", "record_offset", _as_text("record_key"),
                                  _as_text("record_value")), "dedup_change_feed", path)


# --- applying the feed ---------------------------------------------------------

def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_dump_old").distinct()


def rebuilt_visits(spark: SparkSession, root: str, topic: str = VISITS_TOPIC,
                   as_of: str | None = None) -> DataFrame:
    """The earlier export with the feed applied (lazy; nothing is written)."""
    records = _records(spark, root, topic, spread=True)
    if as_of is not None:
        records = records.where(F.col("produced_at") <= _utc_instant(as_of))
    return cdc.apply_feed(_base(spark, root), cdc.decode_records(records))


def apply_changes(spark: SparkSession, root: str, topic: str = VISITS_TOPIC,
                  path: str | None = None) -> DataFrame:
    """Rebuild the page-visit table from the earlier export and the feed; written as a new snapshot."""
    return write_table(rebuilt_visits(spark, root, topic), "visits_snapshot", path)


def _utc_instant(text: str) -> F.Column:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def visits_as_of(spark: SparkSession, root: str, as_of: str = "2026-03-15 00:00:00",
                 topic: str = VISITS_TOPIC) -> DataFrame:
    """The page-visit table as it stood at ``as_of`` (UTC): only records produced by then apply."""
    return rebuilt_visits(spark, root, topic, as_of=as_of)


def live_rows_by_device(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Live rows per device type and OS once the feed is applied; updates and deletes count."""
    return cdc.count_by(rebuilt_visits(spark, root, topic), ["device_type", "device_os"], "n_rows")


def visit_summary(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Per visit in the rebuilt table: page views, first and last time, entry and exit page."""
    return V.summarize_visits(rebuilt_visits(spark, root, topic))


def page_transitions(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """How often visits in the rebuilt table step from one page to the next."""
    return V.page_steps(rebuilt_visits(spark, root, topic))


def user_retention(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Weekly cohorts of the rebuilt table's users, and how many of them return in each later week."""
    return V.weekly_retention(rebuilt_visits(spark, root, topic))


def replica_audit(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Keys at which the rebuilt table and the later export disagree, and in which columns."""
    return V.audit_copy(rebuilt_visits(spark, root, topic), read_table(spark, root, "visit_dump_new"))


# --- privacy and structure of the stored log ----------------------------------------

def erase_users(spark: SparkSession, root: str, user_ids=(1,), path: str | None = None) -> DataFrame:
    """The stored change log without any record of the given users; written as its own table."""
    # Copies meet before they are dropped: else each task would first sort all that it has read, values included.
    kept = cdc.without_users(_records(spark, root, spread=True), user_ids).repartition(*RECORD_ID).dropDuplicates(RECORD_ID)
    return write_table(kept.select(*RECORD_ID, _as_text("record_key"), _as_text("record_value"), "produced_at"),
                       "change_log_without_users", path)


def feed_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every place in the feed's values with its JSON types, their number of records and time range."""
    return profile_values(_records(spark, root, spread=True))


# --- monitoring ------------------------------------------------------------------

def change_op_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per topic, UTC hour of arrival and kind."""
    records = _distinct(cdc.with_kind(_records(spark, root, spread=True)), "kind", "produced_at")
    return (records.groupBy("topic", utc_hour(F.col("produced_at")).alias("hour"), "kind")
            .agg(F.count(F.lit(1)).alias("n_records")))


def key_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and row key: counts by kind, offset range, last kind and whether the row is live."""
    decoded = _distinct(cdc.decode_records(_records(spark, root, spread=True)), "visit_id", "visit_time", "kind")
    kind = F.col("kind")
    not_malformed = kind != cdc.MALFORMED
    return (decoded
            .groupBy("topic", "visit_id", "visit_time")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(kind == cdc.INSERT).alias("n_inserts"),
                 F.count_if(kind == cdc.UPDATE).alias("n_updates"),
                 F.count_if(kind == cdc.DELETE).alias("n_deletes"),
                 F.min("record_offset").alias("first_offset"),
                 F.max("record_offset").alias("last_offset"),
                 F.max_by(F.when(not_malformed, kind),
                          F.when(not_malformed, F.struct("topic_partition", "record_offset"))).alias("last_kind"))
            .withColumn("live", F.coalesce(F.col("last_kind").isin(cdc.INSERT, cdc.UPDATE, cdc.OTHER),
                                           F.lit(False))))


def late_change_records(spark: SparkSession, root: str, max_lag_seconds: float = 600) -> DataFrame:
    """Records that reached the topic more than ``max_lag_seconds`` after their commit."""
    decoded = _distinct(cdc.decode_records(_records(spark, root, spread=True)), "visit_id", "visit_time", "op",
                        "commit_ms", "produced_at")
    # exact difference (microsecond arrival, millisecond commit) rounded to milliseconds
    lag = F.round((F.unix_micros(F.col("produced_at")) - F.col("commit_ms") * 1000) / F.lit(1_000_000.0), 3)
    return (decoded.where(F.col("commit_ms").isNotNull())
            .select("topic", "topic_partition", "record_offset", "visit_id", "visit_time", "op",
                    lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > max_lag_seconds))


def change_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate capture-lag percentiles per topic and op (rank error about 1/accuracy)."""
    decoded = _distinct(cdc.decode_records(_records(spark, root, spread=True)), "op", "commit_ms", "produced_at")
    lag = seconds_between(F.col("produced_at"), F.timestamp_micros((F.col("commit_ms") * 1000).cast("long")))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (decoded.where(F.col("op").isNotNull() & F.col("commit_ms").isNotNull())
            .groupBy("topic", "op")
            .agg(F.count(F.lit(1)).alias("n_records"), q.alias("q"))
            .select("topic", "op", "n_records", F.col("q")[0].alias("p50_lag_s"),
                    F.col("q")[1].alias("p95_lag_s"), F.col("q")[2].alias("p99_lag_s")))


def distinct_changed_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct record keys per topic and UTC day, estimated with a standard error below 1 %.

    Each task sketches its own records and only sketches are shuffled, a few
    kilobytes for each topic and day.
    """
    return _records(spark, root).groupBy("topic", utc_date(F.col("produced_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("record_key", 14)).cast("double").alias("approx_keys"))


# --- key moves and version history --------------------------------------------

def key_lineage(spark: SparkSession, root: str, topic: str = VISITS_TOPIC) -> DataFrame:
    """Follow key moves from every moved key to the key it ends at."""
    edges = cdc.key_moves(cdc.decode_records(_records(spark, root, topic, spread=True)))
    return cdc.follow_moves(edges)


def visit_version_history(spark: SparkSession, root: str, topic: str = VISITS_TOPIC,
                          path: str | None = None) -> DataFrame:
    """Versions of every page-visit row with validity intervals from commit times; written as a table."""
    decoded = cdc.decode_records(_records(spark, root, topic, spread=True))
    events = (decoded
              .where(F.col("kind").isin(cdc.INSERT, cdc.UPDATE, cdc.DELETE, cdc.OTHER)
                     & F.col("visit_id").isNotNull()
                     & (F.col("op").isin("d") | (F.col("op").isin(cdc.UPSERT_OPS) & F.col("after").isNotNull())))
              .groupBy("record_key", "op", "lsn")
              .agg(F.min_by(F.struct("visit_id", "visit_time", "commit_ms", "before", "after"),
                            F.struct("topic_partition", "record_offset")).alias("e"))
              .select("op", "lsn", "e.*"))
    opening = events.select("visit_id", "visit_time", "lsn", "commit_ms", "op", "after")
    move_out = (events
                .where((F.col("op") == "u") & F.col("before").isNotNull()
                       & ~(F.col("before.visit_id").eqNullSafe(F.col("visit_id"))
                           & F.col("before.visit_time").eqNullSafe(F.col("visit_time"))))
                .select(F.col("before.visit_id").alias("visit_id"), F.col("before.visit_time").alias("visit_time"),
                        "lsn", "commit_ms", F.lit("move_out").alias("op"),
                        F.lit(None).cast(events.schema["after"].dataType).alias("after")))
    timeline = opening.unionByName(move_out).where(F.col("visit_time").isNotNull())
    # Each event ends the version before it, and each upsert opens the key's next version.
    order = ["lsn", "op", "commit_ms"]
    rows = next_row(sliced(timeline, VISIT_KEY, order), VISIT_KEY, order, ["commit_ms"])
    rows = running_count(rows, VISIT_KEY, order, F.col("op").isin(cdc.UPSERT_OPS), "version")

    def moment(ms: str) -> F.Column:
        return F.timestamp_millis(F.col(ms).cast("long"))

    versions = rows.where(F.col("op").isin(cdc.UPSERT_OPS)).select(
        "visit_id", "visit_time", "version", moment("commit_ms").alias("valid_from"),
        moment("next.commit_ms").alias("valid_to"), "after.user_id", "after.visited_page", "after.device_type",
        "after.device_os")
    return write_table(versions, "visit_version_history", path)


# --- hot keys ---------------------------------------------------------------------

def _top(counts: DataFrame, source: str, k: int) -> DataFrame:
    ranked = counts.orderBy(F.col("n_rows").desc(), F.col("key_value").asc()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("key_value").asc())
    return ranked.select(F.lit(source).alias("source"), "key_value", "n_rows",
                         F.row_number().over(w).cast("long").alias("rank"))


def hot_keys_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest keys of the change feed, page views and gateway requests.

    Counts are partial aggregates; each top-k is a bounded per-partition
    take-ordered, so no task ever holds more than k candidates per partition.
    """
    decoded_keys = (cdc.distinct_records(_records(spark, root), "record_key")
                    .select(F.try_variant_get(J.parse(F.col("record_key").cast("string")),
                                              "$.payload.visit_id", "string").alias("key_value")))
    feed = decoded_keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    views = (read_table(spark, root, "page_views").groupBy(F.col("event_key").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("n_rows")))
    requests = (read_table(spark, root, "gateway_requests").select("request_id", "event_key").distinct()
                .groupBy(F.col("event_key").alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")))
    return (_top(feed, "visit_changes.visit_id", k)
            .unionByName(_top(views, "page_views.event_key", k))
            .unionByName(_top(requests, "gateway_requests.event_key", k)))
