"""Gateway operators: unpack request bodies, normalize payloads, reconcile acks, route.

A request carries a topic and client key from its URL and a body that should
be a JSON array of messages. Each message becomes the payload text that is
published under the request's topic and key. The broker acknowledges each
delivered copy; whatever is not acknowledged within the wait is failed, and a
request is then retried, spooled to files, or reported.

Everything that is decided per request (rejection, counts) is computed on the
request's own element array with higher-order functions, so it needs no
shuffle. Only the ledger (one entry per request and id) and the ack
reconciliation shuffle, on the request id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import json as J

# Seconds the gateway waits for acknowledgements before a message counts as failed.
ACK_WAIT_SECONDS = 20
FALLBACK_ENDPOINT = "ingest_fallback"
DIRECT_ENDPOINT = "ingest"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request.

    Rows sharing a request_id are verbatim copies, so a distinct over all
    columns removes exactly them, as a hash aggregate (keeping the first of
    each string column would need a sort-based one).
    """
    return requests.distinct()


def _element(e: Column, i: Column) -> Column:
    """Everything the gateway derives from one array element, as a struct."""
    t = J.type_name(e)
    etype = F.when(t == "STRING", F.lit("string")).when(t.startswith("OBJECT"), F.lit("object")) \
        .otherwise(F.lit("other"))
    inner = J.get(e, "$.payload")
    wrapped = (etype == "object") & inner.isNotNull()
    rule = F.when(etype == "string", F.lit("string")).when(wrapped, F.lit("unwrapped")) \
        .otherwise(F.lit("serialized"))
    payload = (F.when(etype == "string", F.try_variant_get(e, "$", "string"))
               .when(wrapped, F.when(J.is_string(inner), F.try_variant_get(inner, "$", "string"))
                     .when(J.is_null_value(inner), F.lit(None).cast("string"))
                     .otherwise(J.compact(inner)))
               .otherwise(J.compact(e)))
    return F.struct(i.cast("int").alias("pos"), etype.alias("element_type"), J.compact(e).alias("element"),
                    rule.alias("rule"), payload.alias("payload"),
                    (wrapped & J.is_null_value(inner)).alias("null_payload"))


def payload_id(payload: Column) -> Column:
    """The ``id`` of a payload parsed as a JSON object, as text; null when absent or JSON null."""
    node = J.get(J.parse(payload), "$.id")
    return F.when(node.isNotNull() & ~J.is_null_value(node),
                  F.when(J.is_string(node), F.try_variant_get(node, "$", "string")).otherwise(J.compact(node)))


def unpack_requests(requests: DataFrame) -> DataFrame:
    """Add ``messages`` (array of element structs with ``id``), ``total_count``,
    ``fallback``, ``unreachable``, ``reason`` (first rejection reason or null)
    and ``route_hint`` (``publish`` / ``spool_unreachable`` / ``rejected``)."""
    parsed = J.computed_once(requests, {"_body": J.parse(F.col("body"))})
    parsed = parsed.withColumns({"_is_json": F.col("_body").isNotNull(),
                                 "_arr": F.col("_body").try_cast("array<variant>")}).drop("_body")
    elements = F.transform(F.col("_arr"), _element)
    messages = F.transform(elements, lambda m: m.withField("id", payload_id(m["payload"])))
    # each body is unpacked once, however the requests are filtered afterwards
    with_elems = J.computed_once(parsed, {"messages": messages})
    fallback = F.col("endpoint") == FALLBACK_ENDPOINT
    unreachable = fallback & F.coalesce(F.col("broker_reachable") == F.lit(False), F.lit(False))
    out = with_elems.withColumns({
        "fallback": fallback,
        "unreachable": unreachable,
        "total_count": F.coalesce(F.size("_arr"), F.lit(0)).cast("long").alias("total_count"),
    })
    null_payload = F.exists("messages", lambda m: m["null_payload"])
    missing_id = F.exists("messages", lambda m: m["id"].isNull())
    reason = (F.when(~F.col("_is_json"), F.lit("bad_json"))
              .when(F.col("_arr").isNull(), F.lit("not_array"))
              .when(null_payload, F.lit("null_payload"))
              .when(missing_id & ~F.col("unreachable"), F.lit("missing_id")))
    out = out.withColumn("reason", reason)
    hint = F.when(F.col("reason").isNotNull(), F.lit("rejected")) \
        .when(F.col("unreachable"), F.lit("spool_unreachable")).otherwise(F.lit("publish"))
    return out.withColumn("route_hint", hint).drop("_is_json", "_arr")


def explode_messages(unpacked: DataFrame, *cols: str) -> DataFrame:
    """One row per array element: ``cols`` of the request plus the element's fields."""
    return unpacked.select(*cols, F.explode("messages").alias("m")).select(*cols, "m.*")


def with_entries(unpacked: DataFrame) -> DataFrame:
    """Add ``entries``, the request's ledger: id, first position and last payload per distinct message id.

    Rejected requests have none; neither do elements without an id (possible on
    the unreachable path).
    """
    # A request's messages share its row, so copies of an id are brought together by sorting them there.
    sent = F.transform(F.filter("messages", lambda m: m["id"].isNotNull() & (F.col("route_hint") != "rejected")),
                       lambda m: F.struct(m["id"].alias("id"), m["pos"].alias("pos"), m["payload"].alias("payload")))
    rows = J.computed_once(unpacked, {"_sent": F.sort_array(sent)})

    def ends(step: int) -> Column:
        """The messages whose neighbour on one side has another id."""
        return F.filter("_sent", lambda m, i: ~m["id"].eqNullSafe(F.get("_sent", i + step)["id"]))

    entries = F.zip_with(ends(-1), ends(1), lambda first, last: F.struct(
        first["id"].alias("id"), first["pos"].alias("pos"), last["payload"].alias("payload")))
    return rows.withColumn("entries", entries).drop("_sent")


def ledger(unpacked: DataFrame) -> DataFrame:
    """One row per request and distinct message id: the first position and the last payload."""
    own = ["request_id", "event_key", "topic", "received_at", "route_hint"]
    rows = with_entries(unpacked.where(F.col("route_hint") != "rejected").select(*own, "messages"))
    return rows.select(*own, F.inline("entries")).select(
        "request_id", "id", "event_key", "topic", "received_at", "route_hint", "pos", "payload")


def counted_acks(entries: DataFrame, acks: DataFrame, wait_seconds: int = ACK_WAIT_SECONDS) -> Column:
    """Join condition: an ack of the same request and id within the wait."""
    return ((entries["request_id"] == acks["request_id"]) & (entries["id"] == acks["id"])
            & (acks["acked_at"] <= entries["received_at"] + F.expr(f"INTERVAL {int(wait_seconds)} SECONDS")))


def failed_entries(entries: DataFrame, acks: DataFrame, wait_seconds: int = ACK_WAIT_SECONDS) -> DataFrame:
    """Ledger entries without a counted ack; one ack clears an id however often it was sent."""
    a = acks.select("request_id", "id", "acked_at")
    return entries.join(a, counted_acks(entries, a, wait_seconds), "left_anti")


def with_failures(unpacked: DataFrame, acks: DataFrame, wait_seconds: int = ACK_WAIT_SECONDS) -> DataFrame:
    """Add ``failures``: the request's ledger entries without a counted ack, by position.

    Acks meet the request's own row, so the request log is read and shuffled once.
    There they are sorted in among the entries by id, where an entry that no ack
    follows has failed.
    """
    acked = acks.repartition("request_id").groupBy("request_id", "id").agg(F.min("acked_at").alias("at"))
    acked = acked.groupBy("request_id").agg(F.collect_list(F.struct("id", "at")).alias("_acked"))
    rows = with_entries(unpacked).join(acked, "request_id", "left")
    end = F.col("received_at") + F.expr(f"INTERVAL {int(wait_seconds)} SECONDS")
    in_time = F.filter(F.coalesce("_acked", F.array().cast(acked.schema["_acked"].dataType)), lambda a: a["at"] <= end)
    both = F.concat(
        F.transform("entries", lambda e: F.struct(e["id"].alias("id"), F.lit(False).alias("ack"), e["pos"].alias("pos"),
                                                  e["payload"].alias("payload"))),
        F.transform(in_time, lambda a: F.struct(a["id"].alias("id"), F.lit(True).alias("ack"),
                                                F.lit(None).cast("int").alias("pos"),
                                                F.lit(None).cast("string").alias("payload"))))
    rows = J.computed_once(rows, {"_both": F.sort_array(both)})
    silent = F.filter("_both", lambda e, i: ~e["ack"] & ~e["id"].eqNullSafe(F.get("_both", i + 1)["id"]))
    failures = F.sort_array(F.transform(silent, lambda e: F.struct(
        e["pos"].alias("pos"), e["id"].alias("id"), e["payload"].alias("payload"))))
    return rows.withColumn("failures", failures).drop("_both", "_acked", "entries")


def reports(unpacked: DataFrame, acks: DataFrame) -> DataFrame:
    """Per request: its failures in position order, their count, and the route.

    Rejected requests get route ``rejected`` and no failures.
    """
    some_failed = F.col("failed_count") > 0
    route = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
             .when(F.col("unreachable"), F.lit("spool_unreachable"))
             .when(F.col("fallback") & some_failed & (F.col("failed_count") == F.col("total_count")),
                   F.lit("spool_all_failed"))
             .when(some_failed, F.lit("retry"))
             .otherwise(F.lit("delivered")))
    listed = F.transform("failures", lambda e: F.struct(F.col("event_key").alias("key"), e["payload"].alias("payload")))
    return (with_failures(unpacked, acks).withColumn("failed_count", F.size("failures").cast("long"))
            .withColumns({"route": route, "failed_all": listed}))


def spooled_count() -> Column:
    return (F.when(F.col("route") == "spool_unreachable", F.col("total_count"))
            .when(F.col("route") == "spool_all_failed", F.col("failed_count"))
            .otherwise(F.lit(0))).cast("long")


def retry_failures() -> Column:
    """The failed list, kept only for requests that are retried."""
    return F.when(F.col("route") == "retry", F.col("failed_all")) \
        .otherwise(F.array().cast("array<struct<key:string,payload:string>>"))


def published_rows(unpacked: DataFrame) -> DataFrame:
    """Topic records of accepted requests: ``request_id, pos, topic, key, value``, duplicates kept."""
    accepted = unpacked.where(F.col("route_hint") == "publish")
    msgs = explode_messages(accepted, "request_id", "topic", "event_key")
    return msgs.select("request_id", "pos", "topic", F.col("event_key").alias("key"),
                       F.col("payload").alias("value"))


def rejected_rows(unpacked: DataFrame) -> DataFrame:
    """Requests that cannot be accepted, each with the first reason."""
    return unpacked.where(F.col("reason").isNotNull()).select("request_id", "endpoint", "event_key", "received_at", "reason")


def spooled_rows(rep: DataFrame) -> DataFrame:
    """Spool lines: every element of unreachable requests, the failed entries of wholly failed ones."""
    def lines(name: str) -> Column:
        return F.transform(name, lambda m: F.struct(m["pos"].alias("pos"), m["payload"].alias("value")))

    spooled = (F.when(F.col("route") == "spool_unreachable", lines("messages"))
               .when(F.col("route") == "spool_all_failed", lines("failures")))
    return rep.select("request_id", "topic", F.col("event_key").alias("key"), F.inline(spooled)).select(
        "request_id", "pos", "topic", "key", "value")


def fallback_report(rep: DataFrame) -> DataFrame:
    """Report rows of the fallback endpoint: success is true unless retried, null when rejected."""
    success = (F.when(F.col("route") == "rejected", F.lit(None).cast("boolean"))
               .otherwise(F.col("route") != "retry"))
    return rep.select("request_id", "route", success.alias("success"), "failed_count", "total_count",
                      retry_failures().alias("failed"), spooled_count().alias("n_spooled"))
