"""Payload normalization, rejection and routing of gateway requests.

All requests and acks here are made up for the tests, including the broken bodies.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from rillflow.operators import delivery as D

T = dt.datetime(2026, 3, 1, 12, 0, 0)
REQ_DDL = ("request_id string, received_at timestamp, endpoint string, topic string, event_key string, "
           "body string, broker_reachable boolean")
ACK_DDL = "request_id string, id string, acked_at timestamp, topic string, topic_partition int, record_offset bigint"


def click(i, time=1):
    return json.dumps({"link": f"http://x/{i}", "time": time, "id": i}, separators=(",", ":"))


def requests(spark, rows):
    return spark.createDataFrame([(rid, T, ep, "cities", "user1", body, reach) for rid, ep, body, reach in rows],
                                 REQ_DDL)


def acks(spark, pairs, delay=1):
    return spark.createDataFrame([(rid, i, T + dt.timedelta(seconds=delay), "cities", 0, n)
                                  for n, (rid, i) in enumerate(pairs)], ACK_DDL)


def test_normalization_rules(spark):
    elements = ['{"id":"a"}', {"key": "other", "payload": '{"id":"b"}'}, {"time": 3, "id": "c"},
                '{"id":"d","payload":"x"}', {"payload": {"id": "e"}}]
    req = requests(spark, [("r1", "ingest", json.dumps(elements), None)])
    msgs = D.explode_messages(D.unpack_requests(req), "request_id").orderBy("pos").collect()
    assert [m["rule"] for m in msgs] == ["string", "unwrapped", "serialized", "string", "unwrapped"]
    assert [m["payload"] for m in msgs] == ['{"id":"a"}', '{"id":"b"}', '{"id":"c","time":3}',
                                           '{"id":"d","payload":"x"}', '{"id":"e"}']
    assert [m["id"] for m in msgs] == ["a", "b", "c", "d", "e"]
    assert [m["element_type"] for m in msgs] == ["string", "object", "object", "string", "object"]


def test_rejection_reasons(spark):
    req = requests(spark, [
        ("bad", "ingest", '["{\\"id\\":\\"a\\"}"', None),                       # truncated body, made up
        ("obj", "ingest", '{"id":"a"}', None),                                    # not an array
        ("nul", "ingest", json.dumps([click("a"), {"key": "k", "payload": None}]), None),
        ("mis", "ingest", json.dumps([json.dumps({"link": "l", "time": 1})]), None),
        ("mis_unreachable", "ingest_fallback", json.dumps([json.dumps({"link": "l"})]), False),
        ("empty", "ingest", "[]", None),
    ])
    got = {r["request_id"]: r["reason"] for r in D.unpack_requests(req).collect()}
    assert got == {"bad": "bad_json", "obj": "not_array", "nul": "null_payload", "mis": "missing_id",
                   "mis_unreachable": None, "empty": None}


def test_routing_table_with_fallback(spark):
    a, b = click("a"), click("b")
    a2 = click("a", time=2)
    rows = [
        ("delivered", [a, b], True, ["a", "b"]),
        ("retry", [a, b], True, ["a"]),
        ("all_failed", [a, b], True, []),
        ("unreachable", [a, a, b], False, []),
        ("dup_retry", [a, b, a2], True, []),
        ("dup_delivered", [a, a], True, ["a"]),
        ("empty", [], True, []),
        ("no_id_unreachable", [json.dumps({"link": "l"})], False, []),
        ("no_id_reachable", [json.dumps({"link": "l"})], True, []),
    ]
    req = requests(spark, [(rid, "ingest_fallback", json.dumps(body), reach) for rid, body, reach, _ in rows])
    ack = acks(spark, [(rid, i) for rid, _, _, acked in rows for i in acked])
    unpacked = D.unpack_requests(req)
    rep = {r["request_id"]: r for r in D.fallback_report(D.reports(unpacked, ack)).collect()}
    routes = {k: v["route"] for k, v in rep.items()}
    assert routes == {"delivered": "delivered", "retry": "retry", "all_failed": "spool_all_failed",
                      "unreachable": "spool_unreachable", "dup_retry": "retry", "dup_delivered": "delivered",
                      "empty": "delivered", "no_id_unreachable": "spool_unreachable",
                      "no_id_reachable": "rejected"}
    assert [f["payload"] for f in rep["retry"]["failed"]] == [b]
    assert [f["payload"] for f in rep["dup_retry"]["failed"]] == [a2, b]
    assert rep["dup_retry"]["total_count"] == 3 and rep["dup_retry"]["failed_count"] == 2
    assert rep["unreachable"]["n_spooled"] == 3 and rep["all_failed"]["n_spooled"] == 2
    assert rep["empty"]["success"] is True and rep["no_id_reachable"]["success"] is None
    assert all(rep[k]["success"] for k in ("all_failed", "unreachable"))
    spooled = D.spooled_rows(D.reports(unpacked, ack))
    by_req = {}
    for r in spooled.collect():
        by_req.setdefault(r["request_id"], []).append(r["value"])
    assert sorted(by_req) == ["all_failed", "no_id_unreachable", "unreachable"]
    assert sorted(by_req["unreachable"]) == sorted([a, a, b])


def test_ack_after_the_wait_or_under_another_request_does_not_count(spark):
    req = requests(spark, [("r1", "ingest", json.dumps([click("a"), click("b")]), None),
                           ("r2", "ingest", json.dumps([click("c")]), None)])
    ack = acks(spark, [("r1", "a")], delay=1).unionByName(acks(spark, [("r1", "b")], delay=21)) \
        .unionByName(acks(spark, [("r1", "c")], delay=1))
    failed = D.failed_entries(D.ledger(D.unpack_requests(req)), ack)
    assert sorted((r["request_id"], r["id"]) for r in failed.collect()) == [("r1", "b"), ("r2", "c")]


def test_published_records_keep_duplicates_and_the_request_key(spark):
    retry = {"key": "someone-else", "payload": click("a")}
    req = requests(spark, [("r1", "ingest", json.dumps([retry, click("a"), click("b")]), None),
                           ("r2", "ingest_fallback", json.dumps([click("c")]), False)])
    pub = D.published_rows(D.unpack_requests(req)).orderBy("pos").collect()
    assert [(p["key"], p["value"]) for p in pub] == [("user1", click("a")), ("user1", click("a")),
                                                    ("user1", click("b"))]
    assert F is not None
