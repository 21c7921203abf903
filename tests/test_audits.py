"""Sessions, retention, table audit, erasure and structure profile against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rillflow.operators import cdc
from rillflow.operators.structure import places, profile_values
from rillflow.operators.visits import audit_copy
from rillflow.plans import changes
from rillflow.schemas import VISIT_DDL
from rillflow.sources.tables import read_table
from tests.conftest import data_root
from tests.feeds import envelope, key_of, records_df, row


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def sessions_of(rows, gap):
    by_key = defaultdict(list)
    for key, time, view, link in rows:
        if time is not None:
            by_key[key].append((time, view, link))
    out = set()
    for key, seen in by_key.items():
        sessions = []
        for click in sorted(seen):
            if not sessions or click[0] - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append(click)
        out |= {(key, n, s[0][0], s[-1][0], len(s), s[0][2], s[-1][2]) for n, s in enumerate(sessions, 1)}
    return out


def test_retention_counts_each_user_once_a_week(spark, root):
    weeks = defaultdict(set)
    for r in changes.rebuilt_visits(spark, root).collect():
        if r.user_id is not None and r.visit_time is not None:
            day = r.visit_time.date()
            weeks[r.user_id].add(day - dt.timedelta(day.weekday()))
    expected = defaultdict(int)
    for active in weeks.values():
        for week in active:
            expected[min(active), (week - min(active)).days // 7] += 1
    assert expected and {(r[0], r[1]): r[2] for r in changes.user_retention(spark, root).collect()} == expected


def audit_of(copy, original):
    sides = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(sides, (copy, original), strict=True):
        for r in rows:
            side[r.visit_id, r.visit_time].add((r.device_os, r.device_type, r.user_id, r.visited_page))
    out = set()
    for key in sides[0].keys() | sides[1].keys():
        a, b = sides[0].get(key, set()), sides[1].get(key, set())
        if a != b:
            names = ["device_os", "device_type", "user_id", "visited_page"]
            differing = tuple(n for i, n in enumerate(names) if {r[i] for r in a} != {r[i] for r in b}) if a and b else ()
            out.add((*key, "differs" if a and b else "extra" if a else "missing", differing))
    return out


def audited(df):
    rows = [(r.visit_id, r.visit_time, r.status, tuple(r.differing_columns)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_audit_names_keys_and_columns_that_differ(spark, root):
    expected = audit_of(changes.rebuilt_visits(spark, root).collect(), read_table(spark, root, "visit_dump_new").collect())
    assert expected and audited(changes.replica_audit(spark, root)) == expected


def test_audit_of_equal_tables_and_of_exchanged_values(spark):
    at = dt.datetime(2026, 3, 1)
    one = spark.createDataFrame([("a", 1, "x", at, "pc", None), ("a", 2, "y", at, "pc", None), ("b", None, None, None, None, None)], VISIT_DDL)
    two = spark.createDataFrame([("a", 2, "x", at, "pc", None), ("a", 1, "y", at, "pc", None), ("b", None, None, None, None, "")], VISIT_DDL)
    assert audit_copy(one, one.union(one)).count() == 0
    assert audited(audit_copy(one, two)) == {("a", at, "differs", ()), ("b", None, "differs", ("device_os",))}
    assert audited(audit_copy(one.limit(0), two)) == {("a", at, "missing", ()), ("b", None, "missing", ())}


def images_of(value, users):
    try:
        body = json.loads(value)
    except (TypeError, ValueError):
        return []
    body = body.get("payload", body) if isinstance(body, dict) else None
    found = [body.get(side) for side in ("before", "after")] if isinstance(body, dict) else []
    return [(i["visit_id"], i["visit_time"]) for i in found if isinstance(i, dict) and i.get("user_id") in users]


def remaining(records, users):
    erased = {key for r in records for key in images_of(r.record_value, users)}
    kept = set()
    for r in records:
        key = json.loads(r.record_key)["payload"]
        if not images_of(r.record_value, users) and (key["visit_id"], key["visit_time"]) not in erased:
            kept.add((r.topic, r.topic_partition, r.record_offset))
    return kept


def test_erased_users_leave_no_trace(spark, root):
    stored = read_table(spark, root, "visit_changes")
    records = stored.collect()
    users = sorted({r.after.user_id for r in changes.decode_changes(spark, root).where("after.user_id is not null").collect()})[1:4]
    for chosen in ([1], users):
        got = changes.erase_users(spark, root, chosen)
        ids = [tuple(r) for r in got.select("topic", "topic_partition", "record_offset").collect()]
        assert len(ids) == len(set(ids)) and set(ids) == remaining(records, chosen)
        assert cdc.without_users(got, chosen).count() == len(ids)
    assert len(ids) < stored.select("topic", "topic_partition", "record_offset").distinct().count()


def test_erasing_reaches_tombstones_damaged_values_and_moved_keys(spark):
    mine, other = row("v1", 7, "a.html", 1, "pc", "iOS"), row("v2", 8, "b.html", 2, "pc", "iOS")
    moved = dict(mine, visit_time=mine["visit_time"] + 5)
    feed = [(key_of(mine), json.dumps(envelope("c", after=mine)), 0, 0), (key_of(mine), None, 0, 1),
            (key_of(mine), '{"payload": {"aft', 0, 2),  # cut off on purpose
            (key_of(moved), json.dumps(envelope("u", before=mine, after=dict(moved, user_id=None))), 0, 3),
            (key_of(moved), None, 0, 4), (key_of(other), json.dumps(envelope("c", after=other)), 0, 5),
            (key_of(other), json.dumps({"op": "u", "before": dict(other, visit_id="v3", user_id=7), "after": other}), 0, 6),
            ("no key", "no value", 0, 7)]
    kept = cdc.without_users(records_df(spark, feed), [7])
    assert {r.record_offset for r in kept.collect()} == {4, 5, 7}
    assert cdc.without_users(records_df(spark, feed), []).count() == len(feed)


def test_profile_counts_every_place(spark, root):
    seen = {}
    for r in read_table(spark, root, "visit_changes").collect():
        if r.record_value is not None:
            seen[r.topic, r.topic_partition, r.record_offset] = (r.produced_at, places(bytes(r.record_value)))
    expected = defaultdict(list)
    for (topic, *_), (at, found) in seen.items():
        for place in found:
            expected[topic, *place].append(at)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in changes.feed_schema_profile(spark, root).collect()}
    assert got == {place: (len(at), min(at), max(at)) for place, at in expected.items()}
    assert any(place[1:] == ("$.payload.op", "string") for place in got)


def test_places_of_odd_values(spark):
    assert places(b' {"a": [1, null, {"b.c": true}], "a": [[], 2e5, "x"]} ') == [
        ("$", "object"), ("$.a", "array"), ("$.a[*]", "array"), ("$.a[*]", "number"), ("$.a[*]", "string")]
    for text in (b"", b"{", b"NaN", b"[1] 2", b"\xff", b"[" * 100_000):
        assert places(text) == [("$", "invalid")]
    assert places(b"9" * 10_000) == [("$", "number")] and places(b"null") == [("$", "null")]
    assert places(rb'{"\ud800": 1}') == [("$", "object"), ("$.?", "number")]
    feed = records_df(spark, [("k", None, 0, 0), ("k", '{"": []}', 0, 1), ("k", '{"": []}', 0, 1), ("k", "1", 1, 1)])
    assert {tuple(r)[1:4] for r in profile_values(feed).collect()} == {
        ("$", "object", 1), ("$.", "array", 1), ("$", "number", 1)}


def test_records_are_told_apart_without_their_structure(spark, sf0001):
    plan = changes.feed_schema_profile(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Aggregate" in line and "record_offset" in line]
    assert keyed and not any("structure" in line for line in keyed)


def test_erasing_sorts_no_values_before_copies_meet(spark, sf0001, monkeypatch):
    monkeypatch.setattr(changes, "write_table", lambda rows, name, path: rows)
    plan = changes.erase_users(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    sorts = [i for i, line in enumerate(plan) if "SortAggregate" in line]
    meets = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(topic" in line]
    assert sorts and meets and max(sorts) < min(meets)
