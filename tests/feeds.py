"""Builders for small change feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from rillflow.schemas import TOPIC_RECORD_DDL, VISITS_TOPIC

T0 = dt.datetime(2024, 1, 1)


def micros(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def row(visit_id, user_id, page, seconds, device_type, device_os):
    return {"visit_id": visit_id, "user_id": user_id, "visited_page": page,
            "visit_time": micros(T0 + dt.timedelta(seconds=seconds)), "device_type": device_type,
            "device_os": device_os}


def envelope(op, before=None, after=None, lsn=None, ts_ms=None):
    return {"schema": {"type": "struct"}, "payload": {
        "before": before, "after": after,
        "source": {"ts_ms": ts_ms, "schema": "site_tracking", "table": "page_visits", "lsn": lsn},
        "op": op, "ts_ms": ts_ms}}


def key_of(image):
    return json.dumps({"schema": {}, "payload": {"visit_id": image["visit_id"], "visit_time": image["visit_time"]}})


def records_df(spark, records, topic=VISITS_TOPIC):
    """``records``: list of (key_text, value_text_or_None, partition, offset[, produced_at])."""
    out = []
    for r in records:
        key, value, part, off = r[:4]
        produced = r[4] if len(r) > 4 else dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(seconds=off)
        out.append((key.encode(), None if value is None else value.encode(), topic, part, off, produced))
    return spark.createDataFrame(out, TOPIC_RECORD_DDL)


def golden_feed():
    """The sample workload: nine inserts, then visit3 updated to pc and deleted (with tombstones)."""
    rows = [row("visit3", 1, "home.html", 1, "smartphone", "iOS 11"),
            row("visit3", 1, "articles.html", 2, "smartphone", "iOS 11"),
            row("visit3", 1, "contact.html", 3, "smartphone", "iOS 11"),
            row("visit4", 2, "home.html", 2, "smartphone", "Android 9.0"),
            row("visit4", 2, "about.html", 3, "smartphone", "Android 9.0"),
            row("visit4", 2, "contact.html", 4, "smartphone", "Android 9.0"),
            row("visit5", 2, "home.html", 2, "tablet", "Android 9.0"),
            row("visit5", 2, "about.html", 3, "tablet", "Android 9.0"),
            row("visit5", 2, "contact.html", 4, "tablet", "Android 9.0")]
    recs, off, lsn = [], 0, 100
    for r in rows:
        recs.append((key_of(r), json.dumps(envelope("c", after=r, lsn=lsn, ts_ms=1000 + lsn)), 0, off))
        off += 1
        lsn += 1
    for r in rows[:3]:
        updated = dict(r, device_type="pc")
        recs.append((key_of(r), json.dumps(envelope("u", before=r, after=updated, lsn=lsn, ts_ms=1000 + lsn)), 0, off))
        off += 1
        lsn += 1
    for r in rows[:3]:
        updated = dict(r, device_type="pc")
        recs.append((key_of(r), json.dumps(envelope("d", before=updated, lsn=lsn, ts_ms=1000 + lsn)), 0, off))
        recs.append((key_of(r), None, 0, off + 1))
        off += 2
        lsn += 1
    return rows, recs
