"""The golden change feed and the edge cases of decoding, counting, applying and compacting."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rillflow.operators import cdc
from tests.conftest import data_root
from tests.feeds import T0, envelope, golden_feed, key_of, records_df, row


def _counts(df):
    return {(r["device_type"], r["device_os"]): r["n_inserts"] for r in df.collect()}


def test_golden_feed_counts_three_groups_of_three(spark):
    _, recs = golden_feed()
    counts = _counts(cdc.count_inserts(records_df(spark, recs)))
    assert counts == {("smartphone", "iOS 11"): 3, ("smartphone", "Android 9.0"): 3,
                      ("tablet", "Android 9.0"): 3}


def test_golden_feed_has_every_kind(spark):
    _, recs = golden_feed()
    kinds = {r["kind"]: r["n"] for r in cdc.decode_records(records_df(spark, recs))
             .groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds == {"insert": 9, "update": 3, "delete": 3, "tombstone": 3}


def test_golden_feed_applies_and_compacts_to_six_rows(spark):
    rows, recs = golden_feed()
    feed = records_df(spark, recs)
    base = spark.createDataFrame([], "visit_id string, user_id int, visited_page string, "
                                     "visit_time timestamp_ntz, device_type string, device_os string")
    applied = cdc.apply_feed(base, cdc.decode_records(feed))
    assert sorted((r["visit_id"], r["visited_page"]) for r in applied.collect()) == sorted(
        (r["visit_id"], r["visited_page"]) for r in rows[3:])
    compacted = cdc.compact_log(feed)
    assert compacted.count() == 6
    assert compacted.where(F.col("record_value").isNull()).count() == 0


def test_counter_edge_cases(spark):
    r = row("v9", 9, "x.html", 1, "pc", "Linux")
    # made-up records, including a value cut off on purpose
    recs = [
        (key_of(r), '{"payload": {"op": "c", "after": {"device_type": "pc"', 0, 0),   # cut-off text
        (key_of(r), None, 0, 1),                                                         # tombstone
        (key_of(r), json.dumps({"op": "c", "after": r}), 0, 2),                         # no payload wrapper
        (key_of(r), json.dumps(envelope("r", after=r, lsn=1)), 0, 3),                    # snapshot read
        (key_of(r), json.dumps(envelope("c", after=None, lsn=2)), 0, 4),                 # null after image
        (key_of(r), json.dumps(envelope("c", after=r, lsn=3)), 0, 5),                    # counted twice:
        (key_of(r), json.dumps(envelope("c", after=r, lsn=3)), 0, 6),                    # re-sent at new offset
        (key_of(r), json.dumps(envelope("c", after=dict(r, device_type=5), lsn=4)), 0, 7),  # non-string field
    ]
    counts = _counts(cdc.count_inserts(records_df(spark, recs)))
    assert counts == {(None, None): 1, ("pc", "Linux"): 2, (None, "Linux"): 1}
    kinds = [x["kind"] for x in cdc.decode_records(records_df(spark, recs)).orderBy("record_offset").collect()]
    assert kinds == ["malformed", "tombstone", "malformed", "other", "insert", "insert", "insert", "insert"]


def test_move_removes_the_before_key_unless_recreated_later(spark):
    a = row("a", 1, "p", 1, "pc", "os")
    b = row("b", 1, "p", 1, "pc", "os")
    c = row("c", 1, "p", 1, "pc", "os")
    recs = [
        (key_of(b), json.dumps(envelope("u", before=a, after=b, lsn=10)), 0, 0),   # a moves to b
        (key_of(c), json.dumps(envelope("u", before=b, after=c, lsn=20)), 1, 0),   # b moves to c ...
        (key_of(b), json.dumps(envelope("c", after=b, lsn=30)), 0, 1),             # ... b is inserted again
    ]
    base = spark.createDataFrame([("a", 1, "p", T0 + dt.timedelta(seconds=1), "pc", "os"),
                                  ("z", 2, "q", None, "pc", "os")],
                                 "visit_id string, user_id int, visited_page string, visit_time timestamp_ntz, "
                                 "device_type string, device_os string")
    out = cdc.apply_feed(base, cdc.decode_records(records_df(spark, recs)))
    got = sorted(r["visit_id"] for r in out.collect())
    # a was moved away, b was re-created after moving to c, z has a null key part and stays
    assert got == ["b", "c", "z"]


def test_dedup_feed_law_applying_it_equals_applying_the_input(spark, sf001):
    from rillflow.sources.tables import read_table
    feed = read_table(spark, sf001, "visit_changes").where(F.col("topic") == cdc.VISITS_TOPIC)
    base = read_table(spark, sf001, "visit_dump_old").distinct()
    decoded = cdc.decode_records(cdc.distinct_records(feed))
    kept = cdc.without_resends(decoded)
    a = cdc.apply_feed(base, decoded)
    b = cdc.apply_feed(base, kept.select(*decoded.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert kept.count() < cdc.distinct_records(decoded).count()


def test_dedup_feed_drops_only_the_tombstones_of_resent_deletes(spark):
    r = row("v1", 1, "p", 1, "pc", "os")
    recs = [(key_of(r), None, 0, 0),                                             # orphan tombstone
            (key_of(r), json.dumps(envelope("c", after=r, lsn=1)), 0, 1),
            (key_of(r), json.dumps(envelope("d", before=r, lsn=2)), 0, 2),
            (key_of(r), None, 0, 3),
            (key_of(r), json.dumps(envelope("d", before=r, lsn=2)), 0, 4),        # re-sent delete
            (key_of(r), None, 0, 5)]                                              # its tombstone
    kept = cdc.without_resends(cdc.decode_records(records_df(spark, recs)))
    assert sorted(x["record_offset"] for x in kept.collect()) == [0, 1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_feed_matches_python(spark, folder):
    from rillflow.plans import changes
    from rillflow.sources.tables import read_table
    root = os.path.join(data_root(), folder)
    records = {(r.topic, r.topic_partition, r.record_offset): r for r in read_table(spark, root, "visit_changes").collect()}
    seen, kept, last = set(), set(), {}
    for place in sorted(records):
        r = records[place]
        key = (r.topic, bytes(r.record_key))
        resent_delete = False
        if r.record_value is None:
            keep = not last.get(key, False)
        else:
            try:
                payload = json.loads(r.record_value).get("payload")
            except ValueError:
                payload = None
            lsn = ((payload or {}).get("source") or {}).get("lsn")
            event = (*key, (payload or {}).get("op"), lsn)
            keep = not (lsn is not None and event[2] is not None and event in seen)
            seen.add(event)
            resent_delete = not keep and event[2] == "d"
        last[key] = resent_delete
        if keep:
            kept.add(place)
    got = [(r.topic, r.topic_partition, r.record_offset) for r in changes.dedup_change_feed(spark, root).collect()]
    assert len(got) == len(kept) and set(got) == kept and len(kept) < len(records)


def test_compaction_is_idempotent(spark, odd):
    from rillflow.sources.tables import read_table
    once = cdc.compact_log(read_table(spark, odd, "visit_changes"))
    twice = cdc.compact_log(once.withColumn("produced_at", F.current_timestamp()))
    cols = ["topic", "record_key", "topic_partition", "record_offset", "record_value"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0
