"""Laws and brute-force checks for queries whose result has no single SQL statement."""

from __future__ import annotations

import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from rillflow.operators import cdc
from rillflow.plans import changes, snapshots
from rillflow.sources.tables import read_table
from tests.feeds import envelope, key_of, records_df, row


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_captured_changes_applied_to_old_give_new(spark, request, which):
    root = request.getfixturevalue(which)
    assert snapshots.snapshot_diff_roundtrip(spark, root).count() == 0
    ops = {r["op"] for r in snapshots.capture_changes(spark, root).select("op").distinct().collect()}
    assert {"c", "d", "u", None} <= ops


def _rank_bounds(values, q):
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    s = sorted(values)
    return s[lo - 1], s[hi - 1]


def test_lag_quantiles_are_within_the_rank_error(spark, sf001):
    got = {(r["topic"], r["op"]): r for r in changes.change_lag_quantiles(spark, sf001).collect()}
    decoded = cdc.decode_records(cdc.distinct_records(read_table(spark, sf001, "visit_changes")))
    lags = {}
    for r in (decoded.where("op is not null and commit_ms is not null")
              .select("topic", "op", ((F.unix_micros("produced_at") - F.col("commit_ms") * 1000) / 1e6).alias("lag"))
              .collect()):
        lags.setdefault((r["topic"], r["op"]), []).append(r["lag"])
    assert set(got) == set(lags)
    for k, values in lags.items():
        assert got[k]["n_records"] == len(values)
        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
            lo, hi = _rank_bounds(values, q)
            assert lo - 1e-6 <= got[k][col] <= hi + 1e-6


def test_device_type_classifier_quality_law(spark, sf001):
    pred = snapshots.device_type_classifier(spark, sf001).collect()
    train = (read_table(spark, sf001, "visit_dump_old").distinct()
             .where(F.col("device_type").isin("tablet", "smartphone", "pc")).collect())
    norm = lambda s: None if s is None else s.replace(" ", " ").strip()
    by_os = {}
    for r in train:
        by_os.setdefault(norm(r["device_os"]), []).append(r["device_type"])
    dominant = {}
    for os_, labels in by_os.items():
        top = max(set(labels), key=labels.count)
        if labels.count(top) >= 0.95 * len(labels):
            dominant[os_] = top
    covered = [p for p in pred if norm(p["device_os"]) in dominant]
    assert all(p["predicted_device_type"] in ("tablet", "smartphone", "pc") for p in pred)
    if covered:
        hits = sum(p["predicted_device_type"] == dominant[norm(p["device_os"])] for p in covered)
        assert hits >= 0.9 * len(covered)


def test_key_lineage_follows_chains_and_stops_before_a_cycle(spark):
    k = {name: row(name, 1, "p", 1, "pc", "os") for name in "abcdxyz"}
    moves = [("a", "b", 1), ("b", "c", 2), ("c", "d", 3),       # chain a -> b -> c -> d
             ("x", "y", 4), ("y", "z", 5), ("z", "x", 6),       # cycle x -> y -> z -> x
             ("d", "a", 0)]                                     # d's only edge points back to a
    recs = [(key_of(k[t]), json.dumps(envelope("u", before=k[s], after=k[t], lsn=lsn)), 0, i)
            for i, (s, t, lsn) in enumerate(moves)]
    decoded = cdc.decode_records(records_df(spark, recs))
    edges = {r["visit_id"]: r["to_id"] for r in cdc.key_moves(decoded).collect()}

    def walk(start):
        seen, cur, hops = [start], start, 0
        while cur in edges and edges[cur] not in seen:
            cur = edges[cur]
            seen.append(cur)
            hops += 1
        return cur, hops

    got = {r["visit_id"]: (r["final_visit_id"], r["hops"]) for r in cdc.follow_moves(cdc.key_moves(decoded)).collect()}
    assert got == {s: walk(s) for s in edges}
    assert got["a"] == ("d", 3) and got["x"] == ("z", 2)


def test_key_lineage_follows_a_chain_of_over_a_thousand_moves(spark):
    n = 1100
    moves = [(f"k{i}", f"k{i + 1}") for i in range(n)] + [("in", "c0"), ("c0", "c1"), ("c1", "c2"), ("c2", "c0")]
    edges = spark.createDataFrame([(a, 1, b, 1) for a, b in moves], "visit_id string, visit_time int, to_id string, to_time int")
    got = {r["visit_id"]: (r["final_visit_id"], r["hops"]) for r in cdc.follow_moves(edges).collect()}
    want = {f"k{i}": (f"k{n}", n - i) for i in range(n)}
    assert got == want | {"in": ("c2", 3), "c0": ("c2", 2), "c1": ("c0", 2), "c2": ("c1", 2)}


@pytest.mark.parametrize("job", ["parse_envelopes", "insert_counter_batch", "change_op_counts_hourly", "key_change_history",
                                 "late_change_records", "change_lag_quantiles"])
def test_no_shuffle_carries_record_values(spark, sf0001, job):
    plan = getattr(changes, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[:plan.rindex("Exchange")]  # the first shuffle, and all that comes after it
    assert "record_value" not in shuffled


def test_json_is_valid_as_a_whole(spark):
    from rillflow.functions import json as J

    texts = {'{"a":1}': '{"a":1}', "[1] x": None, "[1]]": None, "[1]}": None, "1,2": None, "": None, " 1 ": "1",
             '{"a":1,"a":2}': '{"a":2}', "null": "null", '"x"': '"x"', "[1": None, "1,": None, None: None}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = dict(rows.select("n", F.to_json(J.parse(F.col("text")))).collect())
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_version_history_matches_a_direct_sort(spark, sf0001):
    import datetime as dt

    got = sorted(tuple(r) for r in changes.visit_version_history(spark, sf0001)
                 .select("visit_id", "visit_time", "version", "valid_from", "valid_to", "device_type").collect())
    feed = read_table(spark, sf0001, "visit_changes").where(F.col("topic") == cdc.VISITS_TOPIC)
    rows = cdc.decode_records(feed).where("kind in ('insert', 'update', 'delete', 'other') and visit_id is not null") \
        .select("record_key", "topic_partition", "record_offset", "op", "lsn", "commit_ms", "visit_id", "visit_time",
                "before", "after").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["topic_partition"], r["record_offset"])):
        if r["op"] in ("c", "u", "r") and r["after"] is None:
            continue
        if r["op"] not in ("c", "u", "r", "d"):
            continue
        first.setdefault((bytes(r["record_key"]), r["op"], r["lsn"]), r)
    timeline = {}
    for r in first.values():
        timeline.setdefault((r["visit_id"], r["visit_time"]), []).append((r["lsn"], r["op"], r["commit_ms"], r["after"]))
        b = r["before"]
        if r["op"] == "u" and b is not None and (b["visit_id"], b["visit_time"]) != (r["visit_id"], r["visit_time"]):
            timeline.setdefault((b["visit_id"], b["visit_time"]), []).append((r["lsn"], "move_out", r["commit_ms"], None))
    ts = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))
    want = []
    for (vid, vt), events in timeline.items():
        if vt is None:
            continue
        events.sort(key=lambda e: (e[0] is not None, e[0], e[1], e[2]))
        version = 0
        for i, (lsn, op, ms, after) in enumerate(events):
            if op in ("c", "u", "r"):
                version += 1
                end = ts(events[i + 1][2]) if i + 1 < len(events) else None
                want.append((vid, vt, version, ts(ms), end, after["device_type"]))
    assert got == sorted(want)


def test_partition_by_key_puts_every_key_in_one_partition(spark, sf001):
    from rillflow.plans import spool
    placed = spool.partition_by_key(spark, sf001)
    per_key = placed.groupBy("topic", "event_key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert placed.select("partition").distinct().count() <= 20


def test_windowed_view_counts_equal_a_batch_count_when_nothing_is_late(spark, sf0001):
    from rillflow.streaming import views
    got = views.windowed_view_counts_stream(spark, sf0001)
    pv = read_table(spark, sf0001, "page_views")
    want = (pv.groupBy(F.window("received_at", "10 minutes").alias("w"), "link").agg(F.count("*").alias("n_views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "link", "n_views"))
    cols = ["window_start", "window_end", "link", "n_views"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
