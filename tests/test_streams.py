"""Streaming jobs over inputs split into several files, with restarts, against their batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rillflow.sources.tables import read_table
from rillflow.streaming import  views


def split_table(src_root: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` Parquet files (by row order) in a fresh folder, not yet visible."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="rillflow-split-")
    staged = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet.staged")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return out, staged


def publish(staged: list[str], folder: str, name: str) -> None:
    """Move staged parts into the table folder the stream watches."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for path in staged:
        os.replace(path, os.path.join(target, os.path.basename(path).replace(".staged", "")))


def same(a, b):
    cols = sorted(a.columns)
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a.select(cols)).count() == 0


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="rillflow-stream-")


def test_view_dedup_stream_keeps_one_row_per_view_with_first_arrival(spark, sf0001, work):
    got = views.view_dedup_stream(spark, sf0001)
    pv = read_table(spark, sf0001, "page_views")
    first = pv.groupBy("view_id").agg(F.min("received_at").alias("received_at"))
    assert got.count() == first.count() == got.select("view_id").distinct().count()
    assert same(got.select("view_id", "received_at"), first)


def test_live_views_are_emitted_once_their_resends_are_past(spark, sf0001, work):
    rows = read_table(spark, sf0001, "page_views")
    day, seen = F.dayofmonth("received_at"), []
    for i, last in enumerate((10, 20, 31)):
        batch = rows.where((day <= last) & (day > last - (11 if last == 31 else 10)) & (F.month("received_at") == 3))
        batch.groupBy("view_id").agg(*[F.min_by(c, "received_at").alias(c) for c in rows.columns if c != "view_id"]) \
            .write.parquet(f"{work}/arrivals/batch_id={i}")
        views.emit_views(spark, work, horizon_hours=48)
        emitted = spark.read.parquet(f"{work}/views")
        seen.append(emitted.count())
        assert emitted.agg(F.max(F.dayofmonth("received_at"))).first()[0] <= last - 1
    assert 0 < seen[0] < seen[1] < seen[2]
