"""Exports stored by day: only the days that differ are read, and the captured changes stay the same."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from rillflow.operators import cdc
from rillflow.plans import snapshots
from rillflow.schemas import VISIT_DDL
from rillflow.sources.exports import differing_days, read_differing, read_export, store_export
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_exports_give_the_same_changes(spark, folder):
    root = os.path.join(data_root(), folder)
    plain, stored = snapshots.capture_changes(spark, root), snapshots.capture_stored_changes(spark, root)
    assert plain.count() > 0 and stored.schema == plain.schema
    assert plain.exceptAll(stored).count() == 0 and stored.exceptAll(plain).count() == 0


def test_equal_days_are_not_read(spark, tmp_path):
    def at(day, micros=0):
        return dt.datetime(2026, 3, day, 12, 0, 0, micros)

    same = [("a", 1, "x", at(1), "pc", None), ("b", None, None, None, None, None)]
    old = same + [("c", 1, "x", at(2), "pc", "iOS"), ("d", 1, "x", at(3), None, "pc"), ("e", 1, "x", at(4), "pc", "")]
    new = same[::-1] + same + [("c", 1, "x", at(2, 1), "pc", "iOS"), ("d", 1, "x", at(3), "pc", None), ("f", 1, "x", at(5), "pc", "")]
    paths = [str(tmp_path / name) for name in ("old", "new", "nulls", "empty")]
    tables = [spark.createDataFrame(rows, VISIT_DDL) for rows in (old, new, old[:1] + old[2:], [])]
    for table, path in zip(tables, paths, strict=True):
        store_export(table, path)
    assert {r.day for r in differing_days(spark, *paths[:2]).collect()} == {dt.date(2026, 3, d) for d in (2, 3, 4, 5)}
    before, after = read_differing(spark, *paths[:2])
    assert (before.count(), after.count()) == (3, 3)
    changes, full = cdc.capture_changes(before, after), cdc.capture_changes(tables[0].distinct(), tables[1].distinct())
    assert changes.exceptAll(full).count() == 0 and full.exceptAll(changes).count() == 0
    assert [r.day for r in differing_days(spark, paths[0], paths[2]).collect()] == [None]
    assert [df.count() for df in read_differing(spark, paths[0], paths[2])] == [1, 0]
    assert [df.count() for df in read_differing(spark, paths[0], paths[0])] == [0, 0]
    assert [df.count() for df in read_differing(spark, paths[3], paths[0])] == [0, 5]
    # Damage the files of an equal day on purpose: whoever opens them fails.
    for path in paths[:2]:
        for file in Path(path, "rows", "day=2026-03-01").glob("*.parquet"):
            file.write_bytes(b"damaged")
    assert [df.count() for df in read_differing(spark, *paths[:2])] == [3, 3]
    with pytest.raises(Py4JJavaError, match="not a Parquet file"):
        read_export(spark, paths[0]).collect()
