"""Visit summaries, page steps, landed clicks, retry lists and audiences against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from rillflow.operators import visits as V
from rillflow.plans import changes
from rillflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def steps_of(rows):
    views = defaultdict(set)
    for r in rows:
        if r.visit_time is not None and r.visited_page is not None:
            views[r.visit_id].add((r.visit_time, r.visited_page.encode()))
    steps = defaultdict(list)
    for visit, seen in views.items():
        pages = [page.decode() for _, page in sorted(seen)]
        for pair in zip(pages, pages[1:], strict=False):
            steps[pair].append(visit)
    return {(*pair, len(v), len(set(v))) for pair, v in steps.items()}


def test_visit_summary_and_page_steps(spark, root):
    rows = changes.rebuilt_visits(spark, root).collect()
    visits = defaultdict(list)
    for r in rows:
        visits[r.visit_id].append(r)
    expected = Counter()
    for visit, held in visits.items():
        times = [r.visit_time for r in held if r.visit_time is not None]
        first, last = (min(times), max(times)) if times else (None, None)

        def page(at):
            found = [r.visited_page for r in held if at is not None and r.visit_time == at and r.visited_page is not None]
            return min(found, key=str.encode, default=None)

        expected[visit, len(held), first, last, page(first), page(last)] += 1
    assert Counter(map(tuple, changes.visit_summary(spark, root).collect())) == expected
    assert {tuple(r) for r in changes.page_transitions(spark, root).collect()} == steps_of(rows)


def test_page_steps_of_a_visit_with_a_third_of_all_rows(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("long", start + dt.timedelta(seconds=i // 3), f"p{i * 7 % 11}") for i in range(3000)]
    rows += [(f"v{i // 4}", start + dt.timedelta(seconds=i), f"p{i % 5}") for i in range(6000)]
    rows += [("gap", None, "p1"), ("gap", start, None), (None, start, "p1"), (None, start + dt.timedelta(1), "p2")]
    table = spark.createDataFrame(rows, "visit_id string, visit_time timestamp_ntz, visited_page string").repartition(7)
    assert {tuple(r) for r in V.page_steps(table).where("from_page != 'none'").collect()} == {
        (a, b, n, v - (1 if (a, b) == ("p1", "p2") else 0)) for a, b, n, v in steps_of(table.collect())}
    assert V.page_steps(table.limit(0)).count() == 0


def exact_audience(rows):
    seen = defaultdict(set)
    for link, day, key in rows:
        seen[link, day].add(key)
    return {(link, day): len(set().union(*(seen.get((link, day - dt.timedelta(n)), set()) for n in range(7))))
            for link, day in seen}


@pytest.mark.parametrize("job", ["apply_changes", "visits_as_of", "live_rows_by_device"])
def test_the_feed_is_read_once(spark, sf0001, job):
    result = getattr(changes, job)(spark, sf0001)
    assert "record_value" not in result._jdf.queryExecution().optimizedPlan().toString()
