"""Line de-duplication, periodic runs and Merkle manifests against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillflow.llm import line_dedup, merkle, periodic_runs
from rillflow.llm.text import materialize
from tests.llm.rows import documents, empty

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _with_lines(spark):
    lines = ["Shared line", " shared LINE\t", "", "  ", "É", "é", "x", "own {}", "hot"]
    draw = random.Random(5)
    texts = ["\n".join(draw.choice(lines).format(i) for _ in range(draw.randint(1, 9))) for i in range(60)]
    rows = [(i, t + "\nhot", None) for i, t in enumerate(texts)]
    return documents(spark).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, n_lines int"), allowMissingColumns=True)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(("min_docs", "min_chars", "heavy"), [(2, 1, 1), (10, 1, 1000), (3, 5, 2)])
def test_lines_match_python(spark, keep_first, min_docs, min_chars, heavy):
    docs = materialize(_with_lines(spark), "lines-test")
    rows = docs.select("doc_id", "text", F.xxhash64(docs.metadataColumn("_metadata")["file_path"]).alias("file"),
                       docs.metadataColumn("_metadata")["row_index"].alias("row")).collect()
    rows.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.file, r.row))

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    found = Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")})
    seen, expected = set(), Counter()
    for r in rows:
        lines, kept = (r.text or "").split("\n"), []
        for line in lines:
            k = key(line)
            if len(k) < min_chars or found[k] < min_docs or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        text = r.text if len(kept) == len(lines) else "\n".join(kept)
        expected[r.doc_id, len(lines), len(lines) - len(kept), text] += 1
    bitmaps = line_dedup.line_bitmaps(docs, min_docs, keep_first, min_chars, heavy=heavy, tracked=1000)
    left = line_dedup.without_dropped_lines(docs, bitmaps)
    assert left.columns == [*docs.columns, "n_dropped"]
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in left.collect()) == expected
    for r in bitmaps.collect():
        assert sum(run.length for run in r.kept) == r.n_lines - r.n_dropped
        assert all(a.start + a.length < b.start for a, b in zip(r.kept, r.kept[1:], strict=False))


def _brute_runs(words, least):
    found, n = [], len(words)
    for p in range(1, n // 2 + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            length = end - start + p
            inside = any(s <= start and start + length <= s + m and p % q == 0 for s, m, q in found)
            if length >= max(least, 2 * p) and not inside:
                found.append((start, length, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    draw = random.Random(6)
    for _ in range(1500):
        letters, least = draw.randint(1, 4), draw.choice([2, 5, 12])
        texts = []
        for _ in range(3):
            words = [draw.choice("abcd"[:letters]) for _ in range(draw.randint(0, 40))]
            if words and draw.random() < 0.5:
                a, p = draw.randrange(len(words)), draw.randint(1, 9)
                words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
            texts.append(" ".join(words).encode())
        for text, (words, runs) in zip(texts, periodic_runs.find_runs(texts, least), strict=True):
            assert words == text.split()
            assert runs == [r for r in _brute_runs(words, 2) if r[1] >= least], (text, least)


def test_runs_of_odd_documents(spark):
    song = "la la la " * 5 + "end"
    docs = documents(spark).unionByName(spark.createDataFrame(
        [(50, song), (51, "\x0b" + " ".join(["a b c"] * 4) + "\n"), (52, "é é " * 12)], "doc_id long, text string"),
        allowMissingColumns=True)
    got = periodic_runs.periodic_runs(docs)
    assert got.count() == docs.count()
    got = {r.doc_id: r for r in got.collect()}
    assert got[50].runs == [(0, 15, 1)] and got[50].collapsed == "la end"
    assert got[51].runs == [(0, 12, 3)] and got[51].collapsed == "a b c"
    assert got[52].runs == [(0, 12, 1)] and got[52].collapsed == "é é"
    assert got[5].runs == [] and got[5].n_words == 0 and got[5].collapsed == ""
    assert got[12].runs == [(0, 20_000, 977)]
    assert periodic_runs.periodic_runs(empty(spark)).count() == 0


def _tree(leaves, arity):
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        groups = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for group in groups:
            for at, (_, members) in enumerate(group):
                for i in members:
                    paths[i].append(("".join(h for h, _ in group[:at]), "".join(h for h, _ in group[at + 1:])))
        nodes = [(hashlib.sha256("".join(h for h, _ in g).encode()).hexdigest(), [i for _, m in g for i in m]) for g in groups]
    return nodes[0][0], paths


@pytest.mark.parametrize(("arity", "levels"), [(3, 1), (2, 2), (3, 6)])
def test_manifest_matches_trees_in_python(spark, arity, levels):
    sizes = {"a": 1, "é": 30, "b": 27, "z": 10}
    more = [(100 + i, f"text {i}", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = documents(spark).unionByName(
        spark.createDataFrame(more, "doc_id long, text string, source string"), allowMissingColumns=True)
    rows = docs.withColumns({"leaf": merkle.row_digest(F.col("doc_id"), F.col("text")), "root": F.lit("clash")})
    got = merkle.manifest(rows, "source", "doc_id", arity=arity, levels=levels)
    assert set(got.columns) == {*rows.columns, "subroot", "proof"}
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, r.leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for *_, leaf in sorted(groups[s])], arity) for s in names}
    root, above = _tree([trees[s][0] for s in names], arity)
    expected = Counter((s, leaf, trees[s][0], root, tuple(path + above[k])) for k, s in enumerate(names)
                       for (*_, leaf), path in zip(sorted(groups[s]), trees[s][1], strict=True))
    assert Counter((r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got.collect()) == expected
    checked = got.select((merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
                         (merkle.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).alias("other")).distinct()
    assert checked.collect() == [(True, False)]


def test_row_digests_tell_values_apart(spark):
    values = [("a", None), (None, "a"), ("", "a"), ("a", ""), ("-", None), ("1:a", ""), ("é", "x")]
    rows = spark.createDataFrame(values, "a string, b string").select(merkle.row_digest(F.col("a"), F.col("b")).alias("d"))
    assert rows.distinct().count() == len(values)
    assert rows.collect()[-1].d == hashlib.sha256("2:é1:x".encode()).hexdigest()


def test_nothing_from_empty_tables(spark):
    docs = materialize(empty(spark), "no-lines")
    bitmaps = line_dedup.line_bitmaps(docs)
    assert bitmaps.count() == 0 and line_dedup.without_dropped_lines(docs, bitmaps).count() == 0
    rows = docs.withColumn("leaf", merkle.row_digest(F.col("text")))
    assert merkle.manifest(rows, "source", "doc_id").count() == 0
