"""Token files, quality, URL and licence filters and near-duplicates."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import jobs, licences, near_dedup, quality, token_files, url_filter
from rillflow.llm.text import broadcast_within
from tests.llm.rows import BASE, documents, empty


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    docs, model = documents(spark), Tokenizer.from_file(tokenizer)
    got = token_files.token_digest(*token_files.write_token_files(docs, tokenizer, shards=3)).orderBy("start").collect()
    ids = {r: model.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    sums = Counter((r.doc_id, len(i), zlib.crc32(np.array(i, "<u4").tobytes()))
                   for r in docs.collect() for i in [ids[r]])
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sums
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(r.doc_id for r in docs.collect() if r.doc_id)
    assert token_files.token_digest(*token_files.write_token_files(empty(spark), tokenizer)).count() == 0


def test_ids_of_any_size_survive_the_files(spark, tokenizer):
    ids = [2**63 - 1, -2**63 + 1, 2**53 + 1, -2**53 - 1, 0, None]
    docs = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string")
    got = token_files.token_digest(*token_files.write_token_files(docs, tokenizer, shards=2)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted(ids[:-1])]


def test_words_encode_as_in_the_whole_text(tokenizer):
    encoder, draw = token_files.PieceEncoder(tokenizer, remember=50), random.Random(4)
    parts = ["a", "B", "é", " ", "  ", "\n", "\n\n", " \n", "\t", ".", ",", "'s", "don't", "12", "²", "ß", "\x1c", "\x85",
             "漢字", "Ġ", "🙂", "...", "_", "\r\n", "\u00a0", "<|endoftext|>", "\0"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        expected = encoder.model.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text, text])[1] == np.array(expected, encoder.dtype).tobytes(), repr(text)


def _brute_components(rows, size, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        w = [x.encode().lower() for x in w]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
             for r in set(root)}
    return Counter((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [3, 2000])
def test_near_duplicates_match_brute_force(spark, block):
    draw, words = random.Random(2), BASE.split()
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    for i in range(40):  # copies of one text, each with a few words changed
        copy = list(words)
        for at in draw.sample(range(60), draw.randint(0, 4)):
            copy[at] = f"new{i}-{at}"
        rows.append((100 + i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, 3, 85, block_sets=block).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _brute_components(rows, 3, 85)
    kept = near_dedup.without_near_duplicates(docs, shingle_words=3, percent=85)
    components = {(r.component_id, r.text_key if r.n_shingles == 0 else 0) for r in got}
    assert kept.count() == len(components)
    assert near_dedup.near_duplicates(empty(spark)).count() == 0


def test_a_large_group_of_similar_texts_is_one_component(spark):
    draw, words = random.Random(8), BASE.split()
    rows = []
    for i in range(3000):  # copies with a word changed, and some with so many that only others of their kind are near
        copy, strange = list(words), i % 100 == 0
        for at in range(30) if strange else draw.sample(range(60), 1):
            copy[at] = f"strange{at}" if strange else f"new{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, 3, 85, block_sets=100).groupBy("component_id").count().collect()
    assert {(r.component_id, r["count"]) for r in got} == {(0, 30), (1, 2970)}


def test_joins_on_table_keys_shuffle_both_sides(spark):
    classes = spark.createDataFrame([(i, [i % 3, i % 5]) for i in range(50)], "node long, half_keys array<long>")
    groups = near_dedup._candidate_groups(classes, 1)
    assert "BroadcastHashJoin" not in groups._jdf.queryExecution().executedPlan().toString()
    assert groups.count() > 0


def test_tables_beyond_the_bound_are_not_broadcast(spark):
    rows = spark.range(100)
    plans = [rows.join(broadcast_within(spark.range(50), most), "id")._jdf.queryExecution().executedPlan().toString()
             for most in (100, 1 << 20)]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False, True]


def test_enough_half_keys_for_the_recall():
    side = near_dedup.tensor_side(0.8, 2, 1e-4)
    assert 1 - (1 - (1 - 0.8**2) ** side) ** 2 <= 1e-4


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/es/"), ("allow", "a.org", "/es/1"), ("block", "a.org", "/e")]
    urls = {"http://a.org/es/2": ("a.org/es/", "block"), "x://B.A.org/es/12?q": ("a.org/es/1", "allow"),
            "http://a.org/en": ("a.org/e", "block"), "http://ba.org/en": ("org/", "allow"), "http://a.org": (None, "allow"),
            "http://net/": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_licences_in_other_spelling(spark):
    mit = licences.KNOWN_LICENCES[0][1]
    texts = ["Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(", ", " , "), "Prose.\nreleased under the mit LICENCE",
             "Released under no licence", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r) for r in licences.scan_licences(docs).collect())
    assert got == [(0, 0, "MIT"), (1, 2, "MIT")]


@pytest.mark.parametrize("width", [40, 60, 72, 80, 100])
def test_whole_licences_in_any_wrapping(width):
    known = {dict(licences.digests(text))[0]: name for name, text in licences.whole_licences()}
    assert set(known.values()) >= {"MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0",
                                   "GPL-3.0", "LGPL-2.1", "LGPL-3.0"}
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "MPL-2.0"):
        text = next(t for n, t in licences.whole_licences() if n == name).partition(licences.END_OF_TERMS)[0]
        wrapped = "Copyright 2020 Some Body\n" + textwrap.fill(" ".join(text.split()), width)
        assert known.get(dict(licences.digests(wrapped))[0]) == name


def test_copyright_lines():
    stated = ["Copyright (c) 2020 A", "(c) 2020 A", "© A", "Copyright Some Body", "copyright 2020 by A", "Copyright [yyyy] [name]"]
    assert not any(map(licences.canonical, stated))
    terms = ["COPYRIGHT HOLDERS BE LIABLE", "copyright notice and", "(c) You must retain", "Copyright License. Subject to"]
    assert all(map(licences.canonical, terms))


def test_quality_on_held_out_labels(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = jobs.table(spark, root, "labels").select("doc_id", "quality")
    got = jobs.document_quality(spark, root).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in got) >= 0.96 * len(got)
    model = quality.fit_quality(jobs.table(spark, root, "documents"), labels.withColumnRenamed("quality", "label"),
                                sample_docs=300)
    scores = quality.score_quality(documents(spark), model).collect()
    assert len(scores) == 16 and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(empty(spark), model).count() == 0


def test_quality_without_texts_or_labels(spark):
    known = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, label int")
    for docs, labels in ((empty(spark), known), (documents(spark), known.limit(0)), (documents(spark), known.where("label = 1"))):
        scores = quality.score_quality(documents(spark), quality.fit_quality(docs, labels)).collect()
        assert len(scores) == 16 and all(0 <= r.score <= 1 for r in scores)
