"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.session import ship_package

#: Bytes of text that are searched for repeats together, unless a single text is longer.
TOGETHER = 2_000_000


def _suffix_links(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's link and longest length, and each prefix's state."""
    link, longest, steps, prefixes, last = [-1], [0], [{}], [], 0
    for i, word in enumerate(words):
        new, state = len(link), last
        link.append(0)
        longest.append(i + 1)
        steps.append({})
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            old = steps[state][word]
            if longest[old] > longest[state] + 1:  # part of the old state's strings now end in more places
                split = len(link)
                link.append(link[old])
                longest.append(longest[state] + 1)
                steps.append(dict(steps[old]))
                link[old] = split
                while state >= 0 and steps[state].get(word) == old:
                    steps[state][word] = split
                    state = link[state]
                old = split
            link[new] = old
        prefixes.append(new)
        last = new
    return link, longest, prefixes


class _LastEnds:
    """Where the strings of each automaton state ended last, by link-cut access.

    States on a path towards the root that share their last end are one splay
    tree, whose root holds that end. Each prefix gives its whole path a new end, so
    it meets few such trees on the way: about the logarithm of the states' number.
    """

    def __init__(self, link: list[int]):
        self.up = list(link)
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        above = up[parent]
        if left[parent] == x:
            moved = left[parent] = right[x]
            right[x] = parent
        else:
            moved = right[parent] = left[x]
            left[x] = parent
        if moved >= 0:
            up[moved] = parent
        up[parent], up[x] = x, above
        if above >= 0 and left[above] == parent:
            left[above] = x
        elif above >= 0 and right[above] == parent:
            right[above] = x
        else:  # the parent was the tree's root
            self.end[x] = self.end[parent]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (parent := up[x]) >= 0 and (left[parent] == x or right[parent] == x):
            above = up[parent]
            if above >= 0 and (left[above] == parent or right[above] == parent):
                self._rotate(parent if (left[above] == parent) == (left[parent] == x) else x)
            self._rotate(x)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Give the path from ``state`` to the root a new last end.

        Returns the lowest state of each segment met, with the segment's last end so far.
        """
        met, below, x = [], -1, state
        while x >= 0:
            self._splay(x)
            lower = self.right[x]
            if lower >= 0:
                self.end[lower] = self.end[x]
            if self.end[x] >= 0:
                met.append((x, self.end[x]))
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(state)
        self.end[state] = end
        return met


def runs_of(words: Sequence[int], min_words: int) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), by start and then period.

    When a string of at least d words ends d words after its last end, the words
    up to here have period d, and no smaller one. That is found as soon as a run
    holds two periods; the run then goes on for as long as the words repeat.
    """
    link, longest, prefixes = _suffix_links(words)
    last_ends, known, found = _LastEnds(link), {}, []
    for i, state in enumerate(prefixes):
        for lowest, before in last_ends.access(state, i):
            period = i - before
            if longest[lowest] >= period and known.get(period, -1) < i:
                start, end = before - longest[lowest] + 1, i + 1
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                known[period] = end - 1
                if end - start >= min_words:
                    found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(words: np.ndarray, starts: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches covered by sequences of ``gram`` words that recur in the same text.

    ``starts`` holds where each text begins, and the end of the last one. A run lies
    within one such stretch, since any part of it recurs a period before or after.
    """
    n = len(words) - gram + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    hashes = text[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(gram):
        hashes = (hashes ^ mixed[k:k + n]) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
    at = np.flatnonzero(text[:n] == text[gram - 1:])
    order = at[np.argsort(hashes[at])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    recurring = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, recurring, 1)
    np.add.at(change, recurring + gram, -1)
    covered = np.cumsum(change)[:-1] > 0
    begins = covered & np.r_[True, ~covered[:-1] | (text[1:] != text[:-1])]
    ends = covered & np.r_[~covered[1:] | (text[1:] != text[:-1]), True]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find_runs(texts: Sequence[bytes], min_words: int = 12) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each UTF-8 text and its runs."""
    split = [text.split() for text in texts]
    starts = np.cumsum([0, *map(len, split)])
    coded = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode()
    ids = coded.indices.to_numpy()
    found = [[] for _ in texts]
    begins, ends = _repeated_stretches(ids, starts, (min_words + 1) // 2)
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        if end - begin >= min_words:
            text = int(np.searchsorted(starts, begin, "right")) - 1
            shift = begin - int(starts[text])
            found[text] += [(shift + s, n, p) for s, n, p in runs_of(ids[begin:end].tolist(), min_words)]
    return zip(split, found, strict=True)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period:start + length] = True
        words = [word for word, gone in zip(words, drop.tolist(), strict=True) if not gone]
    return b" ".join(words)


def _together(texts: pa.Array) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _searcher(min_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _together(batch.column("text")):
                found = list(find_runs(texts, min_words))
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for _, runs in found]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(texts)), pa.array([len(words) for words, _ in found], pa.int64()),
                    pa.array(runs, RUNS), pa.array([_collapsed(*x) for x in found], pa.binary())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                at += len(texts)

    return search


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find every periodic run in whole texts, and the texts without the repeats.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of
    at least ``min_words`` words and two periods in which words one period apart are
    identical, and which no neighbouring word continues; its period is the smallest.

    Returns one row per document: doc_id, n_words, runs (start, length and period of
    each, by start and then period) and collapsed, the text's words joined by single
    spaces, without those that any run holds after its first period. A null or empty
    text has no words and no runs. Repeated rows are each searched; other columns
    are ignored. A task holds one text at a time, or some short ones, and up to a
    kilobyte for each word of a stretch in which words recur.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _searcher(min_words),
        f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def longest_run(runs: Column) -> Column:
    """The run with the most words; of equal ones the first, then the one of the smallest period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return F.when(F.size(runs) > 0, F.struct((-best["col2"]).alias("start"), best["length"].alias("length"),
                                             (-best["col3"]).alias("period")))
