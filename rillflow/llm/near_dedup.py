"""Near-duplicate documents: MinHash with tensored banding, verified on full sets."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.llm.text import broadcast_within, materialize, shuffled, whole_text
from rillflow.session import ship_package

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for as long as there are not too many."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words are one run.

    Words are parted by ASCII white space; A-Z are lower-cased.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i:len(words) - size + 1 + i])
    return np.unique(runs)


def tensor_side(threshold: float, rows: int, missed: float) -> int:
    """Half keys per side such that a pair at ``threshold`` shares no table key with probability ``missed`` at most."""
    return math.ceil(math.log(1 - math.sqrt(1 - missed)) / math.log(1 - threshold**rows))


def half_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash for each row of ``factors``: of the minima of its hash functions over the set."""
    flat, least = factors.ravel(), None
    for at in range(0, len(shingles), 4096):  # keeps the products of a very long text small
        part = np.multiply.outer(flat, shingles[at:at + 4096]).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    key = np.zeros(len(factors), np.uint64)
    for column in least.reshape(factors.shape).T:
        key = _mixed(key + column)
    return key


def set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(size: int, factors: np.ndarray):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, keys = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), size)
                counts.append(len(found))
                ids.append(set_id(found) if len(found) else None)
                keys.append(half_keys(found, factors).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_id", "half_keys"])

    return sketch


def _sets(size: int):
    """The shingle set of each text, once for each piece of work that needs it."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            work, nodes, found = [], [], []
            for row in range(batch.num_rows):
                shingles = shingle_set(batch.column("text")[row].as_py(), size)
                if set_id(shingles) != batch.column("set_id")[row].as_py():
                    continue  # another text with the same text_key
                for w in batch.column("work")[row].as_py():
                    work.append(w)
                    nodes.append(batch.column("node")[row].as_py())
                    found.append(shingles.tobytes())
                    if len(work) >= 1000:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(work, pa.int64()), pa.array(nodes, pa.int64()), pa.array(found, pa.binary())],
                            ["work", "node", "shingles"])
                        work, nodes, found = [], [], []
            if work:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(work, pa.int64()), pa.array(nodes, pa.int64()), pa.array(found, pa.binary())],
                    ["work", "node", "shingles"])

    return sets


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets overlap in at least ``percent`` % of their union, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    common = np.zeros((len(sets), len(sets)), np.float64)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles in two sets or more count; they are numbered anew.
    number = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for at, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - at * width] = 1
        common += has @ has.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join what the links between ``sets`` join: one for each node but the first of its component."""
    links, near = [], linked(sets, percent)
    free = np.ones(len(nodes), bool)
    for first in range(len(nodes)):
        if not free[first]:
            continue
        free[first] = False
        reached = [first]
        while reached:
            new = np.flatnonzero(near[reached.pop()] & free)
            free[new] = False
            reached.extend(new)
            links.extend((nodes[first], nodes[i]) for i in new)
    return links


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: dict[int, np.ndarray]) -> pa.RecordBatch:
            found = spanning_links(list(held), list(held.values()), percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        current, held = None, {}
        for batch in batches:  # sorted by work
            for work, node, shingles in zip(*(batch.column(c) for c in ("work", "node", "shingles")), strict=True):
                if (work := work.as_py()) != current:
                    yield links(held)
                    current, held = work, {}
                held[node.as_py()] = np.frombuffer(shingles.as_py(), np.uint64)
        yield links(held)

    return verify


def _candidate_groups(classes: DataFrame, side: int) -> DataFrame:
    """Groups of classes that share a table key: rows of group and node.

    A table key joins a half key of each side, so ``side`` squared keys cost only
    2 * ``side`` half keys. Keys that hold the same classes, by their number and 128
    bits of hash, give one group.
    """
    halves = [F.posexplode(F.slice("half_keys", at, side)) for at in (1, side + 1)]
    keys = classes.select("node", "half_keys", halves[0].alias("i", "x")).select("node", "i", "x", halves[1].alias("j", "y"))
    keys = keys.select(F.xxhash64("i", "x", "j", "y").alias("key"), "node")
    held = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"),
                                    F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("who_else"))
    groups = held.filter("n > 1").groupBy("n", "who", "who_else").agg(F.min("key").alias("key"))
    return keys.join(shuffled(groups.select("key")), "key").select(F.col("key").alias("group"), "node")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, rows: int = 2,
                    missed: float = 1e-4, block_sets: int = 2000, block_shingles: int = 2_000_000,
                    max_broadcast_bytes: int = 128 << 20, seed: int = 5) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    A document's set has the distinct runs of ``shingle_words`` words of its
    lower-cased (A-Z) text; fewer words are one run. Two documents are linked if
    their sets' intersection is at least ``percent`` % of the union. Texts
    without words, and nulls, are linked with nothing.

    Documents with equal sets form a class, and only classes are compared. MinHash
    values, ``rows`` to a half key, put classes that are likely linked into common
    groups; a pair just at the threshold is missed with probability ``missed``.
    Within a group every pair is compared on its full sets, by matrix products in
    one task, which returns only the links that hold its components together. A
    group of more than ``block_sets`` sets or ``block_shingles`` shingles is cut
    into blocks. Each is compared with itself and the first one; after that, only
    sets that are not yet in the group's largest component are compared with all
    blocks. So a group of similar texts costs little more than its size.

    Returns per document: doc_id, text_key (a hash of the text), n_shingles,
    component_id (the smallest doc_id reachable) and kept (that is its own).
    Repeated rows are returned as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    side = tensor_side(percent / 100, rows, missed)
    factors = np.random.default_rng(seed).integers(0, 2**63, (2 * side, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    sketches = materialize(texts.mapInArrow(
        _sketch(shingle_words, factors),
        "doc_id long, text_key long, n_shingles long, set_id binary, half_keys array<long>"), "sketches")

    classes = materialize(
        sketches.filter("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("example"),
            F.first("n_shingles").alias("n_shingles"), F.first("half_keys").alias("half_keys"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    members = materialize(_candidate_groups(classes, side), "groups").join(
        shuffled(classes.select("node", "set_id", "example", "n_shingles")), "node")

    def blocks_of(rows: DataFrame, name: str) -> DataFrame:
        """In how many blocks the rows of each group are cut."""
        return rows.groupBy("group").agg(F.greatest(F.ceil(F.count(F.lit(1)) / block_sets), F.ceil(
            F.sum("n_shingles") / block_shingles)).alias(name))

    def per_group(table: DataFrame, name: str) -> DataFrame:
        """A table of large groups, which are few: their rows are judged where they lie."""
        return broadcast_within(materialize(table, name), max_broadcast_bytes)

    cut = per_group(blocks_of(members, "blocks").filter("blocks > 1"), "blocks")
    members = members.join(cut, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    members = members.withColumn("own", F.pmod(F.xxhash64("node", "group"), F.col("blocks")))

    def links_of(work: DataFrame) -> DataFrame:
        """Compare the sets that share a piece of work; rows of ``work`` may hold several pieces of a set."""
        needed = work.groupBy("node", "set_id", "example.doc_id", "example.text_key").agg(
            F.array_distinct(F.flatten(F.collect_list("work"))).alias("work"))
        needed = broadcast_within(materialize(needed, "work"), max_broadcast_bytes)
        sets = (texts.alias("t").join(needed.alias("n"), (F.col("t.text_key") == F.col("n.text_key"))
                                      & F.col("t.doc_id").eqNullSafe(F.col("n.doc_id")))
                .select("node", "set_id", "text", "work")
                .mapInArrow(_sets(shingle_words), "work long, node long, shingles binary"))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return materialize(sets.repartition(tasks, "work").sortWithinPartitions("work").mapInArrow(
            _verify(percent), "a long, b long"), "links")

    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # First each block is compared with itself and with the group's first block, which joins most of a dense group.
    first = F.when(F.col("own") == 0, every).otherwise(F.array("own"))
    links = links_of(members.withColumn("work", F.transform(first, lambda block: F.xxhash64("group", block))))
    large = members.filter("blocks > 1")
    if large.head(1):
        # Then the sets that lie outside of the group's largest component so far are compared with all others.
        joined = connected_components(links)
        large = materialize(large.join(shuffled(joined), "node", "left").withColumn("root", F.coalesce("root", "node")), "large-groups")
        sizes = large.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("group").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
        large = large.join(per_group(largest, "largest"), "group")
        apart = large.filter("root != largest")
        parts = per_group(blocks_of(apart, "parts"), "parts")
        all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        with_all = apart.join(parts, "group").withColumn("work", F.transform(
            every, lambda block: F.xxhash64("group", F.pmod("own", "parts"), block)))
        others = large.join(parts, "group").withColumn("work", F.transform(
            all_parts, lambda part: F.xxhash64("group", part, "own")))
        links = links.unionByName(links_of(with_all.unionByName(others)))

    roots = connected_components(links)
    labelled = classes.join(shuffled(roots), "node", "left").select(
        "set_id", "least_id", F.coalesce("root", "node").alias("root"))
    component = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labelled = labelled.join(shuffled(component), "root").select("set_id", "component_id")
    return sketches.join(shuffled(labelled), "set_id", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, max_broadcast_bytes: int = 128 << 20, **settings) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`, its row unchanged.

    Of rows that repeat a doc_id and its text, one stays too.
    """
    def key(text_key):
        return F.xxhash64("doc_id", text_key)

    judged = materialize(near_duplicates(docs, **settings).groupBy(key("text_key").alias("judged")).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("not kept or n > 1"), "judged")
    rows = docs.select(F.struct("*").alias("doc"), key(F.xxhash64(whole_text())).alias("key"))
    known = broadcast_within(judged, max_broadcast_bytes)
    single = rows.join(known, F.col("key") == F.col("judged"), "left_anti")
    repeated = rows.join(known.filter("kept"), F.col("key") == F.col("judged"), "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("doc.*")
