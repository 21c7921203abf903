"""Merkle manifests: one digest for a whole dataset, and for each row a proof that leads to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import materialize
from rillflow.operators.ordering import sequence_within

#: A proof step: the digests before and after a node's own in its group, joined.
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value's byte count, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root digest that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(proof: Column) -> Column:
    """One digest for all digests that a proof holds, from the row up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["hash"]), "")


def _blocks(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Nest the nodes of each tree (columns tree, n, rank, hash, held) in blocks of ``arity ** levels``.

    The digits of a node's rank are grouped away, the last one first; each step
    nests the groups so far in structs of their parent. A tree that has one node
    left hands it on as it is. Returns tree, n and rank of the blocks, and top.
    """
    digits = [f"digit{k}" for k in range(levels)]
    place = {d: F.expr(f"rank div {arity**k} % {arity}") for k, d in enumerate(digits)}
    top = F.struct("hash", "held")
    rows = nodes.withColumns(place).select(
        "tree", "n", F.expr(f"rank div {arity**levels}").alias("rank"), *digits, top.alias("top"))
    rows = rows.repartition("tree", "rank")  # every step below groups within these
    for k, digit in enumerate(digits):
        nested = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), F.col("top.hash").alias("hash"),
                                                      F.col("top.held").alias("held"))),
                              lambda a, b: (a["digit"] - b["digit"]).cast("int"))
        rows = rows.groupBy("tree", "n", "rank", *digits[k + 1:]).agg(nested.alias("held"))
        alone = F.col("n") <= arity**k
        hashed = F.when(alone, F.col("held")[0]["hash"]).otherwise(F.sha2(_joined(F.col("held")), 256))
        rows = rows.select("tree", "n", "rank", *digits[k + 1:], F.struct(hashed.alias("hash"), "held").alias("top"))
    return rows


def _proofs(blocks: DataFrame, arity: int, levels: int) -> DataFrame:
    """Unnest blocks that know their own proof: each node gets one, with a step for each level."""
    rows = blocks
    for k in reversed(range(levels)):
        at, held = F.col("at"), F.col("top.held")
        rows = rows.select("*", F.posexplode("top.held").alias("at", "node"))
        step = F.struct(_joined(F.slice(held, 1, at)).alias("before"),
                        _joined(F.slice(held, at + 2, F.lit(arity))).alias("after"))
        proof = F.when(F.col("n") <= arity**k, F.col("proof")).otherwise(F.concat(F.array(step), F.col("proof")))
        rank = F.col("rank") * arity + F.col("node.digit")
        rows = rows.select("tree", "n", rank.alias("rank"), "root", "subroot", proof.alias("proof"),
                           F.struct("node.hash", "node.held").alias("top"))
    return rows


def _trees(nodes: DataFrame, arity: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build a tree over the nodes of each value of tree: its tiers of blocks, and one root for each."""
    tiers = []
    while True:
        tiers.append(materialize(_blocks(nodes, arity, levels), "blocks"))
        size = arity**levels
        nodes = tiers[-1].select("tree", F.ceil(F.col("n") / size).cast("long").alias("n"), "rank",
                                 F.col("top.hash").alias("hash"), F.lit(None).cast("int").alias("held"))
        if not nodes.filter("n > 1").head(1):
            return tiers, nodes.select("tree", "hash")


def _unfold(tiers: list[DataFrame], tops: DataFrame, arity: int, levels: int) -> DataFrame:
    """Hand proofs down from the trees' roots (tree, subroot, root, proof) to their leaves."""
    known = tops.withColumn("rank", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        above = known.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "subroot", "root", "proof")
        same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("rank") == F.col("_rank"))
        known = _proofs(tier.join(above, same), arity, levels)
    return known


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = 3,
             levels: int = 6) -> DataFrame:
    """Build a Merkle tree over the rows' digests and give each row its proof.

    Rows of one ``group`` (null is one, too) are the leaves of a tree, in ascending
    ``order`` (nulls first, ties by leaf). While a tree has several nodes, every
    ``arity`` neighbours, and the fewer at the end, become the digest of theirs. The
    groups' roots, in ascending order of the group (null first), are the leaves of
    the tree above them.

    A block of ``arity ** levels`` leaves is nested in one row, however large its
    group is; blocks are the leaves of further blocks. Only blocks are joined, to
    hand proofs down. Digests, never texts, are shuffled.

    Returns all columns of ``rows`` with subroot (the root of the row's group), root
    and proof, from the row up: the digests before and after the row's own at each
    level. Columns of these names are replaced. Repeated rows are leaves of their
    own. An empty table gives an empty result.
    """
    carried = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    numbered = sequence_within(
        rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("hash"),
                    F.struct(*carried).alias("held")), ["tree"], [F.col("order"), F.col("hash")], "rank", total="n")
    tiers, subroots = _trees(numbered.withColumn("rank", F.col("rank") - 1), arity, levels)

    groups = subroots.select(F.lit(0).alias("tree"), F.struct("tree", "hash").alias("held"), "hash", F.col("tree").alias("order"))
    groups = sequence_within(groups, ["tree"], [F.col("order")], "rank", total="n").withColumn("rank", F.col("rank") - 1)
    above, root = _trees(groups, arity, levels)
    top = root.select("tree", F.col("hash").alias("root"), F.lit("").alias("subroot"), F.array().cast(STEPS).alias("proof"))
    tops = _unfold(above, top, arity, levels).select(
        F.col("top.held.tree").alias("tree"), F.col("top.held.hash").alias("subroot"), "root", "proof")
    return _unfold(tiers, tops, arity, levels).select("top.held.*", "subroot", "root", "proof")
