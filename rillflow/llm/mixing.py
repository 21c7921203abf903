"""Mix sources to target weights, cut at each source's exact budget of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.text import materialize, whole_text

WORD = r"[^\x20\x09-\x0D]+"


def _with_key(docs: DataFrame, seed: int) -> DataFrame:
    """Add the random key by which a source's documents are drawn, and their words."""
    return docs.withColumns({
        "_key": F.xxhash64(F.lit(seed), F.col("doc_id"), whole_text()).bitwiseAND(F.lit(2**63 - 1)),
        "_words": F.regexp_count(whole_text(), F.lit(WORD)).cast("long")})


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Share out ``share`` times all words among sources, by weight.

    ``sizes`` has one row per source: source, source_size. The sources in code
    point order, null last, take the ``weights`` in turn. No target exceeds
    ``epochs`` times its source's size: what a source can't give goes to the
    others by their weights. Adds source_no (from 0) and target.

    Sources fill up in order of size per unit of weight. Going through them in
    that order, the first that can hold its part of what is left sets the level
    for itself and all after it.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.select(
        "source", "source_size", "source_no",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (F.col("source_no") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(epochs)).alias("most"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    filled = ranked.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(
        everything)["level"]
    return filled.withColumn("common", common).select(
        "source", "source_size", "source_no",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("common") * F.col("weight")).alias("target"))


def _drawn(docs: DataFrame, weights: Sequence[float], share: float, epochs: float, seed: int,
           rows_per_slice: int) -> DataFrame:
    """Per document: its source's target and the words drawn before it in its source's random order."""
    rows = materialize(_with_key(docs.select("doc_id", "source", "text"), seed).drop("text"), "word-counts")
    sizes = rows.groupBy("source").agg(F.sum("_words").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, epochs)
    targets = materialize(
        targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("t.*", F.ceil(F.col("n") / rows_per_slice).alias("slices")), "targets")

    # Keys are uniform, so equal ranges of them hold about equally many rows. A
    # large source has many ranges and no task gets more than its part of them.
    rows = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "r.*", "source_size", "source_no", "target",
        F.least(F.col("slices") - 1, F.floor(F.col("_key") / F.lit(2.0**63) * F.col("slices"))).alias("slice"))
    parts = rows.groupBy("source_no", "slice").agg(F.sum("_words").alias("part"))
    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "slice", F.coalesce(F.sum("part").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "slice").orderBy("_key", "doc_id", "_words").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_words").over(within), F.lit(0))
    budget = F.floor("target")
    return rows.withColumn("within", start).join(parts, ["source_no", "slice"]).select(
        "doc_id", "source", "_key", F.col("_words").alias("size"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("passes"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
        (F.col("base") + F.col("within")).alias("start"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: float = 2.0,
                seed: int = 23, rows_per_slice: int = 5_000) -> DataFrame:
    """Say how many words of each document a weighted mix of its sources takes.

    A document's size is its number of words, runs of characters other than white
    space; a null text has none. :func:`source_targets` sets each source's budget.
    A source is taken whole as often as its budget allows. What is left of the
    budget takes documents in random order and ends inside the one that reaches
    it, so that a source's taken words equal its target, rounded down.

    Returns per document: doc_id, size, source_size, target, taken. The draw
    depends on ``seed``, doc_id and text alone, so reruns agree; rows alike in
    both are drawn side by side. A null source is a source of its own. An empty
    table gives an empty result; other columns are ignored.
    """
    drawn = _drawn(docs, weights, share, epochs, seed, rows_per_slice)
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("passes") * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: float = 2.0,
                    seed: int = 23, rows_per_slice: int = 5_000) -> DataFrame:
    """The documents of the mix, whole, as often as it takes them.

    Budgets and order are those of :func:`mix_sources`. The document in which a
    budget ends is taken if more than half of it is within the budget. So each
    source's last key decides for all its documents, and texts aren't shuffled.
    The columns are those of ``docs``.
    """
    drawn = _drawn(docs, weights, share, epochs, seed, rows_per_slice)
    taken = F.col("start") + F.col("size") / 2 < F.col("rest")
    cuts = materialize(drawn.groupBy("source").agg(
        F.first("passes").alias("passes"), F.max(F.when(taken, F.col("_key"))).alias("cut")), "cuts")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), whole_text()).bitwiseAND(F.lit(2**63 - 1))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), F.col("source").alias("from"))
    copies = F.col("passes") + F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("long")
    return (rows.join(cuts, F.col("from").eqNullSafe(F.col("source")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*"))
