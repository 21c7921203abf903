"""Exact de-duplication that keeps frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.text import ascii_lower, materialize, whole_text


def exact_duplicates(docs: DataFrame, heavy: int = 1000, tracked: int = 8192) -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest doc_id stays, and a
    row without doc_id only where no other has one. Rows that repeat a doc_id
    and its text are copies like any others: one of them stays.

    A Misra-Gries summary of ``tracked`` counters finds the ``heavy`` most
    frequent digests. Their groups are counted exactly, with partial sums in
    each task, and at most ``heavy`` winners are broadcast, so that their rows
    are judged where they lie. The other digests are each a small share of all
    rows and meet in an ordinary shuffle of ids and digests.

    Returns one row per document: doc_id, keep_id, group_size, kept,
    text_sha256. An empty table gives an empty result; other columns are ignored.
    """
    rows = materialize(
        docs.select("doc_id", F.sha2(ascii_lower(whole_text()), 256).alias("text_sha256"),
                    F.monotonically_increasing_id().alias("row")), "digests")
    best, size = F.max(F.struct("doc_id", "row")), F.count(F.lit(1))

    frequent = rows.agg(F.expr(f"approx_top_k(text_sha256, {heavy}, {tracked})").alias("top"))
    frequent = frequent.select(F.inline("top")).filter("count > 1").select(F.col("item").alias("text_sha256"))
    winners = materialize(
        rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
        .agg(best.alias("best"), size.alias("group_size")), "frequent-digests")

    settled = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
    others = others.select("*", best.over(group).alias("best"), size.over(group).alias("group_size"))
    return settled.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
