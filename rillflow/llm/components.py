"""Connected components of a large graph, with joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import materialize, shuffled


def _with_least(edges: DataFrame, least: DataFrame, rows: int, hub_share: int = 1000) -> DataFrame:
    """Join each edge with what ``least`` (columns a, n and least) says of its node a.

    Nodes on more than a ``hub_share``-th of all edges are fewer than ``hub_share``, so
    they are broadcast and their edges stay where they are. The others are shuffled.
    """
    hub = F.col("n") > rows // hub_share + 100
    hubs = F.broadcast(least.filter(hub).drop("n"))
    return edges.join(hubs, "a").unionByName(
        edges.join(hubs.select("a"), "a", "left_anti").join(shuffled(least.filter(~hub).drop("n")), "a"))


def _large_star(edges: DataFrame, rows: int) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count(F.lit(1)).alias("n"))
    return _with_least(both, least, 2 * rows).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame, rows: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    moved = _with_least(edges, least, rows).select(
        F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("least").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach along ``edges`` (columns a and b).

    Large-star and small-star steps alternate until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the longest path. Each round is written to the shared folder and nothing but
    its size and a checksum reaches the driver. Returns node and root for all
    nodes except the roots themselves. Repeated edges and loops do no harm.
    """
    edges = materialize(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = materialize(_small_star(_large_star(edges, state[0]), state[0]), "edges")
