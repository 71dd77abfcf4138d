"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the least node of its component; nodes of
    loops alone are left out. Two steps alternate until nothing changes: every
    node links its larger neighbours, then its smaller ones, to the least node
    it knows. Chains shrink by half or more in a round, so the number of rounds
    grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    links = cut_lineage(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = cut_lineage(_to_least_smaller(_larger_to_least(links)))


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
    return both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()


def _to_least_smaller(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of those neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b <> m").selectExpr("b a", "m b")
    return least.selectExpr("a", "m b").union(others).distinct()
