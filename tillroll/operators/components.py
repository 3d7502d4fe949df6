"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternating star contraction: each node hands its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows, until every
    component is a star around its smallest node.  The number of edges never
    grows, a long chain needs only logarithmically many rounds, and the rounds
    end when the edges stop changing, whatever the size of the graph.  Rows
    with a NULL end or with equal ends are ignored.
    """
    shared_root(edges.sparkSession)
    stars = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        outward = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")
        ).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").where(F.col("b") != F.col("low"))
        stars = (
            inward.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(stars: DataFrame) -> tuple:
    """Row count and order-free hash of the edges: equal when a round changed nothing."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
