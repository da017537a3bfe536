"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node of its component.

    Alternating star contraction: each round first hangs a node's larger neighbours, then its
    smaller ones, on the smallest neighbour, until every link points at its root. Only minima are
    aggregated, so a node with very many links never gathers them in one task. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    pairs = links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m")
        )
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        pairs = (
            small.select("a", F.col("m").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .filter("a != b")
            .distinct()
            .checkpoint()
        )
