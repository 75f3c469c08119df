"""Connected components of links, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.stages import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that its links reach) of every id in ``links`` (a, b).

    Two steps take turns until nothing changes: every id gives its larger neighbours its
    smallest neighbour, then its smaller ones. Paths shrink by half or more each
    time, so the number of turns grows with the logarithm of the longest path. Each
    turn is written, and only a count comes to the driver. Smallest neighbours are
    written before they are joined: Spark splits the many links of one id over tasks
    only if neither side of the join is aggregated in the same stage.
    """
    def both(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(),
                 "links")
    before = None
    while True:
        # Larger neighbours of an id move to the smallest of it and its neighbours.
        all_ways = both(edges)
        smallest = keep(all_ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "smallest")
        large = keep(all_ways.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .filter("a != b").distinct(), "large")
        # Now smaller ones, and the id itself.
        smallest = keep(large.groupBy("a").agg(F.min("b").alias("low")), "smallest")
        small = large.join(smallest, "a")
        edges = keep(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(smallest.select("a", F.col("low").alias("b"))).filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
