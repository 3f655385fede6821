"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.tables import written_compactly


def _flat(edges: DataFrame) -> bool:
    """Whether every id hangs on one other id at most, on which all of its component hangs."""
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("top")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(None).cast(edges.schema["b"].dataType).alias("top")))
    found = ends.groupBy("id").agg(F.min("top").alias("low"), F.max("top").alias("high"), F.count(F.when(F.col("top").isNull(), 1)).alias("below"))
    return found.where("low is not null and (below > 0 or low <> high)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  In turns, every id hangs its larger neighbours, then its
    smaller ones, on the smallest of them, until all hang on their component's smallest id.
    The number of rounds grows with the logarithm of the number of ids.
    """
    edges = written_compactly(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _flat(edges):
        # Larger neighbours: each id knows all its neighbours, and hangs the larger ones on the least.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tops = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_anti")
        large = large.unionByName(tops.join(least, "a").select("a", F.col("least").alias("b"))).distinct()
        # Smaller neighbours: each id hangs them, and itself, on the least.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = written_compactly(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
