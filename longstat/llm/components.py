"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each vertex of ``edges`` (a, b) can reach: id, component.

    Every round links each vertex's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until all vertices hang on
    their component's smallest.  The number of rounds grows with the logarithm
    of the graph, and the number of edges never grows.  Loops are ignored.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")
        )
        edges = stored(smaller.select("edge.*").where("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
