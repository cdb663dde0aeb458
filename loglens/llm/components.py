"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import run_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Larger neighbours and smaller neighbours are linked to a node's smallest one in
    turn, until every node hangs on the smallest node of its component.  That takes
    about log(n) rounds even for long chains, and no round has more edges than there
    were.  Every round is written to the shared folder, so a lost executor costs one
    round at most.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    folder, state = run_dir(spark, "components"), None
    for step in range(1_000):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_to_smallest(both), "a").where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _to_smallest(large)
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(low.select("a", F.col("low").alias("b"))).distinct())
        small.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select(F.col("b"), F.col("b")).distinct())
        state = now
    raise RuntimeError("the components did not settle")
