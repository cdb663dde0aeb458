"""Weighted PageRank by power iteration on DataFrames.

``r(v) = (1-d)/N + d * (sum over edges u->v of r(u) * w(u,v) / W(u) + D/N)``
where ``W(u)`` is the outgoing weight of ``u`` and ``D`` the rank held by
nodes without outgoing edges, spread evenly.  Transition probabilities are
computed once, hash-partitioned by source and checkpointed, so each
iteration shuffles only the rank vector into the edges and the
contributions out of them.  Each iteration persists its ranks; lineage is
cut with a reliable checkpoint every few iterations so a lost executor never
replays the whole history.  One small aggregate per iteration returns the
change since the previous ranks and the next dangling mass to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import shared_dir


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300,
             checkpoint_every: int = 10) -> DataFrame:
    """``node, rank`` for every end of ``edges`` (columns ``src, dst, weight``); ranks sum to 1.

    Stops when the L1 change of the rank vector falls below ``tol``.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .repartition("src").checkpoint())
    ends = w.select(F.col("src").alias("node")).union(w.select(F.col("dst").alias("node"))).distinct()
    nodes = (ends.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
             .repartition("node").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for i in range(1, max_iter + 1):
        contrib = (trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (nodes.join(contrib, "node", "left")
               .select("node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = new.checkpoint() if i % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        row = (new.join(ranks.select("node", F.col("rank").alias("old")), "node")
               .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                    F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"))
               .first())
        ranks.unpersist()
        ranks, dangling = new, row["dangling"]
        if row["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} iterations")
    return ranks.select("node", "rank")
