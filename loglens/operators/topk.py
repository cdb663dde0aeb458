"""Top-k reports with a deterministic tie rule.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so there is no range shuffle of the input.
Per-group top-k uses ``row_number() <= k``; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so a large group sends at most k
rows per task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, with a 1-based rank column.

    ``order`` must end in the row key so that ties resolve the same way on
    every run.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # At most k rows remain, so the ranking window runs on a tiny input.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked from 1."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def approx_top_k(df: DataFrame, key: str, k: int, relative_error: float) -> DataFrame:
    """``key, cnt``: an estimate of the ``k`` most frequent non-null keys, most frequent first, ties by key.

    Every count is within ``relative_error`` of the number of rows.  A summary that
    tracks m keys in a table of twice that size errs by at most 3.5 / m of the rows.
    """
    tracked = max(k, -(-7 // (2 * relative_error)))
    found = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, {k}, {int(tracked)})").alias("top"))
    return (found.select(F.explode("top").alias("t")).select(F.col("t.item").alias(key), F.col("t.count").alias("cnt"))
            .orderBy(F.desc("cnt"), key))
