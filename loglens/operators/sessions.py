"""Inactivity sessions per client without sorting any client's lines in one task.

A session breaks where two consecutive lines of a client lie more than
``gap`` seconds apart.  Two lines inside the same aligned time slice of
``gap`` seconds are at most ``gap - 1`` seconds apart, so no break can fall
inside a slice.  The lines are therefore first reduced to one fragment per
(client, slice) with a partial aggregation (first time, last time, line
count), which absorbs hot clients such as crawlers.  Only the fragments,
at most one per client and slice, are ordered per client to find the
breaks, and the sessions are the sums of consecutive fragments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import text_of


def sessionize(events: DataFrame, client: str, seconds: str, gap: int = 1800) -> DataFrame:
    """Sessions of ``events`` as ``client, session_no, start_time, end_time, views``.

    ``seconds`` is a time in seconds on the zone-free clock; rows with a null
    time are ignored.  Only numbers are aggregated, so that a hash table takes the
    lines in and no task sorts them.  ``session_no`` counts from 1 in time
    order per client.
    """
    timed = events.where(F.col(seconds).isNotNull())
    fragments = (timed.groupBy(client, F.floor(F.col(seconds) / gap).alias("_slice"))
                 .agg(F.min(seconds).alias("_first"), F.max(seconds).alias("_last"),
                      F.count(F.lit(1)).alias("_views")))
    w = Window.partitionBy(client).orderBy("_slice")
    starts = fragments.withColumn(
        "_new", F.coalesce((F.col("_first") - F.lag("_last").over(w)) > gap, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(client, "session_no")
            .agg(F.min("_first").alias("_start"), F.max("_last").alias("_end"),
                 F.sum("_views").alias("views"))
            .select(client, F.col("session_no").cast("int").alias("session_no"), text_of(F.col("_start")).alias("start_time"),
                    text_of(F.col("_end")).alias("end_time"), "views"))
