"""Page importance in the click graph of the access log.

A line with more than 10 fields whose referrer (field 10, without its
enclosing double quotes) starts with the shop's site address is a click from
the referring page (the rest of the referrer, ``/`` when empty) to the
requested page (field 6).  Repeated clicks add weight.  Pages are ranked by
weighted PageRank (:mod:`loglens.operators.pagerank`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.fields import SPACE, field, with_split
from loglens.operators.pagerank import pagerank
from loglens.sources.tables import read_table
from loglens.sources.weblog import ACCESS_PATH, ACCESS_REFERRER

# Address of the shop's own site; referrers starting with it are internal clicks.
SITE = "http://www.shop.example"


def click_edges(lines: DataFrame, site: str = SITE) -> DataFrame:
    """``src, dst, weight``: one edge per internal click, aggregated by page pair."""
    f = with_split(lines, SPACE, "f").where(F.size(F.col("f")) > ACCESS_REFERRER)
    ref = field(F.col("f"), ACCESS_REFERRER)
    unquoted = F.when(ref.rlike(r'^".*"\z'), F.substring(ref, F.lit(2), F.length(ref) - 2)).otherwise(ref)
    clicks = f.select(unquoted.alias("ref"), field(F.col("f"), ACCESS_PATH).alias("dst"))
    internal = clicks.where(F.col("ref").startswith(site))
    rest = F.substring(F.col("ref"), len(site) + 1, 1 << 30)
    src = F.when(rest == F.lit(""), F.lit("/")).otherwise(rest)
    return internal.groupBy(src.alias("src"), "dst").agg(F.count(F.lit(1)).alias("weight"))


def click_path_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page, rank`` for every page of the internal click graph."""
    ranks = pagerank(click_edges(read_table(spark, tables_dir, "access_log")))
    return ranks.select(F.col("node").alias("page"), "rank")
