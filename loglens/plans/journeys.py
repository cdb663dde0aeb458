"""How visitors move through the shop over whole visits: shared page sequences, and what referring sites bring.

A visit ends where a client pauses for more than half an hour.  No such pause fits into an
aligned half hour, so lines are first reduced to one row per client and half hour, and only
those rows are ordered per client.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.plans.clicks import ITEM_PAGE, page_lines
from loglens.session import run_dir
from loglens.sources.tables import read_table
from loglens.sources.weblog import referrer_url

PAUSE = 1800
STEP = 600
# Sites that visitors leave for another site or come back to are solved as one dense system of 8 * n * n bytes.
MOST_LINKED_SITES = 8_000


def number_visits(slices: DataFrame) -> DataFrame:
    """``slices (ip, slice, begin, end, ...)`` with the number of their visit inside the client; times are in seconds."""
    order = Window.partitionBy("ip").orderBy("slice")
    begins = F.coalesce(F.col("begin") - F.lag("end").over(order) > PAUSE, F.lit(True)).cast("int")
    return slices.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("begins")


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_sequences(lines: DataFrame, least: int = 2, one_in: int = 2000) -> DataFrame:
    """``pages, steps, visits``: page sequences that at least ``least`` visits and one in ``one_in`` of all follow.

    ``lines`` has ``ip, s, page``.  Between two pages of a sequence lie 1 to ``STEP`` seconds and any other lines.

    Sequences grow by one page at a time.  A client's time is cut into blocks of ``STEP`` seconds.
    The next page may come after the first end of the sequence in its own block, or up to
    ``STEP`` seconds after the last end in the block before.  These two times are all that is
    kept of a sequence per client and block, however often a busy client repeats it.
    """
    spark, folder = lines.sparkSession, run_dir(lines.sparkSession, "sequences")
    blocks = (lines.groupBy("ip", F.floor(F.col("s") / STEP).alias("block"), "page").agg(F.sort_array(F.collect_set("s")).alias("times"))
              .withColumn("slice", F.floor(F.col("block") * STEP / PAUSE)))
    blocks = _saved(blocks, f"{folder}/blocks")
    visits = _saved(number_visits(blocks.groupBy("ip", "slice").agg(F.min(F.get("times", F.lit(0))).alias("begin"), F.max(F.element_at("times", -1)).alias("end")))
                    .select("ip", "slice", "visit"), f"{folder}/visits")
    least = max(least, -(-visits.select("ip", "visit").distinct().count() // one_in))

    def frequent(ends: DataFrame) -> DataFrame:
        return ends.select("pages", "ip", "visit").distinct().groupBy("pages").agg(F.count(F.lit(1)).alias("visits")).where(F.col("visits") >= least)

    placed = blocks.join(visits, ["ip", "slice"]).select("ip", "visit", "block", "page", "times")
    common = frequent(placed.withColumnRenamed("page", "pages")).select(F.col("pages").alias("page"))
    placed = _saved(placed.join(common, "page"), f"{folder}/placed")
    ends = placed.select("ip", "visit", "block", F.col("page").alias("pages"), "times")
    steps, keys, longer = 1, ["ip", "block"], ends
    found = spark.createDataFrame([], "pages string, steps int, visits long")
    while True:
        here = F.struct("block", F.get("times", F.lit(0)).alias("after"), F.lit(None).cast("long").alias("until"))
        later = F.struct((F.col("block") + 1).alias("block"), F.lit(None).cast("long").alias("after"), (F.element_at("times", -1) + STEP).alias("until"))
        reach = (longer.select(*[c for c in longer.columns if c in ("ip", "pages", "page")], F.explode(F.array(here, later)).alias("r")).select("*", "r.*").drop("r")
                 .groupBy("pages", *keys).agg(F.min("after").alias("after"), F.max("until").alias("until")))
        times = F.filter("times", lambda t: (t > F.col("after")) | (t <= F.col("until")))
        ends = _saved(reach.join(placed, keys).select("ip", "visit", "block", F.concat_ws(" ", "pages", "page").alias("pages"), times.alias("times"))
                      .where(F.size("times") > 0), f"{folder}/ends-{steps + 1}")
        steps += 1
        level = _saved(frequent(ends), f"{folder}/frequent-{steps}")
        if level.isEmpty():
            return found
        found = found.unionAll(level.select("pages", F.lit(steps).alias("steps"), "visits"))
        # A longer sequence is frequent only if it is so without its first page, too.
        without_first = level.select("pages", F.regexp_replace("pages", "^[^ ]* ", "").alias("middle"))
        last = level.select(F.regexp_replace("pages", " [^ ]*$", "").alias("middle"), F.substring_index("pages", " ", -1).alias("page"))
        longer, keys = ends.join(without_first.join(last, "middle").drop("middle"), "pages"), ["ip", "block", "page"]


def visit_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sequences that many visits follow, to learn how visitors move through the shop."""
    lines = page_lines(read_table(spark, tables_dir, "access_log")).where(F.col("page").startswith("/"))
    return frequent_sequences(lines.select("ip", "s", "page"))


def site_moves(visits: DataFrame) -> DataFrame:
    """``origin, site, won, lost, n``: how often visitors came to a site from another one, and how often a visit there was the end.

    ``visits`` has ``ip, visit, site, views``.  ``origin`` is null for a first visit and for one after a visit with an item view.
    """
    order = Window.partitionBy("ip").orderBy("visit")
    won = F.col("views") > 0
    return (visits.select(F.when(F.lag("views").over(order) == 0, F.lag("site").over(order)).alias("origin"), "site", won.alias("won"),
                          (~won & F.lead("visit").over(order).isNull()).alias("lost"))
            .groupBy("origin", "site").agg(F.count_if("won").alias("won"), F.count_if("lost").alias("lost"), F.count(F.lit(1)).alias("n")))


def site_losses(moves: DataFrame) -> DataFrame:
    """``site, loss``: by how much an item view becomes less likely for a new visitor if all who come to the site are lost.

    That is the chance to come to the site at all, times the chance of an item view from there.
    Only sites that visitors leave for another visit without an item view need a system of
    equations; the others follow from these by joins.
    """
    spark = moves.sparkSession
    visited = moves.groupBy("site").agg(F.sum("n").alias("all"), F.sum("won").alias("won"))
    chances = visited.select("site", (F.col("won") / F.col("all")).alias("wins"))
    starts = moves.where("origin is null").select("site", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("p"))
    onward = (moves.where("origin is not null").join(visited.select(F.col("site").alias("origin"), "all"), "origin")
              .select("origin", "site", (F.col("n") / F.col("all")).alias("p")))
    linked = onward.select(F.col("origin").alias("site")).distinct()
    names = [r.site for r in linked.orderBy("site").limit(MOST_LINKED_SITES + 1).collect()]
    if len(names) > MOST_LINKED_SITES:
        raise ValueError(f"more than {MOST_LINKED_SITES} sites have visitors who come again; group sites before sharing out credit")
    place = {name: i for i, name in enumerate(names)}
    inner, wins, first = np.eye(len(names)), np.zeros(len(names)), np.zeros(len(names))
    ends = onward.join(linked, "site", "left_anti").join(chances, "site").groupBy("origin").agg(F.sum(F.col("p") * F.col("wins")).alias("p"))
    nowhere = F.lit(None).cast("string").alias("site")
    known = (onward.withColumn("kind", F.lit("move"))
             .unionAll(chances.select("site", nowhere, "wins", F.lit("win"))).unionAll(ends.select("origin", nowhere, "p", F.lit("win")))
             .unionAll(starts.select("site", nowhere, "p", F.lit("start"))))
    for r in known.join(linked.withColumnRenamed("site", "origin"), "origin", "left_semi").toLocalIterator():
        if r.kind == "win":
            wins[place[r.origin]] += r.p
        elif r.kind == "start":
            first[place[r.origin]] = r.p
        elif r.site in place:
            inner[place[r.origin], place[r.site]] -= r.p
    visits = np.linalg.inv(inner)
    comes = first @ visits
    solved = spark.createDataFrame([(n, float(c), float(l)) for n, c, l in zip(names, comes, comes / np.diag(visits) * (visits @ wins))],
                                   "site string, comes double, loss double")
    reached = onward.join(solved.select(F.col("site").alias("origin"), "comes"), "origin").select("site", (F.col("p") * F.col("comes")).alias("p"))
    others = (starts.unionAll(reached).join(linked, "site", "left_anti").groupBy("site").agg(F.sum("p").alias("comes")).join(chances, "site")
              .select("site", (F.col("comes") * F.col("wins")).alias("loss")))
    return solved.select("site", "loss").unionAll(others)


def referrer_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item views shared out among the sites that visitors came from, by what would be lost without each site."""
    site = F.coalesce(F.regexp_extract(referrer_url(F.col("f")), '://([^/?#"]*)', 1), F.lit(""))
    lines = page_lines(read_table(spark, tables_dir, "access_log"), site.alias("site")).where(F.col("page").startswith("/"))
    slices = (lines.groupBy("ip", F.floor(F.col("s") / PAUSE).alias("slice"))
              .agg(F.min(F.struct("s", "source_file", "line_no", "site")).alias("first"), F.min("s").alias("begin"), F.max("s").alias("end"),
                   F.count_if(F.col("page").rlike(ITEM_PAGE)).alias("views")))
    visits = number_visits(slices).groupBy("ip", "visit").agg(F.min("first").alias("first"), F.sum("views").alias("views"))
    folder = run_dir(spark, "referrers")
    visits = _saved(visits.select("ip", "visit", "first.site", "views"), f"{folder}/visits")
    losses = site_losses(_saved(site_moves(visits), f"{folder}/moves"))
    views = visits.agg(F.sum("views")).first()[0] or 0
    total = F.sum("loss").over(Window.partitionBy())
    return losses.select("site", F.when(total > 0, F.col("loss") / total * views).otherwise(0.0).alias("credit"))
