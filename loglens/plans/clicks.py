"""What visitors do in the shop: entry pages, return visits, next items, searches and broken links.

Page and item reports take each log position once, as delivery repeats some rows.
Lines of a client are never ordered in one go: they are first cut into time slices
as long as the pause that ends a visit, and only the ends of slices meet per client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.fields import SPACE, field, with_split
from loglens.functions.times import day_of, seconds_of, text_of
from loglens.operators.near_texts import near_texts
from loglens.operators.topk import top_k_per_group
from loglens.plans.weblog import _ACCESS_FIELDS, _ACCESS_TIMED
from loglens.session import run_dir
from loglens.sources.tables import read_table
from loglens.sources.weblog import ACCESS_PATH, access_time, client_ip, is_valid_referrer_line, referrer_url

ACCESS_STATUS = 8
ITEM_PAGE = r"(?i)^/item/([0-9]{1,18})\.html\z"
SEARCH_PAGE = "/search?"
CART_PAGES = ["/cart?step=0", "/cart?step=1", "/cart?step=2", "/cart?step=3"]
REPLACEMENT = "\ufffd"


def timed_pages(lines: DataFrame, *more: Column) -> DataFrame:
    """``source_file, line_no, ip, s, page`` of timed lines as delivered; ``s`` is the time in seconds.

    ``more`` are further columns made from the line's fields ``f``.
    """
    f = with_split(lines, SPACE, "f", keep=("source_file", "line_no"))
    timed = f.select("source_file", "line_no", client_ip(F.col("f")).alias("ip"), F.explode(F.array(seconds_of(access_time(F.col("f"))))).alias("s"),
                     field(F.col("f"), ACCESS_PATH).alias("page"), *more)
    return timed.where(F.col("s").isNotNull())


def page_lines(lines: DataFrame, *more: Column) -> DataFrame:
    """The rows of ``timed_pages``, each log position once."""
    return timed_pages(lines, *more).distinct()


def landing_pages(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Per page, the visits that begin there and those that end there at once, to find pages that lose visitors."""
    lines = page_lines(read_table(spark, tables_dir, "access_log")).where(F.col("page").startswith("/"))
    slices = (lines.groupBy("ip", F.floor(F.col("s") / gap).alias("slice"))
              .agg(F.min(F.struct("s", "page")).alias("first"), F.max("s").alias("last"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("ip").orderBy("slice")
    begins = F.coalesce(F.col("first.s") - F.lag("last").over(order) > gap, F.lit(True))
    visits = (slices.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("ip", "visit").agg(F.min("first").alias("first"), F.sum("n").alias("n")))
    return visits.groupBy(F.col("first.page").alias("page")).agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("n") == 1).alias("bounces"))


def cart_funnel(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Per day, the visits that get from an item page (step 0) through each step of the cart, to see where buyers give up.

    A time slice holds each step at most once a second, so its steps make a short list
    whatever the client does.  The list is reduced to what it does to a visit: how many
    steps have been reached after it, for each number reached before.  Chaining these
    along the visit gives its last step.  Lines delivered twice change nothing.
    """
    step = F.when(F.col("page").rlike(ITEM_PAGE), 0)
    for number, page in enumerate(CART_PAGES, 1):
        step = step.when(F.col("page") == page, number)
    stages = len(CART_PAGES) + 1
    lines = timed_pages(read_table(spark, tables_dir, "access_log")).where(F.col("page").startswith("/")).select("ip", "s", step.alias("step"))
    slices = (lines.groupBy("ip", F.floor(F.col("s") / gap).alias("slice"))
              .agg(F.min("s").alias("first"), F.max("s").alias("last"), F.sort_array(F.collect_set(F.when(F.col("step").isNotNull(), F.struct("s", "step")))).alias("steps")))
    advance = lambda before: F.aggregate("steps", before, lambda reached, e: F.when(e["step"] == reached, reached + 1).otherwise(reached))
    order = Window.partitionBy("ip").orderBy("slice")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    visits = (slices.select("ip", "slice", "first", "last", F.transform(F.sequence(F.lit(0), F.lit(stages)), advance).alias("after"))
              .withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("ip", "visit").agg(F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("slice", "after"))).alias("slices")))
    reached = F.aggregate("slices", F.lit(0), lambda before, part: F.get(part["after"], before))
    days = (visits.select(F.substring(text_of(F.col("first")), 1, 10).alias("day"), reached.alias("reached"))
            .groupBy("day").agg(F.array(*[F.count_if(F.col("reached") > k) for k in range(stages)]).alias("visits")))
    return days.select("day", F.posexplode("visits").alias("step", "visits"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For visitors first seen on each day, how many were there on that day and on each later one."""
    f = with_split(read_table(spark, tables_dir, "access_log"), SPACE, "f")
    days = f.select(client_ip(F.col("f")).alias("ip"), day_of(access_time(F.col("f"))).alias("day")).where(F.col("day").isNotNull()).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("visitors"))


def next_items(spark: SparkSession, tables_dir: str, k: int = 5, gap: int = 1800) -> DataFrame:
    """For each item, the ``k`` items that visitors most often view next, for suggestions."""
    lines = page_lines(read_table(spark, tables_dir, "access_log")).where(F.col("page").rlike(ITEM_PAGE))
    views = lines.select("ip", F.floor(F.col("s") / gap).alias("slice"),
                         F.struct("s", "source_file", "line_no", F.regexp_extract("page", ITEM_PAGE, 1).cast("long").alias("item")).alias("view"))
    inside = views.select("view", F.lead("view").over(Window.partitionBy("ip", "slice").orderBy("view")).alias("next"))
    ends = views.groupBy("ip", "slice").agg(F.min("view").alias("first"), F.max("view").alias("view"))
    across = ends.select("view", F.lead("first").over(Window.partitionBy("ip").orderBy("slice")).alias("next"))
    steps = (inside.unionAll(across).where((F.col("next.s") - F.col("view.s") <= gap) & (F.col("next.item") != F.col("view.item")))
             .groupBy(F.col("view.item").alias("item"), F.col("next.item").alias("next_item")).agg(F.count(F.lit(1)).alias("steps")))
    return top_k_per_group(steps, ["item"], [F.desc("steps"), F.asc("next_item")], k).select("item", "rank", "next_item", "steps")


def decoded(value: Column) -> Column:
    """A form value as text, or as written if an escape is broken or the bytes are no UTF-8.

    Decoding puts a replacement character in place of bad bytes, so more of them than
    the value itself asks for tell that it is not valid.
    """
    text = F.try_url_decode(value)
    asked = F.regexp_count(value, F.lit(f"{REPLACEMENT}|(?i:%EF%BF%BD)"))
    sound = ~value.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(text, F.lit(REPLACEMENT)) == asked)
    return F.when(sound, text).otherwise(value)


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors search for: each term with its searches and its distinct client IP texts."""
    f = with_split(read_table(spark, tables_dir, "access_log"), SPACE, "f")
    searches = f.select(client_ip(F.col("f")).alias("ip"), field(F.col("f"), ACCESS_PATH).alias("page")).where(F.col("page").startswith(SEARCH_PAGE))
    pieces = F.split(F.substr("page", F.lit(len(SEARCH_PAGE) + 1)), "&", -1)
    value = F.substr(F.get(F.filter(pieces, lambda p: p.startswith("q=")), F.lit(0)), F.lit(3))
    per_client = (searches.select("ip", value.alias("value")).where(F.col("value").isNotNull())
                  .groupBy("ip", decoded(F.col("value")).alias("term")).agg(F.count(F.lit(1)).alias("n")))
    return per_client.groupBy("term").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("visitors"))


def misspelt_searches(spark: SparkSession, tables_dir: str, times: int = 5) -> DataFrame:
    """For each search term, the term at least ``times`` as frequent that was probably meant.

    The two are at most two edits apart, and fewer than half the signs of the rarer one.
    """
    path = run_dir(spark, "search-terms")
    search_terms(spark, tables_dir).select("term", "searches").write.parquet(path)
    terms = spark.read.schema("term string, searches long").parquet(path)
    meant = terms.select(F.col("term").alias("suggestion"), F.col("searches").alias("suggestion_searches"))
    pairs = near_texts(terms.select("term"), meant.where(F.col("suggestion_searches") >= times).select("suggestion"), "term", "suggestion")
    near = pairs.where(2 * F.col("edits") < F.length("term")).join(terms, "term").join(meant, "suggestion")
    best = F.min(F.struct("edits", (-F.col("suggestion_searches")).alias("fewest"), "suggestion")).alias("best")
    return (near.where(F.col("suggestion_searches") >= times * F.col("searches")).groupBy("term", "searches").agg(best)
            .select("term", "searches", "best.suggestion", "best.edits", (-F.col("best.fewest")).alias("suggestion_searches")))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that lead to missing pages, with how often they were followed, so that they can be repaired."""
    f = with_split(read_table(spark, tables_dir, "access_log"), SPACE, "f")
    missing = f.where(is_valid_referrer_line(F.col("f")) & (field(F.col("f"), ACCESS_STATUS) == "404"))
    return (missing.select(referrer_url(F.col("f")).alias("url"), field(F.col("f"), ACCESS_PATH).alias("page"))
            .groupBy("url", "page").agg(F.count(F.lit(1)).alias("hits")))


# Reference SQL (DuckDB dialect, over a view per table) -------------------------

_PAGE_LINES = f"""
    SELECT DISTINCT source_file, line_no, ip, epoch(CAST(time AS TIMESTAMP)) AS s, f[7] AS page FROM ({_ACCESS_TIMED}) WHERE time IS NOT NULL"""

LANDING_PAGES_SQL = f"""
    WITH g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY ip ORDER BY s, page) <= 1800 THEN 0 ELSE 1 END AS brk
               FROM ({_PAGE_LINES}) WHERE starts_with(page, '/')),
    n AS (SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY s, page, brk DESC ROWS UNBOUNDED PRECEDING) AS visit FROM g),
    v AS (SELECT arg_min(page, (s, page)) AS page, count(*) AS n FROM n GROUP BY ip, visit)
    SELECT page, count(*) AS visits, count(*) FILTER (n = 1) AS bounces FROM v GROUP BY 1"""

_CART_STEPS = "".join(f"""
    r{k} AS (SELECT ip, visit, min(n.s) AS s FROM n JOIN r{k - 1} AS r USING (ip, visit) WHERE page = '{page}' AND n.s >= r.s GROUP BY 1, 2),"""
                      for k, page in enumerate(CART_PAGES, 1))

CART_FUNNEL_SQL = f"""
    WITH g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY ip ORDER BY s, page) <= 1800 THEN 0 ELSE 1 END AS brk
               FROM ({_PAGE_LINES}) WHERE starts_with(page, '/')),
    n AS (SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY s, page, brk DESC ROWS UNBOUNDED PRECEDING) AS visit FROM g),
    v AS (SELECT ip, visit, strftime(make_timestamp(CAST(min(s) * 1000000 AS BIGINT)), '%Y-%m-%d') AS day FROM n GROUP BY 1, 2),
    r0 AS (SELECT ip, visit, min(s) AS s FROM n WHERE regexp_full_match(page, '/item/[0-9]{{1,18}}\\.html', 'i') GROUP BY 1, 2),{_CART_STEPS}
    r AS ({" UNION ALL ".join(f"SELECT ip, visit, {k} AS step FROM r{k}" for k in range(len(CART_PAGES) + 1))})
    SELECT day, CAST(k AS INTEGER) AS step, count(r.step) AS visits
    FROM v CROSS JOIN range({len(CART_PAGES) + 1}) AS t(k) LEFT JOIN r ON r.ip = v.ip AND r.visit = v.visit AND r.step = k GROUP BY 1, 2"""

VISITOR_RETENTION_SQL = f"""
    WITH d AS (SELECT DISTINCT ip, substr(time, 1, 10) AS day FROM ({_ACCESS_TIMED}) WHERE time IS NOT NULL)
    SELECT first_day, day, count(*) AS visitors
    FROM d JOIN (SELECT ip, min(day) AS first_day FROM d GROUP BY 1) USING (ip) GROUP BY 1, 2"""

NEXT_ITEMS_SQL = f"""
    WITH v AS (SELECT *, CAST(regexp_extract(page, '[0-9]+') AS BIGINT) AS item FROM ({_PAGE_LINES})
               WHERE regexp_full_match(page, '/item/[0-9]{{1,18}}\\.html', 'i')),
    p AS (SELECT item, s, lead(item) OVER w AS next_item, lead(s) OVER w AS next_s FROM v
          WINDOW w AS (PARTITION BY ip ORDER BY s, source_file, line_no)),
    c AS (SELECT item, next_item, count(*) AS steps FROM p WHERE next_s - s <= 1800 AND item <> next_item GROUP BY 1, 2)
    SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY steps DESC, next_item) AS INTEGER) AS rank, next_item, steps
    FROM c QUALIFY rank <= 5"""

BROKEN_LINKS_SQL = f"""
    SELECT f[11] AS url, f[7] AS page, count(*) AS hits FROM ({_ACCESS_FIELDS})
    WHERE len(f) > 10 AND f[9] = '404' AND f[11] <> '"-"' GROUP BY 1, 2"""
