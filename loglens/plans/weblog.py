"""Click-stream metrics of the web-server access log.

All jobs take the folder holding the tables and return a DataFrame.  The
access log is split on single spaces (see :mod:`loglens.functions.fields`);
field 0 is the client IP text, taken exactly as written and never validated,
and field 10 the quoted referrer URL.  Counting jobs aggregate partially on
the map side, so a crawler holding a large share of the lines never puts
its rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.fields import SPACE, field, split_fields, with_split
from loglens.functions.times import day_of, hour_of, seconds_of
from loglens.operators.topk import approx_top_k
from loglens.operators.sessions import sessionize
from loglens.operators.topk import top_k, top_k_per_group
from loglens.session import run_dir
from loglens.sources.tables import read_table, read_text_folder
from loglens.sources.weblog import (
    ACCESS_PATH, access_time, client_ip, dedup_by_position, is_valid_referrer_line, load_access_log,
    quarantine_reason, referrer_url,
)

# Separator between URL and count in the rendered top-URL report: fourteen hyphens.
REPORT_SEPARATOR = "-" * 14


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def _fields(lines: DataFrame) -> DataFrame:
    return with_split(lines, SPACE, "f")


# Line counts and visitors ----------------------------------------------------

def count_page_views(lines: DataFrame) -> DataFrame:
    """``pv``: every line, blank, malformed and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("pv"))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_page_views(_access(spark, tables_dir))


def page_views_from_text(spark: SparkSession, log_folder: str) -> DataFrame:
    """Page views of a folder of raw log files."""
    return count_page_views(read_text_folder(spark, log_folder))


def visitor_ips(lines: DataFrame) -> DataFrame:
    """Field 0 of every line that has one, as ``ip``."""
    return _fields(lines).select(client_ip(F.col("f")).alias("ip")).where(F.col("ip").isNotNull())


def count_unique_visitors(lines: DataFrame) -> DataFrame:
    """``uv``: distinct field-0 texts; an empty line is visitor ``''``."""
    return visitor_ips(lines).agg(F.count_distinct("ip").alias("uv"))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_unique_visitors(_access(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct field-0 text."""
    return visitor_ips(_access(spark, tables_dir)).distinct()


def approx_unique_visitors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``uv``; sketches merge, so row order does not matter."""
    est = visitor_ips(_access(spark, tables_dir)).agg(F.approx_count_distinct("ip", rsd).alias("uv_estimate"))
    return est.withColumn("uv_estimate", F.col("uv_estimate").cast("bigint"))


def top_visitors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` client IP texts with the most lines, ranked, ties by IP."""
    views = visitor_ips(_access(spark, tables_dir)).groupBy("ip").agg(F.count(F.lit(1)).alias("views"))
    return top_k(views, [F.desc("views"), F.asc("ip")], k)


# Referrer URLs ----------------------------------------------------------------

def valid_urls(lines: DataFrame, extra: dict | None = None) -> DataFrame:
    """``url`` (field 10, quotes kept) of lines with more than 10 fields and a referrer."""
    f = _fields(lines).where(is_valid_referrer_line(F.col("f")))
    cols = [referrer_url(F.col("f")).alias("url")]
    for name, make in (extra or {}).items():
        cols.append(make(F.col("f")).alias(name))
    return f.select(*cols)


def url_counts(lines: DataFrame) -> DataFrame:
    return valid_urls(lines).groupBy("url").agg(F.count(F.lit(1)).alias("cnt"))


def top_urls_of(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent valid referrer URLs, ties by URL, in rank order."""
    return top_k(url_counts(lines), [F.desc("cnt"), F.asc("url")], k, rank_col=None)


def top_urls(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return top_urls_of(_access(spark, tables_dir), k)


def render_report(top: DataFrame) -> DataFrame:
    """``rank, line``: URL, fourteen hyphens and the count, one line per ranked row."""
    # The input is a short ranked report, so one window over it is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("url"))))
    return ranked.select(F.col("rank").cast("int"),
                         F.concat(F.col("url"), F.lit(REPORT_SEPARATOR), F.col("cnt").cast("string")).alias("line"))


def format_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return render_report(top_urls(spark, tables_dir, k))


def approx_top_urls(spark: SparkSession, tables_dir: str, k: int = 5, relative_error: float = 0.005) -> DataFrame:
    """Estimate of the ``k`` most frequent valid referrer URLs, in one pass."""
    return approx_top_k(valid_urls(_access(spark, tables_dir)), "url", k, relative_error)


def unique_visitors_from_text(spark: SparkSession, log_folder: str) -> DataFrame:
    """Unique visitors of a folder of raw log files."""
    return count_unique_visitors(read_text_folder(spark, log_folder))


def top_urls_from_text(spark: SparkSession, log_folder: str, k: int = 5) -> DataFrame:
    """Top referrer URLs of a folder of raw log files."""
    return top_urls_of(read_text_folder(spark, log_folder), k)


def url_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid URL: its lines and its distinct client IP texts.

    Two aggregation levels: (url, ip) pairs first, partially combined on the
    map side, then per URL; no URL's rows meet in one task before the first
    reduction.
    """
    pairs = (valid_urls(_access(spark, tables_dir), {"ip": client_ip})
             .groupBy("url", "ip").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("url").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("visitors"))


# Scheme and host of a referrer URL, e.g. "http://www.shop.example".
SITE_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def referrer_site(url: Column) -> Column:
    """Scheme and host of a quoted referrer, ``''`` when it is not an absolute URL."""
    unquoted = F.when(url.rlike(r'^".*"\z'), F.substring(url, F.lit(2), F.length(url) - 2)).otherwise(url)
    return F.regexp_extract(unquoted, SITE_PATTERN, 1)


def referrer_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referring site: valid referrer lines and distinct client IP texts.

    Separates clicks inside the shop from traffic sent by other sites.  Two
    aggregation levels, (site, ip) first, keep a crawler's lines from
    meeting in one task.
    """
    urls = valid_urls(_access(spark, tables_dir), {"ip": client_ip})
    pairs = (urls.select(referrer_site(F.col("url")).alias("site"), "ip")
             .groupBy("site", "ip").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("site").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("visitors"))


# Time-based reports -----------------------------------------------------------

def timed_lines(lines: DataFrame) -> DataFrame:
    """``ip, time`` of the lines that carry a well-formed time stamp."""
    f = _fields(lines)
    return (f.select(client_ip(F.col("f")).alias("ip"), access_time(F.col("f")).alias("time"),
                     F.col("f"))
            .where(F.col("time").isNotNull()))


def page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour of their own time stamp (late lines count in their own hour)."""
    t = timed_lines(_access(spark, tables_dir))
    return t.groupBy(hour_of(F.col("time")).alias("hour")).agg(F.count(F.lit(1)).alias("views"))


def unique_visitors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client IP texts per day of the line's own time stamp."""
    t = timed_lines(_access(spark, tables_dir))
    return t.groupBy(day_of(F.col("time")).alias("day")).agg(F.count_distinct("ip").alias("visitors"))


def approx_visitors_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client IP texts per day."""
    t = timed_lines(_access(spark, tables_dir))
    est = t.groupBy(day_of(F.col("time")).alias("day")).agg(F.approx_count_distinct("ip", rsd).alias("visitors_estimate"))
    return est.withColumn("visitors_estimate", F.col("visitors_estimate").cast("bigint"))


def top_urls_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent valid referrer URLs of each day, ranked."""
    t = timed_lines(_access(spark, tables_dir)).where(is_valid_referrer_line(F.col("f")))
    counts = (t.select(day_of(F.col("time")).alias("day"), referrer_url(F.col("f")).alias("url"))
              .groupBy("day", "url").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_k_per_group(counts, ["day"], [F.desc("cnt"), F.asc("url")], k)
    return ranked.select("day", F.col("rank").cast("int"), "url", "cnt")


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's lines grouped into sessions split by more than ``gap_seconds`` of silence."""
    # The generator keeps the seconds from being computed again for each use.
    f = _fields(_access(spark, tables_dir))
    t = f.select(client_ip(F.col("f")).alias("ip"), F.explode(F.array(seconds_of(access_time(F.col("f"))))).alias("s"))
    return sessionize(t, "ip", "s", gap_seconds).select("ip", "session_no", "start_time", "end_time", "views")


def status_codes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour and HTTP status, to watch error rates; ``other`` where field 8 is no status."""
    f = _fields(_access(spark, tables_dir)).select(access_time(F.col("f")).alias("time"), F.get("f", F.lit(8)).alias("code"))
    status = F.when(F.col("code").rlike(r"^[0-9]{3}\z"), F.col("code")).otherwise("other")
    return f.where(F.col("time").isNotNull()).groupBy(hour_of(F.col("time")).alias("hour"), status.alias("status")).agg(F.count(F.lit(1)).alias("views"))


def crawler_share(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Share of each day's lines that comes from the ``k`` busiest client IP texts, to track crawler load."""
    f = _fields(_access(spark, tables_dir)).select(client_ip(F.col("f")).alias("ip"), day_of(access_time(F.col("f"))).alias("day"))
    views = f.groupBy("ip", "day").agg(F.count(F.lit(1)).alias("n"))
    busiest = top_k(views.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.sum("n").alias("n")), [F.desc("n"), F.asc("ip")], k, rank_col=None)
    # The busiest clients are exactly k rows, so they are broadcast.
    marked = views.where(F.col("day").isNotNull()).join(F.broadcast(busiest.select("ip", F.lit(True).alias("top"))), "ip", "left")
    days = marked.groupBy("day").agg(F.sum("n").alias("views"), F.coalesce(F.sum(F.when(F.col("top"), F.col("n"))), F.lit(0)).alias("top_views"))
    return days.withColumn("share", F.col("top_views") / F.col("views"))


# Loading, cleaning and quarantine ------------------------------------------------

SORTED_OUT = "source_file string, line_no long, ip string, url string, line string, reason string, part string"

def split_fields_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as its field count and field array."""
    lines = _access(spark, tables_dir)
    f = split_fields(F.col("line"), SPACE)
    return lines.select("source_file", "line_no", F.size(f).alias("n_fields"), f.alias("fields"))


def access_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_access_log(_access(spark, tables_dir))


def access_log_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted lines saved as a parsed ``(ip, url)`` table, rejected ones with a reason.

    Both tables come from one pass over the log: every row is written once
    into a folder partitioned by ``part`` (``accepted`` or ``quarantine``),
    and each table is a partition-pruned read of it.  Returns the quarantine
    table read back from where it was written.
    """
    out = out_dir or run_dir(spark, "access_log_quarantine")
    tagged = with_split(_access(spark, tables_dir), SPACE, "f", keep=("source_file", "line_no", "line"))
    reason = quarantine_reason(F.col("f"), F.col("line"))
    accepted = reason.isNull()
    (tagged.select(
        "source_file", "line_no",
        F.when(accepted, client_ip(F.col("f"))).alias("ip"),
        F.when(accepted, referrer_url(F.col("f"))).alias("url"),
        F.when(~accepted, F.col("line")).alias("line"),
        reason.alias("reason"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("part"))
     .write.partitionBy("part").parquet(out))
    return quarantine_table(spark, out)


def accepted_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed ``source_file, line_no, ip, url`` rows written by :func:`access_log_quarantine`."""
    return spark.read.schema(SORTED_OUT).parquet(out_dir).where(F.col("part") == "accepted").select("source_file", "line_no", "ip", "url")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected ``source_file, line_no, line, reason`` rows written by :func:`access_log_quarantine`."""
    return (spark.read.schema(SORTED_OUT).parquet(out_dir).where(F.col("part") == "quarantine")
            .select("source_file", "line_no", "line", "reason"))


def dedup_table(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Rows of a line table kept once per file position, saved and read back."""
    out = out_dir or run_dir(spark, f"{name}_dedup")
    dedup_by_position(read_table(spark, tables_dir, name)).write.parquet(out)
    return spark.read.parquet(out)


def access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_table(spark, tables_dir, "access_log")


def http_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_table(spark, tables_dir, "http_log")



# Reference SQL (DuckDB dialect, over a view per table) -------------------------
# These state what the jobs above return; the tests compare both.  Fields are
# 1-based lists here: f[1] is field 0.

_ACCESS_FIELDS = """
    SELECT source_file, line_no, line,
           CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS f
    FROM access_log"""

_ACCESS_TIMED = f"""
    SELECT source_file, line_no, f, f[1] AS ip,
           strftime(try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS time
    FROM ({_ACCESS_FIELDS})
    WHERE regexp_full_match(f[4], '\\[[0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND regexp_full_match(f[5], '[+-][0-9]{{4}}\\]')"""

PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM access_log"

UNIQUE_VISITORS_SQL = f"SELECT count(DISTINCT f[1]) AS uv FROM ({_ACCESS_FIELDS})"

DISTINCT_VALUES_SQL = f"SELECT DISTINCT f[1] AS ip FROM ({_ACCESS_FIELDS}) WHERE len(f) > 0"

TOP_URLS_SQL = f"""
    SELECT f[11] AS url, count(*) AS cnt FROM ({_ACCESS_FIELDS})
    WHERE len(f) > 10 AND f[11] <> '"-"'
    GROUP BY 1 ORDER BY cnt DESC, url LIMIT 5"""

FORMAT_REPORT_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, url) AS INTEGER) AS rank,
           url || '{REPORT_SEPARATOR}' || CAST(cnt AS VARCHAR) AS line
    FROM ({TOP_URLS_SQL})"""

TOP_VISITORS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY views DESC, ip) AS INTEGER) AS rank, ip, views
    FROM (SELECT f[1] AS ip, count(*) AS views FROM ({_ACCESS_FIELDS}) WHERE len(f) > 0 GROUP BY 1)
    ORDER BY views DESC, ip LIMIT 10"""

URL_VISITORS_SQL = f"""
    SELECT f[11] AS url, count(*) AS views, count(DISTINCT f[1]) AS visitors FROM ({_ACCESS_FIELDS})
    WHERE len(f) > 10 AND f[11] <> '"-"' GROUP BY 1"""

PAGE_VIEWS_HOURLY_SQL = f"""
    SELECT substr(time, 1, 13) AS hour, count(*) AS views FROM ({_ACCESS_TIMED})
    WHERE time IS NOT NULL GROUP BY 1"""

STATUS_CODES_HOURLY_SQL = f"""
    SELECT substr(time, 1, 13) AS hour, CASE WHEN regexp_full_match(f[9], '[0-9]{{3}}') THEN f[9] ELSE 'other' END AS status, count(*) AS views
    FROM ({_ACCESS_TIMED}) WHERE time IS NOT NULL GROUP BY 1, 2"""

CRAWLER_SHARE_SQL = f"""
    WITH top AS (SELECT f[1] AS ip FROM ({_ACCESS_FIELDS}) WHERE len(f) > 0 GROUP BY 1 ORDER BY count(*) DESC, ip LIMIT 10)
    SELECT substr(time, 1, 10) AS day, count(*) AS views, count(*) FILTER (ip IN (SELECT ip FROM top)) AS top_views,
           count(*) FILTER (ip IN (SELECT ip FROM top)) / count(*) AS share
    FROM ({_ACCESS_TIMED}) WHERE time IS NOT NULL GROUP BY 1"""

UNIQUE_VISITORS_DAILY_SQL = f"""
    SELECT substr(time, 1, 10) AS day, count(DISTINCT ip) AS visitors FROM ({_ACCESS_TIMED})
    WHERE time IS NOT NULL GROUP BY 1"""

TOP_URLS_DAILY_SQL = f"""
    SELECT day, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
        SELECT day, url, cnt, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, url) AS rank
        FROM (SELECT substr(time, 1, 10) AS day, f[11] AS url, count(*) AS cnt FROM ({_ACCESS_TIMED})
              WHERE time IS NOT NULL AND len(f) > 10 AND f[11] <> '"-"' GROUP BY 1, 2))
    WHERE rank <= 5"""

VISITOR_SESSIONS_SQL = f"""
    WITH t AS (SELECT ip, time, epoch(CAST(time AS TIMESTAMP)) AS s FROM ({_ACCESS_TIMED}) WHERE time IS NOT NULL),
    g AS (SELECT ip, time, s, CASE WHEN s - lag(s) OVER (PARTITION BY ip ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS brk
          FROM t),
    n AS (SELECT ip, time, sum(brk) OVER (PARTITION BY ip ORDER BY s, brk DESC ROWS UNBOUNDED PRECEDING) AS session_no
          FROM g)
    SELECT ip, CAST(session_no AS INTEGER) AS session_no, min(time) AS start_time, max(time) AS end_time,
           count(*) AS views
    FROM n GROUP BY ip, session_no"""

SPLIT_FIELDS_SQL = f"SELECT source_file, line_no, CAST(len(f) AS INTEGER) AS n_fields, f AS fields FROM ({_ACCESS_FIELDS})"

ACCESS_LOG_LOAD_SQL = f"SELECT source_file, line_no, f[1] AS ip, f[11] AS url FROM ({_ACCESS_FIELDS})"

_IPV4_OF_FIELD0 = """
    CASE WHEN regexp_full_match(f[1], '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
          AND list_max([TRY_CAST(x AS BIGINT) FOR x IN string_split(f[1], '.')]) <= 255
         THEN 1 END"""

ACCESS_LOG_QUARANTINE_SQL = f"""
    SELECT source_file, line_no, line, reason FROM (
        SELECT source_file, line_no, line,
               CASE WHEN len(f) = 0 OR line = '' THEN 'blank'
                    WHEN ({_IPV4_OF_FIELD0}) IS NULL THEN 'bad_ip'
                    WHEN len(f) <= 10 THEN 'short' END AS reason
        FROM ({_ACCESS_FIELDS}))
    WHERE reason IS NOT NULL"""

ACCESS_LOG_DEDUP_SQL = "SELECT DISTINCT source_file, line_no, line FROM access_log"

HTTP_LOG_DEDUP_SQL = "SELECT DISTINCT source_file, line_no, line FROM http_log"

REFERRER_SOURCES_SQL = f"""
    SELECT regexp_extract(CASE WHEN regexp_full_match(f[11], '".*"') THEN f[11][2:-2] ELSE f[11] END,
                          '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1) AS site,
           count(*) AS views, count(DISTINCT f[1]) AS visitors
    FROM ({_ACCESS_FIELDS})
    WHERE len(f) > 10 AND f[11] <> '"-"' GROUP BY 1"""
