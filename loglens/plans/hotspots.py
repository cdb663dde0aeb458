"""Geographic hot spots: requests placed in IP ranges and counted per place.

Every job validates the range file first (one small pass), which also
measures its bucketed size.  That measurement decides the join strategy:

* small range table: it is broadcast and the requests stream through a
  map-side hash join followed by a partial aggregation, so the only shuffle
  carries per-task partial counts and a hot client IP costs nothing extra;
* large range table: requests are first reduced to one row per address (a
  partial aggregation that absorbs hot IPs), then joined on the address
  bucket with a sort-merge join whose partitions hold at most
  ``2**bucket_bits`` addresses each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.times import hour_of
from loglens.operators.range_join import DEFAULT_BROADCAST_BYTES, join_ranges, should_broadcast
from loglens.sources import jdbc
from loglens.sources.ranges import RangeStats, check_ranges, load_ranges
from loglens.sources.tables import read_table, read_text_folder
from loglens.sources.weblog import load_http_log, parse_requests
from loglens.functions.fields import SPACE, field, with_split
from loglens.functions.ipv4 import ipv4_to_long
from loglens.session import run_dir

COORDS = ("longitude", "latitude")
PLACE = ("country", "province", "city")

# Column layout of the hot-spot table in the database.
IPLOCATION_COLUMNS = {"longitude": "VARCHAR(1024)", "latitude": "VARCHAR(1024)", "total_count": "INT"}
IPLOCATION_TYPES = "longitude VARCHAR(1024), latitude VARCHAR(1024)"


@dataclass(frozen=True)
class RangeTable:
    """Validated ranges with the join strategy chosen from their measured size."""
    df: DataFrame
    stats: RangeStats
    broadcast: bool


def prepare_ranges(range_lines: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> RangeTable:
    """Check the range file (failing on bad or overlapping ranges) and pick the join strategy."""
    stats = check_ranges(range_lines)
    return RangeTable(load_ranges(range_lines), stats, should_broadcast(stats, max_broadcast_bytes))


def count_in_ranges(points: DataFrame, ranges: RangeTable, groups: tuple[str, ...] = COORDS,
                    keys: tuple[str, ...] = (), point_col: str = "ip_num", out: str = "n") -> DataFrame:
    """Number of points per range attribute ``groups`` (and extra ``keys``); unplaced points drop out."""
    valid = points.where(F.col(point_col).isNotNull()).select(point_col, *keys)
    if ranges.broadcast:
        placed = join_ranges(valid, ranges.df, point_col, broadcast=True, payload=groups)
        return placed.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias(out))
    per_address = valid.groupBy(point_col, *keys).agg(F.count(F.lit(1)).alias("_n"))
    placed = join_ranges(per_address, ranges.df, point_col, broadcast=False, payload=groups)
    return placed.groupBy(*groups, *keys).agg(F.sum("_n").alias(out))


def distinct_in_ranges(points: DataFrame, ranges: RangeTable, groups: tuple[str, ...] = COORDS,
                       point_col: str = "ip_num", out: str = "visitors", approximate: bool = False,
                       rsd: float = 0.01) -> DataFrame:
    """Distinct points per range attribute ``groups``.

    The exact count reduces the points to distinct addresses before the
    join; each address then lies in one range, so a plain count per place is
    its number of distinct addresses.  The estimate keeps the map-side join
    and merges HyperLogLog++ sketches instead of shuffling addresses.
    """
    valid = points.where(F.col(point_col).isNotNull()).select(point_col)
    if approximate and ranges.broadcast:
        placed = join_ranges(valid, ranges.df, point_col, broadcast=True, payload=groups)
        return placed.groupBy(*groups).agg(F.approx_count_distinct(point_col, rsd).alias(out))
    addresses = valid.distinct()
    placed = join_ranges(addresses, ranges.df, point_col, broadcast=ranges.broadcast, payload=groups)
    if approximate:
        return placed.groupBy(*groups).agg(F.approx_count_distinct(point_col, rsd).alias(out))
    return placed.groupBy(*groups).agg(F.count(F.lit(1)).alias(out))


def hotspot_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, RangeTable]:
    requests = parse_requests(read_table(spark, tables_dir, "http_log"))
    return requests, prepare_ranges(read_table(spark, tables_dir, "ip_ranges"))


def hotspot_counts(requests: DataFrame, ranges: RangeTable) -> DataFrame:
    """``longitude, latitude, total_count``: requests per coordinate pair."""
    return count_in_ranges(requests, ranges, COORDS, out="total_count")


def save_hotspots(http_lines: DataFrame, range_lines: DataFrame, out: str, jdbc_url: str, properties: dict[str, str]) -> DataFrame:
    """Requests per coordinate pair, appended to table ``iplocation`` of a database.

    The request log is parsed once.  Address numbers and rejected lines, those
    without a dotted IPv4 address, go to two parts of ``out/requests``; the counts
    are made from the numbers and saved in ``out/counts``, which the result reads.
    """
    spark = http_lines.sparkSession
    origin = tuple(c for c in ("source_file", "line_no") if c in http_lines.columns)
    requests, bad = parse_requests(http_lines, keep=(*origin, "line")), F.col("ip_num").isNull()
    (requests.select(*[F.when(bad, F.col(c)).alias(c) for c in (*origin, "line")], "ip_num",
                     F.when(bad, F.when(F.col("n_fields") < 2, "no_ip").otherwise("bad_ip")).alias("reason"),
                     F.when(bad, "rejected").otherwise("valid").alias("part"))
     .write.partitionBy("part").parquet(f"{out}/requests"))
    valid = spark.read.schema("ip_num long, part string").parquet(f"{out}/requests").where("part = 'valid'")
    hotspot_counts(valid, prepare_ranges(range_lines)).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    jdbc.ensure_table(spark, jdbc_url, "iplocation", IPLOCATION_COLUMNS, properties)
    jdbc.write_table(counts.withColumn("total_count", F.col("total_count").cast("int")), jdbc_url, "iplocation", "append", properties)
    return counts


def ip_hotspots(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Requests per coordinate pair, also appended to a database."""
    out = run_dir(spark, "ip_hotspots")
    url = jdbc_url or jdbc.embedded_url(spark, f"{out}/database")
    return save_hotspots(read_table(spark, tables_dir, "http_log"), read_table(spark, tables_dir, "ip_ranges"), out, url,
                         properties or jdbc.connection_properties(url))


def ip_hotspots_from_text(spark: SparkSession, log_folder: str, ranges_folder: str, jdbc_url: str, properties: dict[str, str]) -> DataFrame:
    """:func:`ip_hotspots` over folders of raw request logs and range files."""
    return save_hotspots(read_text_folder(spark, log_folder), read_text_folder(spark, ranges_folder), run_dir(spark, "ip_hotspots"), jdbc_url, properties)


def hotspots_db_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-spot table read back from the database with its stored schema."""
    out = run_dir(spark, "hotspots_db_import")
    url = jdbc.embedded_url(spark, f"{out}/database")
    props = jdbc.connection_properties(url)
    ip_hotspots(spark, tables_dir, url, props)
    return jdbc.read_spread(spark, url, "iplocation", "total_count", props)


def jdbc_append_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the hot-spot counts twice to one table, as a rerun does; every row appears twice."""
    out = run_dir(spark, "jdbc_append_rerun")
    url = jdbc.embedded_url(spark, f"{out}/database")
    props = jdbc.connection_properties(url)
    requests, ranges = hotspot_inputs(spark, tables_dir)
    hotspot_counts(requests, ranges).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts").withColumn("total_count", F.col("total_count").cast("int"))
    jdbc.ensure_table(spark, url, "iplocation", IPLOCATION_COLUMNS, props)
    for _ in range(2):
        jdbc.write_table(counts, url, "iplocation", "append", props)
    return jdbc.read_spread(spark, url, "iplocation", "total_count", props)


def hotspot_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses (by number) per coordinate pair."""
    requests, ranges = hotspot_inputs(spark, tables_dir)
    return distinct_in_ranges(requests, ranges, COORDS, out="visitors")


def approx_hotspot_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per coordinate pair."""
    requests, ranges = hotspot_inputs(spark, tables_dir)
    est = distinct_in_ranges(requests, ranges, COORDS, out="visitors_estimate", approximate=True)
    return est.withColumn("visitors_estimate", F.col("visitors_estimate").cast("bigint"))


def hotspots_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per country, province and city of the containing range."""
    requests, ranges = hotspot_inputs(spark, tables_dir)
    return count_in_ranges(requests, ranges, PLACE, out="requests")


def top_hotspots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` coordinate pairs with the most requests, ranked."""
    requests, ranges = hotspot_inputs(spark, tables_dir)
    top = hotspot_counts(requests, ranges).orderBy(F.desc("total_count"), "longitude", "latitude").limit(k)
    w = Window.orderBy(F.desc("total_count"), "longitude", "latitude")
    return top.select(F.row_number().over(w).alias("rank"), "longitude", "latitude", "total_count")


def unmatched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests the hot-spot job cannot place, counted by reason.

    ``no_ip``: fewer than two fields; ``bad_ip``: field 1 is not a dotted
    IPv4 address; ``no_range``: no range contains the address.  Placed
    requests are counted per address first, so the join sees each address
    once.
    """
    requests, ranges = hotspot_inputs(spark, tables_dir)
    reason = F.when(F.col("ip_num").isNull(), F.when(F.col("n_fields") < 2, "no_ip").otherwise("bad_ip")).otherwise("no_range")
    per_address = requests.groupBy("ip_num", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    looked_up = join_ranges(per_address, ranges.df, "ip_num", how="left", broadcast=ranges.broadcast, payload=("range_start",))
    return looked_up.where(F.col("range_start").isNull()).groupBy("reason").agg(F.sum("n").alias("requests"))


def access_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines per coordinate pair, placing field 0 of each line in the ranges."""
    lines = read_table(spark, tables_dir, "access_log")
    points = with_split(lines, SPACE, "f").select(ipv4_to_long(field(F.col("f"), 0)).alias("ip_num"))
    ranges = prepare_ranges(read_table(spark, tables_dir, "ip_ranges"))
    return count_in_ranges(points, ranges, COORDS, out="total_count")


def hotspots_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per hour of their own time stamp and coordinate pair."""
    requests, ranges = hotspot_inputs(spark, tables_dir)
    timed = requests.where(F.col("time").isNotNull()).withColumn("hour", hour_of(F.col("time")))
    counts = count_in_ranges(timed, ranges, COORDS, keys=("hour",), out="requests")
    return counts.select("hour", "longitude", "latitude", "requests")


def ip_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the coordinates of its range, null when unplaced.

    With a broadcast range table this is a map-side left join.  Otherwise the
    requests of a busy address are dealt to many tasks.
    """
    http = read_table(spark, tables_dir, "http_log")
    requests = parse_requests(http, keep=("source_file", "line_no")).select("source_file", "line_no", "ip", "ip_num")
    ranges = prepare_ranges(read_table(spark, tables_dir, "ip_ranges"))
    return join_ranges(requests, ranges.df, "ip_num", how="left", broadcast=ranges.broadcast, payload=COORDS)


def ipv4_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct field-1 text of the request log with its IPv4 number (null if invalid)."""
    requests = parse_requests(read_table(spark, tables_dir, "http_log"))
    return requests.where(F.col("n_fields") >= 2).select("ip").distinct().select("ip", ipv4_to_long(F.col("ip")).alias("ip_num"))


def http_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 1 of every request line as written, null when the line has fewer than two fields."""
    return load_http_log(read_table(spark, tables_dir, "http_log"))


def ip_range_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range file as bounds and coordinates, after checking it is well formed and disjoint."""
    lines = read_table(spark, tables_dir, "ip_ranges")
    check_ranges(lines)
    return load_ranges(lines).select("range_start", "range_end", "longitude", "latitude")


# Reference SQL (DuckDB dialect, over a view per table) -------------------------
# These state what the jobs above return; the tests compare both.

_RANGES = """
    SELECT CAST(f[3] AS BIGINT) AS lo, CAST(f[4] AS BIGINT) AS hi, f[6] AS country, f[7] AS province,
           f[8] AS city, f[14] AS longitude, f[15] AS latitude
    FROM (SELECT string_split(line, '|') AS f FROM ip_ranges)"""

_REQUESTS = """
    SELECT source_file, line_no, line, len(f) AS n_fields, f[2] AS ip,
           CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                 AND list_max([TRY_CAST(x AS BIGINT) FOR x IN string_split(f[2], '.')]) <= 255
                THEN list_reduce([TRY_CAST(x AS BIGINT) FOR x IN string_split(f[2], '.')], lambda a, b: a * 256 + b)
           END AS ip_num,
           CASE WHEN regexp_full_match(f[1], '[0-9]{14}')
                THEN strftime(try_strptime(f[1], '%Y%m%d%H%M%S'), '%Y-%m-%d %H:%M:%S') END AS time
    FROM (SELECT source_file, line_no, line,
                 CASE WHEN line <> '' AND rtrim(line, '|') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, '|'), '|') END AS f
          FROM http_log)"""

_PLACED = f"""
    SELECT q.*, r.longitude, r.latitude, r.country, r.province, r.city
    FROM ({_REQUESTS}) q JOIN ({_RANGES}) r ON q.ip_num BETWEEN r.lo AND r.hi"""

IP_HOTSPOTS_SQL = f"SELECT longitude, latitude, count(*) AS total_count FROM ({_PLACED}) GROUP BY 1, 2"

HOTSPOTS_DB_IMPORT_SQL = f"""
    SELECT longitude, latitude, CAST(count(*) AS INTEGER) AS total_count FROM ({_PLACED}) GROUP BY 1, 2"""

JDBC_APPEND_RERUN_SQL = f"""
    SELECT longitude, latitude, total_count FROM ({HOTSPOTS_DB_IMPORT_SQL})
    UNION ALL
    SELECT longitude, latitude, total_count FROM ({HOTSPOTS_DB_IMPORT_SQL})"""

HOTSPOT_VISITORS_SQL = f"""
    SELECT longitude, latitude, count(DISTINCT ip_num) AS visitors FROM ({_PLACED}) GROUP BY 1, 2"""

HOTSPOTS_BY_PLACE_SQL = f"""
    SELECT country, province, city, count(*) AS requests FROM ({_PLACED}) GROUP BY 1, 2, 3"""

TOP_HOTSPOTS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_count DESC, longitude, latitude) AS INTEGER) AS rank,
           longitude, latitude, total_count
    FROM ({IP_HOTSPOTS_SQL}) ORDER BY total_count DESC, longitude, latitude LIMIT 10"""

UNMATCHED_REQUESTS_SQL = f"""
    SELECT reason, count(*) AS requests FROM (
        SELECT CASE WHEN q.n_fields < 2 THEN 'no_ip' WHEN q.ip_num IS NULL THEN 'bad_ip'
                    WHEN r.lo IS NULL THEN 'no_range' END AS reason
        FROM ({_REQUESTS}) q LEFT JOIN ({_RANGES}) r ON q.ip_num BETWEEN r.lo AND r.hi)
    WHERE reason IS NOT NULL GROUP BY 1"""

ACCESS_HOTSPOTS_SQL = f"""
    SELECT r.longitude, r.latitude, count(*) AS total_count
    FROM (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                       AND list_max([TRY_CAST(x AS BIGINT) FOR x IN string_split(f[1], '.')]) <= 255
                      THEN list_reduce([TRY_CAST(x AS BIGINT) FOR x IN string_split(f[1], '.')], lambda a, b: a * 256 + b)
                 END AS ip_num
          FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_log)) a
    JOIN ({_RANGES}) r ON a.ip_num BETWEEN r.lo AND r.hi
    GROUP BY 1, 2"""

HOTSPOTS_HOURLY_SQL = f"""
    SELECT substr(time, 1, 13) AS hour, longitude, latitude, count(*) AS requests
    FROM ({_PLACED}) WHERE time IS NOT NULL GROUP BY 1, 2, 3"""

IP_LOOKUP_SQL = f"""
    SELECT q.source_file, q.line_no, q.ip, q.ip_num, r.longitude, r.latitude
    FROM ({_REQUESTS}) q LEFT JOIN ({_RANGES}) r ON q.ip_num BETWEEN r.lo AND r.hi"""

IPV4_NUMBERS_SQL = f"SELECT DISTINCT ip, ip_num FROM ({_REQUESTS}) WHERE n_fields >= 2"

HTTP_LOG_LOAD_SQL = f"SELECT source_file, line_no, ip FROM ({_REQUESTS})"

IP_RANGE_LOAD_SQL = f"SELECT lo AS range_start, hi AS range_end, longitude, latitude FROM ({_RANGES})"
