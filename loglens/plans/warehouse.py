"""A clean, typed table of the access log by day, and a smaller range table for address lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.ipv4 import ipv4_to_long
from loglens.functions.times import access_time_text, day_of
from loglens.operators.range_join import join_ranges
from loglens.plans.hotspots import _RANGES, prepare_ranges
from loglens.session import run_dir
from loglens.sources.ranges import BUCKET_BITS, check_ranges, load_ranges
from loglens.sources.tables import read_table
from loglens.sources.weblog import dedup_by_position

# Client, ident, user, time, request, status, bytes, referrer and agent.
COMPLETE_LINE = (r'^[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0800\] '
                 r'"[^"]*" [0-9]{3} ([0-9]{1,18}|-) "[^"]*" "[^"]*"\z')
WRITTEN_DAY = r"\[([^:\]]*)"
COLUMNS = ("source_file", "line_no", "ip", "day", "time", "request", "status", "bytes", "url", "agent", "longitude", "latitude")


STORED = ("source_file string, line_no long, line string, ip string, time string, request string, status int, bytes long, url string, agent string, "
          "longitude string, latitude string, part string, day string")


def warehouse_rows(lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Each log position once: complete lines typed, with ``part`` accepted, and all others as written, with ``part`` quarantine.

    Bad or overlapping ranges fail at once.  Rows of a day come together in tasks of a good size; large days are split.
    """
    ranges = prepare_ranges(range_lines)
    trimmed = F.rtrim("line")
    # A line that is not complete has no pieces.  The generator keeps the pieces from being computed once for each use.
    words = F.split(trimmed, " ", 6)
    pieces = F.when(trimmed.rlike(COMPLETE_LINE), F.concat(words, F.split(F.get(words, F.lit(5)), '"')))
    # Lines are moved as written, as their parts take more room.
    whole = dedup_by_position(lines).withColumn("written", F.regexp_extract("line", WRITTEN_DAY, 1))
    whole = whole.hint("rebalance", "written") if ranges.broadcast else whole
    rows = whole.select("source_file", "line_no", "line", F.explode(F.array(pieces)).alias("p"))
    # 0 client, 3 and 4 time, then the rest cut at its quotes: 7 request, 8 status and bytes, 9 referrer, 11 agent.
    piece = lambda i: F.get("p", F.lit(i))
    quoted = lambda i: F.concat(F.lit('"'), piece(i), F.lit('"'))
    rows = rows.select("source_file", "line_no", "line", "p", access_time_text(piece(3), piece(4)).alias("time"))
    good = F.col("time").isNotNull()
    numbers = F.split(piece(8), " ")
    typed = {"ip": piece(0), "day": day_of(F.col("time")), "time": F.col("time"), "request": quoted(7), "status": F.get(numbers, F.lit(1)).try_cast("int"),
             "bytes": F.get(numbers, F.lit(2)).try_cast("long"), "url": quoted(9), "agent": quoted(11), "ip_num": ipv4_to_long(piece(0))}
    rows = rows.select("source_file", "line_no", F.when(~good, F.col("line")).alias("line"), F.when(good, "accepted").otherwise("quarantine").alias("part"),
                       *[F.when(good, value).alias(name) for name, value in typed.items()])
    placed = join_ranges(rows, ranges.df, "ip_num", how="left", broadcast=ranges.broadcast).drop("ip_num")
    return placed if ranges.broadcast else placed.hint("rebalance", "part", "day")


def write_warehouse(lines: DataFrame, range_lines: DataFrame, out_dir: str) -> None:
    """Write complete lines to ``part=accepted/day=...`` and all others to ``part=quarantine`` below ``out_dir``."""
    warehouse_rows(lines, range_lines).write.partitionBy("part", "day").parquet(out_dir)


def accepted_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(out_dir).where("part = 'accepted'").select(*COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(out_dir).where("part = 'quarantine'").select("source_file", "line_no", "line")


def access_log_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log as a typed table by day with each client's coordinates, for all later analyses."""
    out = run_dir(spark, "access_log_warehouse")
    write_warehouse(read_table(spark, tables_dir, "access_log"), read_table(spark, tables_dir, "ip_ranges"), out)
    return accepted_lines(spark, out)


# Daily loads ---------------------------------------------------------------------
#
# A warehouse folder holds all lines by part, day and load (``lines``) and the files already
# loaded with the load that brought them (``files``).

def _loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    spark.createDataFrame([], "source_file string, load string").write.mode("ignore").parquet(f"{folder}/files")
    return spark.read.schema("source_file string, load string").parquet(f"{folder}/files")


def _list_files(files: DataFrame, load: str, folder: str) -> None:
    files.select("source_file", F.lit(load).alias("load")).write.mode("append").parquet(f"{folder}/files")


def refresh_warehouse(lines: DataFrame, range_lines: DataFrame, folder: str) -> None:
    """Add the log files in ``lines`` that the warehouse in ``folder`` does not hold yet.

    A load adds files of its own to the days that its lines belong to, so it costs as much as
    these lines, however full the days are.  The log files count as loaded once all is in place;
    a load that stopped before that can simply be repeated, as rows that it left behind are never read.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    names = f"{run_dir(spark, 'warehouse-load')}/new"
    lines.select("source_file").distinct().join(_loaded_files(spark, folder), "source_file", "left_anti").write.parquet(names)
    files = spark.read.schema("source_file string").parquet(names)
    new = lines.join(files, lines["source_file"].eqNullSafe(files["source_file"]), "left_semi")
    (warehouse_rows(new, range_lines).withColumn("load", F.lit(load))
     .write.mode("append").partitionBy("part", "day", "load").parquet(f"{folder}/lines"))
    _list_files(files, load, folder)


def _stored_lines(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """The lines of one ``part``, without what loads that never ended left behind."""
    lines = spark.read.schema(f"{STORED}, load string").parquet(f"{folder}/lines").where(F.col("part") == part)
    return lines.join(_loaded_files(spark, folder).select("load").distinct(), "load", "left_semi")


def warehouse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted lines of a warehouse that is filled by loads."""
    return _stored_lines(spark, folder, "accepted").select(*COLUMNS)


def warehouse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The other lines of a warehouse that is filled by loads."""
    return _stored_lines(spark, folder, "quarantine").select("source_file", "line_no", "line")


def _chains(ranges: DataFrame, part: str) -> DataFrame:
    """``ranges`` with neighbours of equal coordinates merged within each ``part``."""
    order = Window.partitionBy(part).orderBy("range_start")
    before = F.lag(F.struct((F.col("range_end") + 1).alias("range_start"), "longitude", "latitude")).over(order)
    begins = (~before.eqNullSafe(F.struct("range_start", "longitude", "latitude"))).cast("int")
    numbered = ranges.withColumn("begins", begins).withColumn("chain", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(part, "chain", "longitude", "latitude")
            .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end"), F.sum("ranges").alias("ranges")))


def compact_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint ``ranges`` with neighbours of equal coordinates merged.

    Ranges are merged within blocks of 65,536 addresses first.  After that, only the first
    and last range of a block can go on in another: at most 131,072 rows, merged in one task.
    """
    blocks = _chains(ranges.withColumn("block", F.shiftright("range_start", BUCKET_BITS)).withColumn("ranges", F.lit(1).cast("long")), "block")
    block = Window.partitionBy("block")
    edge = F.col("range_start").isin(F.min("range_start").over(block), F.max("range_start").over(block))
    marked = blocks.select("block", "range_start", "range_end", "longitude", "latitude", "ranges", edge.alias("edge"))
    # Inner ranges stay in their own blocks; edges all go to one.
    whole = _chains(marked.withColumn("place", F.when(F.col("edge"), F.lit(-1)).otherwise(F.col("block"))), "place")
    return whole.select("range_start", "range_end", "longitude", "latitude", "ranges")


def ip_ranges_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range file with neighbouring ranges of the same coordinates merged, so that lookups search less."""
    lines = read_table(spark, tables_dir, "ip_ranges")
    check_ranges(lines)
    return compact_ranges(load_ranges(lines).select("range_start", "range_end", "longitude", "latitude"))


# Reference SQL (DuckDB dialect, over a view per table) -------------------------

ACCESS_LOG_WAREHOUSE_SQL = f"""
    WITH m AS (SELECT source_file, line_no, regexp_extract(rtrim(line, ' '),
                   '^([^ ]+) [^ ]+ [^ ]+ \\[([0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) \\+0800\\] ("[^"]*") ([0-9]{{3}}) ([0-9]{{1,18}}|-) ("[^"]*") ("[^"]*")$',
                   ['ip', 'at', 'request', 'status', 'bytes', 'url', 'agent']) AS x
               FROM (SELECT DISTINCT source_file, line_no, line FROM access_log)),
    t AS (SELECT *, try_strptime(x['at'], '%d/%b/%Y:%H:%M:%S') AS ts,
                 CASE WHEN regexp_full_match(x['ip'], '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                       AND list_max([TRY_CAST(o AS BIGINT) FOR o IN string_split(x['ip'], '.')]) <= 255
                      THEN list_reduce([TRY_CAST(o AS BIGINT) FOR o IN string_split(x['ip'], '.')], lambda a, b: a * 256 + b) END AS ip_num
          FROM m WHERE x['ip'] <> '')
    SELECT source_file, line_no, x['ip'] AS ip, strftime(ts, '%Y-%m-%d') AS day, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, x['request'] AS request,
           CAST(x['status'] AS INTEGER) AS status, TRY_CAST(x['bytes'] AS BIGINT) AS bytes, x['url'] AS url, x['agent'] AS agent, r.longitude, r.latitude
    FROM t LEFT JOIN ({_RANGES}) r ON t.ip_num BETWEEN r.lo AND r.hi WHERE ts IS NOT NULL"""

IP_RANGES_COMPACT_SQL = f"""
    WITH r AS (SELECT *, CASE WHEN lo = lag(hi) OVER w + 1 AND longitude = lag(longitude) OVER w AND latitude = lag(latitude) OVER w
                              THEN 0 ELSE 1 END AS brk FROM ({_RANGES}) WINDOW w AS (ORDER BY lo)),
    c AS (SELECT *, sum(brk) OVER (ORDER BY lo) AS chain FROM r)
    SELECT min(lo) AS range_start, max(hi) AS range_end, any_value(longitude) AS longitude, any_value(latitude) AS latitude, count(*) AS ranges
    FROM c GROUP BY chain"""
