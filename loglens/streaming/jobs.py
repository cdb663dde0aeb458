"""Running metrics over log files as they arrive (Structured Streaming).

Every job reads a folder of text files as a stream, keeps its progress and
aggregation state in a checkpoint folder, and publishes results through an
idempotent sink (:mod:`loglens.streaming.sinks`).  A job stopped at any point
restarts from its checkpoint: files already committed are not read again
and the state holds their counts, so no line is lost or counted twice.
Files may arrive in any order; counts do not depend on it.

``run_*`` functions process everything available and return the result;
``*_stream`` functions return the streaming DataFrame for callers that
manage their own triggers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loglens.functions.fields import PIPE, SPACE, field, split_fields, with_split
from loglens.functions.ipv4 import ipv4_to_long
from loglens.functions.times import hour_of, seconds_of
from loglens.operators.range_join import join_ranges
from loglens.sources import jdbc
from loglens.sources.weblog import HTTP_IP, access_time, client_ip, is_valid_referrer_line, referrer_url
from loglens.streaming.sinks import compact_changelog, folder_writer, latest_snapshot


# Text that one batch reads at most, unless a single file is larger.
BATCH_BYTES = 1 << 30
# Tasks that list files at the same time.
LISTING_TASKS = 64
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let listing tasks take many files each; with a task for each file, their reports outweigh the file names."""
    before = spark.conf.get(LISTING_KEY)
    spark.conf.set(LISTING_KEY, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_KEY, before)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving under ``folder``, as column ``line``.

    Each batch opens and saves the state in every partition, whatever it reads.  So batches are
    limited by their bytes, and many small files make few batches, unless a number of files is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option(limit[0], str(limit[1]))
    with _shared_listing(spark):
        return reader.load(folder).select(F.col("value").alias("line"))


def process_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything that has arrived, from where ``checkpoint`` says it stopped."""
    with _shared_listing(spark):
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _run(stream: DataFrame, mode: str, out_dir: str, checkpoint: str) -> None:
    process_available(stream.sparkSession, stream.writeStream.outputMode(mode).foreachBatch(folder_writer(out_dir)), checkpoint)


# Page views and visitors --------------------------------------------------------

def page_views_stream(lines: DataFrame) -> DataFrame:
    return lines.groupBy().agg(F.count(F.lit(1)).alias("pv"))


def run_page_views(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line count; a new snapshot after every batch."""
    _run(page_views_stream(text_stream(spark, folder, max_files_per_trigger)), "complete", out_dir, checkpoint)
    return latest_snapshot(spark, out_dir, "pv bigint")


def unique_visitors_stream(lines: DataFrame) -> DataFrame:
    """Exact running count of distinct field-0 texts: de-duplication state, then a count."""
    ips = with_split(lines, SPACE, "f").select(client_ip(F.col("f")).alias("ip")).where(F.col("ip").isNotNull())
    return ips.dropDuplicates(["ip"]).groupBy().agg(F.count(F.lit(1)).alias("uv"))


def run_unique_visitors(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    _run(unique_visitors_stream(text_stream(spark, folder, max_files_per_trigger)), "complete", out_dir, checkpoint)
    return latest_snapshot(spark, out_dir, "uv bigint")


# Top URLs ------------------------------------------------------------------------

def top_urls_stream(lines: DataFrame, k: int = 5) -> DataFrame:
    """The complete top ``k`` valid referrer URLs after every batch (ties by URL)."""
    f = with_split(lines, SPACE, "f").where(is_valid_referrer_line(F.col("f")))
    counts = f.groupBy(referrer_url(F.col("f")).alias("url")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.desc("cnt"), F.asc("url")).limit(k)


def run_top_urls(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, k: int = 5,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    _run(top_urls_stream(text_stream(spark, folder, max_files_per_trigger), k), "complete", out_dir, checkpoint)
    return latest_snapshot(spark, out_dir, "url string, cnt bigint").orderBy(F.desc("cnt"), F.asc("url"))


# Word counts -----------------------------------------------------------------------

def word_count_stream(lines: DataFrame) -> DataFrame:
    tokens = lines.select(F.explode(split_fields(F.col("line"), SPACE)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def run_word_count(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running token counts; each batch writes only the words it changed."""
    _run(word_count_stream(text_stream(spark, folder, max_files_per_trigger)), "update", out_dir, checkpoint)
    return compact_changelog(spark, out_dir, ["word"], "cnt", "word string, cnt bigint")


# Hourly views ------------------------------------------------------------------------

def hourly_views_stream(lines: DataFrame) -> DataFrame:
    """Views per hour of each line's own time; late lines update their earlier hour."""
    f = with_split(lines, SPACE, "f").select(access_time(F.col("f")).alias("time"))
    timed = f.where(F.col("time").isNotNull())
    return timed.groupBy(hour_of(F.col("time")).alias("hour")).agg(F.count(F.lit(1)).alias("views"))


def run_hourly_views(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    _run(hourly_views_stream(text_stream(spark, folder, max_files_per_trigger)), "update", out_dir, checkpoint)
    return compact_changelog(spark, out_dir, ["hour"], "views", "hour string, views bigint")


def hourly_views_watermark_stream(lines: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Views per event hour, each hour closed once the watermark passes it.

    The event time is the line's written local time on a zone-free clock.
    Lines older than the watermark (the latest event time seen minus
    ``lateness``) are dropped; each hour is emitted once, when it closes.
    """
    f = with_split(lines, SPACE, "f").select(access_time(F.col("f")).alias("time"))
    timed = (f.where(F.col("time").isNotNull())
             .select(F.col("time"), F.timestamp_seconds(seconds_of(F.col("time"))).alias("event_time")))
    counts = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"), hour_of(F.col("time")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("views")))
    return counts.select("hour", "views")


def run_hourly_views_watermark(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                               lateness: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed hours with their views; hours still open at the end are not emitted."""
    stream = hourly_views_watermark_stream(text_stream(spark, folder, max_files_per_trigger), lateness)
    _run(stream, "append", out_dir, checkpoint)
    return compact_changelog(spark, out_dir, ["hour"], "views", "hour string, views bigint")


# Hot spots ------------------------------------------------------------------------------

HOTSPOT_KEYS = ["longitude", "latitude"]


def hotspots_stream(lines: DataFrame, ranges: DataFrame, broadcast: bool = True) -> DataFrame:
    """Running requests per coordinate pair: a stream-static join with the validated ranges."""
    f = with_split(lines, PIPE, "f")
    points = f.select(ipv4_to_long(field(F.col("f"), HTTP_IP)).alias("ip_num"), F.xxhash64("f").alias("line_hash")).where(F.col("ip_num").isNotNull())
    placed = join_ranges(points, ranges, "ip_num", broadcast=broadcast)
    return placed.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("total_count"))


def database_merger(url: str, table: str, properties: dict[str, str]):
    """``foreachBatch`` function merging each batch's new totals into a database table by key."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        jdbc.merge_by_key(batch.sparkSession, batch, url, table, HOTSPOT_KEYS, properties,
                          column_types="longitude VARCHAR(1024), latitude VARCHAR(1024)")
    return merge


def run_hotspots(spark: SparkSession, folder: str, ranges: DataFrame, url: str, properties: dict[str, str],
                 checkpoint: str, table: str = "iplocation", broadcast: bool = True,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep database table ``table`` equal to the running totals, then read it back."""
    jdbc.ensure_table(spark, url, table,
                      {"longitude": "VARCHAR(1024)", "latitude": "VARCHAR(1024)", "total_count": "BIGINT"}, properties)
    stream = hotspots_stream(text_stream(spark, folder, max_files_per_trigger), ranges, broadcast)
    process_available(spark, stream.writeStream.outputMode("update").foreachBatch(database_merger(url, table, properties)), checkpoint)
    return jdbc.read_table(spark, url, table, properties)
