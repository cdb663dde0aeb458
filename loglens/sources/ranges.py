"""The IP range file: parsing and validation.

Each line splits on ``|``.  Fields 2 and 3 are the inclusive bounds as
decimal integers, 5 to 7 the country, province and city, 13 and 14 the
longitude and latitude.  Coordinates stay exact text: ``116.4`` and
``116.400000`` are different places, and an empty coordinate is a value, so
trailing empty fields are kept when a line is split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.fields import PIPE, field, split_all
from loglens.functions.numbers import strict_long

# Position of each range-file field used by the jobs (zero-based).
RANGE_START = 2
RANGE_END = 3
COUNTRY = 5
PROVINCE = 6
CITY = 7
LONGITUDE = 13
LATITUDE = 14
MIN_FIELDS = 15

MAX_ADDRESS = 4294967295
BUCKET_BITS = 16


def _in_domain(c):
    return c.isNotNull() & (c >= 0) & (c <= MAX_ADDRESS)


class RangeFileError(ValueError):
    """The range file has short lines, bad bounds or overlapping ranges."""


def parse_ranges(lines: DataFrame) -> DataFrame:
    """All range lines with their bounds (null when not a usable integer) and a ``well_formed`` flag."""
    f = split_all(F.col("line"), PIPE)
    start = strict_long(field(f, RANGE_START))
    end = strict_long(field(f, RANGE_END))
    parsed = lines.select(
        F.col("line"),
        (F.size(f) >= MIN_FIELDS).alias("long_enough"),
        start.alias("range_start"),
        end.alias("range_end"),
        field(f, LONGITUDE).alias("longitude"),
        field(f, LATITUDE).alias("latitude"),
        field(f, COUNTRY).alias("country"),
        field(f, PROVINCE).alias("province"),
        field(f, CITY).alias("city"),
    )
    well_formed = (F.col("long_enough") & _in_domain(F.col("range_start")) & _in_domain(F.col("range_end"))
                   & (F.col("range_start") <= F.col("range_end")))
    return parsed.withColumn("well_formed", well_formed)


def load_ranges(lines: DataFrame) -> DataFrame:
    """Ranges as ``range_start, range_end, longitude, latitude, country, province, city``.

    Malformed lines raise an error when the rows are computed; use
    :func:`check_ranges` to also reject overlaps before a job starts.
    """
    parsed = parse_ranges(lines)
    checked = F.when(F.col("well_formed"), F.col("range_start")).otherwise(
        F.raise_error(F.concat(F.lit("malformed IP range line: "), F.col("line"))).cast("bigint"))
    return parsed.select(
        checked.alias("range_start"), "range_end", "longitude", "latitude", "country", "province", "city")


@dataclass(frozen=True)
class RangeStats:
    ranges: int
    malformed: int
    overlaps: int
    bucket_rows: int
    bucket_bytes: int


def bucketed(ranges: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per range and address bucket it touches (``bucket = address >> bucket_bits``).

    With disjoint ranges this is at most ``ranges + 2**(32 - bucket_bits)`` rows.
    """
    buckets = F.sequence(F.shiftright("range_start", bucket_bits), F.shiftright("range_end", bucket_bits))
    return ranges.withColumn("bucket", F.explode(buckets))


def check_ranges(lines: DataFrame, bucket_bits: int = BUCKET_BITS) -> RangeStats:
    """Validate the range file in one pass and measure its bucketed size.

    Fails on short lines, bounds that are not integers in 0..4294967295,
    reversed bounds and any two ranges sharing an address.  Two overlapping
    ranges share a bucket, and within a bucket sorted by start some range
    starts inside its predecessor, so a ``lag`` per bucket finds every
    overlap without a global sort.
    """
    parsed = parse_ranges(lines)
    buckets = F.when(F.col("well_formed"), F.sequence(
        F.shiftright("range_start", bucket_bits), F.shiftright("range_end", bucket_bits)))
    exploded = parsed.select("well_formed", "range_start", "range_end", F.octet_length("line").alias("line_bytes"),
                             F.explode_outer(buckets).alias("bucket"))
    w = Window.partitionBy("bucket").orderBy("range_start", "range_end")
    flagged = exploded.withColumn("prev_end", F.lag("range_end").over(w))
    row = flagged.agg(
        F.count(F.when(F.col("bucket").isNull() | (F.col("bucket") == F.shiftright("range_start", bucket_bits)),
                       True)).alias("ranges"),
        F.count(F.when(~F.col("well_formed"), True)).alias("malformed"),
        F.count(F.when(F.col("well_formed") & (F.col("range_start") <= F.col("prev_end")), True)).alias("overlaps"),
        F.count(F.when(F.col("well_formed"), True)).alias("bucket_rows"),
        F.sum(F.when(F.col("well_formed"), F.col("line_bytes") + 48)).alias("bucket_bytes"),
    ).first()
    stats = RangeStats(int(row["ranges"]), int(row["malformed"]), int(row["overlaps"]),
                       int(row["bucket_rows"]), int(row["bucket_bytes"] or 0))
    if stats.malformed:
        raise RangeFileError(f"{stats.malformed} IP range lines are short, have bad bounds or are reversed")
    if stats.overlaps:
        raise RangeFileError(f"{stats.overlaps} IP ranges overlap an earlier range")
    return stats
