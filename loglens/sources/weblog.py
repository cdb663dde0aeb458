"""Parsing of web-server access logs and pipe-delimited request logs.

Access-log lines split on single spaces: field 0 is the client IP, fields 3
and 4 the time, 6 the requested path and 10 the quoted referrer.  Request-log
lines split on ``|``: field 0 is a ``yyyyMMddHHmmss`` time and field 1 the
client IP.  Nothing is trimmed, decoded or case-folded; a missing field is
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import PIPE, SPACE, field, split_fields, with_split
from loglens.functions.ipv4 import ipv4_to_long
from loglens.functions.times import access_time_text, compact_time_text

# Position of each access-log field used by the jobs (zero-based).
ACCESS_IP = 0
ACCESS_TIME = 3
ACCESS_ZONE = 4
ACCESS_PATH = 6
ACCESS_REFERRER = 10
# Position of each request-log field used by the jobs (zero-based).
HTTP_TIME = 0
HTTP_IP = 1

NO_REFERRER = '"-"'



def client_ip(fields: Column) -> Column:
    """Field 0: the client IP text, null for a line without fields."""
    return field(fields, ACCESS_IP)


def referrer_url(fields: Column) -> Column:
    """Field 10: the referrer with its quotes, null on lines of 10 fields or fewer."""
    return field(fields, ACCESS_REFERRER)


def is_valid_referrer_line(fields: Column) -> Column:
    """More than 10 fields and a referrer other than ``"-"``."""
    return (F.size(fields) > ACCESS_REFERRER) & (field(fields, ACCESS_REFERRER) != F.lit(NO_REFERRER))


def access_time(fields: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the line's own time stamp, or null."""
    return access_time_text(field(fields, ACCESS_TIME), field(fields, ACCESS_ZONE))


def load_access_log(lines: DataFrame) -> DataFrame:
    """One row per line: ``source_file, line_no, ip, url`` (repeated rows kept)."""
    f = split_fields(F.col("line"), SPACE)
    return lines.select("source_file", "line_no", client_ip(f).alias("ip"), referrer_url(f).alias("url"))


def load_http_log(lines: DataFrame) -> DataFrame:
    """One row per request line: ``source_file, line_no, ip`` with ip = field 1 as written."""
    f = split_fields(F.col("line"), PIPE)
    return lines.select("source_file", "line_no", field(f, HTTP_IP).alias("ip"))


def parse_requests(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Request lines with ``ip`` (field 1), ``ip_num`` (null when invalid) and ``time``."""
    parsed = with_split(lines, PIPE, "f", keep=keep)
    f = F.col("f")
    ip = field(f, HTTP_IP)
    return parsed.select(
        *keep,
        F.size(f).alias("n_fields"),
        ip.alias("ip"),
        ipv4_to_long(ip).alias("ip_num"),
        compact_time_text(field(f, HTTP_TIME)).alias("time"),
    )


def quarantine_reason(fields: Column, line: Column) -> Column:
    """First reason that rejects an access-log line, null when it is accepted."""
    ip_num = ipv4_to_long(field(fields, ACCESS_IP))
    return (F.when((F.size(fields) == 0) | (line == F.lit("")), F.lit("blank"))
            .when(ip_num.isNull(), F.lit("bad_ip"))
            .when(F.size(fields) <= ACCESS_REFERRER, F.lit("short")))



def dedup_by_position(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: removes rows delivered twice.

    Copies of a position are identical, so keeping any one is exact.  The
    aggregation is partial on the map side and keyed by file position, which
    holds at most a handful of copies, so no key is hot.
    """
    return lines.select("source_file", "line_no", "line").dropDuplicates(["source_file", "line_no"])
