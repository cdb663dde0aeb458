"""Time stamps of log lines, read as written local time.

Times are kept zone-free: the text is rebuilt as ``yyyy-MM-dd HH:mm:ss`` and
checked with a cast to ``TIMESTAMP_NTZ``, so the session time zone and its
daylight-saving gaps never shift an hour.  Seconds since 1970 are counted on
the same zone-free clock and only serve to measure gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of the common log format, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

ACCESS_TIME = r"^\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ACCESS_ZONE = r"^[+-][0-9]{4}\]\z"
COMPACT_TIME = r"^[0-9]{14}\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _month_number(abbrev: Column) -> Column:
    pairs = []
    for i, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name), F.lit(f"{i:02d}")]
    return F.try_element_at(F.create_map(*pairs), abbrev)


def _checked(text: Column) -> Column:
    """``text`` when it is a real calendar time, else null."""
    return F.when(text.try_cast("timestamp_ntz").isNotNull(), text)


def access_time_text(time_field: Column, zone_field: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of fields 3 and 4 of an access-log line, or null.

    Field 3 must look like ``[dd/Mon/yyyy:HH:MM:SS`` and field 4 like
    ``+0800]``; the offset is not applied.
    """
    text = F.concat(
        F.substring(time_field, 9, 4), F.lit("-"),
        _month_number(F.substring(time_field, 5, 3)), F.lit("-"),
        F.substring(time_field, 2, 2), F.lit(" "),
        F.substring(time_field, 14, 8),
    )
    shaped = time_field.rlike(ACCESS_TIME) & zone_field.rlike(ACCESS_ZONE)
    return F.when(shaped, _checked(text))


def compact_time_text(field0: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``yyyyMMddHHmmss`` field, or null."""
    text = F.concat(
        F.substring(field0, 1, 4), F.lit("-"), F.substring(field0, 5, 2), F.lit("-"),
        F.substring(field0, 7, 2), F.lit(" "), F.substring(field0, 9, 2), F.lit(":"),
        F.substring(field0, 11, 2), F.lit(":"), F.substring(field0, 13, 2),
    )
    return F.when(field0.rlike(COMPACT_TIME), _checked(text))


def hour_of(time_text: Column) -> Column:
    """``yyyy-MM-dd HH`` of a time text."""
    return F.substring(time_text, 1, 13)


def day_of(time_text: Column) -> Column:
    """``yyyy-MM-dd`` of a time text."""
    return F.substring(time_text, 1, 10)


def seconds_of(time_text: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 on the zone-free clock.

    The parts are put together by hand, as differences of time stamps go through
    the session's time zone.
    """
    ts = time_text.try_cast("timestamp_ntz")
    return F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def text_of(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of seconds on the zone-free clock."""
    return (F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)).cast("string")
