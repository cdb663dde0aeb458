"""Field splitting with the semantics of delimited log files.

Log lines are split on a single delimiter character the way the JVM's
``String.split`` does it: leading and inner empty fields are kept, trailing
empty fields are dropped, an empty line gives one empty field and a line made
only of delimiters gives no field at all.  Spark's ``split`` keeps trailing
empty fields, so the delimiter is right-trimmed first and the all-delimiter
case is mapped to an empty array.  Everything stays a JVM expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " "
PIPE = "|"
COMMA = ","


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str = SPACE) -> Column:
    """Array of the fields of ``line`` split on the one character ``delimiter``.

    ``'a  b '`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``,
    ``''`` gives ``['']`` and ``'  '`` gives ``[]``.  Tabs do not split on
    a space delimiter.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    line = _as_col(line)
    trimmed = F.rtrim(line, F.lit(delimiter))
    pieces = F.split(trimmed, re.escape(delimiter), -1)
    return F.when((trimmed == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>")).otherwise(pieces)


def with_split(df: DataFrame, delimiter: str = SPACE, name: str = "f", line: str = "line",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of ``df`` plus ``name``, the split fields of column ``line``.

    The array comes out of a one-element ``explode``.  A generator is a
    boundary for the optimizer: filters on values derived from the fields
    cannot be pushed below it, so the line is split once per row instead of
    once per reference in the pushed-down condition.
    """
    arr = F.array(split_fields(F.col(line), delimiter))
    return df.select(*keep, F.explode(arr).alias(name))


def split_all(line: Column | str, delimiter: str) -> Column:
    """Array of all fields of ``line``, trailing empty fields included.

    This is how delimited catalog tables read a row: ``'5,,'`` has three
    fields, the last two empty.
    """
    return F.split(_as_col(line), re.escape(delimiter), -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of an array, null when the array is shorter."""
    return F.get(fields, position)
