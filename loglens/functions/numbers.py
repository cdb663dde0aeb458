"""Strict text-to-integer conversion.

Text converts only when it is an optional ``-`` followed by ASCII digits and
the value fits the target type.  Padding, ``+`` signs, blanks and words give
null, unlike ``try_cast`` which trims white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """32-bit int of ``text`` or null when it is not a plain decimal integer."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """64-bit int of ``text`` or null when it is not a plain decimal integer."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))
