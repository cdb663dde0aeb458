"""Join short texts that differ by at most two edits, without comparing all pairs.

Two texts within two edits of each other become equal once up to two signs are taken
out of each.  Texts are therefore looked up by what is left of them after such
deletions.  That takes many keys for a long text, so long ones are found by their
parts instead: of three parts, two edits leave one whole, moved by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# Texts up to the first length have deletion keys and those from the second on have part keys, so each pair shares one kind.
LONGEST_SHORT, SHORTEST_LONG = 24, 23


def _without_one(text: Column) -> Column:
    size = F.length(text)
    cut = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    return F.when(size > 0, cut).otherwise(F.array().cast("array<string>"))


def _deletions(text: Column) -> Column:
    once = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def _part(text: Column, own_size: Column, part: int, shift: int = 0) -> Column:
    """A key of one third of a text of ``own_size`` signs, read from ``text`` at a place moved by ``shift``."""
    start, end = F.floor(own_size * part / 3), F.floor(own_size * (part + 1) / 3)
    return F.concat_ws(":", own_size.cast("string"), F.lit(str(part)), F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def near_texts(left: DataFrame, right: DataFrame, text: str, other: str) -> DataFrame:
    """Pairs of different texts of ``left[text]`` and ``right[other]`` at most two edits apart, with ``edits``; both columns hold distinct texts."""
    a, b = F.col(text), F.col(other)
    shifts = range(-EDITS, EDITS + 1)
    looked_for = [_part(a, F.length(a) + more, part, shift) for more in shifts for part in range(3) for shift in shifts]
    keys = lambda t, parts: F.explode(F.transform(F.concat(
        F.when(F.length(t) <= LONGEST_SHORT, _deletions(t)).otherwise(F.array().cast("array<string>")),
        F.when(F.length(t) >= SHORTEST_LONG, F.array_distinct(F.array(*parts))).otherwise(F.array().cast("array<string>"))), lambda key: F.xxhash64(key))).alias("key")
    pairs = (left.select(text, keys(a, looked_for)).join(right.select(other, keys(b, [_part(b, F.length(b), part) for part in range(3)])), "key")
             .where(a != b).select(text, other).distinct())
    return pairs.withColumn("edits", F.levenshtein(text, other, EDITS)).where("edits >= 0")
