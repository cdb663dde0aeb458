"""Blocks of texts coded by their own words, and a way to give those words values from a large table.

A block holds a few megabytes of text as numbers that point into the list of its
distinct words.  Facts about words, however many there are, then reach all their
occurrences through one join row for each word and block: no dictionary is sent
to every task, and a very common word costs no more than a rare one.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coded(pieces: list, index: dict) -> np.ndarray:
    """The place of each piece in ``index``, which takes in new ones."""
    index.update(zip(set(pieces).difference(index), count(len(index))))
    return np.fromiter(map(index.__getitem__, pieces), np.int32, len(pieces))


def block_number(position: int) -> int:
    """A number for the ``position``-th block of this task that no other task gives."""
    return TaskContext.get().partitionId() << 32 | position


def with_word_values(blocks: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``blocks`` with ``found``: for each of a block's ``words`` that ``table`` has, its ``place`` and the table's values.

    ``table`` has one row for each of ``keys``, which end in ``word``.
    """
    own = blocks.select("block", *keys[:-1], F.posexplode("words").alias("place", "word"))
    values = [c for c in table.columns if c not in keys]
    found = own.join(table, keys).groupBy("block").agg(F.collect_list(F.struct("place", *values)).alias("found"))
    return blocks.join(found, "block", "left")
