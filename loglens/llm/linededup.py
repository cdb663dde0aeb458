"""Keep each repeated line only in the first document that has it.

The hashes of all lines are range-partitioned and sorted by hash, document and
position, so every task streams over its lines and sees the first occurrence of
each before the repeats.  Ranges are cut anywhere in that order, also inside the
run of a very common line; the few runs that touch the edge of a range are
settled afterwards with one row per range.  What comes back for a document is a
compressed bitmap of the lines to keep, not its text.

Lines are equal if they are so without white space at both ends and with A to Z
in lower case.  Lines shorter than ``min_chars`` always stay.

Defined cases: a null text is one empty line; rows that share an id count as one
document; a null id counts as the largest; a document that only repeats earlier
lines keeps its short lines; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from loglens.llm.texthash import SPACE, SubstringHash, small_batches, text_bytes
from loglens.session import run_dir
from loglens.sources.tables import read_table

MIN_CHARS = 10
LAST_ID = (1 << 63) - 1


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            data, bounds = text_bytes(batch.column(2))
            breaks = np.flatnonzero(data == 10)
            starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
            row = np.searchsorted(bounds, breaks, "right") - 1
            rows = np.repeat(np.arange(batch.num_rows), 1 + np.bincount(row, minlength=batch.num_rows))
            ends = np.append(starts[1:], len(data)) - (np.append(rows[1:], -1) == rows)
            position = np.arange(len(starts)) - np.searchsorted(rows, rows)
            solid = np.flatnonzero(~SPACE[data])
            first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
            full = last >= first
            position, rows = position[full], rows[full]
            starts, ends = solid[first[full]], solid[last[full]] + 1
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = chars[ends] - chars[starts] >= min_chars
            starts, ends, rows, position = starts[long], ends[long], rows[long], position[long]
            yield pa.RecordBatch.from_arrays(
                [pa.array(SubstringHash(data, seed)(starts, ends).view(np.int64)) for seed in (0, 1)]
                + [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(position.astype(np.int32))],
                names=["hash", "check", "doc", "digest", "position"])

    return run


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines whose document is not the first of their run; all lines of a run at the edge of the range, marked open."""
    hash_now = owner = None
    first_run, held = True, None
    for batch in batches:
        if not batch.num_rows:
            continue
        h, check, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (check[1:] != check[:-1])
        new[0] = (h[0], check[0]) != hash_now
        run = np.cumsum(new)
        owners = np.concatenate([[owner if owner is not None else 0], doc[new]])[run]
        open_run = (run == 0) & first_run if hash_now else run == 1
        first_run = bool(open_run[-1])
        hash_now, owner = (h[-1], check[-1]), owners[-1]
        take = np.flatnonzero(open_run | (doc != owners))
        yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(take)) for i in range(5)] + [pa.array(open_run[take])],
                                         names=["hash", "check", "doc", "digest", "position", "open"])
        held = hash_now
    if held:  # the next range may go on with this run
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*map(int, held), int(owner), 0, -1, True), (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()))],
            names=["hash", "check", "doc", "digest", "position", "open"])


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(gone: np.ndarray) -> bytes:
        keep = np.ones((int(gone.max()) // 8 + 1) * 8, np.uint8)
        keep[gone] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(gone) for gone in dropped], dtype=object)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def apply(t: str | None, k: bytes | None) -> str | None:
        if t is None or k is None:
            return None
        lines = t.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8)).tolist()
        return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])

    return pd.Series([apply(t, k) for t, k in zip(text, keep)], dtype=object)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc, digest, n_dropped, keep`` for each document of ``docs (doc, digest, text)`` that loses lines.

    ``doc`` is the id without nulls and ``digest`` a hash of the text, which
    together name a text.  ``keep`` is a zlib-compressed bitmap with one bit
    per line; lines after its end are kept.
    """
    spark = docs.sparkSession
    lines = docs.select("doc", "digest", "text").mapInArrow(_hash_lines(min_chars), "hash long, check long, doc long, digest long, position int")
    order = ["hash", "check", "doc", "digest", "position"]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    repeats = (lines.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
               .mapInArrow(_stream_repeats, "hash long, check long, doc long, digest long, position int, open boolean"))
    path = run_dir(spark, "line-repeats")
    repeats.write.parquet(path)
    repeats = spark.read.parquet(path)
    # Two runs at most touch the edges of a range, so there are at most two owners for each.
    owners = repeats.where("open").groupBy("hash", "check").agg(F.min("doc").alias("owner"))
    settled = repeats.where("open and position >= 0").join(F.broadcast(owners), ["hash", "check"]).where("doc != owner")
    dropped = repeats.where("not open").select("doc", "digest", "position").unionAll(settled.select("doc", "digest", "position"))
    return (dropped.groupBy("doc", "digest").agg(F.collect_set("position").alias("dropped"))
            .select("doc", "digest", F.size("dropped").cast("long").alias("n_dropped"),
                    _bitmap("dropped").alias("keep")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``row`` (all columns of ``docs``) with ``n_dropped`` and ``kept``, the text without repeated lines."""
    named = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(doc_id), F.lit(LAST_ID)).alias("doc"),
                        F.xxhash64(text).alias("digest"))
    bitmaps = keep_bitmaps(named.select("doc", "digest", F.col(f"row.{text}").alias("text")), min_chars)
    whole = F.col(f"row.{text}")
    return (named.join(bitmaps, ["doc", "digest"], "left")
            .withColumn("cut", _kept_lines(F.when(F.col("keep").isNotNull(), whole), "keep"))
            .select("row", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                    F.when(F.col("keep").isNull(), F.coalesce(whole, F.lit(""))).otherwise(F.col("cut")).alias("kept")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document, after repeated lines are gone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_lines = F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit("\n")) + 1
    return drop_repeated_lines(docs).select("row.doc_id", n_lines.cast("long").alias("n_lines"), "n_dropped",
                                            F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
