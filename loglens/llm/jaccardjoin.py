"""Exact similarity join of documents on their sets of word shingles.

Two documents link if the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every link between different texts, but does not list all
pairs of a large group of copies: it returns the groups that links connect.

1. Shingles get one common order, rare ones first.  Two similar sets then share a
   shingle within the first few, their prefixes.  The order rests on counts in a fixed
   number of hash buckets; any order gives the same links.
2. Equal sets count once.  Sets of one size with one prefix form a group, and shared
   prefix shingles pair up groups whose sizes and positions allow the threshold.
3. First, each group is paired only with a leader for each of its shingles: the group
   with the commonest prefix, which in a family of near copies is the text that they
   stem from.  Members are verified on their texts, and links make components.  Before
   that, the parities of shingle counts rule out pairs that surely differ too much.
4. Then the remaining pairs are taken, those between different components.

Words are separated by ASCII white space, with A to Z in lower case.  A text with fewer
words than a shingle is one shingle.

Defined cases: null texts and texts without words have no shingles and link with
nothing; rows that share an id are one document with several texts; a null id counts
as the largest; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.texthash import SubstringHash, mix64, small_batches, text_bytes, word_bounds
from loglens.session import run_dir
from loglens.sources.tables import read_table

BUCKETS = 1 << 16
PARITIES = 1024
LAST_ID = (1 << 63) - 1
# The ids of texts to verify are broadcast only if there are at most so many.
BROADCAST_ROWS = 500_000


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle of a text column, in order."""
    data, bounds = text_bytes(column)
    starts, ends, rows = word_bounds(data, bounds)
    if not len(starts):
        return rows, np.zeros(0, np.uint64)
    words = np.append(SubstringHash(data)(starts, ends), np.zeros(size, np.uint64))
    row_of = np.append(rows, np.full(size, -1))
    n, total = len(rows), np.zeros(len(rows), np.uint64)
    for k in range(size):
        total = mix64(total + np.where(row_of[k:n + k] == rows, words[k:n + k], np.uint64(k)))
    first = np.append(True, rows[1:] != rows[:-1])
    whole = (row_of[size - 1:n + size - 1] == rows) | first
    return rows[whole], total[whole]


def _row_sets(rows: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes of each of ``count`` rows in order, with their row, and the size of each set."""
    bounds = np.append(0, np.cumsum(np.bincount(rows, minlength=count)))
    hashes = hashes.copy()
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[first:last].sort()
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
    return rows[new], hashes[new], np.bincount(rows[new], minlength=count)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _count_buckets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches, 0):
            counts += np.bincount(_bucket(shingle_hashes(batch.column(0), size)[1]), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    return run


def _parities(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """For each row a bit for each of ``PARITIES`` hash values: is the number of shingles with that value odd?"""
    bits = np.zeros((count, PARITIES // 64), np.uint64)
    np.bitwise_xor.at(bits, (rows, (hashes & np.uint64(PARITIES - 1)).astype(np.int64) >> 6), np.uint64(1) << (hashes & np.uint64(63)))
    return bits


def _prefixes(size: int, percent: int, counts: np.ndarray):
    # Numbering the buckets from rare to common and putting that number in place of the old one orders the hashes.
    rank = np.empty(BUCKETS, np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    ordered = np.sort(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            rows, hashes = shingle_hashes(batch.column(2), size)
            hashes = (rank[_bucket(hashes)] << np.uint64(48)) | (hashes & np.uint64((1 << 48) - 1))
            rows, hashes, n = _row_sets(rows, hashes, batch.num_rows)
            first = np.cumsum(n) - n
            keys = []
            for seed in (1, 2):
                sums = np.append(np.uint64(0), np.cumsum(mix64(hashes + np.uint64(seed))))
                keys.append(pa.array((sums[first + n] - sums[first]).view(np.int64)))
            length = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            inside = np.arange(len(rows)) - first[rows] < length[rows]
            common = np.bincount(rows[inside], ordered[_bucket(hashes[inside])], batch.num_rows) / np.maximum(length, 1)
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(hashes[inside].view(np.int64)))
            odd = pa.FixedSizeListArray.from_arrays(pa.array(_parities(rows, hashes, batch.num_rows).view(np.int64).ravel()), PARITIES // 64).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n.astype(np.int64)), *keys, pa.array(common), prefix, odd],
                                             names=["doc", "digest", "n", "key", "check", "common", "prefix", "odd"])

    return run


def _linked(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for half in small_batches(iter([large]), 2):
                for batch in small_batches(iter([half]), 3):
                    sides = [_row_sets(*shingle_hashes(batch.column(side), size), batch.num_rows) for side in (2, 3)]
                    rows, hashes = (np.concatenate([side[k] for side in sides]) for k in (0, 1))
                    order = np.argsort(rows, kind="stable")
                    either = _row_sets(rows[order], hashes[order], batch.num_rows)[2]
                    take = pa.array(np.flatnonzero(100 * (sides[0][2] + sides[1][2] - either) >= percent * either))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take)], names=["a", "b"])

    return run


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fits(percent: int, a: Column, b: Column) -> Column:
    """Whether two sets can be similar enough if a shared shingle stands at their places ``at``, and none before."""
    left = F.least(a["n"] - a["at"], b["n"] - b["at"])
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
            & (left * (100 + percent) >= percent * (a["n"] + b["n"])))


def _may_link(percent: int, a: Column, b: Column) -> Column:
    """False if the sets surely differ too much: a shingle in one of them only flips one parity."""
    differ = F.aggregate(F.zip_with(a["odd"], b["odd"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return differ * (100 + percent) <= (100 - percent) * (a["n"] + b["n"])


def link_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc, digest, n, component, first`` for every row of ``docs (doc, digest, text)``.

    ``digest`` is a 64-bit hash of the text.  ``n`` is the size of the shingle set and
    ``component`` the smallest ``doc`` that links lead to.  ``first`` tells whether the row has
    the smallest ``doc`` and ``digest`` of its group; rows without words form no group.
    """
    spark = docs.sparkSession
    counted = docs.select("text").mapInArrow(_count_buckets(size), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"]] = counted["n"]
    sets = _saved(docs.select("doc", "digest", "text").mapInArrow(
        _prefixes(size, percent, counts), "doc long, digest long, n long, key long, check long, common double, prefix array<long>, odd array<long>"), "shingle-sets")

    # One text stands for all equal sets; one set stands for all of its size and prefix.
    texts = (sets.where("n > 0").groupBy("key", "check").agg(F.min(F.struct("doc", "digest")).alias("text"), F.first("n").alias("n"),
                                                             F.first("common").alias("common"), F.first("prefix").alias("prefix"), F.first("odd").alias("odd"))
             .select("key", "text", "n", "common", "prefix", "odd", F.xxhash64("prefix", "n").alias("grp")))
    texts = _saved(texts, "different-sets")
    groups = texts.groupBy("grp").agg(F.min("key").alias("head"), F.first("n").alias("n"), F.first("common").alias("common"), F.first("prefix").alias("prefix"),
                                      F.count("*").alias("members"))
    places = groups.select("grp", "n", F.col("common").cast("long").alias("common"), "head", "members", F.posexplode("prefix").alias("at", "token"))

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of set keys that are similar enough."""
        a, b = (texts.select(F.col("key").alias(side), F.struct("n", "odd").alias(f"set_{side}")) for side in "ab")
        pairs = _saved(pairs.join(a, "a").join(b, "b").where(_may_link(percent, F.col("set_a"), F.col("set_b"))).select("a", "b"), "pairs")
        keys = pairs.select(F.col("a").alias("key")).unionAll(pairs.select(F.col("b").alias("key"))).distinct()
        wanted = _saved(texts.select("key", "text.*").join(keys, "key"), "wanted-texts")
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        found = docs.join(wanted, ["doc", "digest"]).select("key", "text")
        sides = pairs.join(found.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        sides = sides.join(found.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        return _saved(sides.select("a", "b", "text_a", "text_b").mapInArrow(_linked(size, percent), "a long, b long").distinct(), "links")

    # A shingle in the prefix of one set only, as most are, pairs nothing.
    tokens = places.groupBy("token").agg(F.max(F.struct("common", "head", "n", "at")).alias("lead"), F.sum("members").alias("sets")).where("sets > 1")
    shared = _saved(places.select("grp", "n", "at", "token").join(tokens, "token")
                    .select("grp", "n", "at", "token", F.when(_fits(percent, F.struct("n", "at"), F.col("lead")), F.col("lead.head")).alias("leader")), "shared-shingles")
    leaders = shared.where("leader is not null").select("grp", F.col("leader").alias("b"))
    own = texts.select("key", "grp")
    heads = own.groupBy("grp").agg(F.min("key").alias("b"))
    first_pairs = _saved(own.join(leaders.unionAll(heads).distinct(), "grp")
                         .where("key != b").select(F.greatest("key", "b").alias("a"), F.least("key", "b").alias("b")).distinct(), "leader-pairs")
    first_links = verify(first_pairs)
    parts = connected_components(first_links)
    member = _saved(own.join(parts, own["key"] == parts["node"], "left").select("key", "grp", F.coalesce("component", "key").alias("part")), "parts")

    # Shingles whose groups all lie in one component have nothing more to link.
    spots = shared.select("grp", "n", "at", "token").join(member.select("grp", "part").distinct(), "grp")
    mixed = spots.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("token")
    spots = _saved(spots.join(mixed, "token"), "open-shingles")
    a, b = (spots.select("token", F.struct("grp", "part", "n", "at").alias(side)) for side in "ab")
    crossing = (a.join(b, "token").where((F.col("a.part") < F.col("b.part")) & _fits(percent, F.col("a"), F.col("b")))
                .select("a.grp", "a.part", F.col("b.grp").alias("other_grp"), F.col("b.part").alias("other_part")).distinct())
    others = member.select(F.col("key").alias("b"), F.col("grp").alias("other_grp"), F.col("part").alias("other_part"))
    rest = crossing.join(member, ["grp", "part"]).join(others, ["other_grp", "other_part"]).select(F.greatest("key", "b").alias("a"), F.least("key", "b").alias("b"))
    parts = connected_components(first_links.unionAll(verify(rest.join(first_pairs, ["a", "b"], "left_anti"))))

    named = sets.join(parts, sets["key"] == parts["node"], "left").select("doc", "digest", "n", F.coalesce("component", "key").alias("part"))
    named = _saved(named, "named")
    lowest = named.where("n > 0").groupBy("part").agg(F.min(F.struct("doc", "digest")).alias("lowest"))
    return (named.join(lowest, "part", "left")
            .select("doc", "digest", "n", F.when(F.col("n") > 0, F.col("lowest.doc")).otherwise(F.col("doc")).alias("component"),
                    ((F.col("n") > 0) & (F.struct("doc", "digest") == F.col("lowest"))).alias("first")))


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) with the id without nulls, a hash of the text and the text."""
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col(doc_id), F.lit(LAST_ID)).alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document: shingles of three words, similarity of 0.9 or more."""
    docs = keyed(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = link_groups(docs.select("doc", "digest", "text"), size=3, percent=90)
    known = lambda doc: F.when(F.col(doc) != LAST_ID, F.col(doc))
    return found.select(known("doc").alias("doc_id"), F.col("n").alias("n_shingles"), known("component").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document for each group of near copies: that of the smallest id, and of rows with the same id and text the smallest.

    Documents without words all stay.
    """
    rows = keyed(docs)
    found = link_groups(rows.select("doc", "digest", "text"), size, percent).where("n > 0").groupBy("doc", "digest").agg(F.max("first").alias("first"), F.count("*").alias("copies"))
    copies = _saved(found.where("not first or copies > 1").select("doc", "digest", "first"), "copies")
    repeated = rows.join(copies.where("first"), ["doc", "digest"]).groupBy("doc", "digest").agg(F.min("row").alias("row"))
    return rows.join(copies, ["doc", "digest"], "left_anti").select("row.*").unionAll(repeated.select("row.*"))
