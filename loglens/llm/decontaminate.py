"""Find passages of a benchmark inside documents.

A passage counts as found where a window of as many words as the benchmark item
has is similar enough to it: by default a weighted similarity of 0.8 on shingles
of five words, each shingle weighing as often as it occurs.

1. Such a window must share a shingle with the item.  Windows are therefore laid
   over each shared shingle so that it falls on its place in the item.
2. Every window gets a 64-bit SimHash.  Fingerprints are cut into eight blocks, and
   items are indexed under all block values up to two bits away.  Any two
   fingerprints that differ in at most 23 bits agree in one of these, so none within
   the radius is missed.  Unrelated texts differ in 32 bits on average; texts at the
   threshold in about 10.
3. The exact similarity decides.

An item of fewer words than a shingle is found where all its words stand in a row.

Everything is built from DataFrame functions.  Equal texts are searched once.
Words are separated by ASCII white space and compared in lower case.

Defined cases: null and empty texts hold no passage; an item without words is never
found; repeated rows are reported alike; empty tables give an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import run_dir
from loglens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, FLIPS = 8, 8, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
# A side of a join is broadcast only if it was counted and has at most so many rows.
BROADCAST_ROWS = 500_000
SPACES = " \t\n\x0b\x0c\r"


def split_words(text: Column) -> Column:
    """The words of a text in lower case; one empty word if there are none."""
    return F.split(F.btrim(F.lower(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def shingles(text: Column, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    words = F.transform(split_words(text), lambda w: F.xxhash64(w))

    def runs(words: Column) -> Column:
        first = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
        return F.transform(first, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))

    # The outer array of one element lets the inner function read the words without making them anew.
    return F.get(F.transform(F.array(words), runs), F.lit(0))


def simhash(hashes: Column) -> Column:
    """Bit by bit the majority of all hashes.  Two bits are counted in one number, half a word apart."""
    def bits(k: int) -> Column:
        sums = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a + F.shiftrightunsigned(h, k).bitwiseAND(F.lit((1 << 32) + 1)))
        low = F.when(sums.bitwiseAND(F.lit((1 << 32) - 1)) * 2 > F.size(hashes), F.lit(1 << k)).otherwise(F.lit(0).cast("long"))
        high = 1 << (k + 32)
        return low.bitwiseOR(F.when(F.shiftrightunsigned(sums, 32) * 2 > F.size(hashes), F.lit(high if k < 31 else high - (1 << 64))).otherwise(F.lit(0).cast("long")))

    out = bits(0)
    for k in range(1, 32):
        out = out.bitwiseOR(bits(k))
    return out


def blocks(fingerprint: Column) -> Column:
    """The blocks of a fingerprint, with their numbers."""
    return F.array(*[F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(fingerprint, b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("value"))
                     for b in range(BLOCKS)])


def _near_values() -> Column:
    """All changes of a block in at most ``FLIPS`` bits."""
    return F.array(*[F.lit(sum(1 << bit for bit in bits)).cast("long") for n in range(FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity: common occurrences of shingles to all of them."""
    times = lambda hashes, x: F.size(F.filter(hashes, lambda h: h == x))
    distinct = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    both = F.array_intersect(a, b)
    common = F.when(distinct, F.size(both)).otherwise(F.aggregate(both, F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x))))
    return common / (F.size(a) + F.size(b) - common)


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _saved(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``df`` written to the shared folder and read again, with its number of rows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    saved = df.sparkSession.read.parquet(path)
    return saved, saved.count()


def _short_passages(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """``digest, item_id, start, n_words, similarity``: places of the items that have fewer words than a shingle."""
    words = split_words(F.col("text"))
    short = items.select("item_id", "text", F.size(words).alias("n_words")).where((F.col("n_words") < SHINGLE) & (F.get(words, F.lit(0)) != ""))
    found = None
    # At most one pass over the texts for each length below a shingle, and none where no item is so short.
    for n, rows in sorted(short.groupBy("n_words").count().collect()):
        wanted = short.where(F.col("n_words") == n).select("item_id", F.explode(shingles(F.col("text"), n)).alias("hash"))
        places = (texts.select("digest", F.posexplode(shingles(F.col("text"), n)).alias("start", "hash")).join(_bounded(wanted, rows), "hash")
                  .select("digest", "item_id", "start", F.lit(n).alias("n_words"), F.lit(1.0).alias("similarity")))
        found = places if found is None else found.unionAll(places)
    return found


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``digest, item_id, first_word, n_words, similarity``: the best window of each text for each item found in it.

    ``items`` has ``item_id`` and ``text``; ``digest`` is ``xxhash64`` of the document's text.
    """
    texts = docs.select(F.xxhash64(text).alias("digest"), F.col(text).alias("text")).where("text is not null")
    short = _short_passages(texts, items)
    items = items.select("item_id", shingles(F.col("text")).alias("item")).where(F.size("item") > 0)
    index, index_rows = _saved(items.select("item_id", F.size("item").alias("n"), F.posexplode("item").alias("place", "hash")), "benchmark-index")
    shared = (texts.select("digest", F.posexplode(shingles(F.col("text"))).alias("at", "hash"))
              .join(_bounded(index.select("hash", "n", "place").distinct(), index_rows), "hash")
              .select("digest", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "n").distinct())
    starts, texts_found = _saved(shared.groupBy("digest").agg(F.collect_list(F.struct("start", "n")).alias("windows")), "benchmark-windows")
    laid = (texts.join(_bounded(starts, texts_found), "digest").groupBy("digest").agg(F.first("text").alias("text"), F.first("windows").alias("windows"))
            .select("digest", "windows", shingles(F.col("text")).alias("all")))
    windows = (laid.select("digest", F.explode(F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["n"].alias("n"),
                                                                                         F.slice("all", w["start"] + 1, w["n"]).alias("window")))).alias("w"))
               .select("digest", "w.*").withColumn("print", simhash(F.col("window"))))
    prints = items.select("item_id", "item", F.size("item").alias("n"), simhash(F.col("item")).alias("item_print"))
    near = (prints.select("item_id", "item", "n", "item_print", F.explode(blocks(F.col("item_print"))).alias("b"))
            .select("item_id", "item", "n", "item_print", "b.block", F.explode(F.transform(_near_values(), lambda v: v.bitwiseXOR(F.col("b.value")))).alias("value")))
    found = (windows.select("*", F.explode(blocks(F.col("print"))).alias("b")).select("digest", "start", "n", "window", "print", "b.*")
             .join(near, ["n", "block", "value"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("digest", "item_id", "start", (F.col("n") + SHINGLE - 1).alias("n_words"), similarity(F.col("window"), F.col("item")).alias("similarity"))
             .where(F.col("similarity") >= threshold))
    if short is not None:
        found = found.unionAll(short)
    best = found.groupBy("digest", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best"))
    return best.select("digest", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place: one row per pair."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return (docs.select("doc_id", F.xxhash64("text").alias("digest")).join(found, "digest")
            .select("doc_id", "item_id", "first_word", "n_words", "similarity"))


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    found = find_passages(docs, items, text).select(F.col("digest").alias("leaked")).distinct()
    return docs.join(found, F.xxhash64(docs[text]) == F.col("leaked"), "left_anti")
