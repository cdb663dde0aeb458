"""Mine phrases whose words stand together more often than chance, with exact counts of all word sequences.

Texts become sequences of word numbers.  Every task counts its sequences of two to
five frequent words in a counting quotient filter: the packed numbers are permuted
one to one, the first bits of the result (the quotient) name a slot, and the slot
keeps the other bits in full beside a counter.  As nothing of the key is lost, the
counts are exact and the words can be read back.  Permuted keys spread evenly, so
the filters of each length are cut into ranges of slots, and each range is merged from the sorted
filters of all tasks.  A sequence with a rare word or a rare pair in it cannot be
frequent, so pairs are counted first, and each block of texts gets back one bit for
each of its pairs that tells whether longer sequences may hold it.

A phrase's score is how much oftener it occurs than its two parts would meet by
chance, for the cut that explains it best.  Phrases that only occur inside a longer
one are dropped.

Defined cases: a null text is empty, a null language is ``und``; repeated rows count
each time; equal scores order by count, then phrase; an empty table gives an empty
result.  Up to 2**25 frequent words can be told apart; more raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.textblocks import block_number, coded
from loglens.llm.texthash import mix64, small_batches
from loglens.operators.topk import top_k_per_group
from loglens.session import run_dir
from loglens.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
# A piece of text ends at any of these.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
TO_END = bytes.maketrans(ENDS, b"\n" * len(ENDS))
# Word sequences that a task holds before it passes its filter on, and that one merge takes in.
HELD = 1 << 21
# Tables to which words are dealt, at least, and the words of text for each in larger corpora.
WORD_TABLES = 64
TABLE_WORDS = 1 << 17
# Products may pass 64 bits.
SCORE = "(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)"
ONE = np.uint64(1)


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the texts of one language: distinct words with counts, and all words in order as places in that list."""
    number = 0
    for batch in small_batches(batches, 1):
        texts = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            words = b"\n".join(own).lower().translate(TO_END).replace(b"\n", b" . ").split()
            index = {END: 0}
            codes = coded(words, index)
            counts = np.bincount(codes, minlength=len(index))
            counts[0] = 0
            yield pa.RecordBatch.from_pydict({"block": [block_number(number)], "lang": [lang], "words": pa.array([list(index)], pa.list_(pa.binary())),
                                              "counts": pa.array([counts.tolist()], pa.list_(pa.int64())), "codes": pa.array([codes.tobytes()], pa.binary())})
            number += 1


class Layout:
    """Where the numbers of ``words`` words lie in a key of two parts, and the permutation of such keys."""

    def __init__(self, largest: int, words: int):
        self.words, self.bits = words, largest.bit_length()
        # About half, in whole bytes, as the low part is always stored in full.
        self.low = min(-(-self.bits * words // 16) * 8, self.bits * words - 1)
        self.high = self.bits * words - self.low
        if self.bits * LONGEST > 125:
            raise ValueError("more frequent words than keys can tell apart; ask for a larger min_count")

    def put(self, ids: np.ndarray, slot: int) -> tuple[np.ndarray, np.ndarray]:
        """The two halves of a key with ``ids`` in ``slot`` alone."""
        at = slot * self.bits
        if at >= self.low:
            return ids << np.uint64(at - self.low), np.zeros_like(ids)
        low = (ids << np.uint64(at)) & np.uint64((1 << self.low) - 1)
        return (ids >> np.uint64(self.low - at) if at + self.bits > self.low else np.zeros_like(ids)), low

    def take(self, high: np.ndarray, low: np.ndarray, slot: int) -> np.ndarray:
        at, mask = slot * self.bits, np.uint64((1 << self.bits) - 1)
        if at >= self.low:
            return (high >> np.uint64(at - self.low)) & mask
        ids = low >> np.uint64(at)
        return (ids | high << np.uint64(self.low - at) if at + self.bits > self.low else ids) & mask

    def permute(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for turn in range(2):
            high = high ^ (mix64(low + np.uint64(2 * turn + 1)) >> np.uint64(64 - self.high))
            low = low ^ (mix64(high + np.uint64(2 * turn + 2)) >> np.uint64(64 - self.low))
        return high, low

    def restore(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for turn in (1, 0):
            low = low ^ (mix64(high + np.uint64(2 * turn + 2)) >> np.uint64(64 - self.low))
            high = high ^ (mix64(low + np.uint64(2 * turn + 1)) >> np.uint64(64 - self.high))
        return high, low


def _runs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and where in it each distinct key begins."""
    order = np.lexsort((low, high))
    new = np.ones(len(high), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    return order, np.flatnonzero(new)


def _summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order, first = _runs(high, low)
    return high[order][first], low[order][first], np.add.reduceat(counts[order], first) if len(first) else counts


def _least_bytes(values: np.ndarray, bits: int) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _from_bytes(data: bytes, at: int, n: int, bits: int) -> tuple[np.ndarray, int]:
    width = -(-bits // 8)
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    return out.reshape(-1).view(np.uint64), at + n * width


def write_filter(layout: Layout, high: np.ndarray, low: np.ndarray, counts: np.ndarray, range_bits: int) -> Iterator[tuple[int, bytes]]:
    """A counting quotient filter of sorted permuted keys, cut into the ranges that the first ``range_bits`` name.

    A range holds the number of keys in each slot, then the remainders of the keys in order,
    then their counters: one byte each, and eight more for counts of 255 and above.
    """
    quotient_bits = min(layout.high, max(range_bits, len(high).bit_length()))
    rest = np.uint64(layout.high - quotient_bits)
    slots = quotient_bits - range_bits
    edges = np.searchsorted(high, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(layout.high - range_bits))
    edges[-1] = len(high)
    for number in np.flatnonzero(np.diff(edges)):
        part = slice(edges[number], edges[number + 1])
        slot = (high[part] >> rest) - np.uint64(int(number) << slots)
        filled = np.bincount(slot.astype(np.int64), minlength=1 << slots)
        filled = filled.astype(np.uint8 if filled.max() < 256 else np.uint32)
        own = counts[part]
        large = own[own >= 255].astype(np.uint64)
        yield int(number), b"".join([
            np.array([quotient_bits, range_bits, len(own), len(large), filled.itemsize], np.uint64).tobytes(), filled.tobytes(),
            _least_bytes(high[part] & ((ONE << rest) - ONE), int(rest)), _least_bytes(low[part], layout.low), np.minimum(own, 255).astype(np.uint8).tobytes(), large.tobytes()])


def read_filter(layout: Layout, number: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted keys and counts of one range of a filter."""
    quotient_bits, range_bits, n, n_large, slot_bytes = np.frombuffer(data, np.uint64, 5).tolist()
    rest, slots = layout.high - quotient_bits, 1 << (quotient_bits - range_bits)
    filled = np.frombuffer(data, f"u{slot_bytes}", slots, 40)
    slot = np.repeat(np.arange(slots, dtype=np.uint64), filled) + np.uint64(number * slots)
    high, at = _from_bytes(data, 40 + filled.nbytes, n, rest)
    low, at = _from_bytes(data, at, n, layout.low)
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.uint64, n_large, at + n)
    return high | slot << np.uint64(rest), low, counts


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of blocks in order as numbers; 0 stands for a rare word and for the end of a piece."""
    for batch in batches:
        for block, codes, found, n_words in zip(*(batch.column(i) for i in range(4))):
            ids = np.zeros(n_words.as_py(), np.int32)
            if found.is_valid:
                ids[found.values.field(0).to_numpy()] = found.values.field(1).to_numpy()
            yield pa.RecordBatch.from_pydict({"block": [block.as_py()], "ids": [ids[np.frombuffer(codes.as_py(), np.int32)].tobytes()]})


def _keys_at(layout: Layout, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys of the word sequences that begin at ``first``."""
    parts = [layout.put(ids[first + slot], slot) for slot in range(layout.words)]
    return layout.permute(*(np.bitwise_or.reduce(half) for half in zip(*parts)))


def _pairs_of(layout: Layout, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return first, *_keys_at(layout, ids, first)


def _count_pairs(layout: Layout, range_bits: int):
    """A filter of the word pairs of each block, in ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, high, low = _pairs_of(layout, np.frombuffer(ids, np.int32).astype(np.uint64))
                parts = list(write_filter(layout, *_summed(high, low, np.ones(len(first), np.int64)), range_bits))
                yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(parts), pa.int64()), "range": pa.array([n for n, _ in parts], pa.int32()),
                                                  "filter": pa.array([d for _, d in parts], pa.binary())})

    return run


def _merge_pairs(layout: Layout, min_count: int):
    """Frequent pairs, and for each block one bit for each of its pairs in the range: whether it is frequent."""

    def run(table: pa.Table) -> pa.Table:
        blocks, ranges, data = (c.to_pylist() for c in table.columns)
        filters = [read_filter(layout, n, d) for n, d in zip(ranges, data)]
        high, low, counts = map(np.concatenate, zip(*filters))
        order, first = _runs(high, low)
        totals = np.add.reduceat(counts[order], first)
        often = np.zeros(len(high), bool)
        often[order] = np.repeat(totals >= min_count, np.diff(np.append(first, len(high))))
        bits = [np.packbits(own).tobytes() for own in np.split(often, np.cumsum([len(f[0]) for f in filters])[:-1])]
        found, nothing = _phrase_rows(layout, high[order][first], low[order][first], totals, min_count), len(filters)
        return pa.table({"ids": pa.concat_arrays([found[0], pa.nulls(nothing, found[0].type)]), "a": pa.concat_arrays([found[1], pa.nulls(nothing, pa.int64())]),
                         "block": pa.array([None] * len(found[0]) + blocks, pa.int64()), "range": pa.array([None] * len(found[0]) + ranges, pa.int32()),
                         "n": pa.array([None] * len(found[0]) + [len(f[0]) for f in filters], pa.int32()), "bits": pa.array([None] * len(found[0]) + bits, pa.binary())})

    return run


def _count_sequences(pairs: Layout, layouts: list[Layout], range_bits: int):
    """One filter after another for each length, in ranges, over the sequences of frequent pairs in a task's blocks."""

    def summed(waiting: list[list[tuple]]) -> list[list[tuple]]:
        return [[_summed(*map(np.concatenate, zip(*own)))] for own in waiting]

    def passed_on(waiting: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        for layout, [held] in zip(layouts, summed(waiting)):
            parts = list(write_filter(layout, *held, min(range_bits, layout.high)))
            yield pa.RecordBatch.from_pydict({"words": pa.array([layout.words] * len(parts), pa.int32()), "range": pa.array([n for n, _ in parts], pa.int32()),
                                              "filter": pa.array([d for _, d in parts], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, kept = [[] for _ in layouts], 0, 0
        for batch in batches:
            for ids, marks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(ids, np.int32).astype(np.uint64)
                first, high, low = _pairs_of(pairs, ids)
                order, runs = _runs(high, low)
                bits = np.concatenate([np.unpackbits(np.frombuffer(m["bits"], np.uint8), count=m["n"]) for m in sorted(marks, key=lambda m: m["range"])])
                joined = np.zeros(len(ids), bool)
                joined[first[order]] = np.repeat(bits > 0, np.diff(np.append(runs, len(high))))
                whole = joined
                for layout, own in zip(layouts, waiting):
                    whole = whole[:-1] & joined[layout.words - 2:]
                    starts = np.flatnonzero(whole)
                    own.append(_summed(*_keys_at(layout, ids, starts), np.ones(len(starts), np.int64)))
                    size += len(own[-1][0])
                if size >= kept + HELD:
                    waiting = summed(waiting)
                    size = kept = sum(len(own[0][0]) for own in waiting)
                    if kept >= HELD:
                        yield from passed_on(waiting)
                        waiting, size, kept = [[] for _ in layouts], 0, 0
        if size:
            yield from passed_on(waiting)

    return run


def _phrase_rows(layout: Layout, high: np.ndarray, low: np.ndarray, counts: np.ndarray, min_count: int) -> tuple[pa.Array, pa.Array]:
    """The word numbers and counts of the frequent ones among permuted keys."""
    often = counts >= min_count
    high, low = layout.restore(high[often], low[often])
    ids = np.stack([layout.take(high, low, slot) for slot in range(layout.words)], axis=1).astype(np.int32)
    return pa.array(ids.tolist(), pa.list_(pa.int32())), pa.array(counts[often])


def _merge_ranges(largest: int, min_count: int):
    def run(table: pa.Table) -> pa.Table:
        layout = Layout(largest, table.column(0)[0].as_py())
        filters = [read_filter(layout, n, d) for n, d in zip(table.column(1).to_pylist(), table.column(2).to_pylist())]
        return pa.table(_phrase_rows(layout, *_summed(*map(np.concatenate, zip(*filters))), min_count), ["ids", "a"])

    return run


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words, frequent sequences of them, and all words of each language, from ``docs (lang, text)``.

    The tables are ``lang, word, f, id``, then ``ids, a``, then ``lang, n``.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    blocks = kept(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
                  .mapInArrow(_cut_words, "block long, lang string, words array<binary>, counts array<long>, codes binary"), "blocks")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    n = totals.agg(F.sum("n")).first()[0] or 0
    # Words are dealt to tables.  There all places of a word lie together, so it is counted and numbered in its rows, without a join.
    # Numbers go from 1 with few gaps, as each table counts its own words.
    tables = max(WORD_TABLES, n // TABLE_WORDS)
    dealt = (blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
             .select("block", "place", "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
             .withColumn("table", F.pmod(F.xxhash64("lang", "word"), F.lit(tables))).repartition("table"))
    often = dealt.withColumn("f", F.sum("count").over(Window.partitionBy("table", "lang", "word"))).where(F.col("f") >= min_count)
    number = (F.dense_rank().over(Window.partitionBy("table").orderBy("lang", "word")) - 1) * tables + F.col("table") + 1
    places = kept(often.select("block", "place", "lang", "word", "f", number.cast("int").alias("id")), "places")
    words = kept(places.select("lang", "word", "f", "id").distinct(), "words")
    largest = words.agg(F.max("id")).first()[0] or 1
    pairs, layouts = Layout(largest, 2), [Layout(largest, n_words) for n_words in range(3, LONGEST + 1)]
    range_bits = (n // HELD).bit_length()

    found = places.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("found"))
    numbered = kept(blocks.join(found, "block", "left").select("block", "codes", "found", F.size("words").alias("n_words"))
                    .mapInArrow(_number_words, "block long, ids binary"), "numbered")
    merged = kept(numbered.mapInArrow(_count_pairs(pairs, min(range_bits, pairs.high)), "block long, range int, filter binary")
                  .groupBy("range").applyInArrow(_merge_pairs(pairs, min_count), "ids array<int>, a long, block long, range int, n int, bits binary"), "pairs")
    marks = merged.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("range", "n", "bits")).alias("marks"))
    longer = (numbered.join(marks, "block").select("ids", "marks").mapInArrow(_count_sequences(pairs, layouts, range_bits), "words int, range int, filter binary")
              .groupBy("words", "range").applyInArrow(_merge_ranges(largest, min_count), "ids array<int>, a long"))
    phrases = merged.where("ids IS NOT NULL").select("ids", "a").unionAll(longer)
    return words, kept(phrases, "phrases"), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase in ``docs (lang, text)`` that stands on its own."""
    words, phrases, totals = count_phrases(docs, min_count)
    size = F.size("ids")
    spans = lambda shortest, longest: F.explode(F.flatten(F.transform(F.sequence(F.lit(shortest), longest), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("ids", start, n)))))
    inner = phrases.where(size > 2).select(spans(2, size - 1).alias("ids"), F.col("a").alias("outer")).groupBy("ids").agg(F.max("outer").alias("outer"))
    alone = phrases.join(inner, "ids", "left").where("outer IS NULL OR outer < a").select("ids", "a")

    spelt = (alone.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", F.col("word").cast("string").alias("word")), "id")
             .groupBy("ids").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
             .select("ids", "lang", F.concat_ws(" ", "words.word").alias("phrase")))
    parts = words.select(F.array("id").alias("ids"), "f").unionAll(phrases.select("ids", "a"))
    cuts = (alone.join(spelt, "ids").join(totals, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("first", F.slice("ids", F.lit(1), F.col("k"))).withColumn("rest", F.slice("ids", F.col("k") + 1, size)))
    scored = (cuts.join(parts.select(F.col("ids").alias("first"), F.col("f").alias("l")), "first")
              .join(parts.select(F.col("ids").alias("rest"), F.col("f").alias("r")), "rest")
              .withColumn("score", F.expr(SCORE)))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_phrases(spark: SparkSession, tables_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` phrases of each language in ``documents`` whose words belong together most."""
    found = collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
    ranked = top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
