"""Line up the tokens that two tokenizers cut from the same texts.

Where tokens of both end at the same byte, a text falls into groups that hold the same
bytes.  The common ends are found by galloping: the shorter list of ends drives a search
that doubles its step through the longer one and then halves it.  The places found also
tell which tokens overlap.

Both tokenizers always end a token before a blank or a line feed that follows another
sign, so texts are cut there into pieces.  Each distinct piece of a block of texts is
encoded and aligned once, and texts are put together from their pieces.

Defined cases: null and empty texts, and texts that a tokenizer does not give back byte
for byte, have no tokens; rows that share an id stay apart; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from loglens.llm.textblocks import block_number, coded, with_word_values
from loglens.llm.texthash import small_batches
from loglens.session import run_dir
from loglens.sources.tables import read_table

# White space but blank and line feed; Python also takes 1C to 1F for white space, which tokenizers do not.
_OTHER_SPACE = r"[^\S \n\x1c-\x1f]"
_SPACE, _SIGN = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECE = re.compile(f"{_SPACE}*{_SIGN}+(?:{_OTHER_SPACE}{_SPACE}*{_SIGN}+)*(?:{_OTHER_SPACE}{_SPACE}*\\Z)?|{_SPACE}+")
# How byte-level tokenizers split texts into words before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = "▁"


def gallop(short: np.ndarray, long: np.ndarray, runs: int = 32) -> np.ndarray:
    """For each of the rising numbers ``short``, the first place in the rising ``long`` whose number is not smaller.

    ``short`` is cut into runs that are searched side by side.  Each search begins where the last of its run ended.
    """
    if not len(short):
        return np.zeros(0, np.int64)
    grid = np.concatenate([short, np.full(-len(short) % runs, short[-1])]).reshape(-1, runs)
    places = np.zeros(grid.shape, np.int64)
    low = np.zeros(len(grid), np.int64)
    last = len(long)
    value = lambda at: long[np.minimum(at, last - 1)]
    for column in range(runs):
        wanted = grid[:, column]
        step = np.ones(len(grid), np.int64)
        going = np.flatnonzero((low < last) & (value(low) < wanted))
        high = low.copy()
        # All places before low are too small, and high is not.
        while len(going):
            low[going] = high[going] + 1
            high[going] = np.minimum(high[going] + step[going], last)
            step[going] *= 2
            going = going[(high[going] < last) & (value(high[going]) < wanted[going])]
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            small = value(middle) < wanted[going]
            low[going[small]] = middle[small] + 1
            high[going[~small]] = middle[~small]
            going = going[low[going] < high[going]]
        places[:, column] = low
    return places.reshape(-1)[:len(short)]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each token of ``a`` ends a group, and the first and last token of ``b`` that it overlaps.

    Both lists of ends rise and close with the same number.
    """
    if len(ends_a) <= len(ends_b):
        last = gallop(ends_a, ends_b)
        closes = ends_b[last] == ends_a
    else:
        at = gallop(ends_b, ends_a)
        common = ends_a[at] == ends_b
        closes = np.zeros(len(ends_a), bool)
        closes[at[common]] = True
        # The tokens of b that end before a token of a does.
        last = np.cumsum(np.bincount(at + common, minlength=len(ends_a) + 1))[:-1]
    # A token begins in the token where the one before it ended, or in the next one if both ended there.
    return closes, np.concatenate([[0], last + closes])[:-1], last


class TokenizerPair:
    """A byte-level tokenizer ``a`` and a tokenizer ``b`` of word pieces, which both see a blank before each text."""

    def __init__(self, file_a: str, file_b: str):
        self.b = SentencePieceProcessor(model_file=file_b)
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, as 256 and up.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.bytes_a = {i: bytes(signs.get(c, 0) for c in token) for token, i in Tokenizer.from_file(file_a).get_vocab(with_added_tokens=False).items()}
        # Ids of merged tokens rise in the order of their merges, so they serve as ranks.
        self.a = Encoding("a", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks={token: i for i, token in self.bytes_a.items()}, special_tokens={})
        piece = self.b.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[1:-1], 16)]) if self.b.is_byte(i) else piece(i).replace(WORD_START, " ").encode() for i in range(self.b.vocab_size())]

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of pieces that begin with white space, as they are inside a text."""
        ids_a = list(map(self.a.encode_ordinary, pieces))
        # b puts a word start before what it gets: it stands for the blank, or else is taken away again.
        blank = [p[0] == " " for p in pieces]
        ids_b = self.b.encode([p[1:] if own else p for p, own in zip(pieces, blank)], num_threads=1)
        start = self.b.piece_to_id(WORD_START)
        return ids_a, [(i or [start]) if own else i[1:] for i, own in zip(ids_b, blank)]


    def align(self, pieces: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray], list[str], np.ndarray]:
        """For each piece: whether it is given back byte for byte, its numbers, its groups as text; and all overlaps in a row."""
        ids_a, ids_b = self.encode(pieces) if pieces else ([], [])
        whole = [b"".join(self.bytes_a[i] for i in a) == b"".join(self.bytes_b[i] for i in b) == p.encode() for p, a, b in zip(pieces, ids_a, ids_b)]
        ids_a, ids_b = ([i if ok else [] for i, ok in zip(ids, whole)] for ids in (ids_a, ids_b))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (list(chain.from_iterable(ids)) for ids in (ids_a, ids_b))
        # The pieces stand behind each other, so all are aligned in one go.
        closes, first, last = align(*(np.cumsum([len(table[i]) for i in ids], dtype=np.int64) for ids, table in ((a, self.bytes_a), (b, self.bytes_b))))
        overlaps = last - first + 1
        place = np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps) + np.arange(overlaps.sum())
        links = np.repeat(np.array(a, np.int64), overlaps) << 32 | np.array(b, np.int64)[place]

        group_a, group_b = [0, *(np.flatnonzero(closes) + 1).tolist()], [0, *(last[closes] + 1).tolist()]
        text_a, text_b = list(map(str, a)), list(map(str, b))
        groups = [f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}" for i, j, k, m in zip(group_a, group_a[1:], group_b, group_b[1:])]
        token_ends = np.concatenate([[0], np.cumsum(n_a)])
        ends = np.searchsorted(group_a[1:], token_ends, "right")
        numbers = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(ends), "n_links": np.diff(np.concatenate([[0], np.cumsum(overlaps)])[token_ends])}
        return np.array(whole, bool), numbers, [";".join(groups[i:j]) for i, j in zip(ends.tolist(), ends[1:].tolist())], links


@lru_cache(1)
def _pair(file_a: str, file_b: str) -> TokenizerPair:
    """The tokenizers that all tasks of a Python worker share."""
    return TokenizerPair(file_a, file_b)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of ``sizes`` values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)])])


def _align_blocks(file_a: str, file_b: str):
    """Blocks of documents with all that one text can tell, their different overlaps, and where each of these belongs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(file_a, file_b)
        for number, batch in enumerate(small_batches(batches, 1)):
            own, index = [PIECE.findall(" " + t) if t else [] for t in batch.column(1).to_pylist()], {}
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            codes = coded(list(chain.from_iterable(own)), index)
            # Common pieces get small numbers, which take little room.
            order = np.argsort(-np.bincount(codes, minlength=len(index)), kind="stable")
            codes, pieces = np.argsort(order).astype(np.int32)[codes], list(index)
            whole, numbers, groups, links = pair.align([pieces[i] for i in order.tolist()])

            kept = _sums(~whole[codes], sizes) == 0
            uses = np.bincount(codes[np.repeat(kept, sizes)], minlength=len(index))
            links, place = np.unique(links, return_inverse=True)
            counts = np.bincount(place, np.repeat(uses, numbers["n_links"]), len(links)).astype(np.int64)
            texts = [[groups[c] for c in run.tolist()] for run in np.split(codes, np.cumsum(sizes)[:-1])]
            docs = {"doc_id": batch.column(0)} | {name: _sums(values[codes], sizes) * kept for name, values in numbers.items()}
            docs["groups_sha256"] = pa.array([hashlib.sha256(";".join(t).encode()).hexdigest() if ok and t else "" for t, ok in zip(texts, kept)])
            rows = pa.StructArray.from_arrays([pa.array(v) for v in docs.values()], list(docs))
            yield pa.RecordBatch.from_pydict({
                "block": [block_number(number)], "docs": pa.ListArray.from_arrays([0, len(rows)], rows), "sizes": pa.array([(sizes * kept).tolist()], pa.list_(pa.int32())),
                "words": pa.ListArray.from_arrays([0, len(links)], pa.array(links)), "counts": pa.ListArray.from_arrays([0, len(links)], pa.array(counts)),
                **{name: pa.array([zlib.compress(values.astype(np.int32).tobytes(), 1)]) for name, values in (
                    ("codes", codes[np.repeat(kept, sizes)]), ("n_links", numbers["n_links"]), ("places", place))}})

    return run


def _add_strength(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the blocks, with what the whole corpus tells about its overlaps."""
    for batch in batches:
        for docs, sizes, found, *packed in zip(*(batch.column(i) for i in range(6))):
            codes, n_links, places = (np.frombuffer(zlib.decompress(p.as_py()), np.int32) for p in packed)
            totals = []
            for field in (1, 2):
                values = np.zeros(int(places.max(initial=-1)) + 1, np.int64)
                if found.is_valid:
                    values[found.values.field(0).to_numpy()] = found.values.field(field).to_numpy()
                totals.append(_sums(_sums(values[places], n_links)[codes], sizes.values.to_numpy()))
            rows = docs.values
            doc = dict(zip((f.name for f in rows.type), rows.flatten()))
            yield pa.RecordBatch.from_pydict({name: doc[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                                             | {"n_best": totals[0], "count_sum": totals[1], "groups_sha256": doc["groups_sha256"]})


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Token groups, overlaps and their strength for each row of ``docs (doc_id, text)``.

    The count of a pair of ids is the number of overlaps between their tokens in all texts.
    ``n_best`` are the overlaps whose count is the highest that the id of ``b`` has, and
    ``count_sum`` is the sum over all overlaps.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "aligned-tokens")
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _align_blocks(file_a, file_b), "block long, docs array<struct<doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string>>, "
        "sizes array<int>, words array<long>, counts array<long>, codes binary, n_links binary, places binary").write.parquet(path))
    blocks = spark.read.parquet(path)
    counts = (blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("count"))
              .withColumn("id_b", F.col("word").bitwiseAND(F.lit((1 << 32) - 1))))
    # An id of b meets at most as many ids as the other vocabulary has.
    best = F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
    strength = counts.select("word", F.when(best, 1).otherwise(0).cast("long").alias("best"), "count")
    return with_word_values(blocks, strength, ["word"]).select("docs", "sizes", "found", "codes", "n_links", "places").mapInArrow(
        _add_strength, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer line up in every document."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, tables_dir, "documents").select("doc_id", "text"), *files)
