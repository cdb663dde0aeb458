"""Turn documents into files of token ids that training jobs can read at any position.

Documents are written in the order of their ids, each closed by an end id.  Ids are
packed by patched frame of reference: each block of 256 ids stores its smallest id, and
the distances from it in as many bits as nearly all of them need.  The few larger
distances keep their upper bits in an exception list.  An index holds where each block
starts, so that ids can be read from anywhere without unpacking what comes before.

A file begins with a line of text: the word ``ids1``, the partition and the number
within it that give its place in the order, its documents, and its ids.  Arrays follow
in little-endian order as listed in ``SECTIONS``, and a line feed ends the file.

Texts are cut at blanks before they are encoded, and each distinct word is encoded once.
This holds for tokenizers that lower the case, split texts into runs of letters and of
other signs, and mark the end of each run.

Defined cases: a null text is empty and has the end id alone; documents without an id
come first; those that share an id follow each other in the order of a text hash; an
empty table gives no ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.textblocks import coded
from loglens.llm.texthash import small_batches
from loglens.session import run_dir
from loglens.sources.tables import read_table

END_ID = 1
BLOCK = 256
# This part of a block's distances fits the width of the block.
FITTING = 0.98
FILE_IDS = 1 << 23
HEADER = 64
BLOCKS_AT_ONCE = 1 << 12
# Words whose ids a worker remembers, and those that the tokenizer gets at once.
WORDS_HELD = 1 << 20
WORDS_AT_ONCE = 1 << 12
WORD_END = "</w>"
# A sign that closes a word and stands before a blank is a word of its own to the tokenizer.
LAST_SIGN = re.compile("(?<=[a-z])([.,;:!?])(?=[ \n])")
# The arrays of a file and their types, in order: documents first, then blocks, exceptions and packed bits.
SECTIONS = {"doc": "<i8", "has_id": "u1", "doc_end": "<u8", "lowest": "<u4", "width": "u1", "start": "<u8", "exceptions_end": "<u8",
            "exception_place": "u1", "exception_bits": "<u4", "packed": "<u8"}


def _pack(distances: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 numbers as rows of ``4 * width`` words: four runs of 64 numbers, each ``width`` words long."""
    values = distances.astype(np.uint64).reshape(-1, 4, 64) & np.uint64((1 << width) - 1)
    out = np.zeros((len(values), 4, width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, :, word] |= values[:, :, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, :, word + 1] |= values[:, :, i] >> np.uint64(64 - shift)
    return out.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(-1, 4, width)
    out = np.zeros((len(words), 4, 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, :, i] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, :, i] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << width) - 1)).reshape(len(words), -1)


def _pack_blocks(blocks: np.ndarray) -> dict[str, np.ndarray]:
    lowest = blocks.min(axis=1)
    distances = blocks - lowest[:, None]
    place = int(np.ceil(FITTING * BLOCK)) - 1
    width = np.frexp(np.partition(distances, place, axis=1)[:, place].astype(np.float64))[1].astype(np.uint8)
    start = np.concatenate([[0], np.cumsum(4 * width.astype(np.int64))])
    packed = np.zeros(start[-1], np.uint64)
    for bits in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == bits)
        packed[start[own][:, None] + np.arange(4 * bits)] = _pack(distances[own], bits)
    upper = distances.astype(np.uint64) >> width[:, None].astype(np.uint64)
    row, column = np.nonzero(upper)
    return {"lowest": lowest, "width": width, "exceptions": np.bincount(row, minlength=len(blocks)),
            "exception_place": column.astype(np.uint8), "exception_bits": upper[row, column], "packed": packed}


def pack_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The block arrays of a file for ``ids``."""
    blocks = np.concatenate([ids, ids[-1:].repeat(-len(ids) % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    parts = [_pack_blocks(blocks[i:i + BLOCKS_AT_ONCE]) for i in range(0, max(len(blocks), 1), BLOCKS_AT_ONCE)]
    arrays = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    return arrays | {"start": np.concatenate([[0], np.cumsum(4 * arrays["width"].astype(np.int64))]), "exceptions_end": np.cumsum(arrays["exceptions"])}


class IdFile:
    """The ids of one file, read from its bytes."""

    def __init__(self, data: bytes):
        _, self.partition, self.number, n_docs, self.n_ids = (int(x) if x.isdigit() else x for x in data[:HEADER].split())
        n_blocks, at = -(-self.n_ids // BLOCK), HEADER
        sizes = dict.fromkeys(("doc", "has_id", "doc_end"), n_docs) | dict.fromkeys(("lowest", "width", "exceptions_end"), n_blocks) | {"start": n_blocks + 1}
        self.part = {}
        for name, kind in SECTIONS.items():
            if name == "exception_place":
                sizes |= dict.fromkeys(("exception_place", "exception_bits"), int(self.part["exceptions_end"][-1]) if n_blocks else 0)
                sizes["packed"] = int(self.part["start"][-1])
            self.part[name] = np.frombuffer(data, kind, sizes[name], at)
            at += self.part[name].nbytes

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last - 1`` of the file, from their own blocks alone."""
        if last <= first:
            return np.zeros(0, np.uint32)
        low, high = first // BLOCK, -(-last // BLOCK)
        width, start, ends = self.part["width"][low:high], self.part["start"][low:high].astype(np.int64), self.part["exceptions_end"]
        out = np.zeros((high - low, BLOCK), np.uint64)
        for bits in np.unique(width[width > 0]).tolist():
            own = np.flatnonzero(width == bits)
            out[own] = _unpack(self.part["packed"][start[own][:, None] + np.arange(4 * bits)], bits)
        before = int(ends[low - 1]) if low else 0
        larger = slice(before, int(ends[high - 1]))
        row = np.searchsorted(ends[low:high], np.arange(larger.start, larger.stop), "right")
        out[row, self.part["exception_place"][larger]] |= self.part["exception_bits"][larger].astype(np.uint64) << width[row].astype(np.uint64)
        out += self.part["lowest"][low:high, None]
        return out.reshape(-1)[first - low * BLOCK:last - low * BLOCK].astype(np.uint32)


class WordEncoder:
    """Ids of texts from a tokenizer that encodes words one by one and marks their ends; each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.index, self.ids, self.start, self.length = {}, np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, words: list[str], letters: bool) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of ``words`` and how many each has.  Words of ``letters`` alone have one end each, so they are encoded as one text."""
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return [ids], np.diff(ends, prepend=0)
        new = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return [np.fromiter(chain.from_iterable(new), np.uint32)], np.fromiter(map(len, new), np.int64, len(new))

    def _learn(self, words: list[str]) -> None:
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        ids, lengths, order = [self.ids], [], []
        for letters in (True, False):
            own = np.flatnonzero(plain == letters)
            for i in range(0, len(own), WORDS_AT_ONCE):
                more, sizes = self._encode([words[j] for j in own[i:i + WORDS_AT_ONCE].tolist()], letters)
                ids += more
                lengths.append(sizes)
            order.append(own)
        order, lengths = np.argsort(np.concatenate(order)), np.concatenate([np.zeros(0, np.int64), *lengths])
        self.start = np.concatenate([self.start, (len(self.ids) + np.cumsum(lengths) - lengths)[order]])
        self.length = np.concatenate([self.length, lengths[order]])
        self.ids = np.concatenate(ids)

    def __call__(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``end_id``, and where each text ends."""
        if len(self.index) > WORDS_HELD:
            self._forget()
        words = [LAST_SIGN.sub(r" \1", t.lower() if t.isascii() and "<|" not in t else t).replace("\n", " ").split(" ") for t in texts]
        sizes, known = np.fromiter(map(len, words), np.int64, len(words)), len(self.index)
        codes = coded(list(chain.from_iterable(words)), self.index)
        self._learn(list(islice(self.index, known, None)))

        lengths = self.length[codes]
        total = np.concatenate([[0], np.cumsum(lengths)])
        # Every id of a text moves by one place for each end id before it.
        text_ends = total[np.cumsum(sizes)] + np.arange(1, len(texts) + 1)
        out = np.full(int(total[-1]) + len(texts), end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[text_ends - 1] = False
        out[inside] = self.ids[np.repeat(self.start[codes] - total[:-1], lengths) + np.arange(total[-1])]
        return out, text_ends


@lru_cache(1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(tokenizer_file)


def _file_bytes(number: int, docs: list[int | None], sizes: list[np.ndarray], ids: list[np.ndarray]) -> bytes:
    ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
    parts = {"doc": [d or 0 for d in docs], "has_id": [d is not None for d in docs], "doc_end": ends} | pack_ids(ids)
    header = f"ids1 {TaskContext.get().partitionId()} {number} {len(docs)} {len(ids)}".ljust(HEADER - 1) + "\n"
    return header.encode() + b"".join(np.asarray(parts[name]).astype(kind).tobytes() for name, kind in SECTIONS.items())


def _encode(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        number, docs, sizes, ids = 0, [], [], []
        for batch in small_batches(batches, 1):
            more, ends = encode(batch.column(1).to_pylist(), end_id)
            docs += batch.column(0).to_pylist()
            sizes.append(np.diff(ends, prepend=0))
            ids.append(more)
            if sum(map(len, ids)) >= FILE_IDS:
                yield pa.RecordBatch.from_pydict({"file": [_file_bytes(number, docs, sizes, ids)]})
                number, docs, sizes, ids = number + 1, [], [], []
        if docs:
            yield pa.RecordBatch.from_pydict({"file": [_file_bytes(number, docs, sizes, ids)]})

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs (doc_id, text)`` to new files in ``path``."""
    text = F.coalesce("text", F.lit(""))
    ordered = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("digest"))
               .repartitionByRange("doc_id", "digest").sortWithinPartitions("doc_id", "digest"))
    files = ordered.select("doc_id", "text").mapInArrow(_encode(tokenizer_file, end_id), "file binary")
    # The text writer stores a row's bytes as they are and adds a line feed.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A worker that has encoded texts needs the words that it remembers no more.
    _encoder.cache_clear()
    for batch in batches:
        for data in batch.column(0):
            file = IdFile(data.as_py())
            ends = file.part["doc_end"].astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            sums = []
            # Only the ids of some documents are unpacked at a time.
            for own in np.split(np.stack([starts, ends], axis=1), np.flatnonzero(np.diff(starts // (BLOCK * BLOCKS_AT_ONCE))) + 1):
                low, high = int(own[0, 0]), int(own[-1, 1])
                ids = memoryview(file.ids(low, high).astype("<u4").tobytes())
                sums += [zlib.crc32(ids[4 * a:4 * b]) for a, b in (own - low).tolist()]
            yield pa.RecordBatch.from_pydict({
                "partition": np.full(len(ends), file.partition, np.int32), "number": np.full(len(ends), file.number, np.int32),
                "doc_id": pa.array(file.part["doc"], mask=file.part["has_id"] == 0), "first": starts, "n_tokens": ends - starts,
                "ids_crc32": pa.array(sums, pa.int64())})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files at ``path``; ``start`` counts all ids before it."""
    files = spark.read.format("binaryFile").load(path)
    header = F.split(F.decode(F.substring("content", 1, HEADER), "UTF-8"), " +")
    sizes = files.select(*[F.get(header, F.lit(i)).cast("long").alias(c) for i, c in ((1, "partition"), (2, "number"), (4, "n"))])
    # One row for each file.
    before = F.sum("n").over(Window.orderBy("partition", "number")) - F.col("n")
    docs = files.select("content").mapInArrow(_read_documents, "partition int, number int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return (docs.join(sizes.select("partition", "number", before.alias("before")), ["partition", "number"])
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the files that training would read."""
    path = run_dir(spark, "token-ids")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path, tokenizer)
    return read_documents(spark, path)
