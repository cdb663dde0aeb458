"""Identify the language of a text with a small convolutional network over bytes.

Filters of widths 2, 3 and 4 slide over windows of fixed length; the largest
response of each filter goes into a softmax layer.  The network is trained in
numpy on two windows from each of at most ``SAMPLE_ROWS`` labelled documents, drawn
so that every language gets an equal share, or all it has if that is less.  Every
text is then cut into windows, all of them are classified in batches, and the
windows vote with their letters.

A filter is a sum of one weight per byte in it, so two neighbouring bytes are
looked up at once in a table of summed weights.

Defined cases: a text without letters, or null, has language ``und`` and score
0; so has every text if there is nothing to learn from; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texthash import small_batches, text_bytes
from loglens.sources.tables import read_table

SAMPLE_ROWS = 6_000
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
SYMBOLS = 128
STEPS, BATCH, RATE = 900, 64, 0.01
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Bytes as 128 symbols: 0 for ASCII other than letters, then letters without case, then bytes of other characters."""
    table = np.zeros(256, np.int32)
    for first in (65, 97):
        table[first:first + 26] = np.arange(1, 27)
    table[128:192] = 27 + np.arange(64)
    table[192:256] = 91 + np.arange(64) % 37
    return table


SYMBOL = _symbols()


def encode(data: np.ndarray) -> np.ndarray:
    """Symbols of UTF-8 bytes; Latin letters with accents lose their case too."""
    out = SYMBOL[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    out[capital] = SYMBOL[data[capital] + 32]
    return out


@dataclass
class ByteNet:
    """``filters[width][place, symbol, filter]``, the softmax layer and the language names."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each window."""
        pairs = windows[:, :-1] * SYMBOLS + windows[:, 1:]
        found = []
        for width, w in self.filters.items():
            n = windows.shape[1] - width + 1
            both = (w[0][:, None] + w[1][None]).reshape(-1, FILTERS)
            response = both[pairs[:, :n]]
            if width == 3:
                response += w[2][windows[:, 2:]]
            elif width == 4:
                response += (w[2][:, None] + w[3][None]).reshape(-1, FILTERS)[pairs[:, 2:2 + n]]
            found.append(response.max(1))
        return np.maximum(np.concatenate(found, 1), 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.pooled(windows) @ self.layer + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def cut(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each padded, and the text that each is from."""
    counts = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    places = start[:, None] + np.arange(WINDOW)
    return np.where(places < bounds[text + 1][:, None], np.append(symbols, np.zeros(WINDOW, np.int32))[np.minimum(places, len(symbols))], 0), text


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNet:
    """Stochastic gradient descent with Adam steps on the cross-entropy of single windows."""
    rng = np.random.default_rng(seed)
    net = ByteNet(languages, {w: rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS},
                  rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [*net.filters.values(), net.layer, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(windows), BATCH)
        x, wanted = windows[chosen], labels[chosen]
        pooled, places = [], []
        for width, w in net.filters.items():
            n = x.shape[1] - width + 1
            response = sum(w[k][x[:, k:k + n]] for k in range(width))
            places.append(response.argmax(1))
            pooled.append(response.max(1))
        active = np.maximum(np.concatenate(pooled, 1), 0)
        scores = active @ net.layer + net.bias
        error = np.exp(scores - scores.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(BATCH), wanted] -= 1
        error /= BATCH
        back = (error @ net.layer.T) * (active > 0)
        slopes = []
        for i, (width, w) in enumerate(net.filters.items()):
            slope = np.zeros_like(w)
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(width):
                np.add.at(slope[k], (np.take_along_axis(x, places[i] + k, 1), np.arange(FILTERS)[None]), own)
            slopes.append(slope)
        slopes += [active.T @ error, error.sum(0)]
        rate = RATE * (1 - step / (STEPS + 1))
        for w, m, s, g in zip(weights, mean, square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return net


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNet | None:
    """Learn from ``docs (doc_id, text, lang)``: two windows of each sampled document, at places given by its hash.

    Languages take turns in giving a document, so that a rare one is learned at any size
    of the table.  Of a common one only documents with small hashes are looked at: about
    twice as many as the whole sample can take.
    """
    size = F.greatest(F.length("text") - WINDOW, F.lit(1))
    piece = lambda seed: F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), size) + 1).cast("int"), F.lit(WINDOW))
    labelled = docs.where(r"lang is not null and text rlike '\\p{L}'").select("doc_id", "lang", "text")
    # One row for each language with more than 2 * sample_rows documents, so few enough to broadcast; texts stay where they are read.
    common = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > 2 * sample_rows)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    pieces = (labelled.join(F.broadcast(common), "lang", "left").where(place / float(1 << 63) * F.coalesce("documents", F.lit(0)) <= 2 * sample_rows)
              .select("lang", place.alias("place"), piece(1).alias("a"), piece(2).alias("b")))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place", "a"))
    rows = pieces.withColumn("turn", turn).where(F.col("turn") <= sample_rows).orderBy("turn", "place", "lang").limit(sample_rows).toPandas()
    if not len(rows):
        return None
    languages = sorted(rows["lang"].unique())
    data, bounds = text_bytes(pa.array([*rows["a"], *rows["b"]], pa.string()))
    windows, text = cut(encode(data), bounds)
    labels = np.searchsorted(languages, np.tile(rows["lang"].to_numpy(str), 2))[text]
    lettered = (windows > 0).sum(1) >= 8
    if lettered.any():
        windows, labels = windows[lettered], labels[lettered]
    return train(windows, labels, languages)


def _classify(net: ByteNet):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, 1 << 21):
            data, bounds = text_bytes(batch.column(0))
            votes = np.zeros((batch.num_rows, len(net.languages)))
            symbols = encode(data) if len(data) else np.zeros(0, np.int32)
            windows, text = cut(symbols, bounds)
            for first in range(0, len(windows), 512):
                part = windows[first:first + 512]
                np.add.at(votes, text[first:first + 512], net.probabilities(part) * ((part > 0).sum(1, keepdims=True) + 1e-3))
            total = votes.sum(1)
            best = votes.argmax(1)
            score = votes.max(1) / np.where(total > 0, total, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.asarray(net.languages, object)[best], pa.string()), pa.array(score)],
                                             names=[*batch.schema.names[1:], "lang_pred", "score"])

    return run


def identify(docs: DataFrame, net: ByteNet | None, text: Column, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` in ``row``, with ``lang_pred`` and the share of votes it won as ``score``."""
    rows = docs.select(text.alias("text"), F.struct(*keep).alias("row"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if net is None:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double")
    found = rows.mapInArrow(_classify(net), schema)
    return found.select("row", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from a network that has not seen the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = fit(docs.where(~held))
    found = identify(docs.select("doc_id", held.alias("held_out"), "text"), net, F.col("text"), "doc_id", "held_out")
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
