"""Find toxic passages and score documents by them.

Words get log-odds of toxic against clean documents, with a Dirichlet prior in
proportion to their overall frequency, so that rare words need evidence.  A word
counts once per different word that follows it, so copied text counts once.  Beginnings
of words are counted like words, to know inflected forms not seen in training.  Words
that are surely toxic form a lexicon; every other word counts slightly against.
A linear scan finds all maximal-scoring segments of a text: its toxic passages.

Long texts reach a high score by chance more easily.  The score of a passage is
therefore set against the extreme-value law for the best segment of a clean text
of that length, and a logistic fit turns what is left into a probability.

The model learns from at most ``SAMPLE_ROWS`` labelled documents and keeps every word
that is surely toxic in them.  All documents are scored whole.

Defined cases: null and empty texts have no passages and get the score of such
texts; documents with several labels count once for each; without labels every
score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

SAMPLE_ROWS = 20_000
# The prior's weight in words, and the least weight that it gives a word.
PRIOR_WORDS, LEAST_PRIOR = 1_000.0, 0.5
# A lexicon word's log-odds, in standard deviations and as such.
SURE_Z, LEAST_ODDS = 3.3, 2.0
STEM = 4
# Share of lexicon words inside a toxic passage.
DENSITY = 0.05
WORD = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<first:int,last:int,score:double>>"


@dataclass
class ToxicModel:
    """Word scores, the score of any other word, the decay of chance scores and the logistic fit."""

    words: dict[str, float] = field(default_factory=dict)
    other: float = -DENSITY
    decay: float = 1.0
    slope: float = 0.0
    offset: float = -math.inf


def segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence that scores ``other`` except at ``places``: first, last, score.

    The list of candidates keeps the running total before and after each; a new
    candidate is merged back while that makes it larger.  Each has a link to the
    nearest earlier one that starts from a lower total, so none is passed twice.
    """
    kept: list[tuple[int, int, float, float]] = []
    lower: list[int] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total += other * (place - last - 1)
        now = (place, place, total, total + score)
        total, last = total + score, place
        i = len(kept) - 1
        while True:
            while i >= 0 and kept[i][2] >= now[2]:
                i = lower[i]
            if i < 0 or kept[i][3] >= now[3]:
                break
            now = (kept[i][0], now[1], kept[i][2], now[3])
            before = lower[i]
            del kept[i:], lower[i:]
            i = before
        kept.append(now)
        lower.append(i)
    return [(first, end, right - left) for first, end, left, right in kept]


def _score_texts(model: ToxicModel):
    words, other = model.words, model.other

    def surplus(score: float, n: int) -> float:
        return model.decay * score - math.log(n)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            best, passages = [], []
            for text in batch:
                said = WORD.findall(text.lower()) if text else []
                hits = [(i, words.get(w) or words[w[:STEM] + "*"]) for i, w in enumerate(said) if w in words or w[:STEM] + "*" in words]
                found = segments([i for i, _ in hits], [s for _, s in hits], other) if hits else []
                n = max(len(said), 1)
                # A segment counts by its surplus over the best one that chance gives a clean text of this length.
                best.append(math.log1p(sum(float(np.logaddexp(0, surplus(s, n))) for *_, s in found)))
                passages.append([{"first": a, "last": b, "score": s} for a, b, s in found if surplus(s, n) > 0])
            yield pd.DataFrame({"surplus": np.asarray(best, float), "passages": passages})

    return F.pandas_udf(run, f"surplus double, passages {PASSAGES}")


def _chance_decay(rates: np.ndarray, scores: np.ndarray, other: float) -> float:
    """The positive root of ``E[exp(decay * score)] = 1`` for clean text."""
    low, high = 1e-6, 50.0
    excess = lambda d: float((rates * np.exp(np.minimum(d * scores, 500))).sum() + (1 - rates.sum()) * math.exp(d * other) - 1)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic fit."""
    points, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + 1e-3 * np.eye(2), points.T @ (y - p) - 1e-3 * w)
        w = w + step
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``."""
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    words = sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}]+").alias("words"))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.hash(F.get("words", i + 1)).alias("next")))
    stems = F.transform(pairs, lambda p: F.struct(F.concat(F.substring(p["word"], 1, STEM), F.lit("*")).alias("word"), p["next"].alias("next")))
    uses = words.select("toxic", F.explode(F.concat(pairs, stems)).alias("use")).where("use.word not in ('', '*')").distinct()
    counts = uses.groupBy("use.word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).persist()
    bad, good = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    if not bad or not good:
        counts.unpersist()
        sample.unpersist()
        return ToxicModel()
    prior = LEAST_PRIOR + PRIOR_WORDS * (F.col("bad") + F.col("good")) / (bad + good)
    odds = lambda n, total: F.log((F.col(n) + prior) / (total + PRIOR_WORDS - F.col(n) - prior))
    spread = F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior))
    lexicon = (counts.withColumn("odds", odds("bad", bad) - odds("good", good))
               .where((F.col("odds") / spread >= SURE_Z) & (F.col("odds") >= LEAST_ODDS))
               .orderBy("word").toPandas())
    counts.unpersist()
    model = ToxicModel(dict(zip(lexicon["word"], lexicon["odds"])))
    if len(lexicon):
        model.decay = _chance_decay(lexicon["good"].to_numpy(float) / good, lexicon["odds"].to_numpy(float), model.other)
    seen = sample.select("toxic", _score_texts(model)("text").surplus.alias("surplus")).toPandas()
    sample.unpersist()
    model.slope, model.offset = _logistic(seen["surplus"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicModel, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) with ``score``, the chance that it is toxic, and its toxic ``passages`` by word number."""
    found = docs.select(F.struct("*").alias("row")).withColumn("found", _score_texts(model)(F.col(f"row.{text}")))
    chance = F.lit(0.0) if model.offset == -math.inf else 1 / (1 + F.exp(-(F.col("found.surplus") * model.slope + model.offset)))
    return found.select("row", chance.alias("score"), "found.passages")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, from a model that has not seen the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return score(docs, model).select("row.doc_id", held_out(F.col("row.doc_id"), 5, 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
