"""Mined phrases against plain counting of every word sequence."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import phrases

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def brute(docs, min_count):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if own[p[i:i + k]] == a}
        for p, a in often.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.add((lang, " ".join(p), a, left, right, n[lang], score))
    return rows


def test_phrases_match_plain_counting(spark):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(["New ", "york ", "the ", "de ", "É ", ". ", "\t", "new york city ", "x\x0by ", "the\n"], 400)) for _ in range(6)]
    rows = [(t, lang) for t in texts for lang in ("en", None, "und")] + [(None, "en"), ("", None), (texts[0], "en"), ("rare words only", "fr")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "text string, lang string, word string").repartition(3)
    got = {tuple(r) for r in phrases.collocations(docs, min_count=5).select("lang", "phrase", "a", "l", "r", "n", "score").collect()}
    want = brute(rows, 5)
    assert got == want and len(want) > 50


def test_words_are_counted_and_numbered_without_a_join(spark, monkeypatch):
    docs = spark.createDataFrame([("a b c a b", "en"), ("a b x", "en"), ("a a", None), ("a c", "fr")] * 30, "text string, lang string").repartition(4)
    keys, join = [], type(docs).join
    monkeypatch.setattr(type(docs), "join", lambda self, other, on=None, how=None: keys.append(on) or join(self, other, on, how))
    monkeypatch.setattr(phrases, "TABLE_WORDS", 1)
    rows = phrases.count_phrases(docs, min_count=31)[0].collect()
    assert {(r.lang, bytes(r.word), r.f) for r in rows} == {("en", b"a", 90), ("en", b"b", 90), ("und", b"a", 60)}
    assert len({r.id for r in rows}) == len(rows) == 3 and min(r.id for r in rows) > 0
    assert not any("word" in on for on in keys)


def test_without_texts_there_are_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_filters_keep_keys_and_counts():
    rng = np.random.default_rng(0)
    for largest, n_words in itertools.product((1, 3, 14_000, (1 << 25) - 1), (2, 3, 4, 5)):
        layout = phrases.Layout(largest, n_words)
        ids = rng.integers(0, largest, (n_words, 3000), dtype=np.uint64, endpoint=True)
        halves = [layout.put(own, slot) for slot, own in enumerate(ids)]
        keys = [np.bitwise_or.reduce([h[i] for h in halves]) for i in (0, 1)]
        high, low, counts = phrases._summed(*layout.permute(*keys), rng.integers(1, 600, 3000))
        for range_bits in (0, min(3, layout.high)):
            parts = [phrases.read_filter(layout, n, d) for n, d in phrases.write_filter(layout, high, low, counts, range_bits)]
            for got, want in zip(map(np.concatenate, zip(*parts)), (high, low, counts)):
                assert (got == want).all()
        high, low = layout.restore(high, low)
        got = np.stack([layout.take(high, low, slot) for slot in range(n_words)], axis=1)
        assert {tuple(r) for r in got.tolist()} == {tuple(r) for r in ids.T.tolist()}


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.sql("SELECT 900000000001L a, 29999999999999L n, 1000000000003L l, 900000000007L r").select(F.expr(phrases.SCORE)).first()
    assert row[0] == 1000 * 900000000001 * 29999999999999 // (1000000000003 * 900000000007)
