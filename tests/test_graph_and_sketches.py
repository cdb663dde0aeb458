"""Iterative and approximate operators against brute-force versions."""

from collections import Counter

import numpy as np
import pytest

from tables import duck_rows
from loglens.operators.topk import approx_top_k
from loglens.operators.pagerank import pagerank
from loglens.plans import graph, hotspots, weblog, words


def brute_pagerank(edges, damping=0.85, iters=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    for j in range(n):
        if out[j]:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        d = r[out == 0].sum()
        r = (1 - damping) / n + damping * (m @ r + d / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_iteration(spark):
    # A small made-up graph with a dangling node, a self loop and repeated edges.
    edges = [("a", "b", 1), ("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "d", 1), ("e", "e", 1), ("e", "a", 3)]
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_click_path_rank_on_small_tables(spark, small_dir):
    edges = [tuple(r) for r in graph.click_edges(spark.read.parquet(f"{small_dir}/access_log.parquet")).collect()]
    got = {r["page"]: r["rank"] for r in graph.click_path_rank(spark, small_dir).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)


def test_approximate_top_keys_error_bound(spark):
    # Made-up skewed keys: a few heavy ones and a long tail.
    keys = ["h1"] * 500 + ["h2"] * 300 + ["h3"] * 120 + [f"t{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(4)
    est = approx_top_k(df, "k", 3, 0.01).collect()
    assert [r["k"] for r in est] == ["h1", "h2", "h3"]
    exact = Counter(keys)
    assert all(abs(r["cnt"] - exact[r["k"]]) <= 0.01 * len(keys) for r in est)


def test_approx_top_urls_bounds(spark, sf_dir):
    exact = duck_rows(sf_dir, weblog.URL_VISITORS_SQL)
    counts = sorted((v for _, v, _ in exact), reverse=True)
    total = sum(counts)
    c5 = counts[4] if len(counts) >= 5 else 0
    exact_by_url = {u: v for u, v, _ in exact}
    got = weblog.approx_top_urls(spark, sf_dir).collect()
    assert len(got) <= 5
    for r in got:
        assert abs(r["cnt"] - exact_by_url[r["url"]]) <= 0.01 * total
        assert exact_by_url[r["url"]] >= c5 - 0.02 * total
    urls = {r["url"] for r in got}
    for u, v in exact_by_url.items():
        if v > c5 + 0.02 * total:
            assert u in urls


def test_approx_word_top_k_bounds(spark, sf_dir):
    exact = dict(duck_rows(sf_dir, words.WORD_COUNT_SQL))
    counts = sorted(exact.values(), reverse=True)
    total = sum(counts)
    c20 = counts[19] if len(counts) >= 20 else 0
    got = words.approx_word_top_k(spark, sf_dir).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r["cnt"] - exact[r["word"]]) <= 0.001 * total
        assert exact[r["word"]] >= c20 - 0.002 * total
    found = {r["word"] for r in got}
    for w, v in exact.items():
        if v > c20 + 0.002 * total:
            assert w in found


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    uv = duck_rows(sf_dir, weblog.UNIQUE_VISITORS_SQL)[0][0]
    est = weblog.approx_unique_visitors(spark, sf_dir).first()["uv_estimate"]
    assert abs(est - uv) <= 0.05 * uv
    daily = dict(duck_rows(sf_dir, weblog.UNIQUE_VISITORS_DAILY_SQL))
    for r in weblog.approx_visitors_daily(spark, sf_dir).collect():
        assert abs(r["visitors_estimate"] - daily[r["day"]]) <= 0.05 * daily[r["day"]]
    assert {r["day"] for r in weblog.approx_visitors_daily(spark, sf_dir).collect()} == set(daily)
    words_exact = duck_rows(sf_dir, words.DISTINCT_WORDS_SQL)[0][0]
    w_est = words.approx_distinct_words(spark, sf_dir).first()["words_estimate"]
    assert abs(w_est - words_exact) <= 0.05 * words_exact


def test_approx_hotspot_visitors(spark, sf_dir):
    exact = {(a, b): c for a, b, c in duck_rows(sf_dir, hotspots.HOTSPOT_VISITORS_SQL)}
    got = {(r["longitude"], r["latitude"]): r["visitors_estimate"]
           for r in hotspots.approx_hotspot_visitors(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.99 * len(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.15 * v, 1)
