"""Traffic, search and word reports against plain Python over the same tables."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens.operators.near_texts import near_texts
from loglens.plans import clicks, templates, traffic, weblog, words
from tables import assert_same_rows, duck, duck_rows, spark_rows


def number(ip):
    parts = ip.split(".")
    if len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts):
        return sum(int(p) << shift for p, shift in zip(parts, (24, 16, 8, 0)))


def heavy(addresses):
    total, own, rows = len(addresses), Counter(addresses), set()
    everything = Counter(own)
    for bits in range(32, 7, -1):
        inside, whole = Counter(), Counter()
        for a, n in own.items():
            inside[a >> (32 - bits)] += n
        for a, n in everything.items():
            whole[a >> (32 - bits)] += n
        for net, n in inside.items():
            if n * 100 >= total:
                low = net << (32 - bits)
                rows.add((f"{low >> 24}.{low >> 16 & 255}.{low >> 8 & 255}.{low & 255}/{bits}", whole[net], n))
                own = Counter({a: c for a, c in own.items() if a >> (32 - bits) != net})
    return rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_heavy_networks_match_plain_counting(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = [line for line, in duck(tables_dir).sql("SELECT line FROM access_log").fetchall()]
    addresses = [n for n in (number(line.split(" ")[0]) for line in lines) if n is not None]
    got = spark_rows(traffic.network_heavy_hitters(spark, tables_dir))
    assert set(got) == heavy(addresses) and len(got) == len(set(got)) > 0
    assert sum(r[2] for r in got) <= len(addresses)


def test_heavy_networks_of_made_up_addresses(spark):
    spread = [(10 << 24) + i * 65537 for i in range(200)] + [(1 << 31) + i for i in range(90)] + [(1 << 32) - 1] * 7 + [0]
    table = lambda rows: spark.createDataFrame([(a, "x") for a in rows], "ip_num long, n string")
    assert set(spark_rows(traffic.heavy_networks(table([*spread, None])))) == heavy(spread)
    assert traffic.heavy_networks(table([])).collect() == []


def test_visitor_summaries_are_close_to_exact_counts(spark, sf_dir):
    days = defaultdict(lambda: defaultdict(set))
    for line, in duck(sf_dir).sql("SELECT line FROM http_log").fetchall():
        f = line.split("|")
        if len(f) > 2 and f[2] and len(f[0]) == 14 and f[0].isdigit() and number(f[1]) is not None:
            for site in ("", f[2]):
                days[site][f"{f[0][:4]}-{f[0][4:6]}-{f[0][6:8]}"].add(number(f[1]))
    rows = spark_rows(traffic.visitor_sketches(spark, sf_dir))
    got = {r[:3]: r[3:] for r in rows}
    assert len(got) == len(rows) == sum(len(d) * (len(d) + 1) // 2 for d in days.values())
    for (site, first, last), (visitors, common) in got.items():
        own = days[site]
        exact = len(set().union(*(v for d, v in own.items() if first <= d <= last)))
        assert abs(visitors - exact) <= max(1, 0.05 * exact)
        assert abs(common - len(own[first] & own[last])) <= max(1, 0.05 * len(own[first] | own[last]))


def test_unusual_hours_match_plain_medians(spark):
    rows = [(f"2024-03-{d:02d} {h:02d}", 100 * d + 7 * h + (5000 if (d, h) == (5, 3) else d * h % 11)) for d in (4, 5, 7) for h in range(24) if (d, h) not in ((4, 0), (5, 9), (7, 23))]
    views = dict(rows)
    hours = [f"2024-03-{d:02d} {h:02d}" for d in (4, 5, 7) for h in range(24)][1:-1]
    level = {d: statistics.median(views.get(h, 0) for h in hours if h[:10] == d) for d in {h[:10] for h in hours}}
    season = {c: statistics.median(views.get(h, 0) - level[h[:10]] for h in hours if h[11:] == c) for c in {h[11:] for h in hours}}
    off = {h: views.get(h, 0) - level[h[:10]] - season[h[11:]] for h in hours}
    middle = statistics.median(map(abs, off.values()))
    want = {(h, views.get(h, 0), level[h[:10]] + season[h[11:]], abs(off[h]) > 5 * middle) for h in hours}
    got = spark_rows(traffic.unusual_hours(spark.createDataFrame(rows, "hour string, views long")))
    assert set(got) == want and len(got) == len(want) and any(r[3] for r in want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_texts_finds_all_pairs(spark):
    long = "a very long search term with é and 日本, 40 signs"
    texts = {"", "a", "ab", "ba", "abc", "abcd", "bcd", "é", "shoes", "shoe", "hsoes", "sho es", "red shoes for the winter", "red shoes for he winter", "red shoe for he winter",
             "xed shoes for the winterx", "ed shoes for the winter", long, long[1:], long[2:], long + "zz", "zz" + long, long.replace("long", "lng"), long[:20] + long[22:], long[::-1]}
    found = near_texts(spark.createDataFrame([(t,) for t in texts], "t string"), spark.createDataFrame([(t,) for t in texts], "other string"), "t", "other")
    want = {(a, b, edits(a, b)) for a, b in ((x, y) for p in combinations(texts, 2) for x, y in (p, p[::-1])) if edits(a, b) <= 2}
    assert Counter(tuple(r) for r in found.collect()) == Counter(want)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_misspelt_searches_match_all_pairs(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    terms = {r.term: r.searches for r in clicks.search_terms(spark, tables_dir).collect()}
    want = set()
    for t, n in terms.items():
        near = [(edits(t, s), -m, s) for s, m in terms.items() if m >= 5 * n and abs(len(s) - len(t)) <= 2]
        near = [x for x in near if x[0] <= 2 and 2 * x[0] < len(t)]
        if near:
            e, m, s = min(near)
            want.add((t, n, s, e, -m))
    got = spark_rows(clicks.misspelt_searches(spark, tables_dir))
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_word_pairs_match_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rounded = lambda rows: [(*r[:3], float(f"{r[3]:.6g}")) for r in rows]
    assert_same_rows(rounded(spark_rows(words.word_pairs(spark, tables_dir))), rounded(duck_rows(tables_dir, words.WORD_PAIRS_SQL)))


def test_templates_gather_lines_that_differ_in_details(spark):
    made_up = [f'10.0.0.{i} - user{i} [04/Mar/2024:00:00:{i:02d} +0800] "-" 408 0' for i in range(40)] + [f"unknown - - cut{i} off{i} here" for i in range(30)] + ["", "alone"]
    found = templates.line_templates(spark.createDataFrame([("short", line) for line in made_up], "reason string, line string"), share=0.1)
    assert {(r.template, r.lines) for r in found.collect()} == {('<ip> - <*> <time> +0800] "-" <number> <number>', 40), ("unknown - - <*> here", 30), ("<*>", 2)}
    assert templates.line_templates(spark.createDataFrame([], "reason string, line string")).collect() == []


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_templates_hold_every_quarantined_line_once(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = templates.log_templates(spark, tables_dir).collect()
    want = Counter(r.reason for r in weblog.access_log_quarantine(spark, tables_dir).select("reason").collect())
    got = Counter()
    for r in rows:
        got[r.reason] += r.lines
    assert got == want and len({(r.reason, r.template) for r in rows}) == len(rows) < 0.2 * sum(want.values())
