"""Page sequences and referrer credit against plain Python over the same lines."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.plans import clicks, journeys
from loglens.sources.tables import read_table
from loglens.sources.weblog import referrer_url
from pyspark.sql import functions as F


def visits_of(lines):
    """Lines ``(ip, s, ...)`` of every visit, in order."""
    visits, last = [], None
    for line in sorted(lines):
        if last is None or line[0] != last[0] or line[1] - last[1] > 1800:
            visits.append([])
        visits[-1].append(line)
        last = line
    return visits


def expected_sequences(lines, least, one_in):
    visits = [sorted({(s, page) for _, s, page in v}) for v in visits_of(lines)]
    least = max(least, -(-len(visits) // one_in))
    ends = [{(page,): {s for s, p in v if p == page} for _, page in v} for v in visits]
    found = {}
    while True:
        longer = []
        for v, own in zip(visits, ends):
            new = defaultdict(set)
            for pages, times in own.items():
                for s, page in v:
                    if any(1 <= s - t <= 600 for t in times):
                        new[(*pages, page)].add(s)
            longer.append(new)
        counts = Counter(pages for own in longer for pages in own)
        level = {pages: n for pages, n in counts.items() if n >= least}
        if not level:
            return {(" ".join(pages), len(pages), n) for pages, n in found.items()}
        found |= level
        ends = [{pages: times for pages, times in own.items() if pages in level} for own in longer]


def test_sequences_match_plain_growth(spark, small_dir, odd_dir):
    rng = np.random.default_rng(4)
    made_up = [(f"v{rng.integers(12)}", int(rng.integers(0, 30) * 301 + rng.integers(3) * 299), "/" + "abc"[rng.integers(3)]) for _ in range(260)]
    cases = [(made_up, 3, 50)]
    for tables_dir in (small_dir, odd_dir):
        rows = clicks.page_lines(read_table(spark, tables_dir, "access_log")).where("startswith(page, '/')").select("ip", "s", "page").collect()
        cases.append(([tuple(r) for r in rows], 2, 2000))
    for lines, least, one_in in cases:
        got = journeys.frequent_sequences(spark.createDataFrame(lines, "ip string, s long, page string"), least, one_in).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected_sequences(lines, least, one_in)
    assert journeys.frequent_sequences(spark.createDataFrame([], "ip string, s long, page string")).isEmpty()


def expected_credit(visits):
    """``visits``: the (site, item views) of each client, in order.  Every site is taken out of the chain in turn."""
    moves = Counter()
    for own in visits:
        state = "START"
        for i, (site, views) in enumerate(own):
            moves[state, site] += 1
            state = site
            if views:
                moves[site, "WON"] += 1
                state = "START"
            elif i == len(own) - 1:
                moves[site, "LOST"] += 1
    sites = sorted({site for own in visits for site, _ in own})
    out = Counter()
    for (origin, _), n in moves.items():
        out[origin] += n
    states = ["START", *sites]

    def chance(removed):
        system, wins = np.eye(len(states)), np.zeros(len(states))
        for (origin, to), n in moves.items():
            if to == "WON":
                wins[states.index(origin)] += n / out[origin]
            elif to not in ("LOST", removed):
                system[states.index(origin), states.index(to)] -= n / out[origin]
        return np.linalg.solve(system, wins)[0]

    lost = {site: chance(None) - chance(site) for site in sites}
    views = sum(v for own in visits for _, v in own)
    return {site: loss / sum(lost.values()) * views if views else 0.0 for site, loss in lost.items()}


def test_credit_matches_chains_without_each_site(spark):
    rng = np.random.default_rng(5)
    some = [[(f"s{rng.zipf(1.6) % 9}", int(rng.random() < 0.3) * 2) for _ in range(rng.integers(1, 6))] for _ in range(80)]
    for visits in (some, [[("a", 0), ("a", 0)], [("b", 0)]], [[("a", 1)], [("b", 0)]]):
        rows = [(str(c), i, site, views) for c, own in enumerate(visits) for i, (site, views) in enumerate(own)]
        moves = journeys.site_moves(spark.createDataFrame(rows, "ip string, visit long, site string, views long"))
        got = {r.site: r.loss for r in journeys.site_losses(moves).collect()}
        want, total, views = expected_credit(visits), sum(got.values()), sum(r[3] for r in rows)
        assert {s: loss / total * views if total else 0.0 for s, loss in got.items()} == pytest.approx(want, abs=1e-9)


def test_credit_of_a_log(spark, sf_dir, odd_dir):
    for tables_dir in (sf_dir, odd_dir):
        lines = defaultdict(list)
        for r in clicks.page_lines(read_table(spark, tables_dir, "access_log"), referrer_url(F.col("f")).alias("from")).where("startswith(page, '/')").collect():
            after = (r["from"] or "").partition("://")[2]
            site = after[:min([after.find(c) for c in '/?#"' if c in after], default=len(after))]
            item = r.page.lower().removeprefix("/item/").removesuffix(".html")
            is_view = r.page.lower() == f"/item/{item}.html" and item.isascii() and item.isdigit() and len(item) <= 18
            lines[r.ip].append((r.ip, r.s, r.source_file, r.line_no, site, is_view))
        visits = [[(v[0][4], sum(line[5] for line in v)) for v in visits_of(own)] for own in lines.values()]
        got = {r.site: r.credit for r in journeys.referrer_credit(spark, tables_dir).collect()}
        assert got == pytest.approx(expected_credit(visits), abs=1e-6)
