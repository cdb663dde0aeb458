"""Click reports and the warehouse table on hand-written lines, and reports that SQL cannot state."""

import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

from tables import assert_same_rows, duck, duck_rows, spark_rows
from loglens.plans import clicks, warehouse, words


def access_line(ip, time, page, status="200"):
    """A made-up log line."""
    return f'{ip} - - [04/Mar/2024:{time} +0800] "GET {page} HTTP/1.1" {status} 10 "-" "agent x"'


def write_log(spark, folder, lines):
    """A made-up log of one file."""
    rows = [("a.log", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "source_file string, line_no long, line string").write.parquet(f"{folder}/access_log.parquet")
    return str(folder)


def term_of(value):
    if re.search("%(?![0-9A-Fa-f]{2})", value):
        return value
    try:
        return unquote_to_bytes(value.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return value


def expected_terms(tables_dir):
    searches, visitors = Counter(), defaultdict(set)
    for (line,) in duck(tables_dir).sql("SELECT line FROM access_log").fetchall():
        f = line.rstrip(" ").split(" ")
        if len(f) > 6 and f[6].startswith("/search?"):
            values = [p[2:] for p in f[6][8:].split("&") if p.startswith("q=")]
            if values:
                searches[term_of(values[0])] += 1
                visitors[term_of(values[0])].add(f[0])
    return [(term, n, len(visitors[term])) for term, n in searches.items()]


def test_search_terms_match_plain_decoding(spark, sf_dir, odd_dir):
    for tables_dir in (sf_dir, odd_dir):
        assert_same_rows(spark_rows(clicks.search_terms(spark, tables_dir)), expected_terms(tables_dir))


def test_broken_escapes_stay_as_written(spark, tmp_path):
    values = ["a+b", "a%20b", "%C3%A9", "é", "%C3", "%E4+x", "100%", "%+1", "%EF%BF%BD", "%FF%EF%BF%BD", ""]
    folder = write_log(spark, tmp_path, [access_line("1.1.1.1", "10:00:00", f"/search?p=1&q={v}&q=no") for v in values])
    assert_same_rows(spark_rows(clicks.search_terms(spark, folder)), expected_terms(folder))


def test_visits_and_next_items(spark, tmp_path):
    folder = write_log(spark, tmp_path, [
        access_line("v", "10:29:50", "/item/1.html"), access_line("v", "10:30:10", "/Item/2.html"), access_line("v", "11:00:10", "/item/3.html"),
        access_line("v", "11:30:11", "/b"), access_line("w", "10:00:00", "/b"), access_line("w", "10:00:00", "/a")])
    assert_same_rows(spark_rows(clicks.landing_pages(spark, folder)), [("/item/1.html", 1, 0), ("/b", 1, 1), ("/a", 1, 0)])
    assert_same_rows(spark_rows(clicks.next_items(spark, folder)), [(1, 1, 2, 1), (2, 1, 3, 1)])


def test_cart_steps_count_in_order_and_within_a_visit(spark, tmp_path):
    cart = "/cart?step={}".format
    said = {"whole": [("10:29:59", "/item/1.html"), ("10:30:00", cart(0)), ("10:30:00", cart(1)), ("10:50:00", "/"), ("11:10:00", cart(2)), ("11:10:00", cart(3))],
            "early": [("10:00:00", cart(0)), ("10:00:01", "/ITEM/2.html"), ("10:00:02", cart(1))],
            "same second": [("10:00:00", cart(1)), ("10:00:00", cart(0)), ("10:00:00", "/item/3.html"), ("10:00:00", cart(1) + "&a")],
            "two visits": [("10:00:00", "/item/4.html"), ("10:30:01", cart(0))], "elsewhere": [("10:00:00", "/b")]}
    lines = [access_line(ip.replace(" ", "_"), time, page) for ip, own in said.items() for time, page in own]
    folder = write_log(spark, tmp_path, lines + lines[:3])
    want = [("2024-03-04", step, visits) for step, visits in enumerate([4, 2, 2, 1, 1])]
    assert_same_rows(spark_rows(clicks.cart_funnel(spark, folder)), want)
    assert_same_rows(duck_rows(folder, clicks.CART_FUNNEL_SQL), want)


def test_warehouse_keeps_every_line_once(spark, sf_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    warehouse.write_warehouse(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("access_log", "ip_ranges")), out)
    both = warehouse.accepted_lines(spark, out).select("source_file", "line_no").unionAll(warehouse.quarantined_lines(spark, out).select("source_file", "line_no"))
    assert_same_rows(spark_rows(both), duck_rows(sf_dir, "SELECT DISTINCT source_file, line_no FROM access_log"))


def test_neighbouring_ranges_merge_across_blocks(spark):
    rows = [(0, 9, "1", "2"), (10, 65535, "1", "2"), (65536, 200000, "1", "2"), (200001, 200005, "1", "3"), (200007, 200009, "1", "3"), (200010, 200010, "1", "3")]
    ranges = spark.createDataFrame(rows, "range_start long, range_end long, longitude string, latitude string")
    assert_same_rows(spark_rows(warehouse.compact_ranges(ranges)),
                     [(0, 200000, "1", "2", 3), (200001, 200005, "1", "3", 1), (200007, 200010, "1", "3", 2)])


def test_word_index(spark, sf_dir, odd_dir):
    for tables_dir in (sf_dir, odd_dir):
        short = lambda rows: [(*r[:4], round(r[4], 6)) for r in rows]
        assert_same_rows(short(spark_rows(words.word_index(spark, tables_dir))), short(duck_rows(tables_dir, words.WORD_INDEX_SQL)))
