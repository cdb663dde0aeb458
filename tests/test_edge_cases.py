"""Edge cases of parsing, lookup, loading and ranking, on small rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loglens.functions.fields import split_fields
from loglens.functions.ipv4 import ipv4_to_long
from loglens.functions.times import access_time_text, compact_time_text, hour_of
from loglens.operators.sessions import sessionize
from loglens.operators.topk import top_k
from loglens.sources.ranges import RangeFileError, check_ranges
from loglens.sources.records import Person, load_lenient, load_records, schema_of
from loglens.sources.catalog import STUDENT_SCHEMA
from loglens.plans import words


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_split_follows_jvm_rules(spark):
    got = [r[0] for r in lines_df(spark, ["a  b ", " a", "", "  ", "a\tb c"]).select(split_fields("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"]]


def test_split_on_pipe_drops_trailing_empties(spark):
    got = [r[0] for r in lines_df(spark, ["ts|", "ts||x||", "||"]).select(split_fields("line", "|")).collect()]
    assert got == [["ts"], ["ts", "", "x"], []]


def test_ipv4_numbers(spark):
    texts = ["0.0.0.0", "010.0.0.1", "255.255.255.255", "1.2.3", "1.2.3.256", "::1", "", "1.2.3.4:80",
             " 1.2.3.4", "1.2.3.4 ", "1.2.3.4.5", "a.b.c.d", "1234.1.1.1"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [0, 167772161, 4294967295] + [None] * 10


def test_times_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("[10/Mar/2024:02:30:00", "+0800]", "20240310023000"),
                                    ("[31/Feb/2024:00:00:00", "+0800]", "20240231000000"),
                                    ("[10/Foo/2024:02:30:00", "+0800]", "2024031002300"),
                                    ("[10/Mar/2024:02:30:00", "+0800", "x20240310023000")], "t string, z string, c string")
        got = df.select(hour_of(access_time_text(F.col("t"), F.col("z"))), compact_time_text(F.col("c"))).collect()
        assert [tuple(r) for r in got] == [("2024-03-10 02", "2024-03-10 02:30:00"), (None, None), (None, None),
                                           (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def ranges_df(spark, bounds):
    lines = [f"x|x|{lo}|{hi}|c|country|prov|city|d|op|1|country|CC|{lo}.5|{hi}.5" for lo, hi in bounds]
    return lines_df(spark, lines)


def test_range_checks(spark):
    assert check_ranges(ranges_df(spark, [(30, 39), (10, 19)])).ranges == 2
    with pytest.raises(RangeFileError):
        check_ranges(ranges_df(spark, [(10, 20), (20, 30)]))
    with pytest.raises(RangeFileError):
        check_ranges(ranges_df(spark, [(20, 10)]))
    with pytest.raises(RangeFileError):
        check_ranges(ranges_df(spark, [(0, 4294967296)]))
    with pytest.raises(RangeFileError):
        check_ranges(lines_df(spark, ["x|x|1|2|too short"]))
    # A range nested in a long one that spans many buckets.
    with pytest.raises(RangeFileError):
        check_ranges(ranges_df(spark, [(0, 1 << 20), (200000, 200010)]))


def test_record_schema_in_declared_order(spark):
    s = schema_of(Person)
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in s.fields] == [
        ("id", "int", False), ("name", "string", True), ("age", "int", False)]


def test_records_keep_quotes_and_empty_names(spark):
    df = load_records(lines_df(spark, ['2,"Bo",31,extra', "3,,19"]))
    assert [tuple(r) for r in df.collect()] == [(2, '"Bo"', 31), (3, "", 19)]


def test_records_fail_or_drop_invalid_lines(spark):
    bad = lines_df(spark, ["1,Al,20", "4,Di,x", "5,Ed", "6,Fa, 29", "7,Gu,2147483648", "", "8,Hu,-1"])
    with pytest.raises(Exception, match="invalid record line"):
        load_records(bad).collect()
    assert [tuple(r) for r in load_records(bad, policy="drop").collect()] == [(1, "Al", 20), (8, "Hu", -1)]


def test_catalog_rows_are_lenient(spark):
    df = load_lenient(lines_df(spark, ["4,Di,x", "6,\\N,40", "", "9,Ko,34\r", "10,,"]), STUDENT_SCHEMA)
    assert [tuple(r) for r in df.collect()] == [(4, "Di", None), (6, None, 40), (None, None, None),
                                                (9, "Ko", None), (10, "", None)]


def test_age_plus_one_overflow_fails(spark, tmp_path):
    from loglens.plans import people
    folder = tmp_path / "t"
    folder.mkdir()
    lines_df(spark, ["1,Max,2147483647"]).write.parquet(str(folder / "people_lines.parquet"))
    with pytest.raises(Exception, match="overflow"):
        people.computed_column(spark, str(folder)).collect()


def test_top_k_ties_break_on_key(spark):
    df = spark.createDataFrame([(k, 3) for k in "fedcba"], "k string, n long")
    got = top_k(df, [F.desc("n"), F.asc("k")], 5).collect()
    assert [(r["rank"], r["k"]) for r in got] == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    two = spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long")
    assert [r["k"] for r in top_k(two, [F.desc("n"), F.asc("k")], 5).collect()] == ["y", "x"]


def brute_sessions(events, gap):
    out = {}
    for ip in {e[0] for e in events}:
        ts = sorted(e[1] for e in events if e[0] == ip)
        sessions, cur = [], [ts[0]]
        for t in ts[1:]:
            if t - cur[-1] > gap:
                sessions.append(cur)
                cur = [t]
            else:
                cur.append(t)
        sessions.append(cur)
        for i, s in enumerate(sessions, 1):
            out[(ip, i)] = (s[0], s[-1], len(s))
    return out


def test_sessions_match_brute_force(spark):
    # Made-up clicks: exact gap boundaries, repeats, slice edges and a busy client.
    events = [("a", t) for t in [0, 1800, 3601, 3601, 5400, 7201]]
    events += [("b", t) for t in range(0, 20000, 7)]
    events += [("c", 1799), ("c", 1800), ("c", 3600), ("c", 5401)]
    df = spark.createDataFrame(events, "ip string, s long")
    seconds = lambda text: int((datetime.fromisoformat(text) - datetime(1970, 1, 1)).total_seconds())
    got = {(r["ip"], r["session_no"]): (seconds(r["start_time"]), seconds(r["end_time"]), r["views"])
           for r in sessionize(df, "ip", "s", 1800).collect()}
    assert got == brute_sessions(events, 1800)


def test_text_sink_refuses_existing_folder(spark, tmp_path):
    counts = spark.createDataFrame([("", 2), ("a,b)", 1)], "word string, cnt long")
    out = str(tmp_path / "out")
    words.save_word_counts(counts, out)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["(,2)", "(a,b),1)"]
    with pytest.raises(Exception):
        words.save_word_counts(counts, out)


def test_quarantine_splits_every_row_once(spark, odd_dir):
    from loglens.plans import weblog
    from loglens.session import run_dir
    out = run_dir(spark, "quarantine_test")
    rejected = weblog.access_log_quarantine(spark, odd_dir, out)
    accepted = weblog.accepted_table(spark, out)
    total = spark.read.parquet(f"{odd_dir}/access_log.parquet").count()
    assert rejected.count() + accepted.count() == total
    assert accepted.where("ip IS NULL OR url IS NULL").count() == 0
    assert {r[0] for r in rejected.select("reason").distinct().collect()} <= {"blank", "bad_ip", "short"}
