"""Whole jobs on small inputs with known results.  All log lines here are made up for the tests."""

from collections import Counter

import pytest

from loglens.plans import hotspots, weblog, words
from loglens.streaming import jobs


def access_line(time, ip="1.2.3.4", url='"http://a/"'):
    return f'{ip} - - [{time} +0800] "GET /x HTTP/1.1" 200 5 {url} "agent"'


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_sessions_do_not_depend_on_the_session_time_zone(spark, tmp_path, zone):
    # New York's clocks skip from 02:00 to 03:00 on this day.
    times = ["10/Mar/2024:01:45:00", "10/Mar/2024:02:14:59", "10/Mar/2024:02:50:00", "10/Mar/2024:03:19:00"]
    spark.createDataFrame([(access_line(t),) for t in times], "line string").write.parquet(f"{tmp_path}/access_log.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = weblog.visitor_sessions(spark, str(tmp_path))
        got = sorted(tuple(r) for r in found.collect())
        assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("1.2.3.4", 1, "2024-03-10 01:45:00", "2024-03-10 02:14:59", 2), ("1.2.3.4", 2, "2024-03-10 02:50:00", "2024-03-10 03:19:00", 2)]


def test_watermark_drops_only_lines_beyond_the_allowance(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()

    def run(name, *times):
        (logs / name).write_text("".join(access_line(f"04/Mar/2024:{t}") + "\n" for t in times))
        found = jobs.run_hourly_views_watermark(spark, str(logs), f"{tmp_path}/out", f"{tmp_path}/state", "1 hour")
        return {r["hour"][-2:]: r["views"] for r in found.collect()}

    assert run("a.log", "08:10:00", "08:50:00", "09:05:00") == {}
    run("b.log", "08:59:59", "11:30:00")  # 08 is still open
    got = run("c.log", "08:20:00", "10:40:00", "14:00:00")  # too late, late but allowed, on time
    assert got == {"08": 3, "09": 1, "10": 1, "11": 1}


def test_batches_are_limited_by_their_bytes(spark, tmp_path, monkeypatch):
    logs = tmp_path / "logs"
    logs.mkdir()
    for i in range(40):
        (logs / f"{i}.txt").write_text("a b\n" * 5)

    def run(name):
        found = jobs.run_word_count(spark, str(logs), f"{tmp_path}/{name}", f"{tmp_path}/{name}-state")
        assert sorted(tuple(r) for r in found.collect()) == [("a", 200), ("b", 200)]
        return len(list((tmp_path / name).glob("batch=*")))

    assert run("whole") == 1
    monkeypatch.setattr(jobs, "BATCH_BYTES", 300)
    assert 2 <= run("parts") <= 4


def test_streams_share_file_listing_among_few_tasks(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/a.log").write_text("a\n")
    before, seen = spark.conf.get(jobs.LISTING_KEY), []
    writer = jobs.text_stream(spark, f"{tmp_path}/logs").writeStream.foreachBatch(lambda *_: seen.append(spark.conf.get(jobs.LISTING_KEY)))
    jobs.process_available(spark, writer, f"{tmp_path}/state")
    assert seen == [str(jobs.LISTING_TASKS)] and spark.conf.get(jobs.LISTING_KEY) == before


@pytest.mark.parametrize("job", [hotspots.ip_lookup, hotspots.unmatched_requests, hotspots.hotspots_hourly, hotspots.hotspots_by_place])
def test_range_joins_agree_with_and_without_broadcast(spark, small_dir, job, monkeypatch):
    want = Counter(tuple(r) for r in job(spark, small_dir).collect())
    monkeypatch.setattr(hotspots, "should_broadcast", lambda *_: False)
    assert Counter(tuple(r) for r in job(spark, small_dir).collect()) == want
