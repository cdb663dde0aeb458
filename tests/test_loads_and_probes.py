"""Warehouse loads and probe alerts over made-up logs and the line tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loglens.plans import warehouse, weblog
from loglens.sources.tables import read_table
from loglens.streaming import probes
from tables import assert_same_rows, duck_rows, spark_rows

START = datetime(1970, 1, 1)


def attacks(misses):
    clients = defaultdict(set)
    for ip, s, page in misses:
        clients[ip].add((s, page))
    for ip, own in clients.items():
        alarms = sorted({s for s, _ in own if len({p for t, p in own if s - 59 <= t <= s}) >= 3})
        groups = []
        for s in alarms:
            if groups and s - groups[-1][-1] <= 60:
                groups[-1].append(s)
            else:
                groups.append([s])
        for g in groups:
            yield ip, str(START + timedelta(seconds=g[0])), str(START + timedelta(seconds=g[-1])), len({p for t, p in own if g[0] - 59 <= t <= g[-1]})


def made_up_misses():
    rows = [("a", 7150 + 29 * i, f"/{i % 4}") for i in range(12)] + [("a", 3590, "/x"), ("a", 3600, "/y"), ("a", 3649, "/z"), ("a", 3709, "/z"), ("a", 3710, "/w")]
    rows += [("b", s, p) for s, p in ((10, "/1"), (10, "/2"), (70, "/3"), (200, "/1"), (200, "/2"), (259, "/3"), (319, "/4"), (319, "/5"), (319, "/6"))]
    return rows + [("c", 5, "/same")] * 9 + [(None, 3, p) for p in "xyz"]


def test_attacks_match_a_plain_search(spark):
    rows = [r for r in made_up_misses() if r[0]]
    found = probes.find_attacks(spark.createDataFrame(rows, probes.MISS).distinct())
    want = Counter(attacks(rows))
    assert Counter(spark_rows(found)) == want and len(want) == 3


def test_alerts_do_not_depend_on_the_order_of_files(spark, tmp_path):
    rows = [r for r in made_up_misses() if r[0]]
    line = lambda ip, s, page: f'{ip} - - [{START + timedelta(seconds=s):%d/%b/%Y:%H:%M:%S} +0800] "GET {page} HTTP/1.1" 404 1 "-" "x"'
    noise = ['a - - [01/Jan/1970:00:00:10 +0800] "GET /ok HTTP/1.1" 200 1 "-" "x"', "", "   ", 'a - - [broken +0800] "GET /1 HTTP/1.1" 404 1 "-" "x"']
    folder = tmp_path / "logs"
    folder.mkdir()
    for wave in (0, 1, 2):
        # The last wave repeats the first.
        own = [line(*r) for i, r in enumerate(rows) if i % 2 == wave % 2]
        for part in range(2):
            (folder / f"{wave}-{part}.log").write_text("\n".join(own[part::2] + noise))
        found = probes.run_probe_alerts(spark, str(folder), f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    assert Counter(spark_rows(found)) == Counter(attacks(rows))


@pytest.fixture
def days(small_dir, spark):
    lines = read_table(spark, small_dir, "access_log").cache()
    return lines, read_table(spark, small_dir, "ip_ranges"), F.pmod(F.xxhash64("source_file"), F.lit(4))


def test_loads_add_up_to_the_whole_log(spark, small_dir, days, tmp_path):
    lines, ranges, lot = days
    folder = f"{tmp_path}/warehouse"
    for own in ([2], [0, 2], [1, 3], [1]):
        warehouse.refresh_warehouse(lines.where(lot.isin(own)), ranges, folder)
    assert_same_rows(spark_rows(warehouse.warehouse_lines(spark, folder)), duck_rows(small_dir, warehouse.ACCESS_LOG_WAREHOUSE_SQL))
    both = warehouse.warehouse_lines(spark, folder).select("source_file", "line_no").unionAll(warehouse.warehouse_quarantine(spark, folder).select("source_file", "line_no"))
    assert_same_rows(spark_rows(both), spark_rows(lines.select("source_file", "line_no").distinct()))


def test_a_load_writes_its_days_once(spark, small_dir, days, tmp_path, monkeypatch):
    lines, ranges, lot = days
    monkeypatch.setattr(warehouse, "run_dir", lambda *_: f"{tmp_path}/work")
    warehouse.refresh_warehouse(lines.where(lot == 0), ranges, f"{tmp_path}/warehouse")
    assert [p.name for p in (tmp_path / "work").iterdir()] == ["new"]


def test_a_load_leaves_the_files_of_earlier_loads_alone(spark, days, tmp_path):
    lines, ranges, lot = days
    stored = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "warehouse/lines").rglob("*.parquet")}
    warehouse.refresh_warehouse(lines.where(lot == 0), ranges, f"{tmp_path}/warehouse")
    before = stored()
    warehouse.refresh_warehouse(lines.where(lot == 1), ranges, f"{tmp_path}/warehouse")
    assert before.items() < stored().items()


def test_a_load_that_broke_off_can_be_repeated(spark, small_dir, days, tmp_path, monkeypatch):
    lines, ranges, lot = days
    folder = f"{tmp_path}/warehouse"
    warehouse.refresh_warehouse(lines.where(lot < 2), ranges, folder)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "warehouse/lines").rglob("*.parquet")}
    warehouse.refresh_warehouse(lines.where(lot < 2), ranges, folder)
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "warehouse/lines").rglob("*.parquet")}

    def stop(*_):
        raise OSError("stopped before the files were listed")

    monkeypatch.setattr(warehouse, "_list_files", stop)
    with pytest.raises(OSError):
        warehouse.refresh_warehouse(lines, ranges, folder)
    monkeypatch.undo()
    warehouse.refresh_warehouse(lines.where(lot != 3), ranges, folder)
    warehouse.refresh_warehouse(lines, ranges, folder)
    assert_same_rows(spark_rows(warehouse.warehouse_lines(spark, folder)), duck_rows(small_dir, warehouse.ACCESS_LOG_WAREHOUSE_SQL))
    positions = warehouse.warehouse_quarantine(spark, folder).select("source_file", "line_no")
    assert positions.count() == positions.distinct().count() > 0


def test_empty_logs_give_empty_tables(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "access_log").limit(0).write.parquet(f"{tmp_path}/access_log.parquet")
    read_table(spark, small_dir, "ip_ranges").write.parquet(f"{tmp_path}/ip_ranges.parquet")
    assert warehouse.access_log_warehouse(spark, str(tmp_path)).collect() == []
    assert weblog.access_log_quarantine(spark, str(tmp_path)).collect() == []
