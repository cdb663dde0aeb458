"""Physical plans: the shapes the jobs are meant to run with."""

from loglens.plans import hotspots, weblog, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_a_hash_join_on_the_bucket(spark, sf_dir):
    requests, ranges = hotspots.hotspot_inputs(spark, sf_dir)
    p = plan(hotspots.hotspot_counts(requests, ranges))
    assert "NestedLoopJoin" not in p
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p


def test_large_range_tables_are_not_broadcast(spark, sf_dir):
    requests, ranges = hotspots.hotspot_inputs(spark, sf_dir)
    big = hotspots.RangeTable(ranges.df, ranges.stats, False)
    p = plan(hotspots.count_in_ranges(requests, big))
    assert "NestedLoopJoin" not in p
    assert "BroadcastExchange" not in p


def test_top_k_keeps_k_rows_per_task(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan(weblog.top_urls(spark, sf_dir))


def test_per_day_top_k_limits_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in plan(weblog.top_urls_daily(spark, sf_dir))


def test_counting_jobs_stay_in_the_jvm(spark, sf_dir):
    for df in (weblog.top_urls(spark, sf_dir), weblog.visitor_sessions(spark, sf_dir),
               words.word_count(spark, sf_dir), hotspots.hotspot_visitors(spark, sf_dir)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_scans_read_only_the_line_column(spark, sf_dir):
    p = plan(weblog.top_urls(spark, sf_dir))
    assert "ReadSchema: struct<line:string>" in p
