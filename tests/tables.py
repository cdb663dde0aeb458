"""Reads tables and compares rows; shared by the tests."""

import os
from collections import Counter

import duckdb

TABLES = ["access_log", "http_log", "ip_ranges", "people_lines", "student_lines", "corpus_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    return [tuple(norm(x) for x in r) for r in duck(tables_dir).sql(sql).fetchall()]


def assert_same_rows(got, want, ordered=False):
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (
            f"{len(got)} vs {len(want)} rows; only in result: {list((Counter(got) - Counter(want)).items())[:5]}; "
            f"only in reference: {list((Counter(want) - Counter(got)).items())[:5]}")
