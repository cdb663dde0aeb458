"""Relational queries over the typed person table, in the DataFrame API and in SQL.

The person table is loaded from comma-separated lines (see
:mod:`loglens.sources.records`).  The registered jobs use the ``drop``
policy so that a few malformed lines do not stop a report; the loaders
default to failing on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.fields import COMMA, split_fields
from loglens.functions.numbers import strict_int
from loglens.operators.topk import top_k
from loglens.sources.records import PERSON_SCHEMA_ID_NULLABLE, Person, load_delimited, load_records
from loglens.sources.tables import read_table

VIEW = "t_person"
INT_MAX = 2147483647

# Sort of the person export: oldest first, then by id and name.
EXPORT_ORDER_SQL = f"SELECT id, name, age FROM {VIEW} ORDER BY age DESC, id ASC, name ASC"
NAME_EQUALS_SQL = f"SELECT id, name, age FROM {VIEW} WHERE name = :name"


def people(spark: SparkSession, tables_dir: str, policy: str = "drop") -> DataFrame:
    """Typed person rows, registered as view ``t_person``."""
    df = load_records(read_table(spark, tables_dir, "people_lines"), Person, policy)
    df.createOrReplaceTempView(VIEW)
    return df


def typed_load_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir)


def typed_load_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows under a run-time schema with only ``id`` nullable."""
    return load_delimited(read_table(spark, tables_dir, "people_lines"), PERSON_SCHEMA_ID_NULLABLE, "drop")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``name`` column; selecting by name or by column object gives the same plan."""
    df = people(spark, tables_dir)
    return df.select(df["name"])


def computed_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, age_plus_one``; an age of 2147483647 fails instead of wrapping."""
    df = people(spark, tables_dir)
    plus_one = F.when(F.col("age") == INT_MAX, F.raise_error(F.lit("integer overflow: age + 1"))).otherwise(
        F.col("age") + F.lit(1))
    return df.select("id", "name", plus_one.cast("int").alias("age_plus_one"))


def filter_compare(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Rows with ``age > threshold``."""
    return people(spark, tables_dir).where(F.col("age") > threshold)


def filtered_count(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    return filter_compare(spark, tables_dir, threshold).agg(F.count(F.lit(1)).alias("older"))


def people_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).agg(F.count(F.lit(1)).alias("people"))


def age_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).groupBy("age").agg(F.count(F.lit(1)).alias("cnt"))


def sql_filter_equals(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Rows whose name equals ``name`` exactly, in SQL with the name bound as a parameter.

    Without a name, the one of the row with the smallest id (then age) is used.
    """
    df = people(spark, tables_dir)
    if name is None:
        first = df.orderBy("id", "age").select("name").first()
        if first is None:
            return df.limit(0)
        name = first["name"]
    return spark.sql(NAME_EQUALS_SQL, args={"name": name})


def head_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows by id, name and age."""
    return top_k(people(spark, tables_dir), [F.asc("id"), F.asc("name"), F.asc("age")], n, rank_col=None)


def sorted_rows(rows: DataFrame) -> DataFrame:
    """Person ``rows`` sorted in SQL: age descending, then id and name ascending."""
    rows.createOrReplaceTempView(VIEW)
    return rows.sparkSession.sql(EXPORT_ORDER_SQL)


# Reference SQL (DuckDB dialect, over a view per table) -------------------------
# These state what the jobs above return; the tests compare both.

_PERSON_ROWS = """
    SELECT TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age FROM (
        SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS f
        FROM people_lines)
    WHERE len(f) >= 3
      AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL"""

TYPED_PERSON_ROWS_SQL = f"SELECT id, name, age FROM ({_PERSON_ROWS})"

PERSON_NAMES_SQL = f"SELECT name FROM ({_PERSON_ROWS})"

AGE_PLUS_ONE_SQL = f"SELECT id, name, age + 1 AS age_plus_one FROM ({_PERSON_ROWS})"

OLDER_THAN_30_SQL = f"SELECT id, name, age FROM ({_PERSON_ROWS}) WHERE age > 30"

OLDER_THAN_30_COUNT_SQL = f"SELECT count(*) AS older FROM ({_PERSON_ROWS}) WHERE age > 30"

PERSON_COUNT_SQL = f"SELECT count(*) AS people FROM ({_PERSON_ROWS})"

PEOPLE_PER_AGE_SQL = f"SELECT age, count(*) AS cnt FROM ({_PERSON_ROWS}) GROUP BY age"

FIRST_THREE_PEOPLE_SQL = f"SELECT id, name, age FROM ({_PERSON_ROWS}) ORDER BY id, name, age LIMIT 3"

PEOPLE_BY_AGE_DESC_SQL = f"SELECT id, name, age FROM ({_PERSON_ROWS}) ORDER BY age DESC, id, name"

NAME_OF_FIRST_PERSON_SQL = f"""
    SELECT id, name, age FROM ({_PERSON_ROWS})
    WHERE name = (SELECT name FROM ({_PERSON_ROWS}) ORDER BY id, age LIMIT 1)"""

PEOPLE_TWICE_SQL = f"SELECT id, name, age FROM ({_PERSON_ROWS}) UNION ALL SELECT id, name, age FROM ({_PERSON_ROWS})"

CAST_FIELDS_SQL = """
    SELECT line,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
           coalesce(len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
                    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false) AS valid
    FROM (SELECT line, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ','), ',') END AS f
          FROM people_lines)"""


def cast_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person line with its id and age converted strictly (null when not an integer)."""
    lines = read_table(spark, tables_dir, "people_lines")
    f = split_fields(F.col("line"), COMMA)
    parsed = lines.select("line", F.size(f).alias("_n"), strict_int(F.get(f, 0)).alias("id"),
                          strict_int(F.get(f, 2)).alias("age"))
    valid = (F.col("_n") >= 3) & F.col("id").isNotNull() & F.col("age").isNotNull()
    return parsed.select("line", "id", "age", valid.alias("valid"))
