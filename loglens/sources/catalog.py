"""Delimited tables in the session catalog.

With Hive support the table is a Hive text table (``ROW FORMAT DELIMITED``)
in the metastore.  Without it the catalog is Spark's own: the table is a
managed table of comma-separated files, shared by every session of the
application, and the schema is kept beside them so that a later application can
open the folder (:func:`open_table`).  In both cases loading parses the delimited lines with the catalog's lenient rules
(see :func:`loglens.sources.records.load_lenient`) and appends through
``insertInto``, so each load adds rows and never replaces them.  Tables are
read back by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.sources.records import load_lenient

# Columns of the student table, in order.
STUDENT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])


# Added to a table's folder, for the folder that holds its schema.
SCHEMA = ".schema"


def has_hive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_database(spark: SparkSession, location: str, prefix: str = "loglens") -> str:
    """A new database stored under ``location``; returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def create_delimited_table(spark: SparkSession, table: str, schema: T.StructType = STUDENT_SCHEMA,
                           delimiter: str = ",") -> None:
    """Create ``table`` of delimited text files unless it exists."""
    cols = _columns_ddl(schema)
    if has_hive(spark):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) ROW FORMAT DELIMITED "
                  f"FIELDS TERMINATED BY '{delimiter}' STORED AS TEXTFILE")
    else:
        exists = spark.catalog.tableExists(table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING csv OPTIONS ({_file_options(delimiter)})")
        if not exists:
            spark.createDataFrame([(cols, delimiter)], "columns string, delimiter string").write.json(f"{table_folder(spark, table)}{SCHEMA}")


def _file_options(delimiter: str) -> str:
    r"""Text fields as written: blanks and quotes stay, ``\N`` is null, and an empty text is a pair of quotes."""
    return f"sep '{delimiter}', nullValue '\\\\N', escape '\"', lineSep '\\n', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the files of ``table`` are."""
    found = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()
    return found["data_type"].rstrip("/")


def open_table(spark: SparkSession, folder: str, table: str) -> None:
    """Register the table files that another application left in ``folder`` under the name ``table``."""
    known = spark.read.json(f"{folder.rstrip('/')}{SCHEMA}").first()
    spark.sql(f"CREATE TABLE {table} ({known['columns']}) USING csv OPTIONS ({_file_options(known['delimiter'])}) LOCATION '{folder}'")


def load_lines(spark: SparkSession, lines: DataFrame, table: str, delimiter: str = ",") -> None:
    """Append the rows of delimited ``lines`` to ``table``."""
    schema = spark.table(table).schema
    load_lenient(lines, schema, delimiter).write.insertInto(table)


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
