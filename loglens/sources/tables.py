"""Readers for tables of raw lines.

The jobs work on DataFrames of lines, so the same code runs on a folder of
text files or on a columnar table holding the lines.  Parquet reads are
column-pruned by Catalyst: a job that needs only ``line`` reads only that
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir`` by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: ``source_file, line``.

    Blank lines are kept; a final line break adds no empty line.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.input_file_name().alias("source_file"), F.col("value").alias("line")))
