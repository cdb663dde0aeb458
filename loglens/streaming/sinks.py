"""Idempotent folder sinks for streaming results.

Each micro-batch writes to its own ``batch=<id>`` sub-folder with overwrite,
so a batch replayed after a failure replaces its own output instead of
adding to it.  Two layouts:

* snapshots: every batch writes the complete current result (complete
  output mode, for small results such as a count or a top five); readers
  take the newest batch;
* changelog: every batch writes only the keys it changed, with their new
  totals (update output mode); readers keep the newest row per key.  Only
  changed keys are written, so the cost per batch follows the batch, not the
  size of the whole result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def folder_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``out_dir/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")
    return write


def _batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, {BATCH} int")
        raise


def latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows of the newest batch written by a snapshot sink (``schema`` names its columns)."""
    df = _batches(spark, out_dir, schema)
    newest = df.agg(F.max(BATCH).alias("_newest"))
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.join(newest, df[BATCH] == newest["_newest"]).select(*cols)


def compact_changelog(spark: SparkSession, out_dir: str, keys: list[str], value: str, schema: str) -> DataFrame:
    """The newest value of every key written by a changelog sink."""
    df = _batches(spark, out_dir, schema)
    return df.groupBy(*keys).agg(F.max_by(value, BATCH).alias(value))
