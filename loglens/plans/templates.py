"""The few patterns behind many log lines, to see at a glance what went wrong.

Texts that vary by nature (addresses, times, numbers) are masked first.  A word is
kept if enough lines have it at the same place, and any run of other words becomes a
gap, so lines that differ only in details fall together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.fields import SPACE, split_fields, with_split
from loglens.session import run_dir
from loglens.sources.tables import read_table
from loglens.sources.weblog import quarantine_reason

GAP = "<*>"
# Patterns of texts that vary by nature, and what stands for them; the first that fits counts.
MASKS = [(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z", "<ip>"), (r"^\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9:]{8}\z", "<time>"), (r"^[0-9]+\z", "<number>"),
         (r'^"https?://', "<url>"), (r"^/", "<path>")]


def masked(word: Column) -> Column:
    for pattern, mask in reversed(MASKS):
        word = F.when(word.rlike(pattern), mask).otherwise(word)
    return word


def line_templates(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """``reason, template, lines, example`` of ``lines (reason, line)``, each line counted in one template.

    A word stays if at least ``share`` of the lines with the same reason, and two at least, have it at its place.
    Lines that are equal once masked are counted first, so that only different ones are cut into words.
    """
    spark, path = lines.sparkSession, run_dir(lines.sparkSession, "line-templates")
    words = F.transform(split_fields(F.col("line"), SPACE), lambda w: masked(w))
    (lines.groupBy("reason", words.alias("words")).agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("example"))
     .select(F.xxhash64("reason", "words").alias("key"), "*").write.parquet(path))
    kinds = spark.read.schema("key long, reason string, words array<string>, n long, example string").parquet(path)

    placed = kinds.select("key", "reason", "n", F.posexplode("words").alias("place", "word"))
    totals = kinds.groupBy("reason").agg(F.sum("n").alias("total"))
    often = placed.groupBy("reason", "place", "word").agg(F.sum("n").alias("n")).join(totals, "reason").where((F.col("n") >= 2) & (F.col("n") >= share * F.col("total")))
    stays = (placed.drop("n").join(often.select("reason", "place", "word"), ["reason", "place", "word"]).groupBy("key")
             .agg(F.map_from_entries(F.collect_set(F.struct("place", "word"))).alias("stays")))
    shown = F.transform("words", lambda w, i: F.coalesce(F.try_element_at("stays", i), F.lit(GAP)))
    runs = F.filter(shown, lambda w, i: (w != GAP) | (i == 0) | (F.get(shown, i - 1) != GAP))
    return (kinds.join(stays, "key", "left").groupBy("reason", F.array_join(runs, " ").alias("template"))
            .agg(F.sum("n").alias("lines"), F.min("example").alias("example")))


def log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line patterns behind the quarantined access-log lines, to see what goes wrong in delivery."""
    f = with_split(read_table(spark, tables_dir, "access_log"), SPACE, "f", keep=("line",))
    return line_templates(f.select(quarantine_reason(F.col("f"), F.col("line")).alias("reason"), "line").where("reason IS NOT NULL"))
