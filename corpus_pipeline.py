"""Turn raw documents into a training corpus, stage by stage.

Every stage reads what the one before it wrote, decides about whole documents or lines,
and returns the columns of the documents; the last adds a training time and repeats
documents as often as the mix asks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, jaccardjoin, linededup, mixing, toxicity
from loglens.session import run_dir
from loglens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds more likely clean than toxic."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each line only in the first one that has it."""
    found = linededup.drop_repeated_lines(docs)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*[F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col("row")[c]).alias(c) if c in changed else F.col("row")[c].alias(c)
                          for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near copies: shingles of five words, similarity of 0.8 or more."""
    return jaccardjoin.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, in the shares that the sources' schedules ask for."""
    return mixing.training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
