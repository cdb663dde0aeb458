"""Word frequencies of free-text files.

Tokens are the pieces of each line split on single spaces after trailing
spaces are removed: an empty line has one empty token, a line of only spaces
none, and tabs or no-break spaces do not split.  Tokens compare exactly, with
case, punctuation and Unicode form kept.  Counting aggregates partially on
the map side, so a very common word never gathers its occurrences in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.fields import SPACE, split_fields
from loglens.operators.topk import approx_top_k
from loglens.operators.topk import top_k
from loglens.session import run_dir
from loglens.sources.tables import read_table, read_text_folder


def tokens_of(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, as ``token`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(split_fields(F.col("line"), SPACE)).alias("token"))


def count_words(lines: DataFrame) -> DataFrame:
    """``word, cnt`` for every distinct token."""
    return tokens_of(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_lines(words: DataFrame) -> DataFrame:
    """The ``(word,count)`` text line of each count row."""
    return words.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"),
                                 F.lit(")")).alias("value"))


def save_word_counts(words: DataFrame, output_dir: str) -> None:
    """Write ``(word,count)`` lines as text part files; fails if ``output_dir`` exists."""
    word_lines(words).write.mode("errorifexists").text(output_dir)


def word_count_files(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Count the tokens of every text file under ``input_dir`` and save them to ``output_dir``."""
    save_word_counts(count_words(read_text_folder(spark, input_dir)), output_dir)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_words(_corpus(spark, tables_dir))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A search index: for every word the files that contain it, weighted by how telling it is for the file.

    Counts are reduced to one row per word and file first, so a word that is in all
    files has one row for each, and the join can split it.
    """
    lines = _corpus(spark, tables_dir)
    total = lines.select("source_file").distinct().count()
    counts = tokens_of(lines, keep=("source_file",)).groupBy(F.col("token").alias("word"), "source_file").agg(F.count(F.lit(1)).alias("cnt"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return counts.join(files, "word").select("word", "source_file", "cnt", "files", (F.col("cnt") * F.log(F.lit(total) / F.col("files"))).alias("weight"))


def word_pairs(spark: SparkSession, tables_dir: str, min_count: int = 5, min_llr: float = 10.83) -> DataFrame:
    """Words that stand next to each other more often than chance would have it, such as names and fixed phrases.

    The likelihood ratio compares how often both words meet with how often each has any
    neighbour at all; 10.83 leaves one chance in a thousand that they are independent.
    """
    words = F.filter(split_fields(F.col("line"), SPACE), lambda w: w != "")
    lines = _corpus(spark, tables_dir).select(F.explode(F.array(words)).alias("w"))
    met = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("next_word"))
    path = run_dir(spark, "word-pairs")
    lines.where(F.size("w") > 1).select(F.inline(met)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt")).write.parquet(path)
    pairs = spark.read.schema("word string, next_word string, cnt long").parquet(path)
    total = pairs.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    firsts, seconds = (pairs.groupBy(word).agg(F.sum("cnt").cast("double").alias(name)) for word, name in (("word", "a"), ("next_word", "b")))
    known = pairs.where(F.col("cnt") >= min_count).join(firsts, "word").join(seconds, "next_word")
    n, a, b, cnt = F.lit(float(total)), F.col("a"), F.col("b"), F.col("cnt")
    seen = [(cnt, a * b / n), (a - cnt, a * (n - b) / n), (b - cnt, (n - a) * b / n), (n - a - b + cnt, (n - a) * (n - b) / n)]
    llr = 2 * sum((F.when(o > 0, o * F.ln(o / e)).otherwise(0.0) for o, e in seen), F.lit(0.0))
    return known.where(cnt > a * b / n).select("word", "next_word", "cnt", llr.alias("llr")).where(F.col("llr") > min_llr)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with the file and line it came from."""
    return tokens_of(_corpus(spark, tables_dir), keep=("source_file", "line_no"))


def text_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts written as ``(word,count)`` text files into a new folder, then read back."""
    out = output_dir or run_dir(spark, "word_counts")
    save_word_counts(word_count(spark, tables_dir), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def word_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token, ranked."""
    ranked = top_k(word_count(spark, tables_dir), [F.desc("cnt"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "cnt")


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``words`` (distinct tokens) and ``tokens`` (all occurrences).

    Counted per word first, so the distinct count needs no second shuffle.
    """
    return word_count(spark, tables_dir).agg(F.count(F.lit(1)).alias("words"),
                                             F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("tokens"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens, with no shuffle of tokens."""
    est = tokens_of(_corpus(spark, tables_dir)).agg(F.approx_count_distinct("token", rsd).alias("words_estimate"))
    return est.withColumn("words_estimate", F.col("words_estimate").cast("bigint"))


def approx_word_top_k(spark: SparkSession, tables_dir: str, k: int = 20, relative_error: float = 0.0005) -> DataFrame:
    """Estimate of the ``k`` most frequent tokens, in one pass."""
    return approx_top_k(tokens_of(_corpus(spark, tables_dir)).select(F.col("token").alias("word")), "word", k, relative_error)


# Reference SQL (DuckDB dialect, over a view per table) -------------------------
# These state what the jobs above return; the tests compare both.

_TOKENS = """
    SELECT source_file, line_no,
           unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS token
    FROM corpus_lines"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS cnt FROM ({_TOKENS}) GROUP BY 1"

TOKENIZE_SQL = f"SELECT source_file, line_no, token FROM ({_TOKENS})"

WORD_TOP_K_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 20"""

DISTINCT_WORDS_SQL = f"SELECT count(DISTINCT token) AS words, count(token) AS tokens FROM ({_TOKENS})"

TEXT_SINK_SQL = f"SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})"

WORD_INDEX_SQL = f"""
    WITH c AS (SELECT token AS word, source_file, count(*) AS cnt FROM ({TOKENIZE_SQL}) GROUP BY 1, 2)
    SELECT word, source_file, cnt, files, cnt * ln((SELECT count(DISTINCT source_file) FROM corpus_lines) / files) AS weight
    FROM c JOIN (SELECT word, count(*) AS files FROM c GROUP BY 1) USING (word)"""

WORD_PAIRS_SQL = f"""
    WITH t AS (SELECT source_file, line_no, i, token FROM (
                   SELECT source_file, line_no, unnest(string_split(line, ' ')) AS token, generate_subscripts(string_split(line, ' '), 1) AS i FROM corpus_lines)
               WHERE token <> ''),
    p AS (SELECT token AS word, lead(token) OVER (PARTITION BY source_file, line_no ORDER BY i) AS next_word FROM t),
    c AS (SELECT word, next_word, count(*) AS cnt FROM p WHERE next_word IS NOT NULL GROUP BY 1, 2),
    s AS (SELECT *, CAST(sum(cnt) OVER (PARTITION BY word) AS DOUBLE) AS a, CAST(sum(cnt) OVER (PARTITION BY next_word) AS DOUBLE) AS b,
                 CAST(sum(cnt) OVER () AS DOUBLE) AS n FROM c),
    l AS (SELECT *, 2 * (cnt * ln(cnt / (a * b / n)) + CASE WHEN a > cnt THEN (a - cnt) * ln((a - cnt) / (a * (n - b) / n)) ELSE 0 END
                         + CASE WHEN b > cnt THEN (b - cnt) * ln((b - cnt) / ((n - a) * b / n)) ELSE 0 END
                         + CASE WHEN n - a - b + cnt > 0 THEN (n - a - b + cnt) * ln((n - a - b + cnt) / ((n - a) * (n - b) / n)) ELSE 0 END) AS llr
          FROM s WHERE cnt >= 5 AND cnt > a * b / n)
    SELECT word, next_word, cnt, llr FROM l WHERE llr > 10.83"""
