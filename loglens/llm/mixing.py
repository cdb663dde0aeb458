"""Mix document sources to target weights along a curriculum that changes over training time.

Every source has a weight schedule over training time 0 to 1.  The integral of
the schedule is the source's share of all words; a share that would repeat a
source more than ``max_repeats`` times is cut there and the excess is shared
out again by weight.  Documents line up in a seeded order inside their source.
The running word count of that line, set against the source's cumulative
demand, tells when each document is trained on: the schedule's integral is
inverted at that count.

Everything is built from DataFrame functions.  Running counts are made in two
steps, per hash block and inside a block, so one source may hold most rows.

Defined cases: a null text has size 0 and is never taken; a null source is a
source of its own, ordered last; repeated rows are mixed like different ones;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import run_dir
from loglens.sources.tables import read_table

# Weight at equally spaced training times, dealt to the sources in turn.  Their means are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 2.0, 3.0), (1.0, 1.0, 1.0))
MAX_REPEATS = 3
BLOCK_BITS = 12
# A document above this part of its source is placed singly, so a source has fewer than 200 of them.
LARGE_PART = 200


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(schedule: Sequence[float]) -> Column:
    """The schedule as pieces ``(start time, share before, weight at both ends, time span)``, with a total share of 1."""
    span = 1 / (len(schedule) - 1)
    total = sum((a + b) / 2 * span for a, b in zip(schedule, schedule[1:]))
    pieces, before = [], 0.0
    for i, (a, b) in enumerate(zip(schedule, schedule[1:])):
        share = (a + b) / 2 * span / total
        pieces.append(F.struct(*(F.lit(float(v)).alias(k) for k, v in (
            ("start", i * span), ("before", before), ("share", share), ("first", a / total), ("last", b / total), ("span", span)))))
        before += share
    return F.array(*pieces)


def _time_of(share: Column, segments: Column) -> Column:
    """Training time at which a source has met ``share`` of its demand: the inverse of the schedule's integral."""
    inside = F.filter(segments, lambda s: share <= s["before"] + s["share"])
    piece = F.coalesce(F.get(inside, F.lit(0)), F.element_at(segments, -1))
    rest = F.greatest(F.lit(0.0), share - piece["before"])
    slope = (piece["last"] - piece["first"]) / piece["span"]
    root = F.sqrt(F.greatest(F.lit(0.0), piece["first"] * piece["first"] + 2 * slope * rest))
    step = F.when(rest > 0, 2 * rest / (piece["first"] + root)).otherwise(0.0)
    return F.least(F.lit(1.0), piece["start"] + step)


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes (source, size)``: ``source, source_size, target, segments``.

    The targets add up to all words.  Sources are filled in order of how soon
    they reach their limit, so one pass over the sorted sources finds the
    common level of those that stay below it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(schedules)
    means = [sum(a + b for a, b in zip(s, s[1:])) / 2 / (len(s) - 1) for s in schedules]
    pick = lambda values: F.element_at(F.array(*values), turn + 1)
    totals = totals.select("source", "source_size", pick([F.lit(m) for m in means]).alias("weight"),
                           pick([_segments(s) for s in schedules]).alias("segments"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = totals.withColumn("level", level)
    common = F.min(F.when(limit > F.col("level") * F.col("weight"), F.struct(limit / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return levels.select("source", "source_size", "segments",
                         F.coalesce(F.least(limit, common["level"] * F.col("weight")), limit).alias("target"))


def _choose_large(large: Column, wanted: Column, small_total: Column) -> Column:
    """Which large documents the last, partial pass takes, largest first: ``(left, keys)``.

    A document is taken if it fits what is still wanted, or if leaving it out would miss the target by more.
    """
    start = F.struct(wanted.cast("double").alias("left"), F.array().cast("array<bigint>").alias("keys"),
                     (small_total + F.aggregate(large, F.lit(0).cast("long"), lambda a, d: a + d["size"])).cast("double").alias("rest"))

    def step(state: Column, doc: Column) -> Column:
        rest = state["rest"] - doc["size"]
        take = (doc["size"] <= state["left"]) | (doc["size"] - state["left"] < state["left"] - rest)
        return F.struct(F.when(take, state["left"] - doc["size"]).otherwise(state["left"]).alias("left"),
                        F.when(take, F.array_append(state["keys"], doc["place"])).otherwise(state["keys"]).alias("keys"),
                        rest.alias("rest"))

    return F.aggregate(large, start, step)


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plan_mix(docs: DataFrame, size: Column, source: Column, order: Column, schedules: Sequence[Sequence[float]] = SCHEDULES,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``row`` (all columns of ``docs``) with ``size, source_size, target, taken, positions, place``, in no order.

    ``order`` is a 64-bit hash that gives each document its place inside its
    source.  ``taken`` counts the words the mix takes of the document, with
    repeats; ``positions`` has the training time of every copy.  Sizes are saved
    first, so that planning reads no text again.
    """
    block = F.shiftrightunsigned(F.col("place"), 64 - BLOCK_BITS)
    key = F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), key.alias("key"), order.alias("place")).withColumn("block", block)
    narrow = _saved(docs.select(size.alias("size"), source.alias("source"), key.alias("key"), order.alias("place")), "sizes").withColumn("block", block)
    targets = (source_targets(narrow.select("source", "size"), schedules, max_repeats)
               .withColumn("key", F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))).drop("source"))
    is_large = F.col("size") * LARGE_PART > F.col("source_size")
    blocks = (narrow.drop("source").join(targets.select("key", "source_size"), "key").groupBy("key", "block")
              .agg(F.sum("size").alias("all"), F.sum(F.when(is_large, 0).otherwise(F.col("size"))).alias("small"),
                   F.collect_list(F.when(is_large, F.struct("size", "place"))).alias("large")))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("key", "block", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("all_before"),
                            F.coalesce(F.sum("small").over(before), F.lit(0)).alias("small_before"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (blocks.groupBy("key").agg(F.sum("small").alias("small"), F.sort_array(F.flatten(F.collect_list("large")), False).alias("large"))
            .join(targets, "key").withColumn("passes", passes)
            .withColumn("choice", _choose_large(F.col("large"), F.col("target") - F.col("passes") * F.col("source_size"), F.col("small")))
            .select("key", "source_size", "target", "segments", "passes", F.col("choice.left").alias("left"), F.col("choice.keys").alias("keys")))
    inside = Window.partitionBy("key", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.join(offsets.join(plan, "key"), ["key", "block"])
              .withColumn("middle", F.col("all_before") + F.sum("size").over(inside) - F.col("size") / 2)
              .withColumn("small_middle", F.col("small_before") + F.sum(F.when(is_large, 0).otherwise(F.col("size"))).over(inside) - F.col("size") / 2))
    extra = F.when(is_large, F.array_contains("keys", F.col("place"))).otherwise(F.col("small_middle") < F.col("left"))
    copies = F.when(F.col("size") > 0, F.col("passes") + extra.cast("long")).otherwise(0)
    share = lambda n: F.least(F.lit(1.0), (n * F.col("source_size") + F.col("middle")) / F.col("target"))
    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0).cast("long"), copies - 1), lambda n: _time_of(share(n), F.col("segments"))))
    return placed.select("row", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), positions.alias("positions"), "place")


def mix(docs: DataFrame, size: Column, source: Column, order: Column, schedules: Sequence[Sequence[float]] = SCHEDULES,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``plan_mix`` without ``place``, sorted by first position."""
    return plan_mix(docs, size, source, order, schedules, max_repeats).orderBy(F.col("positions")[0].asc_nulls_last(), "place").drop("place")


def training_order(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """All copies of ``docs`` that the mix takes, one row each, sorted by an added column with their training time."""
    name = "position"
    while name.lower() in map(str.lower, docs.columns):
        name = f"mix_{name}"
    mixed = plan_mix(docs, word_count(F.col(text)), F.col(source), F.xxhash64(doc_id, text))
    return mixed.select("row.*", F.explode("positions").alias(name)).orderBy(name, F.xxhash64(doc_id))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, and when: one row per document."""
    docs = _saved(read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                                                   F.xxhash64("doc_id", "text").alias("place")), "documents")
    mixed = mix(docs, F.col("size"), F.col("source"), F.col("place"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", F.col("positions")[0].alias("position"))
