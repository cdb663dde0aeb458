"""Approximate nearest neighbours with a graph that Spark joins refine.

Building: every vector gets ``DEGREE`` neighbours.  A first guess comes from sorting the
vectors by which side of random planes they lie on, and comparing each with those around
it.  Then come rounds of NN-descent: neighbours of a vector are likely neighbours of each
other, so each vector's neighbourhood is joined together and compared inside, and pairs
that are closer than what they know so far are added.  Rounds end when few links are new.

Searching: a query starts at a vector of the graph and keeps a beam of the ``BEAM`` closest
seen.  Each round looks at the neighbours of all new ones in the beam, and at the points that
have them as neighbours, until none is new.  Queries go in blocks whose vectors are sent to all tasks.

Equal vectors are one point of the graph, so copies neither crowd out neighbours nor make
large groups.  All distances of results are Euclidean, in double precision, on the original
vectors.

Defined cases: vectors that are null, zero or hold null or non-finite components take no part;
vectors are compared with those of their own length; ties go to the smaller id; a query with
fewer candidates than asked for gets them all; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import run_dir
from loglens.sources.tables import read_table

DEGREE = 20
# A sort moves each vector once and a round of refinement about 40 times, so sorts that spare rounds are cheap.
PLANES, SORTS, AROUND = 24, 12, 1024
# More ranges than this would only add small tasks; each range is compared in runs anyway.
MOST_RANGES = 4096
# Refinement ends with the round that renews at most this share of all links.
SETTLED = 0.02
BEAM = 512
QUERY_BLOCK = 20_000
# So many points to look at are sent to all tasks; for more, all vectors are shuffled.
FEW_POINTS = 1 << 19


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def points(vectors: DataFrame) -> DataFrame:
    """``point, vector, id`` for every usable row of ``vectors (id, vector)``; equal vectors share the point of the smallest id."""
    usable = (F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists("vector", lambda x: x != 0))
    sound = vectors.select("id", F.transform("vector", lambda x: x.cast("double") + 0.0).alias("vector")).where(usable)
    sound = sound.withColumn("hash", F.xxhash64("vector"))
    first = sound.groupBy("hash").agg(F.min("id").alias("point"))
    return sound.join(first, "hash").select("point", "vector", "id")


def _top_pairs(ids: np.ndarray, vectors: np.ndarray, keep: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its closest others of the same set, if closer than ``known``: from, to, squared distance."""
    norms = (vectors * vectors).sum(1)
    d = norms[:, None] + norms[None] - 2 * vectors @ vectors.T
    np.fill_diagonal(d, np.inf)
    keep = min(keep, len(ids) - 1)
    near = np.argpartition(d, keep - 1, 1)[:, :keep] if keep > 0 else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(d, near, 1)
    good = found < (np.inf if known is None else known[:, None])
    return np.broadcast_to(ids[:, None], near.shape)[good], ids[near][good], np.maximum(found[good], 0)


def _pair_batch(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b, d = (np.concatenate(x) if parts else np.zeros(0) for x in (zip(*parts) if parts else ((), (), ())))
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)), pa.array(d.astype(np.float32))], names=["a", "b", "d"])


def _compare_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare vectors of one order in runs of ``AROUND``; the last run of an order or task has up to twice as many."""
    order, ids, vectors = None, np.zeros(0, np.int64), None
    for batch in batches:
        orders = batch.column(2).to_numpy() >> PLANES
        for own in np.unique(orders).tolist():
            place = np.flatnonzero(orders == own)
            part = batch.slice(place[0], len(place))
            if own != order and len(ids) > 1:
                yield _pair_batch([_top_pairs(ids, vectors, DEGREE)])
            new_ids, new = part.column(0).to_numpy(), _matrix(part.column(1), np.float32)
            order, ids, vectors = own, *((np.concatenate([ids, new_ids]), np.concatenate([vectors, new])) if own == order else (new_ids, new))
            while len(ids) >= 2 * AROUND:
                yield _pair_batch([_top_pairs(ids[:AROUND], vectors[:AROUND], DEGREE)])
                ids, vectors = ids[AROUND:], vectors[AROUND:]
    if len(ids) > 1:
        yield _pair_batch([_top_pairs(ids, vectors, DEGREE)])


def _compare_neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        bounds = np.append(0, np.cumsum(batch.column(0).value_lengths().to_numpy()))
        members = batch.column(0).flatten()
        ids, reach = (members.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        vectors = _matrix(members.field(2), np.float32)
        for first, last in zip(bounds, bounds[1:]):
            if last - first > 1:
                found.append(_top_pairs(ids[first:last], vectors[first:last], DEGREE, reach[first:last]))
        yield _pair_batch(found)


def _closest(pairs: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` closest ``b`` of each ``a``, each with the least of its other columns."""
    order = Window.partitionBy("a").orderBy("d", "b")
    marks = [F.min(c).alias(c) for c in pairs.columns if c not in ("a", "b")]
    # Dealt by ``a`` once, pairs need no other shuffle to be counted once and ranked.
    return (pairs.repartition("a").groupBy("a", "b").agg(*marks).withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place"))


def _neighbourhoods(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """``members`` of every point's neighbourhood: itself, its neighbours, and the ``DEGREE`` closest points that it is a neighbour of."""
    # A list that is not full takes any neighbour.
    reach = graph.groupBy("a").agg(F.when(F.count("*") >= DEGREE, F.max("d")).alias("reach"))
    known = (nodes.join(reach, nodes["point"] == reach["a"], "left")
             .select(F.col("point").alias("b"), F.coalesce("reach", F.lit(float("inf")).cast("float")).alias("reach"), "vector"))
    itself = nodes.select(F.col("point").alias("a"), F.col("point").alias("b"), F.lit(0).cast("float").alias("d"), F.lit(False).alias("back"))
    links = graph.select("a", "b", "d", F.lit(False)).unionAll(graph.select("b", "a", "d", F.lit(True)))
    around = (itself.unionAll(links).repartition("b").groupBy("b", "a")
              .agg(F.min("d").alias("d"), F.max("back").alias("back"), F.min("back").alias("only_back")))
    order = Window.partitionBy("a").orderBy(F.desc("back"), "d", "b")
    near = around.join(known, "b").withColumn("place", F.row_number().over(order)).where(~F.col("only_back") | (F.col("place") <= DEGREE))
    return near.groupBy("a").agg(F.collect_list(F.struct("b", "reach", "vector")).alias("members")).select("members")


def build_graph(nodes: DataFrame) -> DataFrame:
    """``a, b, d``: neighbours of every point of ``nodes (point, vector)`` with their squared distance."""
    nodes = nodes.select("point", F.col("vector").cast("array<float>").alias("vector"))
    first = nodes.select("vector").limit(1).collect()
    size = len(first[0]["vector"]) if first else 1
    planes = np.random.default_rng(0).normal(size=(SORTS, PLANES, size)).astype(np.float32)
    ranges = max(1, min(SORTS * nodes.count() // AROUND, MOST_RANGES))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once for each order, with the order's number above the sides of its planes."""
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1), np.float32)
                for order, own in enumerate(planes):
                    place = (vectors @ own.T > 0) @ (1 << np.arange(PLANES)) + (order << PLANES)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.astype(np.int64))], names=["point", "vector", "place"])

    near = (nodes.mapInArrow(places, "point long, vector array<float>, place long")
            .repartitionByRange(ranges, "place", "point").sortWithinPartitions("place", "point").mapInArrow(_compare_around, "a long, b long, d float"))
    graph = _saved(_closest(near, DEGREE), "neighbours")
    links = renewed = graph.count()
    while renewed > SETTLED * links:
        better = _neighbourhoods(nodes, graph).mapInArrow(_compare_neighbourhoods, "a long, b long, d float")
        known_links = graph.select("a", "b", "d", F.lit(False).alias("new")).unionAll(better.select("a", "b", "d", F.lit(True)))
        marked = _saved(_closest(known_links, DEGREE), "neighbours")
        links, renewed = marked.agg(F.count("*"), F.count_if("new")).first()
        graph = marked.drop("new")
    return graph


def _measure(keys: np.ndarray, queries: np.ndarray):
    """Distances of points from their queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gap = queries[np.searchsorted(keys, batch.column(0).to_numpy())] - _matrix(batch.column(4), np.float64)
                d = np.sqrt((gap * gap).sum(1))
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(d)], names=["query", "reach", "point", "next", "score"])

    return run


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """``query, point, score``: the closest points that a walk over the graph finds for each of ``queries (query, start, vector)``.

    The walk of each query begins at its point ``start``.
    """
    spark = nodes.sparkSession
    back = _closest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "d"), DEGREE)
    links = graph.select("a", "b").unionAll(back.select("a", "b")).groupBy("a").agg(F.collect_set("b").alias("next"))
    places = _saved(nodes.join(links, F.col("point") == F.col("a"), "left")
                    .select("point", F.coalesce("next", F.array().cast("array<long>")).alias("next"), "vector"), "places")
    blocks = -(-queries.count() // QUERY_BLOCK)
    queries = _saved(queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks or 1))), "queries")
    found = spark.createDataFrame([], "query long, point long, score double")
    for block in range(blocks):
        own = queries.where(F.col("block") == block)
        rows = own.select("query", "vector").toArrow().combine_chunks().sort_by("query")
        if not rows.num_rows:
            continue
        measure = _measure(rows.column("query").to_numpy(), _matrix(rows.column("vector").combine_chunks(), np.float64))
        # Points in the beam whose neighbours have been looked at have no ``next``.
        state = own.select("query", F.array().cast("array<struct<score: double, point: long, next: array<long>>>").alias("beam"), F.array("start").alias("fresh"))
        ahead = rows.num_rows
        while ahead:
            reach = F.when(F.size("beam") == beam, F.element_at("beam", -1)["score"]).otherwise(float("inf"))
            asked = state.select("query", reach.alias("reach"), F.explode("fresh").alias("point"))
            met = ((F.broadcast(asked) if ahead <= FEW_POINTS else asked).join(places, "point")
                   .select("query", "reach", "point", "next", "vector").mapInArrow(measure, "query long, reach double, point long, next array<long>, score double")
                   .where("score <= reach").groupBy("query").agg(F.collect_list(F.struct("score", "point", "next")).alias("met")))
            closest = F.slice(F.array_sort(F.concat("beam", F.coalesce("met", F.array()))), 1, beam)
            following = F.flatten(F.filter("beam.next", lambda x: x.isNotNull()))
            state = _saved(state.select("query", "beam").join(met, "query", "left").select("query", closest.alias("beam"))
                           .select("query", F.transform("beam", lambda x: F.struct(x["score"].alias("score"), x["point"].alias("point"), F.lit(None).cast("array<long>").alias("next"))).alias("beam"),
                                   F.array_except(following, "beam.point").alias("fresh")), "beam")
            ahead = state.agg(F.sum(F.size("fresh"))).first()[0]
        found = found.unionAll(state.select("query", F.inline("beam")).select("query", "point", "score"))
    return found


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100, count: int = 10) -> DataFrame:
    """The ``count`` nearest vectors of every query, which are the rows whose id is divisible by ``every``."""
    rows = _saved(points(read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))), "points")
    nodes = _saved(rows.where("id = point").dropDuplicates(["point"]).select("point", "vector"), "nodes")
    asked = rows.where(F.col("id") % every == 0).select(F.col("id").alias("query"), F.col("point").alias("start"), "vector").dropDuplicates(["query"])
    found = spark.createDataFrame([], "query long, point long, score double")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("id") % every == 0).alias("asked"))
    for r in lengths.where("n > 1 and asked > 0").orderBy("length").collect():
        alike = F.size("vector") == r.length
        found = found.unionAll(search(nodes.where(alike), build_graph(nodes.where(alike)), asked.where(alike)))
    # One more copy of each point than asked for is enough, as a query is no neighbour of itself.
    copies = rows.select("point", "id").withColumn("copy", F.row_number().over(Window.partitionBy("point").orderBy("id"))).where(F.col("copy") <= count + 1)
    order = Window.partitionBy("query").orderBy("score", "id")
    ranked = found.join(copies, "point").where("query != id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
