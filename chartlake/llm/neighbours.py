"""Approximate nearest neighbours by inner product: a robust-pruned graph per shard, searched by beam.

Vectors of about the same length are dealt into shards of bounded size.  For each shard a directed graph is built: a greedy search for every
vector proposes neighbours, and pruning with relaxed distances keeps few but diverse edges.  Each query is then
searched in every shard by beam search, and the best of all shards are merged.

A further coordinate gives all vectors of a shard the same length, so that the largest inner product with a query is
also the smallest distance.  Next to much longer vectors it would hide how the others differ, so these have their own
shards.  Equal vectors are one point of the graph, with the smallest of their ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.sources.zones import frozen

NEAREST = 20
#: Vectors per shard on average; a task builds or searches one shard.
SHARD = 5000
#: Queries that are searched together.
QUERIES = 1000
DEGREE, BEAM, RELAXED = 32, 96, 1.1
BATCH = 250

USABLE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity')) AND exists(embedding, x -> x != 0)"

#: Vectors of one band differ in length by a factor of at most 4; those of length 1 are in the middle of theirs.
LARGEST = "array_max(transform(embedding, x -> abs(x)))"
BAND = "CAST(round((log2(largest) + log2(aggregate(embedding, 0D, (sum, x) -> sum + (x / largest) * (x / largest))) / 2) / 2) AS INT)"


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The ``beam`` points found closest to each query by inner product, closest first; -1 where there are fewer.

    ``edges`` holds each point's neighbours, -1 where there are fewer.  Point 0 is where searches begin.
    """
    many, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((many, beam), -1)
    near = np.full((many, beam), -np.inf, np.float32)
    done = np.ones((many, beam), bool)
    found[:, 0], near[:, 0], done[:, 0] = 0, queries @ points[0], False
    seen = np.zeros((many, len(points) + 1), bool)  # the last column stands for -1
    seen[:, [0, -1]] = True
    active = np.arange(many)
    while len(active):
        at = np.argmin(done[active], axis=1)  # the closest that isn't done, as they are sorted
        done[active, at] = True
        next_ = edges[found[active, at]]
        fresh = ~seen[active[:, None], next_]
        seen[active[:, None], next_] = True
        score = np.where(fresh, np.einsum("qnd,qd->qn", points[next_], queries[active]), -np.inf)
        ids = np.concatenate([found[active], np.where(fresh, next_, -1)], axis=1)
        near_ = np.concatenate([near[active], score], axis=1)
        done_ = np.concatenate([done[active], ~fresh], axis=1)
        best = np.argsort(-near_, axis=1, kind="stable")[:, :beam]
        own = rows[: len(active)]
        found[active], near[active], done[active] = ids[own, best], near_[own, best], done_[own, best]
        active = active[~done[active].all(axis=1)]
    return found


def prune(points: np.ndarray, centre: np.ndarray, pool: np.ndarray, relaxed: float, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each centre out of its pool (-1: none).

    The closest is kept, and all others go that are closer to it, by the factor ``relaxed``, than to the centre.
    """
    side = (points[0] ** 2).sum()
    pool = np.where(pool == centre[:, None], -1, pool)
    order = np.sort(pool, axis=1)
    order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
    away = np.where(order < 0, np.inf, np.sqrt(np.maximum(0, 2 * side - 2 * np.einsum("cpd,cd->cp", points[order], points[centre]))))
    sort = np.argsort(away, axis=1, kind="stable")[:, : 4 * degree]
    pool, away = np.take_along_axis(order, sort, 1), np.take_along_axis(away, sort, 1)
    held = points[pool]
    between = np.sqrt(np.maximum(0, 2 * side - 2 * held @ held.transpose(0, 2, 1)))
    out, row = np.full((len(centre), degree), -1), np.arange(len(centre))
    alive = np.isfinite(away)
    for k in range(degree):
        first = alive.argmax(axis=1)
        some = alive[row, first]
        if not some.any():
            break
        out[some, k] = pool[row, first][some]
        alive &= relaxed * between[row, first] > away
        alive[row, first] = False
    return out


def build(points: np.ndarray, seed: int = 1) -> np.ndarray:
    """The edges of the graph over ``points``, which all have the same length."""
    many, random = len(points), np.random.default_rng(seed)
    edges = random.integers(0, many, (many, DEGREE)) if many > 1 else np.full((many, DEGREE), -1)
    for relaxed in (1.0, RELAXED):
        for batch in np.array_split(random.permutation(many), -(-many // BATCH)) if many > 1 else []:
            pool = np.concatenate([beam_search(points, edges, points[batch]), edges[batch]], axis=1)
            edges[batch] = prune(points, batch, pool, relaxed)
            source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.lexsort((-np.einsum("ed,ed->e", points[source], points[target]), target))
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            back = np.full((len(ends), min(int(count.max()), 3 * DEGREE)), -1)
            near = place < back.shape[1]
            back[np.repeat(np.arange(len(ends)), count)[near], place[near]] = source[near]
            edges[ends] = prune(points, ends, np.concatenate([edges[ends], back], axis=1), relaxed)
    return edges


def scaled(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """The vectors, or each of them (``axis`` 1), with 1 as the largest component, so that squares stay in range."""
    return vectors / np.abs(vectors).max(axis=axis, keepdims=True)


def levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that makes them equally long; the first is the one nearest their mean."""
    vectors = scaled(vectors)
    squares = (vectors**2).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]], axis=1).astype(np.float32)


GRAPH = "dims INT, band INT, shard INT, vectors BINARY, edges BINARY, ids ARRAY<ARRAY<LONG>>"


def _graph(table: pa.Table) -> pa.Table:
    dims = table.column("dims")[0].as_py()
    vectors = np.array(table.column("embedding").combine_chunks().flatten(), np.float64).reshape(-1, dims)
    own = scaled(vectors)
    first = int(((own - own.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.r_[first, np.delete(np.arange(len(vectors)), first)]
    vectors = vectors[order]
    edges = build(levelled(vectors))
    return pa.table(
        {
            "dims": pa.array([dims], pa.int32()),
            "band": pa.array([table.column("band")[0].as_py()], pa.int32()),
            "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "edges": pa.array([edges.astype("<i4").tobytes()], pa.binary()),
            "ids": pa.array([table.column("ids").combine_chunks().take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
        }
    )


def _search(k: int):
    def run(graph: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if graph.num_rows and queries.num_rows:
            dims = graph.column("dims")[0].as_py()
            vectors = np.frombuffer(graph.column("vectors")[0].as_py(), np.float64).reshape(-1, dims)
            edges = np.frombuffer(graph.column("edges")[0].as_py(), "<i4").reshape(-1, DEGREE)
            ids = graph.column("ids")[0].as_py()
            asked = np.array(queries.column("embedding").combine_chunks().flatten(), np.float64).reshape(-1, dims)
            points = levelled(vectors)
            level = np.concatenate([scaled(asked, 1), np.zeros((len(asked), 1))], axis=1).astype(np.float32)
            for at in range(0, len(asked), BATCH):
                for row, found in enumerate(beam_search(points, edges, level[at : at + BATCH], max(BEAM, 2 * k)), at):
                    own, query = queries.column("query_id")[row].as_py(), asked[row]
                    found = found[found >= 0]
                    near = sorted((-float(score), i) for score, f in zip((vectors[found] * query).sum(axis=1), found) for i in ids[f] if i != own)
                    for score, i in near[:k]:
                        out[0].append(own)
                        out[1].append(i)
                        out[2].append(-score)
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``.  A query doesn't find its own id; of equal scores the smaller id
    comes first.  Null, empty and zero vectors and those with a null or non-finite component take no part, and a query
    is compared only with vectors of its own number of components.  Repeated rows count once.  Every vector is indexed.
    """
    usable = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(USABLE).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).distinct()
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        usable.withColumn("place", F.row_number().over(by_vector))
        .where(F.col("place") <= k + 1)  # further ones can't be among k results
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("dims", F.size("embedding"))
        .withColumn("largest", F.expr(LARGEST))
        .withColumn("band", F.expr(BAND))
        .drop("largest")
    )
    points = frozen(points)
    bands = frozen(points.groupBy("dims", "band").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards")))
    dealt = points.join(F.broadcast(bands), ["dims", "band"]).withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), "shards").cast("int")).drop("shards")
    graphs = frozen(dealt.groupBy("dims", "band", "shard").applyInArrow(_graph, GRAPH))

    asked = queries.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(USABLE)
    asked = asked.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["query_id"])
    asked = frozen(asked.withColumn("dims", F.size("embedding")))
    parts = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    asked = asked.join(F.broadcast(bands), "dims").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).drop("shards")
    graphs = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    key = ("dims", "band", "shard", "part")
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_search(k), "query_id LONG, vec_id LONG, score DOUBLE")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
