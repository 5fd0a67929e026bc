"""Mixing sources to target weights: how often each document goes into a training mix.

Sources share a budget of words by weight, and no source is repeated more than a given number of times.  A source
with a target of 1.3 times its size goes in once as a whole, and documents with 0.3 times its size go in once more.
Which ones is a subset-sum problem, solved on counts instead of documents:

1. documents are counted by source and exact number of words;
2. each source takes the same share of every length, short of a last piece of the budget, and bounded-knapsack dynamic
   programming over the lengths still left fills that piece to the word, or as near as documents allow;
3. so many documents of each length are chosen in a seeded random order.

Only counts meet in one place: a source's group has one row for each length that occurs.  Choosing deals documents of
one source and length out to ``BUCKETS`` groups, so a third of all rows may share both.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.sources.zones import frozen

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a source's budget that are left to dynamic programming, or a quarter of a smaller budget.
ROOM = 1 << 15
BUCKETS = 256


def fill(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that their words come nearest to ``budget``.

    Dynamic programming over sums: each length goes in as groups of 1, 2, 4 ... documents, and every sum remembers the
    group that reached it first.  Sums may pass the budget by less than the shortest document.
    """
    taken = np.zeros(len(lengths), np.int64)
    usable = np.flatnonzero((counts > 0) & (lengths > 0))
    if budget <= 0 or not len(usable):
        return taken
    top = budget + int(lengths[usable].min())
    by = np.full(top, -1, np.int64)
    reached = np.zeros(top, bool)
    reached[0] = True
    groups: list[tuple[int, int, int]] = []
    for k in usable[np.argsort(-lengths[usable], kind="stable")]:
        left, size = min(int(counts[k]), (top - 1) // int(lengths[k])), 1
        while left > 0 and not reached[budget]:
            size = min(size, left)
            step = size * int(lengths[k])
            new = np.flatnonzero(reached[: top - step] & ~reached[step:]) + step if step < top else []
            by[new] = len(groups)
            groups.append((k, size, step))
            reached[new] = True
            left, size = left - size, 2 * size
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        k, size, step = groups[by[at]]
        taken[k] += size
        at -= step
    return taken


def choose_counts(budget: int, lengths: np.ndarray, counts: np.ndarray, room: int = ROOM) -> np.ndarray:
    """How many documents of each length make up ``budget`` words, with about the same share of every length."""
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    room = min(room, budget // 4)
    exact = counts * ((budget - room) / max(1, total))
    taken = np.floor(exact).astype(np.int64)
    left = budget - int(lengths @ taken)
    for k in np.argsort(taken - exact, kind="stable"):  # one more of the lengths that rounding cut most
        if left <= 2 * room:
            break
        if taken[k] < counts[k] and lengths[k] <= left - room:
            taken[k] += 1
            left -= int(lengths[k])
    return taken + fill(left, lengths, counts - taken)


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: whole rounds of all documents, and how many documents go in once more."""
    lengths, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    total = int(lengths @ counts)
    rounds, rest = divmod(round(float(group["target"].iloc[0])), total) if total else (0, 0)
    return group[["source", "size"]].assign(rounds=rounds, more=choose_counts(rest, lengths, counts))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: words to take from each source.

    The targets add up to ``share`` of all words and are in proportion to the weights, but none is above ``most`` times
    its source; what such sources leave goes to the others by weight.  A source without a positive weight gets none.

    Sources are filled in the order in which they reach their limit as the budget grows.  The table has one row per
    source and passes through one task.
    """
    limit = F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0)
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    order = Window.orderBy(F.when(weight > 0, limit / weight).otherwise(0.0), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.nullif(F.sum(weight).over(after), F.lit(0.0))
    rows = sources.withColumns({"level": level, "limit": limit, "part": weight})
    highest = F.max(F.when(F.col("limit") > F.col("level") * F.col("part"), F.col("level"))).over(Window.partitionBy())
    target = F.coalesce(F.least("limit", highest * F.col("part")), F.col("limit"))
    return rows.withColumn("target", target).drop("level", "limit", "part")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs`` (``doc_id, text, source``).

    ``size`` is the number of words of the text, ``target`` the words that the mix should take from its source (see
    ``source_targets``) and ``copies`` how often the document goes in, from 0 to ``most``.  ``weights`` has one row
    ``source, weight`` per source.

    A null or empty text has no words and goes in with its source's whole rounds only.  Rows without a source form a
    source of their own.  Rows that repeat an id are chosen one by one.  The same rows and seed give the same mix in any
    order and partitioning.  Other columns are ignored, and an empty table gives an empty mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    slim = frozen(docs.select("doc_id", "source", words.alias("size")))
    order = F.xxhash64(F.lit(seed), "doc_id")
    slim = slim.select("*", order.alias("order"), F.pmod(order, F.lit(BUCKETS)).cast("int").alias("bucket"))
    counts = slim.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))

    weights = weights.select(F.col("source").alias("named"), "weight")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    targets = source_targets(sizes, share, float(most)).select(F.col("source").alias("own"), "source_size", "target")
    planned = lengths.join(targets, F.col("source").eqNullSafe(F.col("own"))).drop("own")
    planned = planned.groupBy("source").applyInPandas(_plan, "source STRING, size LONG, rounds LONG, more LONG")

    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("c")
    parts = parts.join(planned.alias("p"), F.expr("c.source <=> p.source AND c.size = p.size"))
    parts = parts.select("c.source", "c.size", "bucket", "rounds", (F.col("more") - F.col("before")).alias("quota"))

    place = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("order", "doc_id"))
    chosen = slim.withColumn("place", place).alias("d")
    chosen = chosen.join(parts.alias("q"), F.expr("d.source <=> q.source AND d.size = q.size AND d.bucket = q.bucket"))
    chosen = chosen.join(targets, F.expr("d.source <=> own"))
    copies = (F.col("rounds") + (F.col("place") <= F.col("quota")).cast("long")).alias("copies")
    return chosen.select("doc_id", "d.source", "d.size", "source_size", "target", copies)


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``source, weight``: the given weights dealt out in turn to the sources of ``docs``, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, sources weighing 3, 1 and 2 in turn."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    mixed = mix(docs, weights_in_turn(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
