"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

1. Each document gives the set of its five-word shingles, a digest of that set, and one hash per band of
   MinHash values.  Documents with equal sets form one class and go on as one row.
2. Classes that share a band hash are candidates.  Each is tied to the smallest one in its bucket only, so a
   bucket of any size adds rows in proportion; connected candidates make up a candidate group.
3. Inside each group every pair is verified on the full shingle sets.  A large group is cut into blocks, and
   each pair of blocks is a task of its own, which returns counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.words import Words, mix, slices
from chartlake.operators.components import connected_components
from chartlake.sources.zones import frozen

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
ROWS_PER_BAND = 8
#: Documents in a block; a verifying task holds the texts of two blocks.
BLOCK = 2048
#: Shingles in more than so many documents of a task are counted by matrix product, others pair by pair.
RARE = 12
#: Rows of a table of all pairs of texts that are compared at a time.
STRIP = 256

#: Tells texts of one id apart.
COPY = "xxhash64(coalesce(text, ''))"


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """The fewest bands of ``rows`` values in which a pair at the threshold meets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


class Shingles:
    """The distinct shingles of each text: ``hash``, sorted within each ``text``; ``count`` of them per text.

    A text of one to four words has all its words as its only shingle, an empty one has none.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        first, gram = words.windows(SHINGLE_WORDS)
        text = words.text[first]
        for size in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(words.count == size)
            if len(short):
                begin, own = words.windows(size)
                only = np.isin(words.text[begin], short) & (begin == words.first[words.text[begin]])
                text, gram = np.concatenate([text, words.text[begin[only]]]), np.concatenate([gram, own[only]])
        order = np.lexsort((gram, text))
        text, gram = text[order], gram[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
        self.text, self.hash = text[new], gram[new]
        self.count = np.bincount(self.text, minlength=len(texts))
        self.filled = np.flatnonzero(self.count)
        self.begin = (np.cumsum(self.count) - self.count)[self.filled]

    def digests(self) -> list[bytes]:
        """128 bits that are equal for equal sets."""
        out = np.zeros((len(self.count), 2), np.uint64)
        if len(self.filled):
            for k in (0, 1):
                out[self.filled, k] = np.add.reduceat(mix(self.hash + np.uint64(k + 1)), self.begin)
        return [row.tobytes() for row in out]

    def band_hashes(self, bands: int, rows: int) -> np.ndarray:
        """One row per text with shingles, one column per band."""
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        out = np.zeros((len(self.filled), bands), np.uint64)
        if len(self.filled):
            for k, factor in enumerate(factors):
                least = np.minimum.reduceat(self.hash * factor, self.begin)
                out[:, k // rows] = mix(out[:, k // rows] + least + np.uint64(k))
        return out


def _profile(bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 18):
            shingles = Shingles(batch.column("text"))
            hashes = shingles.band_hashes(bands, rows).view(np.int64)
            ends = np.cumsum(np.where(shingles.count > 0, bands, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    batch.column("copy"),
                    pa.array(shingles.digests(), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes.ravel())),
                ],
                ["doc_id", "copy", "digest", "bands"],
            )

    return run


def intersections(shingles: Shingles) -> np.ndarray:
    """How many shingles each pair of texts shares."""
    n = len(shingles.count)
    shared = np.zeros(n * n, np.float32)
    order = np.argsort(shingles.hash, kind="stable")
    text, gram = shingles.text[order], shingles.hash[order]
    begin = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
    size = np.diff(np.append(begin, len(gram)))
    for k in range(2, min(n, RARE) + 1):
        members = text[begin[size == k][:, None] + np.arange(k)]
        if len(members):
            a, b = np.triu_indices(k, 1)
            pairs, times = np.unique(members[:, a] * n + members[:, b], return_counts=True)
            shared[pairs] += times
    shared = shared.reshape(n, n)
    shared += shared.T
    common = np.flatnonzero(size > RARE)
    for at in range(0, len(common), 4096):
        some = common[at : at + 4096]
        column = np.repeat(np.arange(len(some)), size[some])
        row = text[np.repeat(begin[some], size[some]) + np.arange(size[some].sum()) - np.repeat(np.cumsum(size[some]) - size[some], size[some])]
        holds = np.zeros((n, len(some)), np.float32)
        holds[row, column] = 1
        shared += holds @ holds.T
    return shared


def _verify(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links of one pair of blocks: for each document how many, and the first document it is tied to."""
        table = table.combine_chunks()
        shingles = Shingles(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()))
        node = table.column("node").to_pylist()
        true = np.array([a == b for a, b in zip(shingles.digests(), node)], bool)  # an id may name several texts
        shared = intersections(shingles)
        linked = np.empty(shared.shape, bool)
        strips = [slice(at, at + STRIP) for at in range(0, len(node), STRIP)]
        for k in strips:
            linked[k] = shared[k] >= threshold * (shingles.count[k, None] + shingles.count[None, :] - shared[k]) - 1e-6
        del shared
        linked &= (true[:, None] & true[None, :]) & (shingles.count > 0)[:, None]
        np.fill_diagonal(linked, False)
        block = table.column("block").to_numpy()
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= block[:, None] != block[None, :]
        root = np.arange(len(node))
        while True:
            least = np.minimum(root, np.concatenate([root[:0], *(np.where(linked[k], root[None, :], len(node)).min(axis=1) for k in strips)]))
            least = least[least]
            if (least == root).all():
                break
            root = least
        some = np.flatnonzero(linked.any(axis=1))
        return pa.table({"src": pa.array([node[i] for i in some], pa.binary()), "dst": pa.array([node[root[i]] for i in some], pa.binary()), "n_links": pa.array(linked.sum(axis=1)[some], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, class_id, n_links, n_copies, copy``, one row per row of ``docs``.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``threshold``; a pair
    just at it is found with probability ``recall``, a closer one almost surely.  ``class_id`` is the smallest
    ``doc_id`` reachable over links, ``n_links`` the number of different texts linked to this one, and
    ``n_copies`` the number of rows with exactly its shingles, itself included.  ``copy`` is a digest of the text,
    which tells apart different texts that share an id.

    Texts without words (null, empty) are copies of each other and link to nothing else.  Repeated rows are
    copies.  A row with a null ``doc_id`` belongs to the class of its copies.  Columns other than ``doc_id`` and
    ``text`` are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = frozen(
        docs.withColumn("copy", F.expr(COPY)).mapInArrow(
            _profile(bands_for(threshold, recall, ROWS_PER_BAND), ROWS_PER_BAND), "doc_id LONG, copy LONG, digest BINARY, bands ARRAY<LONG>"
        )
    )
    classes = profile.groupBy(F.col("digest").alias("node")).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("bands").alias("bands"))
    classes = frozen(classes)
    buckets = classes.select("node", F.posexplode("bands").alias("band", "value"))
    heads = buckets.groupBy("band", "value").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = buckets.join(heads, ["band", "value"]).where("node != head").select(F.col("node").alias("src"), F.col("head").alias("dst"))
    groups = connected_components(candidates.distinct())

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    placed = (
        groups.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
        .join(classes.select("node", "first_id"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("component", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("first_id").alias("doc_id"))
    )
    links = frozen(
        docs.join(placed, "doc_id")
        .groupBy("component", "low", "high")
        .applyInArrow(_verify(threshold), "src BINARY, dst BINARY, n_links LONG")
    )
    counts = links.groupBy(F.col("src").alias("node")).agg(F.sum("n_links").alias("n_links"))
    joined = connected_components(links.select("src", "dst")).withColumnRenamed("component", "group")
    grouped = (
        classes.select("node", "first_id", "n_copies")
        .join(joined, "node", "left")
        .join(counts, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("class_id"))
    members = grouped.join(smallest, "group").select(F.col("node").alias("digest"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return profile.select("doc_id", "copy", "digest").join(members, "digest").select("doc_id", "class_id", "n_links", "n_copies", "copy")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns.

    Of rows that repeat both id and text one stays; different texts that share an id are judged one by one.  Rows
    without an id can't be told apart and stay.
    """
    later = near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias("__id"), F.col("copy").alias("__copy")).distinct()
    kept = docs.withColumn("__key", F.expr(COPY))
    kept = kept.join(later, (F.col("doc_id") == F.col("__id")) & (F.col("__key") == F.col("__copy")), "left_anti")
    known = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "__key"])
    return known.union(kept.where("doc_id IS NULL")).drop("__key")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class, links and copies of every document."""
    return near_duplicates(spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))).drop("copy")
