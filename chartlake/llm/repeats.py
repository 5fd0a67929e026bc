"""Substring deduplication: remove passages that an earlier document already has, wherever they stand.

A passage is repeated when ``WINDOW`` consecutive words also occur in a document with a smaller id.  Comparing
the hash of every window with all others would move one row per word.  Instead short anchors are hashed only at
positions that lie in a difference cover modulo ``PERIOD``: for any two positions there is a shift below the
period that takes both into the cover, so two equal windows always share an aligned anchor.  Only windows around
an anchor found in several places are then extended to their full length and compared.

Documents are handled in blocks of neighbouring ids.  A block sends each hash once, so even a passage that stands
in every document adds one row per block.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.words import Words, slices

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Documents of 2**BLOCK_BITS neighbouring ids make a block, which one task holds in memory.
BLOCK_BITS = 11

LAST = np.iinfo(np.int64).max


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows of ``ANCHOR`` words at cover positions."""
    first, gram = words.windows(ANCHOR)
    chosen = np.isin((first - words.first[words.text[first]]) % PERIOD, COVER)
    return first[chosen], gram[chosen]


def _pairs(block: np.ndarray, gram: np.ndarray) -> pa.RecordBatch:
    """Each distinct pair of block and hash."""
    order = np.lexsort((gram, block))
    block, gram = block[order], gram[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (block[1:] != block[:-1])
    return pa.RecordBatch.from_arrays([pa.array(block[new], pa.int64()), pa.array(gram[new].view(np.int64))], ["block", "gram"])


def _block_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=4 << 20):
        words = Words(batch.column("text"))
        first, gram = _anchors(words)
        yield _pairs(batch.column("block").to_numpy()[words.text[first]], gram)


def _found(gram: np.ndarray, table: pa.Table) -> np.ndarray:
    """Which hashes are in the table."""
    return np.isin(gram, table.column("gram").to_numpy().view(np.uint64))


def _extend(docs: pa.Table, shared: pa.Table) -> pa.Table:
    """The full windows that hold a shared anchor within their first ``PERIOD`` positions."""
    out = []
    for batch in slices(docs.to_batches()):
        words = Words(batch.column("text"))
        first, gram = _anchors(words)
        edge = np.zeros(len(words.text) + 1, np.int64)
        hit = first[_found(gram, shared)]
        np.add.at(edge, np.maximum(hit - PERIOD + 1, 0), 1)
        np.add.at(edge, hit + 1, -1)
        start, window = words.windows(WINDOW)
        window = window[np.cumsum(edge)[start] > 0]
        out.append(window)
    window = np.unique(np.concatenate([np.zeros(0, np.uint64), *out]))
    block = docs.column("block")[0].as_py() if docs.num_rows else 0
    return pa.table({"block": pa.array(np.full(len(window), block)), "gram": pa.array(window.view(np.int64))})


def _cut(docs: pa.Table, earlier: pa.Table) -> pa.Table:
    """The block's documents without the words of windows seen in an earlier block or document."""
    batches = list(slices(docs.to_batches()))
    parts = [Words(batch.column("text")) for batch in batches]
    windows = [words.windows(WINDOW) for words in parts]
    ids = [batch.column("doc_id").fill_null(LAST).to_numpy() for batch in batches]
    gram = np.concatenate([np.zeros(0, np.uint64), *(g for _, g in windows)])
    doc = np.concatenate([np.zeros(0, np.int64), *(i[w.text[first]] for i, w, (first, _) in zip(ids, parts, windows))])
    seen = _found(gram, earlier)
    if len(gram):
        order = np.argsort(gram, kind="stable")
        new = np.concatenate([[True], gram[order][1:] != gram[order][:-1]])
        least = np.minimum.reduceat(doc[order], np.flatnonzero(new))
        seen[order] |= doc[order] > least[np.cumsum(new) - 1]
    out, at = [], 0
    for batch, words, (first, _) in zip(batches, parts, windows):
        gone = words.covered(first[seen[at : at + len(first)]], WINDOW)
        at += len(first)
        out.append(
            pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.count, pa.int64()), pa.array(words.per_text(gone), pa.int64()), words.kept_text(~gone)],
                ["doc_id", "n_words", "n_removed", "text"],
            )
        )
    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})
    return pa.Table.from_batches(out, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without passages that an earlier one has.

    Every word covered by a window of 13 words that also starts in a document with a smaller ``doc_id`` is
    removed; windows are judged on the input.  ``text`` holds the words left, joined by one space.

    A null text has no words.  Rows that share an id don't remove words from each other, and a row without an id
    counts as the last document.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("block", F.shiftright(F.coalesce("doc_id", F.lit(int(LAST))), BLOCK_BITS))
    by_gram = Window.partitionBy("gram")
    anchors = docs.select("block", "text").mapInArrow(_block_anchors, "block LONG, gram LONG")
    shared = anchors.select("block", "gram", F.min("block").over(by_gram).alias("low"), F.max("block").over(by_gram).alias("high"))
    shared = shared.where("low < high").select("block", "gram")
    blocks = docs.groupBy("block")
    windows = blocks.cogroup(shared.groupBy("block")).applyInArrow(_extend, "block LONG, gram LONG")
    earlier = windows.select("block", "gram", F.min("block").over(by_gram).alias("low")).where("low < block").select("block", "gram")
    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(_cut, "doc_id LONG, n_words LONG, n_removed LONG, text STRING")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words kept and removed in every document, with a digest of the text that is left."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
