"""Quality rules: word statistics and compression bands that reject junk text.

Text that repeats itself compresses too well, random characters hardly at all.  How well good text
compresses depends on its length, so every length has limits of its own.  The whole document and each
fixed chunk of it must lie inside them; a chunk shows junk that a long document would average out.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.words import Words, mix, slices

LEVEL = 3
CHUNK_BYTES = 4096
MIN_WORDS = 50

#: Up to so many bytes, the lowest and highest compressed size per byte of good text: a few hundredths
#: outside the range seen on good labelled documents in four languages.
BANDS = (
    (128, 0.55, 2.00),
    (256, 0.46, 1.05),
    (512, 0.50, 0.85),
    (1024, 0.475, 0.75),
    (2048, 0.455, 0.68),
    (4096, 0.43, 0.62),
    (8192, 0.41, 0.58),
    (16384, 0.395, 0.56),
    (65536, 0.37, 0.54),
    (float("inf"), 0.33, 0.54),
)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

SCORES = (
    "doc_id LONG, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, "
    "base_failed BOOLEAN, kept BOOLEAN, ratio DOUBLE, lowest_chunk DOUBLE, highest_chunk DOUBLE"
)


def chunks(text: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    """Consecutive chunks of ``size`` bytes; a last piece under half that size stays with the one before."""
    cuts = list(range(0, max(1, len(text) - size // 2), size))
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    low, high = next((low, high) for most, low, high in bands if size <= most)
    return low <= ratio <= high


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in slices(batches):
        texts = batch.column("text").fill_null("")
        words = Words(texts)
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data])])
        first, gram = words.windows(3)
        _, which, times = np.unique(gram ^ mix(words.text[first].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
        repeated = words.per_text(words.covered(first[times[which] > 1], 3))
        base_failed = (words.count < MIN_WORDS) | (100 * repeated > 50 * words.count)
        whole, low, high, inside = [], [], [], []
        data = words.data.tobytes()
        for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            text = data[a:b]
            parts = [(len(p), len(compressor.compress(p)) / max(1, len(p))) for p in chunks(text)]
            ratio = parts[0][1] if len(parts) == 1 else len(compressor.compress(text)) / len(text)
            whole.append(ratio)
            low.append(min(r for _, r in parts))
            high.append(max(r for _, r in parts))
            inside.append(all(in_band(*p) for p in [(len(text), ratio), *parts]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(words.count, pa.int64()),
                pa.array(words.per_text(letters[words.end] - letters[words.start]), pa.int64()),
                pa.array(symbols[words.offsets[1:]] - symbols[words.offsets[:-1]], pa.int64()),
                pa.array([repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
                pa.array(repeated, pa.int64()),
                pa.array(base_failed),
                pa.array(~base_failed & np.array(inside, bool)),
                pa.array(whole, pa.float64()),
                pa.array(low, pa.float64()),
                pa.array(high, pa.float64()),
            ],
            [field.split()[0] for field in SCORES.split(", ")],
        )


def score(docs: DataFrame) -> DataFrame:
    """One row of statistics and the verdict ``kept`` for each row of ``docs`` (``doc_id, text``).

    A null or empty text has no words and fails.  Repeated rows are judged one by one, other columns
    of ``docs`` are ignored.  Nothing is shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(_score, SCORES)


def _passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=1 << 18):
        kept = next(_score([batch])).column("kept")
        yield batch.filter(kept)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return docs.mapInArrow(_passing, docs.schema)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return score(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
