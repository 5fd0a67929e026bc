"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet and read again as
the next one's ``docs``.  All but the last return the columns of ``documents``:

1. ``quality`` drops documents that fail the word rules or the compression bands;
2. ``lines`` takes out lines that match a line of an earlier document;
3. ``near_duplicates`` keeps the first document of each group of near copies;
4. ``secrets`` masks secrets in the text;
5. ``packing`` puts the documents' tokens into sequences of 2048.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm import lines, near, packing, quality, secrets
from chartlake.sources.zones import frozen


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return lines.without_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``: one row per piece of a document with its ids and its place in a sequence."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = frozen(stage(spark, docs, tables_dir))
    return docs
