"""Encoding and decoding through a table of distinct words.

The tokenizer's work is done once for each distinct word of the corpus, not for each time it occurs:

1. Documents of neighbouring ids make a block.  Each block lists its distinct words, sorted and compressed, in one
   list per bucket of a word hash.
2. A bucket brings the lists of all blocks together, encodes every distinct word once, and answers each list with
   the ids of its words in the same order.
3. Each block, its texts compressed, meets the answers again and puts the ids back by the position of their words in each text.  The ids
   are decoded by a join with the vocabulary's pieces, again once per distinct word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.blocks import packed, unpack
from chartlake.llm.encode import encoder, tokenizer_path, words_of
from chartlake.llm.words import slices

#: Documents of 2**BLOCK_BITS neighbouring ids make a block, which one task holds in memory.
BLOCK_BITS = 13


def _packed(words: list[str]) -> bytes:
    return zstandard.compress("\n".join(words).encode(), 3)


def _unpacked(data: bytes) -> list[str]:
    return zstandard.decompress(data).decode().split("\n")


def _lists(buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words of each block, as far as this task sees it."""
        block, words = None, set()

        def told() -> pa.RecordBatch:
            parts: dict[int, list[str]] = {}
            for word in sorted(words):
                parts.setdefault(xxhash.xxh64_intdigest(word.encode()) % buckets, []).append(word)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(parts), pa.int32()), pa.array([block] * len(parts), pa.int64()), pa.array([_packed(p) for p in parts.values()], pa.binary())],
                ["bucket", "block", "words"],
            )

        for batch in slices(batches):
            for own, text in zip(batch.column("block").to_pylist(), batch.column("text").to_pylist()):
                if own != block and words:
                    yield told()
                    words = set()
                block = own
                words.update(words_of(text or ""))
        if words:
            yield told()

    return run


def _encode(tokenizer: str):
    def run(lists: pa.Table) -> pa.Table:
        """Answer the lists of one bucket: how many ids each word has, and the ids."""
        asked = [_unpacked(data) for data in lists.column("words").to_pylist()]
        distinct = list(set().union(*asked))
        table = dict(zip(distinct, encoder(tokenizer).encode_each(distinct)))
        answers = [[table[word] for word in words] for words in asked]
        return pa.table(
            {
                "block": lists.column("block"),
                "words": lists.column("words"),
                "counts": pa.array([zstandard.compress(np.array([len(ids) // 4 for ids in own], "<u4").tobytes(), 3) for own in answers], pa.binary()),
                "ids": pa.array([zstandard.compress(b"".join(own), 3) for own in answers], pa.binary()),
            }
        )

    return run


def _join(tokenizer: str):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        vocabulary = encoder(tokenizer).tokenizer
        pieces = np.array([vocabulary.id_to_token(i) for i in range(vocabulary.get_vocab_size(with_added_tokens=True))], object)
        ids_of: dict[str, bytes] = {}
        text_of: dict[str, str] = {}
        for row in answers.to_pylist():
            words, ids = _unpacked(row["words"]), np.frombuffer(zstandard.decompress(row["ids"]), "<u4")
            ends = np.cumsum(np.frombuffer(zstandard.decompress(row["counts"]), "<u4")).tolist()
            decoded, data = pieces[ids].tolist(), ids.tobytes()
            for word, start, end in zip(words, [0, *ends], ends):
                ids_of[word], text_of[word] = data[4 * start : 4 * end], " ".join(decoded[start:end])
        out = []
        for batch in slices(unpack(docs.column("rows"))):
            texts = [words_of(text or "") for text in batch.column("text").to_pylist()]
            out.append(
                pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([b"".join(map(ids_of.__getitem__, words)) for words in texts], pa.binary()),
                        pa.array([" ".join(map(text_of.__getitem__, words)) for words in texts], pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )
            )
        return pa.Table.from_batches(out, pa.schema({"doc_id": pa.int64(), "ids": pa.binary(), "decoded": pa.string()}))

    return run


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``.

    ``ids`` are what the tokenizer gives for the whole text without special tokens of its own, as little-endian
    unsigned 32-bit integers, and ``decoded`` is the text it makes of them.  The tokenizer must be one that drops
    white space and joins decoded pieces by spaces.  There is a bucket of words for each shuffle partition.

    A null or empty text has no ids and an empty decoded text.  Repeated rows are encoded one by one; other columns
    are ignored; an empty table gives an empty result.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("block", F.shiftright(F.coalesce("doc_id", F.lit(0)), BLOCK_BITS))
    lists = docs.select("block", "text").mapInArrow(_lists(buckets), "bucket INT, block LONG, words BINARY")
    answers = lists.groupBy("bucket").applyInArrow(_encode(tokenizer), "block LONG, words BINARY, counts BINARY, ids BINARY")
    return packed(docs).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_join(tokenizer), "doc_id LONG, ids BINARY, decoded STRING")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return encode_and_decode(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        F.expr("CAST(octet_length(ids) / 4 AS LONG)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
