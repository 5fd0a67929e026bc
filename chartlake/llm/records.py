"""Token ids as length-delimited binary records, with a separate index of offsets for shuffled reads.

A record file holds one record after another:

=================  =====  ==================================================
payload length     u64    in bytes
checksum           u32    masked CRC-32 of the eight bytes of the length
payload                   document id (i64), then its ids (u16 or u32 each)
checksum           u32    masked CRC-32 of the payload
=================  =====  ==================================================

All numbers are little-endian.  A checksum is masked by rotating it right by 15 bits and adding 0xA282EAD8, so that
data which itself holds checksums is still told apart.  The index is a Parquet table with one row per record.

Each task writes one file under a name of its own and reports it in the index.  Files of tasks that failed or ran
twice are in no index and so are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import session
from chartlake.llm.encode import encoder, tokenizer_path
from chartlake.llm.words import slices

END = 2
#: Stands for a null document id in a file.
NO_ID = np.iinfo(np.int64).min

INDEX = "doc_id LONG, path STRING, offset LONG, n_bytes LONG, start_in_file LONG, n_tokens LONG"
RECORDS = "doc_id LONG, path STRING, start_in_file LONG, ids BINARY"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = len(payload).to_bytes(8, "little")
    return size + masked(size).to_bytes(4, "little") + payload + masked(payload).to_bytes(4, "little")


def read_frame(file) -> bytes | None:
    """The next payload of an open file, None at its end; raises when a checksum doesn't match."""
    head = file.read(12)
    if not head:
        return None
    size, check = head[:8], int.from_bytes(head[8:], "little")
    if len(head) < 12 or masked(size) != check:
        raise ValueError("damaged record: its length doesn't match its checksum")
    body = file.read(int.from_bytes(size, "little") + 4)
    payload, check = body[:-4], int.from_bytes(body[-4:], "little")
    if len(payload) != int.from_bytes(size, "little") or masked(payload) != check:
        raise ValueError("damaged record: its payload doesn't match its checksum")
    return payload


def _unpack(payload: bytes, width: int) -> tuple[int | None, bytes]:
    doc = int.from_bytes(payload[:8], "little", signed=True)
    return None if doc == NO_ID else doc, np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4").tobytes()


def _width(tokenizer: str) -> int:
    """Bytes that hold every id of a tokenizer."""
    return 2 if encoder(tokenizer).tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4


def write_records(docs: DataFrame, root: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode each text of ``docs``, append ``end``, and write the ids under ``root`` in ascending order of ``doc_id``.

    Returns the index, which is stored beside the record files.  A null text is empty; a null id comes first; rows
    that share an id are written one after another.
    """
    width, data = _width(tokenizer), f"{root}/records"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, files, file = encoder(tokenizer), FileSystem.from_uri(data), None
        path = f"{files[1]}/{uuid.uuid4().hex}.records"
        offset = start = 0
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").fill_null("").to_pylist())):
                ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end)).astype(f"<u{width}")
                record = frame((NO_ID if doc is None else doc).to_bytes(8, "little", signed=True) + ids.tobytes())
                if file is None:
                    files[0].create_dir(files[1])
                    file = files[0].open_output_stream(path)
                file.write(record)
                rows.append((doc, path, offset, len(record), start, len(ids)))
                offset, start = offset + len(record), start + len(ids)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "path", "offset", "n_bytes", "start_in_file", "n_tokens"), row)) for row in rows],
                pa.schema({"doc_id": pa.int64(), "path": pa.string(), "offset": pa.int64(), "n_bytes": pa.int64(), "start_in_file": pa.int64(), "n_tokens": pa.int64()}),
            )
        if file is not None:
            file.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{root}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{root}/index")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "path": pa.string(), "start_in_file": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], list(types))


def read_files(index: DataFrame, root: str, tokenizer: str) -> DataFrame:
    """Every record of the files named in ``index``, each file read through by one task.

    ``ids`` are little-endian unsigned 32-bit integers, ``start_in_file`` counts the ids before them in the file.
    """
    width, data = _width(tokenizer), f"{root}/records"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = FileSystem.from_uri(data)[0]
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            start, rows, held = 0, [], 0
            with files.open_input_stream(path, buffer_size=1 << 20) as file:
                while (payload := read_frame(file)) is not None:
                    doc, ids = _unpack(payload, width)
                    rows.append((doc, path, start, ids))
                    start, held = start + len(ids) // 4, held + len(ids)
                    if held > 1 << 22:
                        yield _records(rows)
                        rows, held = [], 0
            if rows:
                yield _records(rows)

    paths = index.select("path").distinct()
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORDS)


def read_shuffled(index: DataFrame, root: str, tokenizer: str, seed: int) -> DataFrame:
    """The records of ``index`` in an order that depends on ``seed`` alone, fetched one by one by their offsets."""
    width, data = _width(tokenizer), f"{root}/records"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, open_ = FileSystem.from_uri(data)[0], {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(at, 256).to_pylist():
                    if row["path"] not in open_:
                        if len(open_) >= 64:
                            open_.pop(next(iter(open_))).close()
                        open_[row["path"]] = files.open_input_file(row["path"])
                    open_[row["path"]].seek(row["offset"])
                    doc, ids = _unpack(read_frame(open_[row["path"]]), width)
                    rows.append((doc, row["path"], row["start_in_file"], ids))
                yield _records(rows)

    return index.orderBy(F.xxhash64("path", "offset", F.lit(seed))).mapInArrow(run, RECORDS)


def file_starts(index: DataFrame) -> DataFrame:
    """``path, before``: the ids in all files that come before each, by the ids of their documents."""
    totals = index.groupBy("path").agg(F.sum("n_tokens").alias("n"), F.min(F.coalesce("doc_id", F.lit(int(NO_ID)))).alias("first"))
    return totals.select("path", (F.sum("n").over(Window.orderBy("first")) - F.col("n")).alias("before"))


def written_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as records, read the files back and report where each document stands."""
    tokenizer, root = tokenizer_path("word_bpe_49k.json"), session.scratch_root(spark, "records")
    index = write_records(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), root, tokenizer)
    read = read_files(index, root, tokenizer).select(
        "doc_id", "path", "start_in_file", F.expr("CAST(octet_length(ids) / 4 AS LONG)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    # One row for each file, of which there are no more than shuffle partitions.
    return read.join(F.broadcast(file_starts(index)), "path").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
