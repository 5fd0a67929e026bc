"""Rows of neighbouring ids as one compressed record, so that whole texts are shuffled once and small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.llm.words import slices

#: A task packs what it has read so far once it holds so many bytes.
HELD = 1 << 24
#: Bytes of text in a record, unless one text is longer; small records spare the heap of executors.
RECORD = 1 << 19


def pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(records: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """The rows of packed records, one record at a time."""
    for record in records:
        yield from pa.ipc.open_stream(record.as_buffer())


def _packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held)
    block = rows.column("block").to_numpy()
    order = np.argsort(block, kind="stable")
    cuts = np.flatnonzero(np.diff(block[order], prepend=block[order[0]] - 1)).tolist()
    rows = rows.drop_columns("block")
    if len(cuts) > 1:
        rows = rows.take(pa.array(order))
    for start, end in zip(cuts, [*cuts[1:], len(order)]):
        for part in slices(rows.slice(start, end - start).combine_chunks().to_batches(), most=RECORD):
            record = pack(pa.Table.from_batches([part]))
            yield pa.RecordBatch.from_arrays([pa.array(block[order[[start]]]), pa.array([record], pa.binary())], ["block", "rows"])


def _pack_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > HELD:
            yield from _packed(held)
            held, size = [], 0
    if held:
        yield from _packed(held)


def packed(docs: DataFrame) -> DataFrame:
    """``block, rows``: the rows of ``docs``, among them ``text``, without their column ``block`` (a long), packed by its value.

    A block may come in several records.  Null values stay; an empty table gives no record.
    """
    return docs.mapInArrow(_pack_all, "block LONG, rows BINARY")
