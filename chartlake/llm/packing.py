"""Packing: put documents into as few training sequences of fixed length as possible.

Only the number of documents of each length decides how they are packed, and there are no more lengths than tokens
in a sequence.  So the driver plans with those counts alone, whatever the size of the corpus:

1. Linear grouping: the lengths of large documents are sorted into groups of equal cardinality and rounded up to
   the largest of their group, which leaves few sizes.
2. Configurations, the ways to fill a sequence with such sizes, are chosen by a linear programme with column
   generation and rounded down.
3. Actual documents take the places of the rounded ones, but for the smallest place of each configuration: they are
   shorter than rounded, so a longer document may fit there.
4. What is left of the large documents, and then all small ones, go where they fit best.

The plan is a list of runs: so many documents of one length, counted from a certain rank on, go to so many
consecutive sequences at one offset.  Spark ranks the documents of each length and looks up their runs.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import session
from chartlake.llm.encode import encoder, tokenizer_path
from chartlake.llm.words import slices

SEQUENCE = 2048
END = 0
GROUPS = 24
#: Documents longer than this share of a sequence are large; the share that needs the fewest sequences is used.
LARGE = (1 / 4, 1 / 3, 1 / 2)
#: Documents of one length are ranked in so many parts.
PARTS = 64

PIECES = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"


def cut(ids: bytes, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all full but the first, which may be shorter."""
    n = len(ids) // 4
    first = n % most or most
    return [(0, min(first, n)), *((at, most) for at in range(first, n, most))]


def encode_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """The token ids of each document with the end token, cut into pieces that fit into a sequence."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last = encoder(tokenizer), np.array([end], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").fill_null("").to_pylist())):
                ids += last
                rows += [(doc, k, at, n, ids[4 * at : 4 * (at + n)]) for k, (at, n) in enumerate(cut(ids, sequence))]
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def configurations(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which configuration (a count per size) so that few sequences hold ``wanted`` of each size.

    Solves the linear programme by column generation: the prices of the sizes tell, through a knapsack, which
    configuration would save most.  Rounded down, so some documents are left over.
    """
    n, sizes_, wanted_ = len(sizes), np.array(sizes), np.array(wanted, float)
    basis = np.diag((capacity // sizes_).astype(float))
    while n:
        prices = np.linalg.solve(basis.T, np.ones(n))
        best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes_.min()), capacity + 1):
            values = np.where(sizes_ <= room, best[np.maximum(room - sizes_, 0)] + prices, -1.0)
            chosen[room] = values.argmax()
            best[room] = values[chosen[room]]
        if best[capacity] <= 1 + 1e-6:
            break
        column, room = np.zeros(n), capacity
        while room >= sizes_.min():
            column[chosen[room]] += 1
            room -= sizes_[chosen[room]]
        step, level = np.linalg.solve(basis, column), np.linalg.solve(basis, wanted_)
        ratio = np.where(step > 1e-9, np.maximum(level, 0) / np.maximum(step, 1e-9), np.inf)
        basis[:, ratio.argmin()] = column
    times = np.linalg.solve(basis, wanted_) if n else []
    return [(int(t + 1e-6), basis[:, k].astype(int).tolist()) for k, t in enumerate(times) if t >= 1]


class Plan:
    """Runs of documents placed so far, and the sequences begun, by the room they have left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.next_rank = capacity, dict(counts), defaultdict(int)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.room: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
        self.rooms: list[int] = []
        self.sequences = 0

    def _put(self, length: int, first: int, many: int, room: int) -> None:
        """Place ``many`` documents of a length, one in each sequence from ``first`` on."""
        self.runs.append((length, self.next_rank[length], first, self.capacity - room))
        self.next_rank[length] += many
        self.left[length] -= many

    def _keep(self, first: int, many: int, room: int) -> None:
        if room not in self.room:
            self.room[room] = []
            insort(self.rooms, room)
        self.room[room].append((first, many))

    def fill(self, times: int, lengths: list[list[int]]) -> None:
        """Begin ``times`` sequences with one document of each list's lengths, the longest left first."""
        open_ = [(self.sequences, times, self.capacity)]
        self.sequences += times
        for group in lengths:
            done = []
            while open_:
                first, many, room = open_.pop()
                length = next((x for x in group if self.left[x]), None)
                if length is None:
                    done.append((first, many, room))
                    continue
                some = min(many, self.left[length])
                self._put(length, first, some, room)
                done.append((first, some, room - length))
                if some < many:
                    open_.append((first + some, many - some, room))
            open_ = done
        for run in open_:
            self._keep(*run)

    def best_fit(self, length: int) -> None:
        """Place all documents left of one length where the least room remains, then in new sequences."""
        while self.left[length]:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                new = -(-self.left[length] // (self.capacity // length))
                self._keep(self.sequences, new, self.capacity)
                self.sequences += new
                continue
            room = self.rooms[at]
            first, many = self.room[room].pop()
            if not self.room[room]:
                del self.room[room], self.rooms[at]
            some = min(many, self.left[length])
            self._put(length, first, some, room)
            self._keep(first, some, room - length)
            if some < many:
                self._keep(first + some, many - some, room)


def plan(counts: dict[int, int], capacity: int = SEQUENCE) -> Plan:
    """Place ``counts[length]`` documents of each length in few sequences."""
    return min((plan_with(counts, capacity, share) for share in LARGE), key=lambda made: made.sequences)


def plan_with(counts: dict[int, int], capacity: int, least: float, groups: int = GROUPS) -> Plan:
    """A plan in which documents longer than the share ``least`` of a sequence are large."""
    out = Plan(counts, capacity)
    large = sorted((x for x in counts if x > capacity * least), reverse=True)
    share = sum(counts[x] for x in large) / groups
    grouped, seen = defaultdict(list), 0
    for length in large:
        grouped[int(seen / share)].append(length)
        seen += counts[length]
    members = list(grouped.values())
    for times, uses in configurations([own[0] for own in members], [sum(counts[x] for x in own) for own in members], capacity):
        places = [own for own, n in zip(members, uses) for _ in range(n)]
        out.fill(times, places[: max(1, len(places) - 1)])
    for length in sorted(counts, reverse=True):
        out.best_fit(length)
    return out


def place(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) with the ``sequence_id`` and ``offset`` of each.

    Offsets within a sequence are without gaps from 0.  Pieces of equal length are interchangeable, so repeated
    rows get places of their own.  An empty table gives an empty result.
    """
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(plan(counts, capacity).runs)
    table = np.array(runs, np.int64).reshape(-1, 4)
    stride = 1 << 44  # more than there are documents of one length
    keys = table[:, 0] * stride + table[:, 1]

    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    sizes = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = parted.withColumn("rank", rank).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, sequence, offset = table[np.searchsorted(keys, length * stride + rank, "right") - 1].T
            at = batch.schema.get_field_index("rank")
            yield batch.remove_column(at).append_column("sequence_id", pa.array(sequence + rank - first)).append_column("offset", pa.array(offset))

    kept = [field for field in ranked.schema if field.name != "rank"]
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["sequence_id LONG", "offset LONG"])
    return ranked.mapInArrow(look_up, ddl)


def stored_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The encoded pieces, written once to the shared checkpoint folder: they are read for the plan and for the result."""
    path = session.scratch_root(docs.sparkSession, "pieces")
    encode_pieces(docs, tokenizer).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(PIECES).parquet(path)


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packed sequences: ``doc_id, piece, start, length, sequence_id, offset, ids``, one row per piece.

    ``ids`` are little-endian unsigned 32-bit integers; a sequence is its pieces' ids in the order of ``offset``.
    A null or empty text is its end token alone.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stored_pieces(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return place(pieces).select("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    pieces = stored_pieces(docs, tokenizer_path("byte_bpe_50k.json"))
    placed = place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
