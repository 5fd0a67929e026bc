"""Line deduplication: an exact set-similarity join of all lines, after which later matches are removed.

Two lines match when the Jaccard similarity of their sets of words is at least the threshold.

1. Lines with equal sets are found by a digest; only the first of them goes on.
2. The words of a line are ordered by rarity.  Lines that match share some of their few rarest words (prefix filter;
   long lines must share several), are of similar size (length filter), and have enough words left after one they
   share (positional filter).  A parity of all words bounds how far two sets differ; long lines have one of 128 bits,
   as 64 say little about them.
3. A line is compared with the earliest candidate under each of its words.  Lines that no such candidate matches are
   compared with all the others.  So a large group of similar lines costs a few comparisons per line, not all pairs,
   and no match is lost.

Documents are handled in blocks of neighbouring ids, which are compressed and shuffled once for all steps.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.blocks import pack, packed, unpack
from chartlake.llm.secrets import with_length
from chartlake.llm.words import Words, mix, slices
from chartlake.sources.zones import frozen

THRESHOLD = 0.8
#: Words are counted in 2**RARITY_BITS classes of their hash, which are enough to order them by rarity.
RARITY_BITS = 17
BLOCK_BITS = 11
#: Lines of so many words have a parity of 128 bits.
WIDE = 80
#: From so many words on, even that says little, and lines must share one more rare word for each so many words.
LONG = 192
LAST = np.iinfo(np.int64).max

POSTING = np.dtype([("word", "<u4"), ("doc", "<i8"), ("line", "<i8"), ("size", "<u4"), ("place", "<u4"), ("parity", "<u8"), ("half", "<u8")])
PAIR = ["block", "doc", "line", "other_block", "other_doc", "other_line"]
PAIRS = "bucket INT, block LONG, doc LONG, line LONG, other_block LONG, other_doc LONG, other_line LONG, least INT, more BOOLEAN"


def _regrouped(order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """``order`` sorted by ``group``, and as it was within each."""
    key = group[order] << 32 | np.arange(len(order))
    key.sort()
    return order[key & 0xFFFFFFFF]


class Lines:
    """The distinct words of every line of a column of texts: ``word`` hashes, sorted within each line.

    Line k has ``size[k]`` of them from ``first[k]`` on and is line ``number[k]`` of text ``text[k]``.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        ends = np.flatnonzero(words.data == 10)
        number = np.searchsorted(ends, words.start) - np.searchsorted(ends, words.offsets)[words.text]
        key = words.text.astype(np.int64) << 32 | number
        new = np.diff(key, prepend=-1) != 0
        self.text, self.number = words.text[new], number[new]
        line = np.cumsum(new) - 1
        order = _regrouped(np.argsort(words.hash), line)
        word = words.hash[order]
        distinct = np.ones(len(line), bool)
        distinct[1:] = (line[1:] != line[:-1]) | (word[1:] != word[:-1])
        self.word, self.of = word[distinct], line[distinct]
        self.size = np.bincount(self.of, minlength=len(self.text))
        self.first = np.cumsum(self.size) - self.size

    def sums(self, values: np.ndarray, how=np.add) -> np.ndarray:
        return how.reduceat(values, self.first) if len(self.first) else values[:0]


def _rarity_class(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _shared(size: np.ndarray) -> np.ndarray:
    """How many of its rarest words a line must share with a match of its size or more."""
    return 1 + (size >= LONG) + size // LONG


def _parity(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Parity of each line's words in 64 classes and, for long lines (else 0), that of one half of each class."""
    bits = mix(lines.word)
    bit = np.uint64(1) << (bits >> np.uint64(58))
    half = lines.sums(bit * (bits & np.uint64(1)), np.bitwise_xor)
    return lines.sums(bit, np.bitwise_xor), np.where(lines.size >= WIDE, half, np.uint64(0))


def _least_difference(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many words the lines of two postings differ at least, by their parities."""
    whole, half = rows["parity"] ^ others["parity"], rows["half"] ^ others["half"]
    wide = np.minimum(rows["size"], others["size"]) >= WIDE
    return np.where(wide, np.bitwise_count(half) + np.bitwise_count(whole ^ half), np.bitwise_count(whole))


def _places(rows: pa.RecordBatch, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of each line; the place tells apart different texts of one id."""
    return rows.column("doc").to_numpy()[lines.text], rows.column("copy").to_numpy()[lines.text] + lines.number


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and place of each line; then, with ``line`` -1, how many lines have a word of each class."""
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    names = ["key", "key2", "doc", "line"]
    for batch in slices(batches, most=1 << 18):
        lines = Lines(batch.column("text"))
        counts += np.bincount(_rarity_class(lines.word), minlength=len(counts))
        doc, line = _places(batch, lines)
        digest = [pa.array(mix(lines.sums(mix(lines.word + np.uint64(k)))).view(np.int64)) for k in (1, 2)]
        yield pa.RecordBatch.from_arrays([*digest, pa.array(doc), pa.array(line)], names)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(seen), pa.array(counts[seen]), pa.array(np.full(len(seen), -1))], names)


def _among(doc: np.ndarray, line: np.ndarray, table: pa.Table) -> np.ndarray:
    """Which lines are in the table."""
    docs, which = np.unique(np.concatenate([doc, table.column("doc").to_numpy()]), return_inverse=True)
    _, place = np.unique(np.concatenate([line, table.column("line").to_numpy()]), return_inverse=True)
    key = place * len(docs) + which
    return np.isin(key[: len(doc)], key[len(doc) :])


def _postings(counts: np.ndarray, threshold: float, buckets: int):
    least = threshold / (1 - threshold)  # a smaller line matches only equal ones
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))

    def run(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        """The rarest words of the lines that are the first of their kind, packed by bucket."""
        out: dict[int, list[bytes]] = {}
        firsts = firsts.sort_by("doc")
        known = firsts.column("doc").to_numpy()
        for batch in slices(unpack(docs.column("rows")), most=1 << 18):
            lines = Lines(batch.column("text"))
            (doc, line), size = _places(batch, lines), lines.size
            ids = batch.column("doc").to_numpy()
            start, stop = np.searchsorted(known, ids.min()), np.searchsorted(known, ids.max(), side="right")
            wanted = (size >= least - 1e-9) & _among(doc, line, firsts.slice(start, stop - start))
            key = rarity[_rarity_class(lines.word)] << 32 | np.arange(len(lines.word))
            key.sort()
            order = _regrouped(key & 0xFFFFFFFF, lines.of)
            place = np.arange(len(order)) - lines.first[lines.of]
            prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + _shared(size)
            parity, half = _parity(lines)
            chosen = np.flatnonzero((place < prefix[lines.of]) & wanted[lines.of])
            of, place, word = lines.of[chosen], place[chosen], lines.word[order[chosen]]
            rows = np.empty(len(of), POSTING)
            rows["word"], rows["place"] = word & np.uint64(0xFFFFFFFF), place
            rows["doc"], rows["line"], rows["size"], rows["parity"], rows["half"] = doc[of], line[of], size[of], parity[of], half[of]
            bucket = ((word >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                out.setdefault(k, []).append(rows[order[cuts[k] : cuts[k + 1]]].tobytes())
        data = []
        for parts in out.values():
            rows = np.frombuffer(b"".join(parts), POSTING)
            data.append(zstandard.compress(b"".join(rows[name].tobytes() for name in POSTING.names), 1))
        return pa.table({"bucket": pa.array(list(out), pa.int32()), "postings": pa.array(data, pa.binary())})

    return run


def _read_postings(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    rows, at = np.empty(len(data) // POSTING.itemsize, POSTING), 0
    for name in POSTING.names:
        kind = POSTING[name]
        rows[name] = np.frombuffer(data, kind, len(rows), at)
        at += len(rows) * kind.itemsize
    return rows


def _partners(threshold: float):
    def run(table: pa.Table, unmatched: pa.Table | None = None) -> pa.Table:
        """Earlier candidates under each word: the first for every line, or all for the unmatched ones."""
        rows = np.concatenate([np.empty(0, POSTING), *map(_read_postings, table.column("postings").to_pylist())])
        rows = rows[_regrouped(np.lexsort((rows["line"], rows["doc"])), rows["word"].astype(np.int64))]
        count, new = len(rows), np.diff(rows["word"].astype(np.int64), prepend=-1) != 0
        rank = np.arange(count) - np.maximum.accumulate(np.where(new, np.arange(count), 0))
        size = rows["size"].astype(np.int32)
        shared = _shared(size)
        # Lines that match have so many words in common for each of their own, and each has as many from the shared one on.
        common = threshold / (1 + threshold) * size
        spare = size - rows["place"].astype(np.int32) + shared - 1 - common + 1e-9
        # Sizes that can match are of one class or of neighbouring ones; rows of one word and class stand together.
        kind = (np.cumsum(new) * 256 + (np.log(size) / (1e-6 - np.log(threshold))).astype(np.int64)) * count
        by_size = np.sort(kind + np.arange(count))
        order = by_size % max(count, 1)
        waiting = order[rank[order] > 0]
        if unmatched is not None:
            waiting = waiting[_among(rows["doc"][waiting], rows["line"][waiting], unmatched)]
        late, early = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for neighbour in (0, -1, 1):
            start = kind[waiting] + neighbour * count
            first = np.searchsorted(by_size, start)
            earlier = np.searchsorted(by_size, start + waiting) - first
            found, step = np.zeros(len(waiting), bool), 0
            open_ = np.flatnonzero(earlier)
            while len(open_):
                a, b = waiting[open_], order[first[open_] + step]
                near = np.flatnonzero((spare[a] >= common[b]) & (spare[b] >= common[a]))
                a, b = a[near], b[near]
                good = _least_difference(rows[a], rows[b]) <= size[a] + size[b] - 2 * np.ceil(common[a] + common[b] - 1e-9)
                good &= (rows["doc"][a] != rows["doc"][b]) | (rows["line"][a] != rows["line"][b])
                late.append(a[good])
                early.append(b[good])
                step += 1
                rest = earlier[open_] > step
                if unmatched is None:
                    found[open_[near[good]]] = True
                    rest[near[good]] = False
                open_ = open_[rest]
            waiting = waiting[~found]
        late, early = np.concatenate(late), np.concatenate(early)
        a, b = rows[late], rows[early]
        bucket = table.column("bucket")[0].as_py() if table.num_rows else 0
        return pa.table(
            {
                "bucket": pa.array(np.full(len(a), bucket), pa.int32()),
                "block": pa.array(a["doc"] >> BLOCK_BITS),
                "doc": pa.array(a["doc"]),
                "line": pa.array(a["line"]),
                "other_block": pa.array(b["doc"] >> BLOCK_BITS),
                "other_doc": pa.array(b["doc"]),
                "other_line": pa.array(b["line"]),
                "least": pa.array(np.minimum(shared[late], shared[early]), pa.int32()),
                "more": pa.array(rank[late] > 1),
            }
        )

    return run


def _texts(docs: pa.Table, keys: Iterable[tuple[int, int]]) -> pa.Table:
    """``doc, line, text`` of the lines asked for."""
    asked: dict[tuple[int, int], set[int]] = {}
    for doc, line in keys:
        asked.setdefault((doc, line >> 32 << 32), set()).add(line)
    found: list[tuple[int, int, str]] = []
    for batch in unpack(docs.column("rows")):
        texts = batch.column("text")
        for row, key in enumerate(_keys(batch, "doc", "copy")):
            if key in asked:  # of repeated rows the first will do
                own = texts[row].as_py().split("\n")
                found += [(key[0], line, own[line - key[1]]) for line in asked.pop(key)]
    columns = list(zip(*found)) or [[], [], []]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["doc", "line", "text"])


def _keys(table: pa.Table | pa.RecordBatch, doc: str = "doc", line: str = "line") -> list[tuple[int, int]]:
    return list(zip(table.column(doc).to_pylist(), table.column(line).to_pylist()))


def _fetch(docs: pa.Table, asked: pa.Table) -> pa.Table:
    """The earlier lines that each block asks for, packed by block."""
    found = _texts(docs, _keys(asked, "other_doc", "other_line"))
    doc, line = found.column("doc").to_numpy(), found.column("line").to_numpy()
    blocks = asked.column("block").unique().to_pylist()
    own = (asked.filter(pc.equal(asked.column("block"), block)).select(["other_doc", "other_line"]) for block in blocks)
    lines = [pack(found.filter(pa.array(_among(doc, line, table.rename_columns(["doc", "line"]))))) for table in own]
    return pa.table({"block": pa.array(blocks, pa.int64()), "lines": pa.array(lines, pa.binary())})


def _sets(lines: Iterable[pa.RecordBatch]) -> dict[tuple[int, int], np.ndarray]:
    """The word sets of lines by document and place."""
    sets = {}
    for batch in slices(lines):
        found, keys = Lines(batch.column("text")), _keys(batch)
        for text, start, size in zip(found.text.tolist(), found.first.tolist(), found.size.tolist()):
            sets[keys[text]] = found.word[start : start + size]
    return sets


def _verify(threshold: float):
    def similar(own: np.ndarray, other: np.ndarray) -> bool:
        both = len(np.intersect1d(own, other, assume_unique=True))
        return both >= threshold * (len(own) + len(other) - both) - 1e-9

    def run(docs: pa.Table, rows: pa.Table) -> pa.Table:
        """The lines that match an earlier one; ``rows`` are pairs and, with ``lines``, packed earlier lines."""
        fetched = rows.column("lines").is_valid()
        others = _sets(unpack(rows.filter(fetched).column("lines")))
        pairs = rows.filter(pc.invert(fetched))
        keys, matched = _keys(pairs), set()
        sets = _sets(_texts(docs, keys).to_batches())
        for key, other in zip(keys, _keys(pairs, "other_doc", "other_line")):
            if key not in matched and similar(sets[key], others[other]):
                matched.add(key)
        block = rows.column("block")[0].as_py() if rows.num_rows else 0
        doc, line = zip(*matched) if matched else ((), ())
        return pa.table({"block": pa.array([block] * len(doc), pa.int64()), "doc": pa.array(doc, pa.int64()), "line": pa.array(line, pa.int64())})

    return run


def _cut(docs: pa.Table, lines: pa.Table) -> pa.Table:
    """The documents without lines that aren't the first of their kind or that match an earlier one."""
    matched = lines.column("matched")
    keep = set(_keys(lines.filter(pc.invert(matched)))) - set(_keys(lines.filter(matched)))
    out = []
    for batch in unpack(docs.column("rows")):
        texts, totals, gone = [], [], []
        for (doc, copy), text in zip(_keys(batch, "doc", "copy"), batch.column("text").to_pylist()):
            own = (text or "").split("\n")
            left = [part for k, part in enumerate(own) if (doc, copy + k) in keep or not part.strip(" \t\v\f\r")]
            totals.append(len(own) if text else 0)
            gone.append(len(own) - len(left))
            texts.append(None if text is None else text if len(left) == len(own) else "\n".join(left))
        table = pa.Table.from_batches([batch]).drop_columns(["doc", "copy", "text"])
        for name, values, kind in (("text", texts, pa.string()), ("n_lines", totals, pa.int64()), ("n_removed", gone, pa.int64())):
            table = table.append_column(name, pa.array(values, kind))
        out.append(table)
    return pa.concat_tables(out)


def _without_matches(docs: DataFrame, threshold: float) -> DataFrame:
    """``row, text, n_lines, n_removed`` for every row of ``doc_id, row, text``, where ``row`` may be anything."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc"),
        F.expr("shiftleft(CAST(hash(text) & 2147483647 AS LONG), 32)").alias("copy"),
        "row",
        "text",
    )
    survey = frozen(docs.select("doc", "copy", "text").mapInArrow(_survey, "key LONG, key2 LONG, doc LONG, line LONG"))
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for row in survey.where("line < 0").groupBy("key").agg(F.sum("doc").alias("n")).collect():
        counts[row.key] = row.n

    blocks = packed(docs.withColumn("block", F.shiftright("doc", BLOCK_BITS))).groupBy("block")
    firsts = survey.where("line >= 0").groupBy("key", "key2").agg(F.min(F.struct("doc", "line")).alias("f"))
    firsts = firsts.select(F.shiftright("f.doc", BLOCK_BITS).alias("block"), "f.doc", "f.line")
    postings = blocks.cogroup(firsts.groupBy("block")).applyInArrow(_postings(counts, threshold, buckets), "bucket INT, postings BINARY")
    by_bucket = postings.groupBy("bucket")

    # All of this is one job, and each table that is used more than once is used with all its columns: only then does
    # Spark shuffle it once.
    def gathered(found: DataFrame) -> DataFrame:
        """Pairs of lines with the rare words that they share."""
        return found.groupBy(PAIR).agg(F.collect_list(F.struct("bucket", "least", "more")).alias("words"))

    def matching(pairs: DataFrame) -> DataFrame:
        """The lines that match the earlier one of their pair."""
        pairs = pairs.where("size(words) >= words[0].least").select(PAIR)
        # A block asks once for each earlier line, however many of its own lines are compared with it.
        asked = pairs.select("block", "other_block", "other_doc", "other_line").distinct()
        fetched = blocks.cogroup(asked.groupBy("other_block")).applyInArrow(_fetch, "block LONG, lines BINARY")
        rows = pairs.drop("other_block").unionByName(fetched, allowMissingColumns=True)
        return blocks.cogroup(rows.groupBy("block")).applyInArrow(_verify(threshold), "block LONG, doc LONG, line LONG").distinct()

    nearest = gathered(by_bucket.applyInArrow(lambda postings: _partners(threshold)(postings), PAIRS))
    matched = matching(nearest)
    open_ = nearest.select("doc", "line", F.explode("words").alias("word")).groupBy("doc", "line")
    open_ = open_.agg(F.collect_set("word.bucket").alias("buckets"), F.max("word.more").alias("more")).where("more")
    open_ = open_.join(matched, ["doc", "line"], "left_anti").select(F.explode("buckets").alias("bucket"), "doc", "line")
    others = gathered(by_bucket.cogroup(open_.groupBy("bucket")).applyInArrow(_partners(threshold), PAIRS))
    matched = matched.union(matching(others))
    judged = firsts.withColumn("matched", F.lit(False)).union(matched.withColumn("matched", F.lit(True)))
    kind = docs.schema["row"].dataType.simpleString()
    return blocks.cogroup(judged.groupBy("block")).applyInArrow(_cut, f"row {kind}, text STRING, n_lines LONG, n_removed LONG")


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every row of ``docs`` without lines that match an earlier line.

    Lines are parts of ``text`` between ``\\n``; earlier means a smaller ``doc_id``, or the same and further up.  A
    line goes when any earlier one matches it, itself removed or not.  Lines without words stay.

    A null text stays null.  Rows without an id count as the last documents.  Different texts that share an id are
    documents of their own, in a fixed order; rows that repeat both id and text keep the same lines.  Other columns
    are ignored; an empty table gives an empty result.
    """
    found = _without_matches(docs.select("doc_id", F.col("doc_id").cast("long").alias("row"), "text"), threshold)
    return found.select(F.col("row").alias("doc_id"), "n_lines", "n_removed", "text")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``text`` cut and ``n_chars`` brought up to date; see ``remove_repeated_lines``."""
    others = [c for c in docs.columns if c != "text"]
    found = _without_matches(docs.select("doc_id", F.struct(*others).alias("row"), "text"), THRESHOLD)
    return with_length(found.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many it had and lost."""
    return remove_repeated_lines(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
