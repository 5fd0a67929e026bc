"""Phrase collocation mining over a dictionary of distinct chunks.

Text repeats itself: whole documents, passages, boilerplate.  Prefix-free parsing counts repeated text once:

1. Wherever the hash of ``OVERLAP`` consecutive words is a multiple of ``PERIOD``, a chunk ends with these words and
   the next begins with them.  Cuts depend on the text alone, so equal passages fall into equal chunks.
2. Equal chunks meet in one block, which keeps each once with the number of times it was parsed: the dictionary.
3. Blocks count phrases inside distinct chunks, weighted by the parse frequency.  A phrase that begins within the words
   that two chunks share is left to the second.  As chunks share one word less than the longest phrase has, every phrase
   lies whole in the chunk that counts it.

A frequent phrase has frequent parts only, so phrases are counted in two steps.  First blocks send hashes of phrases of up
to ``HASHED`` words; sums by hash can only be too high, so what stays below the limit is surely rare.  Then they send the
text of phrases whose every part of that length may be frequent, and these counts are exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.words import SPACE, WORD_BASE, Words, mix, segment_hashes, slices
from chartlake.sources.zones import frozen

LONGEST = 5
OVERLAP = LONGEST - 1
#: Phrases of up to so many words are counted by hash first.
HASHED = 3
#: Mean number of words from one cut to the next.
PERIOD = 64
#: Blocks of chunks for each shuffle partition.
SPREAD = 2

NEW_LINE = 10
#: Upper-case A-Z becomes lower-case, and what ends a piece of text a new line.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[ord(c) for c in ".,;:!?\n\v\f\r"]] = NEW_LINE

NO_LANGUAGE = "und"


def _texts(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts ``data[start:end]``, which may overlap."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return _texts(offsets, data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])])


def folded(column: pa.Array) -> pa.Array:
    """Texts in lower case with one space between words, or a new line between pieces."""
    words = Words(column)
    words = Words(_texts(words.offsets, FOLDED[words.data]))
    data = words.data.copy()
    lines = np.concatenate([[0], np.cumsum(data == NEW_LINE)])
    inner = np.flatnonzero(words.text[1:] == words.text[:-1]) if len(words.text) else words.text
    gap = words.end[inner]
    data[gap] = np.where(lines[words.start[inner + 1]] > lines[gap], NEW_LINE, 32)
    keep = ~SPACE[words.data]
    keep[gap] = True
    return _texts(np.concatenate([[0], np.cumsum(keep)])[words.offsets], data[keep])


def chunks(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of folded texts, first and last word of each chunk, and whether it ends its text."""
    words = Words(texts)
    first, gram = words.windows(OVERLAP)
    begin = np.union1d(words.first[words.count > 0], first[gram % np.uint64(PERIOD) == 0])
    ends = np.ones(len(begin), bool)
    ends[:-1] = words.text[begin[1:]] != words.text[begin[:-1]]
    last = np.append(begin[1:], 0) + OVERLAP - 1
    last[ends] = (words.first + words.count - 1)[words.text[begin[ends]]]
    return words, begin, last, ends


def _distinct(table: pa.Table, text: str) -> pa.Table:
    """Rows that are equal but for ``n`` as one row with the sum of ``n``; ``text`` names the column with long texts."""
    code = np.zeros(table.num_rows, np.int64)
    for name in (text, *(c for c in table.column_names if c not in (text, "n"))):
        column = table.column(name).combine_chunks().dictionary_encode()
        code = code * max(1, len(column.dictionary)) + column.indices.to_numpy()
    _, first, which = np.unique(code, return_index=True, return_inverse=True)
    n = np.bincount(which, table.column("n").to_numpy(), len(first)).astype(np.int64)
    return table.drop_columns("n").take(pa.array(first)).append_column("n", pa.array(n))


def _parse(blocks: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, begin, last, ends = chunks(folded(batch.column("text")))
            if not len(begin):
                continue
            table = pa.table(
                {
                    "block": (segment_hashes(words.hash, begin, last, WORD_BASE) % np.uint64(blocks)).astype(np.int32),
                    "lang": pc.take(batch.column("lang"), pa.array(words.text[begin])),
                    "ends": ends,
                    "chunk": _cut_out(words.data, words.start[begin], words.end[last]),
                    "n": np.ones(len(begin), np.int64),
                }
            )
            yield from _distinct(table, "chunk").to_batches()

    return run


class Chunks:
    """Distinct chunks with their parse frequencies, and the phrases that begin in them."""

    def __init__(self, rows: pa.RecordBatch):
        self.langs = rows.column("lang")
        self.words = words = Words(rows.column("chunk"))
        self.times = rows.column("n").to_numpy()[words.text]
        salt = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in self.langs.unique().to_pylist()}
        self.salt = np.array([salt[lang] for lang in self.langs.to_pylist()], np.uint64)[words.text]
        own = words.count - np.where(rows.column("ends").to_numpy(zero_copy_only=False), 0, OVERLAP)
        self.counted = np.arange(len(words.text)) < (words.first + own)[words.text]
        self.line = np.concatenate([[0], np.cumsum(words.data == NEW_LINE)])[words.start]

    def phrases(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words that lie in one piece of one chunk."""
        first = np.arange(max(0, len(self.line) - size + 1))
        last = first + size - 1
        return first[(self.words.text[first] == self.words.text[last]) & (self.line[first] == self.line[last])]

    def keys(self, first: np.ndarray, size: int) -> np.ndarray:
        return mix(segment_hashes(self.words.hash, first, first + size - 1, WORD_BASE) ^ self.salt[first])


def _dictionary(block: pa.Table) -> Iterator[Chunks]:
    """The distinct chunks of a block, some at a time."""
    rows = _distinct(block.select(["lang", "ends", "chunk", "n"]), "chunk").combine_chunks()
    return map(Chunks, slices(rows.to_batches(), "chunk"))


def _grouped(keys: np.ndarray, groups: int) -> np.ndarray:
    """Each hash as its group and the 32 bits that tell hashes of one group apart."""
    return (keys % np.uint64(groups) << np.uint64(32) | keys >> np.uint64(32)).astype(np.int64)


def _hashes(groups: int, least: int):
    def run(rows: pa.Table) -> pa.Table:
        """Hashes of short phrases with their counts, as one sorted list for each group.

        Those that only another chunk counts are listed as well, since phrases that begin before them reach into them.
        """
        found = [np.zeros(0, np.int64)]
        for own in _dictionary(rows):
            times = np.where(own.counted, np.minimum(own.times, least), 1)
            for size in range(1, HASHED + 1):
                first = own.phrases(size)
                found.append(np.repeat(_grouped(own.keys(first, size), groups), times[first]))
        keys = np.sort(np.concatenate(found))
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.minimum(np.diff(new, append=len(keys)), least).astype("<u4")
        keys = keys[new]
        present, at = np.unique(keys >> 32, return_index=True)
        bounds = list(zip(at.tolist(), [*at[1:].tolist(), len(keys)]))
        low = keys.astype("<u4")
        return pa.table(
            {
                "part": pa.array(present, pa.int32()),
                "block": pa.array([rows.column("block")[0].as_py()] * len(present), pa.int32()),
                "low": pa.array([low[a:b].tobytes() for a, b in bounds], pa.binary()),
                "times": pa.array([times[a:b].tobytes() for a, b in bounds], pa.binary()),
            }
        )

    return run


def _frequent(least: int):
    def run(lists: pa.Table) -> pa.Table:
        """Of each block's hashes of one group, those that reach the limit over all blocks."""
        own = [np.frombuffer(low, "<u4") for low in lists.column("low").to_pylist()]
        low = np.concatenate(own)
        times = np.concatenate([np.frombuffer(t, "<u4") for t in lists.column("times").to_pylist()]).astype(np.int64)
        order = np.argsort(low, kind="stable")
        new = np.flatnonzero(np.diff(low[order].astype(np.int64), prepend=-1))
        enough = np.zeros(len(low), bool)
        enough[order] = np.repeat(np.add.reduceat(times[order], new) >= least, np.diff(new, append=len(low)))
        ends = np.cumsum([len(mine) for mine in own])
        kept = [mine[enough[end - len(mine) : end]].tobytes() for mine, end in zip(own, ends.tolist())]
        return lists.select(["part", "block"]).append_column("low", pa.array(kept, pa.binary()))

    return run


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``; a table of their last bits spares most of them the search."""
    mask = (1 << 22) - 1
    marked = np.zeros(mask + 1, bool)
    marked[known & mask] = True
    hit = np.flatnonzero(marked[keys & mask])
    found = np.zeros(len(keys), bool)
    if len(hit):
        found[hit] = known[np.minimum(np.searchsorted(known, keys[hit]), len(known) - 1)] == keys[hit]
    return found


def _phrases(groups: int):
    def run(rows: pa.Table, frequent: pa.Table) -> pa.Table:
        """Texts of the phrases that may be frequent, with their counts in this block, as one list for each group of hashes.

        The empty phrase counts all words.
        """
        parts = [np.int64(part) << 32 | np.frombuffer(low, "<u4").astype(np.int64) for part, low in zip(frequent.column("part").to_pylist(), frequent.column("low").to_pylist())]
        known = np.sort(np.concatenate([np.zeros(0, np.int64), *parts]))
        schema = pa.schema({"part": pa.int32(), "lang": pa.string(), "phrase": pa.large_string(), "n": pa.int64()})
        out = [schema.empty_table()]
        for own in _dictionary(rows) if rows.num_rows else ():
            words, common = own.words, {}
            for size in range(1, HASHED + 1):
                first = own.phrases(size)
                common[size] = np.zeros(len(own.line) + LONGEST, bool)
                common[size][first[_among(_grouped(own.keys(first, size), groups), known)]] = True
            n = words.per_text(own.times * own.counted)
            out.append(pa.table([np.zeros(len(n), np.int32), own.langs, pa.array([""] * len(n), pa.large_string()), n], schema=schema))
            for size in range(1, LONGEST + 1):
                first = own.phrases(size)
                first = first[own.counted[first]]
                part = min(size, HASHED)
                for k in range(size - part + 1):
                    first = first[common[part][first + k]]
                phrase = _cut_out(words.data, words.start[first], words.end[first + size - 1])
                group = (own.keys(first, size) % np.uint64(groups)).astype(np.int32)
                out.append(pa.table([group, own.langs.take(pa.array(words.text[first])), phrase, own.times[first]], schema=schema))
        table = _distinct(pa.concat_tables(out), "phrase").sort_by("part")
        part, n = table.column("part").to_numpy(), table.column("n").to_numpy()
        start = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = [*start.tolist(), len(n)]
        lists = lambda name: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), table.column(name).cast(pa.string()).combine_chunks())
        return pa.table(
            {
                "part": pa.array(part[start]),
                "langs": lists("lang"),
                "phrases": pc.binary_join(lists("phrase"), "\n"),
                "times": pa.array([n[a:b].tobytes() for a, b in zip(bounds, bounds[1:])][: len(start)], pa.binary()),
            }
        )

    return run


def _add_up(least: int):
    def run(lists: pa.Table) -> pa.Table:
        """The frequent phrases of one group of hashes with their counts over all blocks."""
        rows = pa.table(
            {
                "lang": pc.list_flatten(lists.column("langs")),
                "phrase": pc.list_flatten(pc.split_pattern(lists.column("phrases"), "\n")),
                "n": np.concatenate([np.frombuffer(times, np.int64) for times in lists.column("times").to_pylist()]),
            }
        )
        return _distinct(rows, "phrase").filter((pc.field("n") >= least) | (pc.field("phrase") == ""))

    return run


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang, phrase, n``: every phrase of one to five words that stands at least ``least`` times in texts of a language.

    Upper-case A-Z counts as lower-case.  ``. , ; : ! ?`` and line ends part pieces of text, spaces and tabs part words;
    a phrase is a run of words of one piece, and runs that overlap all count.  The empty phrase has the number of all words.

    A null text has no words and a null ``lang`` counts as ``und``.  Repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.  There are two blocks of chunks and one group of hashes
    for each shuffle partition.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    parsed = texts.mapInArrow(_parse(SPREAD * groups), "block INT, lang STRING, ends BOOLEAN, chunk STRING, n LONG").groupBy("block")
    hashes = parsed.applyInArrow(_hashes(groups, least), "part INT, block INT, low BINARY, times BINARY")
    frequent = hashes.groupBy("part").applyInArrow(_frequent(least), "part INT, block INT, low BINARY")
    counts = parsed.cogroup(frequent.groupBy("block")).applyInArrow(_phrases(groups), "part INT, langs ARRAY<STRING>, phrases STRING, times BINARY")
    return counts.groupBy("part").applyInArrow(_add_up(least), "lang STRING, phrase STRING, n LONG")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose words attract each other.

    ``a`` is the phrase's count and ``n`` the number of words of the language.  Cutting the phrase in two gives counts
    ``l`` and ``r`` of the parts and the score ``1000 * a * n / (l * r)``, rounded down; the cut with the lowest score
    counts, the earliest of several.  A phrase that never stands outside a longer one is left out.  Ties in the score go
    to the larger count, then to the smaller phrase in byte order.  See ``phrase_counts`` for nulls and odd rows.
    """
    counts = frozen(phrase_counts(docs, least))
    words = F.split("phrase", " ")
    found = counts.where("phrase <> ''").withColumn("words", words)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = found.where(F.size("words") > 1)

    longer = phrases.where(F.size("words") > 2)
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = longer.select("lang", F.col("n").alias("around"), inner.alias("inner"))
    longer = longer.select("lang", "around", F.array_join("inner", " ").alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where("around IS NULL OR around < n")

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.expr("array_join(slice(words, 1, cut), ' ')").alias("head"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("rest"),
    )
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    rests = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).join(totals, "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("total"), wide("l") * wide("r"))
    scored = scored.withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("best")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
