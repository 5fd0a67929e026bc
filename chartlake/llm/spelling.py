"""Spelling variants: find words one letter apart and lead each rare one to the common word it stands for.

Nearly every word of a large corpus is rare, and comparing all pairs is out of the question.  Words are found through
an index of grams of variable length:

1. The gram dictionary is pruned by frequency: a gram that many words have goes on by a letter, up to ``LONGEST_GRAM``;
   a rare gram stays short.
2. A word is decomposed into the dictionary's gram at each of its places.
3. One edit affects only the grams that cover its place, which bounds them for every word and place.  The lists of all
   other grams must have both words in common, so merging them comes down to one key: the hash of the unaffected grams,
   those before the edit placed from the start of the word, those after it from the end.  Each word is filed under one
   key for each place and kind of edit.
4. Words that meet under a key are compared letter by letter.  A key names the place of the edit, so each pair of near
   words meets once.

Words longer than ``LONG`` letters are filed under the two grams that halve them, as one edit spares a half.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import mix
from chartlake.sources.zones import frozen

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter words would have too few grams that an edit leaves alone.
SHORTEST = 7
LONGEST_GRAM = 4
#: Frequent grams that the dictionary may hold for each length.
DICTIONARY = 20_000
LONG = 48
#: A word stands for another one if it is so many times as frequent.
TIMES = 10
#: Groups of keys for each shuffle partition.
SPREAD = 4

REPLACED, LONGER, SHORTER = 0, 1, 2
LISTS = "part INT, keys BINARY, places BINARY, kinds BINARY, times BINARY, words STRING"
NEAR = "word STRING, n_near LONG, near_n LONG, near STRING"


def word_counts(docs: DataFrame, least: int = 2) -> DataFrame:
    """``word, n``: runs of seven or more letters, A-Z in lower case, that occur ``least`` times or more in the texts.

    A null text has no words, repeated rows count each time, and other columns are ignored.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS + f"{{{SHORTEST},}}"), F.lit(0))).alias("word"))
    counts = runs.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def frequent_grams(words: DataFrame, most: int = DICTIONARY) -> list[np.ndarray]:
    """For each length below the longest, codes of the grams that go on by a letter, in order.

    A gram is frequent if it makes up more than one in ``most`` of all places, so there are fewer than ``most`` of them.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    out = []
    for size in range(2, LONGEST_GRAM):
        places = F.explode(F.expr(f"sequence(1, length(word) - {size - 1})"))
        grams = words.select("word", places.alias("at")).groupBy(F.expr(f"substring(word, at, {size})").alias("gram"))
        found = grams.count().where(F.col("count") > max(1, letters // most)).select("gram").collect()
        codes = [int.from_bytes(row.gram.encode("utf-16-be"), "big") for row in found]
        out.append(np.sort(np.array(codes, np.uint64)))
    return out


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def decompose(letters: np.ndarray, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Code and end of the gram at each place of words of one length (a row of ``letters`` each).

    Whether a gram goes on depends on its own letters alone.  One that would go on but for the end of the word depends
    on that end too, and so ends behind it.
    """
    rows, length = letters.shape
    codes = letters[:, :-1] << np.uint64(16) | letters[:, 1:]
    ends = np.tile(np.arange(2, length + 1), (rows, 1))
    for size, known in enumerate(frequent, 2):
        for at in range(length - 1):
            going = np.flatnonzero(ends[:, at] == at + size)
            going = going[_is_in(codes[going, at], known)]
            if at + size < length:
                codes[going, at] = codes[going, at] << np.uint64(16) | letters[going, at + size]
                ends[going, at] += 1
            else:
                ends[going, at] = length + 1
    return codes, ends


def keys(letters: np.ndarray, frequent: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Kind and place of each edit, the rows it applies to, and their keys: hashes of the grams that it leaves alone."""
    rows, length = letters.shape
    codes, ends = decompose(letters, frequent)
    place = np.arange(length - 1, dtype=np.uint64)
    before = np.zeros((rows, length + 2), np.uint64)
    for at in range(length - 1):
        before[np.arange(rows), ends[:, at]] += mix(codes[:, at] ^ mix(place[at : at + 1] + np.uint64(1)))
    before = np.cumsum(before, axis=1)  # grams that end at a place or earlier
    after = np.zeros((rows, length + 2), np.uint64)
    after[:, : length - 1] = mix(codes ^ mix(np.uint64(length) - place + np.uint64(1 << 32)))
    after = np.cumsum(after[:, ::-1], axis=1)[:, ::-1]  # grams that begin at a place or later

    def key(at: int, shorter: int, replaced: bool, grams: np.ndarray) -> np.ndarray:
        return mix(grams ^ mix(np.array([(shorter * 2 + replaced) << 16 | at], np.uint64)))

    every = np.arange(rows)
    for at in range(length + 1):
        yield SHORTER, at, every, key(at, length, False, before[:, at] + after[:, at])
        if at < length:
            rest = before[:, at] + after[:, at + 1]
            yield REPLACED, at, every, key(at, length, True, rest)
            # of equal letters in a row, the first counts as the one too many
            own = every if at == 0 else np.flatnonzero(letters[:, at] != letters[:, at - 1])
            yield LONGER, at, own, key(at, length - 1, False, rest[own])


def half_keys(word: str) -> Iterator[tuple[int, int]]:
    """Kind and key of a long word for each half that an edit may spare."""
    for kind, shorter in ((REPLACED, len(word)), (SHORTER, len(word)), (LONGER, len(word) - 1)):
        half = shorter // 2
        for side, gram in enumerate((word[:half], word[len(word) - (shorter - half) :])):
            yield kind, xxhash.xxh64_intdigest(f"{kind == REPLACED} {shorter} {side} {gram}".encode())


def _file(frequent: list[np.ndarray], parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word under its keys, as one list for each group of keys."""
        for batch in batches:
            words, length = batch.column("word"), pc.utf8_length(batch.column("word")).to_numpy()
            row, key, place, kind = [], [], [], []
            for own in np.unique(length):
                at = np.flatnonzero(length == own)
                if own > LONG:
                    found = [(i, *x) for i in at.tolist() for x in half_keys(words[i].as_py())]
                    row.append(np.array([i for i, _, _ in found]))
                    kind.append(np.array([k for _, k, _ in found], np.uint8))
                    key.append(np.array([h for _, _, h in found], np.uint64))
                    place.append(np.full(len(found), 255, np.uint8))
                    continue
                letters = np.frombuffer("".join(words.take(pa.array(at)).to_pylist()).encode("utf-16-le"), "<u2")
                for what, where, rows, found in keys(letters.reshape(len(at), own).astype(np.uint64), frequent):
                    row.append(at[rows])
                    key.append(found)
                    place.append(np.full(len(rows), where, np.uint8))
                    kind.append(np.full(len(rows), what, np.uint8))
            if not row:
                continue
            row, key, place, kind = map(np.concatenate, (row, key, place, kind))
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            row, key, place, kind, part = row[order], key[order], place[order], kind[order], part[order]
            present, start = np.unique(part, return_index=True)
            bounds = list(zip(start.tolist(), [*start[1:].tolist(), len(part)]))
            times = batch.column("n").to_numpy()[row]
            lists = pa.LargeListArray.from_arrays(pa.array([*start.tolist(), len(part)], pa.int64()), words.take(pa.array(row)))
            packed = [pa.array([values[a:b].tobytes() for a, b in bounds], pa.binary()) for values in (key, place, kind, times)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), *packed, pc.binary_join(lists, "\n").cast(pa.string())], ["part", "keys", "places", "kinds", "times", "words"]
            )

    return run


def one_edit_apart(a: str, b: str) -> int | None:
    """Place of the only edit between two words, the first of several; None if there is none or more than one."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return None
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    if short[at + (len(short) == len(long)) :] != long[at + 1 :]:
        return None
    while len(short) < len(long) and at and long[at - 1] == long[at]:
        at -= 1
    return at


def _differ_once(letters: np.ndarray, a: np.ndarray, b: np.ndarray, place: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Whether the words of rows ``a`` and ``b`` are equal but for the letter at ``place``."""
    column = np.arange(letters.shape[1] - 1)
    behind = column >= place[:, None]
    x = np.where(behind & (kind[a] != SHORTER)[:, None], letters[a, 1:], letters[a, :-1])
    y = np.where(behind & (kind[b] != SHORTER)[:, None], letters[b, 1:], letters[b, :-1])
    return (x == y).all(axis=1) & ((kind[a] != REPLACED) | (letters[a, place] != letters[b, place]))


def _meet(lists: pa.Table) -> pa.Table:
    """Near words of one group of keys: for each word and key how many there are, and the most frequent."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in lists.column(name).to_pylist()])
    key, place, kind, times = read("keys", "<u8"), read("places", "u1"), read("kinds", "u1"), read("times", "<i8")
    words = pc.list_flatten(pc.split_pattern(lists.column("words"), "\n")).combine_chunks()
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order], prepend=key[order][:1] + np.uint64(1)) == 0
    order = order[same | np.append(same[1:], False)]  # only keys that several words have
    key, place, kind, times, words = key[order], place[order], kind[order], times[order], words.take(pa.array(order))

    near, long = place < 255, np.flatnonzero(place == 255)
    letters = np.zeros((len(key), LONG + 2), np.uint16)
    length = pc.utf8_length(words).to_numpy()
    inside = np.arange(LONG + 2) < np.where(near, length, 0)[:, None]
    letters[inside] = np.frombuffer("".join(words.filter(pa.array(near)).to_pylist()).encode("utf-16-le"), "<u2")
    pairs = []
    step, a = 1, np.flatnonzero(near)
    while len(a):
        a = a[a + step < len(key)]
        a = a[key[a] == key[a + step]]
        fit = a[(kind[a] == REPLACED) | (kind[a] != kind[a + step])]
        for some in np.array_split(fit, len(fit) // 100_000 + 1):
            pairs.append(np.stack([some, some + step])[:, _differ_once(letters, some, some + step, place[some], kind)])
        step += 1
    texts = words.take(pa.array(long)).to_pylist()
    for i, first in enumerate(long.tolist()):
        for j in range(i + 1, len(long)):
            if key[long[j]] != key[first]:
                break
            edit = one_edit_apart(texts[i], texts[j]) if kind[first] == REPLACED or kind[first] != kind[long[j]] else None
            shorter = min(len(texts[i]), len(texts[j]))
            if edit is not None:
                side = xxhash.xxh64_intdigest(f"{kind[first] == REPLACED} {shorter} 0 {texts[i][: shorter // 2]}".encode()) == int(key[first])
                if side == (edit >= shorter // 2):
                    pairs.append(np.array([[first], [long[j]]]))
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
    one, other = np.concatenate([pairs, pairs[::-1]], axis=1)
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words.cast(pa.binary())).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -times[other], one))
    one, other = one[order], other[order]
    present, start, count = np.unique(one, return_index=True, return_counts=True)
    best = other[start]
    return pa.table({"word": words.take(pa.array(present)), "n_near": count, "near_n": times[best], "near": words.take(pa.array(best))})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near``: how many words of ``words`` (``word, n``) are one edit away, and the most frequent.

    An edit inserts, deletes or replaces one letter.  Of equally frequent words the smallest in code-point order counts.
    Words have ``SHORTEST`` letters or more and stand in one row each; words without a near one are left out.
    """
    parts = SPREAD * int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = words.select("word", "n").mapInArrow(_file(frequent_grams(words), parts), LISTS)
    found = filed.groupBy("part").applyInArrow(_meet, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    ``form`` is the most frequent word one edit away if it occurs at least ten times as often, else null.  Following forms
    from word to word ends at ``root``; variants with one root belong together.  See ``near_words`` for ties; an empty
    table gives an empty result.
    """
    words = frozen(words.select("word", F.col("n").cast("long").alias("n")))
    near = words.join(near_words(words), "word", "left")
    close = F.col("near_n") >= TIMES * F.col("n")
    variants = frozen(
        near.select(
            "word", F.when(close, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(close, F.col("near_n")).alias("form_n"),
        )
    )
    forms = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # each form is ten times as frequent as the last, which bounds the way to the root; every turn doubles what is covered
    hops = math.log(max(TIMES, words.agg(F.max("n")).first()[0] or 0), TIMES) + 1
    for _ in range(math.ceil(math.log2(hops))):
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = frozen(forms.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    grouped = variants.join(forms, "word", "left")
    return grouped.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
