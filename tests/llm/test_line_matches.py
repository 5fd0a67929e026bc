"""Line deduplication against comparing all pairs of lines, and rows that share an id."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm import lines, near, word_table
from chartlake.llm.blocks import pack
from chartlake.llm.encode import tokenizer_path

SCHEMA = "doc_id LONG, text STRING, lang STRING, n_chars LONG, row STRING"


def varied(rng: random.Random, line: list[str]) -> list[str]:
    """The line with up to a fifth of its words replaced."""
    return [f"new{rng.randrange(10**6)}" if rng.random() < rng.choice([0, 0.05, 0.1, 0.2]) else word for word in line]


def invented_texts(seed: int) -> list[str]:
    """Made-up texts whose lines, of one to 400 words, are often near copies of earlier ones."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(900)]
    pool = [rng.choices(words, k=rng.choice([1, 3, 5, 9, 20, 60, 70, 130, 400])) for _ in range(25)]
    texts = []
    for _ in range(60):
        own = [varied(rng, rng.choice(pool)) if rng.random() < 0.7 else rng.choices(words, k=rng.randint(1, 90)) for _ in range(rng.randint(0, 6))]
        texts.append("\n".join(" ".join(line) for line in own))
    return texts


def without_matches(texts: list[str]) -> list[str]:
    """All pairs compared, in order."""
    earlier: list[set[str]] = []
    out = []
    for text in texts:
        left = []
        for line in text.split("\n"):
            own = set(line.split())
            if not own or not any(5 * len(own & other) >= 4 * len(own | other) for other in earlier):
                left.append(line)
            if own:
                earlier.append(own)
        out.append("\n".join(left))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_same_lines_go_as_when_all_pairs_are_compared(spark, seed):
    texts = invented_texts(seed)
    docs = spark.createDataFrame([(700 * k, text) for k, text in enumerate(texts)], "doc_id LONG, text STRING")
    got = {r.doc_id // 700: r.text for r in lines.remove_repeated_lines(docs.repartition(5)).collect()}
    want = without_matches(texts)
    assert want != texts
    assert [got[k] for k in range(len(texts))] == want


def candidates(texts: list[str], rare: str) -> set[tuple[int, int]]:
    """Documents of one line each whose lines are to be compared word by word, if the words of ``rare`` are the rarest."""
    counts = np.ones(1 << lines.RARITY_BITS, np.int64)
    counts[lines._rarity_class(lines.Lines(pa.array([rare])).word)] = 0
    ids = pa.array(range(len(texts)), pa.int64())
    zeros = pa.array([0] * len(texts), pa.int64())
    docs = pa.table({"rows": pa.array([pack(pa.table({"doc": ids, "copy": zeros, "text": texts}))], pa.binary())})
    all_lines = pa.table({"doc": ids, "line": zeros})
    found = lines._partners(lines.THRESHOLD)(lines._postings(counts, lines.THRESHOLD, 1)(docs, all_lines), all_lines)
    return set(zip(found["doc"].to_pylist(), found["other_doc"].to_pylist()))


def test_long_lines_are_not_compared_for_a_few_rare_words():
    rng = random.Random(3)
    rare = " ".join(f"rare{k}" for k in range(8))
    texts = [" ".join([rare, *(f"w{rng.randrange(10**6)}" for _ in range(150))]) for _ in range(40)]
    texts.append(texts[7] + " and one more")
    assert candidates(texts, rare) == {(40, 7)}


def test_different_texts_of_one_id_all_stay(spark):
    texts = ["one two three four five six seven", "a b c d e f g h", "red green blue black white grey pink", None, ""]
    rows = [(key, text, "en", 0, f"{key}") for key in (5, None) for text in texts] + [(5, texts[0], "en", 0, "5")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = lines.without_repeated_lines(docs)
    assert cut.columns == docs.columns
    found = [(r.doc_id, r.text) for r in cut.collect()]
    assert len(found) == len(rows) and {text for key, text in found if key == 5} == set(texts)
    assert all(not text for key, text in found if key is None)  # the same lines stand in document 5, which comes first
    assert {r.n_chars for r in cut.where("text IS NOT NULL").collect()} == {0, *(len(t) for t in texts if t)}
    kept = [(r.doc_id, r.text) for r in near.keep_one_of_each(docs).collect()]
    assert {text for key, text in kept if key == 5} >= set(texts[:3]) and sum(text == texts[0] for key, text in kept if key == 5) == 1


def test_encoding_takes_scattered_and_missing_ids(spark):
    rows = [(1 << 40, "far away"), (None, "no id"), (3, None), (-9, "below zero"), (3, "again three")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = [(r.doc_id, len(r.ids) > 0) for r in word_table.encode_and_decode(docs, tokenizer_path("word_bpe_49k.json")).collect()]
    assert sorted(got, key=str) == sorted([(key, bool(text)) for key, text in rows], key=str)
