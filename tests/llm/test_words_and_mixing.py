"""Spelling variants, phrase collocations and source mixing against brute-force versions on small rows made up for the test.

The rows hold null and empty texts, repeated rows, ties, a long text, and columns with names the operators use inside.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartlake import session
from chartlake.llm import collocations, mixing, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows() -> list[tuple]:
    make = random.Random(7)
    common = ["machine", "learning", "Learning", "deep", "of", "the", "a"]
    texts = []
    for k in range(60):
        words = [make.choice(common) if make.random() < 0.7 else f"w{make.randint(0, 40)}" for _ in range(make.randint(1, 90))]
        texts.append("".join(w + make.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in words))
    texts += [None, "", " \n", texts[3], "the the the the the the the", " ".join(make.choice(common) for _ in range(4000))]
    table = [(k, text, make.choice(["en", "en", "fr", None]), make.choice(["b", "a", "é", None]), 1, "x") for k, text in enumerate(texts)]
    return [*table, table[5], table[5]]


@pytest.fixture(scope="module")
def docs(spark):
    session.prepare(spark)
    return spark.createDataFrame(rows(), "doc_id LONG, text STRING, lang STRING, source STRING, n INT, word STRING").repartition(3)


def counted_phrases() -> tuple[dict, Counter]:
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows():
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[k : k + size])] += 1
    return found, total


@pytest.mark.parametrize("least,period", [(20, 64), (4, 3)])
def test_collocations(docs, monkeypatch, least, period):
    monkeypatch.setattr(collocations, "PERIOD", period)
    found, total = counted_phrases()
    want = []
    for lang, counts in found.items():
        often = {phrase: n for phrase, n in counts.items() if n >= least}
        inner = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and n >= often[p[i:j]]}
        scored = []
        for phrase in often.keys() - inner:
            cuts = [(1000 * often[phrase] * total[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            if cuts:
                score, k = min(cuts)
                scored.append((-score, -often[phrase], " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:50], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    assert sorted(tuple(r) for r in collocations.collocations(docs, least, top=50).collect()) == sorted(want)
    assert len(want) > 50


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.where("false")).count() == 0


def near_by_brute_force(words: dict[str, int]) -> list[tuple]:
    near = {w: [o for o in words if o != w and spelling.one_edit_apart(w, o) is not None] for w in words}
    best = {w: min(own, key=lambda o: (-words[o], o)) for w, own in near.items() if own}
    form = {w: o for w, o in best.items() if words[o] >= 10 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return [(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()]


def test_spelling_variants(spark):
    make = random.Random(3)
    words = {"collocation": 5000, "banana" * 10: 400, "aaaaaaaa": 300, "aaaaaaa": 30, "aaaaaaaaa": 3, "élèveée": 9, "élèvéee": 9}
    for base in list(words):
        for _ in range(25):
            at, letter = make.randrange(len(base) + 1), make.choice("abcné")
            word = make.choice([base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :], base[:at] + base[at + 1 :]])
            if len(word) >= spelling.SHORTEST:
                words.setdefault(word, make.choice([2, 3, 30, 400]))
    table = spark.createDataFrame(list(words.items()), "word STRING, n LONG").repartition(3)
    assert sorted(map(tuple, spelling.group_variants(table).collect())) == sorted(near_by_brute_force(words))
    assert spelling.group_variants(table.where("false")).count() == 0


def test_one_edit_apart():
    apart = spelling.one_edit_apart
    assert apart("abc", "abd") == 2 and apart("abc", "abcd") == 3 and apart("xabc", "abc") == 0 and apart("aab", "ab") == 0
    assert apart("abc", "abc") is None and apart("abc", "acb") is None and apart("abc", "abcde") is None


def test_word_counts(docs):
    want = Counter(w for _, text, *_ in rows() for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)) if len(w) >= 7)
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {w: n for w, n in want.items() if n > 1}


def test_fill_reaches_any_sum_that_documents_allow():
    lengths, counts = np.array([3, 5, 9]), np.array([2, 1, 3])
    sums = {3 * a + 5 * b + 9 * c for a in range(3) for b in range(2) for c in range(4)}
    for budget in range(1, int(lengths @ counts)):
        taken = mixing.fill(budget, lengths, counts)
        assert (taken <= counts).all()
        assert abs(int(lengths @ taken) - budget) == min(abs(s - budget) for s in sums if s < budget + 3)


def test_mix(docs):
    weights = mixing.weights_in_turn(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "é": 2, None: 3}
    mixed = mixing.mix(docs, weights).collect()
    sizes = sorted((doc, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for doc, text, *_ in rows())
    assert sorted((r.doc_id, r["size"]) for r in mixed) == sizes
    taken, target, whole, sums = Counter(), {}, {}, defaultdict(lambda: {0})
    for r in mixed:
        taken[r.source] += r["size"] * r.copies
        target[r.source], whole[r.source] = r.target, r.source_size
        sums[r.source] |= {r["size"] + s for s in sums[r.source]}
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(whole.values()))
    for source, words in target.items():
        nearest = min(abs(words - words // whole[source] * whole[source] - s) for s in sums[source])  # that whole documents allow
        assert words <= 2 * whole[source] and abs(taken[source] - words) <= nearest + 2
    free = {s: target[s] / {"a": 3, "b": 1, "é": 2, None: 3}[s] for s in target if target[s] < 2 * whole[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    again = mixing.mix(docs.repartition(7), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix(docs.where("false"), weights).count() == 0
