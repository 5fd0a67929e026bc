"""Secret scan: patterns for well-known forms, and a linear-chain conditional random field for all others.

The field tags the tokens of each line as outside, beginning or inside of a secret.  It looks at the shape of a
token and of its neighbours (length, character classes, how often they change), at the words before and after it,
at which mark it is and whether white space parts it from its neighbours, and at how much of the file is digits and symbols.  It is trained at the start of a scan: made-up secrets in
usual and unusual forms are put into lines of a bounded sample of the documents to scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.words import BYTE_BASE, Words, segment_hashes, slices

#: Kind, pattern, group whose length counts, least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LEARNED = "learned"

#: Bytes of text whose tokens are tagged at a time; each takes about a hundred bytes of memory.
SLICE = 1 << 18
SAMPLE_DOCUMENTS = 300
TRAINING_LINES = 1500
#: Few lines are used again, each time with other secrets, until there are so many.
FEWEST_TRAINING_LINES = 300
#: Lines are cut into training lines of up to 60 words, and words of more than 60 characters count as several.
TRAINING_LINE = re.compile(r"(?:\S{1,60}\s*){1,60}")
EPOCHS = 80

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
SHAPES, BUCKETS = 576, 4096
#: Sizes of the weight tables: shape of the token, the one before, the one after; two words before, one after; file; mark and white space; shape
#: of all that stands between white space.
TABLES = (SHAPES, SHAPES, SHAPES, BUCKETS, BUCKETS, BUCKETS, 8, 512, SHAPES)

_LOWER, _UPPER, _DIGIT, _JOINT, _FOREIGN, _MARK = 1, 2, 3, 4, 5, 6
CLASS = np.full(256, _MARK, np.int8)
CLASS[ord("a") : ord("z") + 1], CLASS[ord("A") : ord("Z") + 1], CLASS[ord("0") : ord("9") + 1] = _LOWER, _UPPER, _DIGIT
CLASS[[ord(c) for c in "_+/-"]] = _JOINT
CLASS[128:] = _FOREIGN
CLASS[[9, 10, 11, 12, 13, 32]] = 0
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32


class Tokens:
    """Tokens of a column of texts: runs of letters, digits and ``_+/-``, or of one other mark; chains are lines."""

    def __init__(self, column: pa.Array):
        texts = Words(column)
        self.data, self.offsets = texts.data, texts.offsets
        kind = CLASS[self.data]
        group = np.where(kind == _MARK, self.data.astype(np.int16) + 2, kind > 0)
        cut = np.zeros(len(kind) + 1, bool)
        cut[self.offsets] = True
        before, after = np.concatenate([[0], group]), np.concatenate([group, [0]])
        self.start = np.flatnonzero((after > 0) & ((before != after) | cut))
        self.end = np.flatnonzero((before > 0) & ((before != after) | cut))
        line = np.cumsum(cut[:-1] | np.concatenate([[False], self.data[:-1] == 10])) if len(kind) else np.zeros(0, np.int64)
        line = line[self.start]
        self.first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
        self.length = np.diff(np.append(self.first, len(line)))
        self.text = np.searchsorted(self.offsets, self.start, "right") - 1
        self.features = self._features(kind)

    def _features(self, kind: np.ndarray) -> np.ndarray:
        many = len(self.start)
        change = np.concatenate([[False], kind[1:] != kind[:-1]])
        sums = {flag: np.concatenate([[0], np.cumsum(kind == flag)]) for flag in (_LOWER, _UPPER, _DIGIT, _FOREIGN, _MARK)}
        turns = np.concatenate([[0], np.cumsum(change)])

        def shapes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            size = end - start
            changes = turns[end] - turns[start] - change[start] if len(size) else size
            shape = np.searchsorted([4, 8, 16, 24, 40], size, "right")
            for sum_ in sums.values():
                shape = 2 * shape + (sum_[end] > sum_[start])
            return 3 * shape + np.where(changes == 0, 0, np.where(4 * changes < size, 1, 2))

        shape = shapes(self.start, self.end)
        folded = FOLD[self.data].astype(np.uint64) + np.uint64(1)
        word = (segment_hashes(folded, self.start, self.end - 1, BYTE_BASE) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1

        def beside(values: np.ndarray, by: int) -> np.ndarray:
            """The value of the token ``by`` places on in the same line, 0 beyond its ends."""
            at = np.arange(len(values)) + by
            chain = np.repeat(np.arange(len(self.length)), self.length)
            inside = (at >= self.first[chain]) & (at < (self.first + self.length)[chain])
            return np.where(inside, values[np.clip(at, 0, max(0, len(values) - 1))], 0)

        marks = np.concatenate([[0], np.cumsum((kind == _DIGIT) | (kind == _MARK))])
        share = (marks[self.offsets[1:]] - marks[self.offsets[:-1]]) / np.maximum(1, np.diff(self.offsets))
        file = np.searchsorted([0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5], share, "right")[self.text]
        joined = beside(self.end, -1) == self.start
        joined[self.first] = False
        parts = np.flatnonzero(~joined)
        last = np.append(parts[1:], many)[: len(parts)] - 1
        whole = np.repeat(shapes(self.start[parts], self.end[last]), last - parts + 1)
        mark = np.where(kind[self.start] == _MARK, self.data[self.start], 0).astype(np.int64) if many else self.start
        mark = 4 * mark + 2 * joined + np.append(joined[1:], False)[:many]
        return np.stack([shape, beside(shape, -1), beside(shape, 1), beside(word, -1), beside(word, -2), beside(word, 1), file, mark, whole])


@dataclass
class Field:
    """Weights of the field: one table per feature, and the scores of steps between tags (row: from)."""

    tables: list[np.ndarray]
    steps: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(table[index] for table, index in zip(self.tables, features))


def _columns(first: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    """The tokens at place 0, 1, ... of all chains that reach so far; longest chains first."""
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    for at in range(int(length[0]) if len(length) else 0):
        yield first[: np.searchsorted(-length, -at, "left")] + at


def viterbi(field: Field, scores: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The best tag of every token.

    A chain in which no token gains from leaving the outside is left out: its best path is outside throughout.
    """
    tags = np.zeros(len(scores), np.int8)
    if not len(scores):
        return tags
    steps, stay = field.steps, field.steps[OUTSIDE, OUTSIDE]
    back = max(0.0, (steps[1:, OUTSIDE] - stay).max())
    gain = np.maximum(scores[:, BEGIN] + steps[:, BEGIN].max(), scores[:, INSIDE] + steps[1:, INSIDE].max()) - scores[:, OUTSIDE] - stay + back
    some = np.maximum.reduceat(gain, first) > 0
    columns = list(_columns(first[some], length[some]))
    came = np.zeros((len(scores), 3), np.int8)
    best: list[np.ndarray] = []
    for k, tokens in enumerate(columns):
        if k == 0:
            now = scores[tokens] + steps[OUTSIDE]
        else:
            ways = best[-1][: len(tokens), :, None] + steps
            came[tokens] = ways.argmax(axis=1)
            now = ways.max(axis=1) + scores[tokens]
        best.append(now)
    for k in reversed(range(len(columns))):
        tag = best[k].argmax(axis=1).astype(np.int8)
        if k + 1 < len(columns):
            later = columns[k + 1]
            tag[: len(later)] = came[later, tags[later]]
        tags[columns[k]] = tag
    return tags


def train(tokens: Tokens, tags: np.ndarray, epochs: int = EPOCHS, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Fit the field to tagged chains by gradient ascent on the likelihood (forward-backward, Adagrad)."""
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -1e4
    field = Field([np.zeros((size, 3)) for size in TABLES], forbidden.copy())
    columns = list(_columns(tokens.first, tokens.length))
    target = np.eye(3)[tags]
    begins = np.zeros(len(tags), bool)
    begins[tokens.first] = True
    before = np.where(begins, OUTSIDE, np.roll(tags, 1))
    wanted = np.zeros((3, 3))
    np.add.at(wanted, (before, tags), 1)
    squares = [np.full((size, 3), 1e-6) for size in TABLES] + [np.full((3, 3), 1e-6)]

    def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
        most = values.max(axis=axis, keepdims=True)
        return np.log(np.exp(values - most).sum(axis=axis)) + most.squeeze(axis)

    for _ in range(epochs):
        scores = field.scores(tokens.features)
        ahead, behind = np.zeros((len(tags), 3)), np.zeros((len(tags), 3))
        for k, at in enumerate(columns):
            ahead[at] = scores[at] + (field.steps[OUTSIDE] if k == 0 else log_sum(ahead[at - 1][:, :, None] + field.steps, 1))
        for k in reversed(range(1, len(columns))):
            at = columns[k]
            behind[at - 1] = log_sum(field.steps + (scores[at] + behind[at])[:, None, :], 2)
        last = tokens.first + tokens.length - 1
        whole = np.repeat(log_sum(ahead[last], 1), tokens.length)
        slope = target - np.exp(ahead + behind - whole[:, None])
        start = np.where(np.arange(3) == OUTSIDE, 0.0, -1e4)
        came = np.where(begins[:, None], start, np.roll(ahead, 1, axis=0))
        through = came[:, :, None] + field.steps + (scores + behind)[:, None, :] - np.where(begins, whole, whole)[:, None, None]
        slopes = [np.stack([np.bincount(index, slope[:, tag], len(table)) for tag in range(3)], axis=1) for table, index in zip(field.tables, tokens.features)]
        slopes.append(wanted - np.exp(np.minimum(through, 0)).sum(axis=0))
        for weights, gradient, square in zip([*field.tables, field.steps], slopes, squares):
            gradient = gradient - decay * len(tags) * np.where(weights < -1e3, 0, weights) / 100
            square += gradient**2
            weights += rate * gradient / np.sqrt(square)
        field.steps[OUTSIDE, INSIDE] = -1e4
    return field


LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def _of_several_tokens(random: np.random.Generator) -> str:
    """A made-up password with marks, dotted token, padded base64 or pair of an id and a key."""

    def some(alphabet: str, least: int, most: int) -> str:
        return "".join(random.choice(list(alphabet), random.integers(least, most + 1)))

    form = random.integers(4)
    if form == 0:
        password = list(some(LETTERS + "!$@#%^&*?" * 2, 9, 24))
        for mark, at in zip(random.choice(list("!$@#%^&*?"), 2), random.choice(np.arange(1, len(password)), 2, replace=False)):
            password[at] = mark
        return "".join(password)
    if form == 1:
        return ".".join(some(LETTERS + "_-", 12, 60) for _ in range(random.integers(2, 4)))
    if form == 2:
        return some(LETTERS + "+/", 20, 64) + random.choice(["=", "=="])
    return some(LETTERS[:26] + LETTERS[-10:], 6, 20) + ":" + some(LETTERS, 16, 40)


def _made_up(random: np.random.Generator, several: float = 0.5) -> tuple[str, str, str]:
    """What stands before a made-up secret, the secret, and what stands after it; ``several``: share of several tokens."""
    letters = np.array(list(LETTERS))
    alphabet = letters if random.random() < 0.6 else letters[-36:] if random.random() < 0.5 else np.array(list("0123456789abcdef"))
    secret = "".join(random.choice(alphabet, random.integers(16, 65)))
    if not any(c.isdigit() for c in secret):
        secret += "7"
    prefix = random.choice(["", "", "", "ghp_", "sk-", "xoxb-", "AKIA"])
    before, after = [("", ""), ('"', '"'), ("Bearer ", ""), ("key: ", ""), ("password=", ""), ('token = "', '"'), ("credentials ", ""), ("secret: '", "'")][random.integers(8)]
    return before, _of_several_tokens(random) if random.random() < several else prefix + secret, after


def training_data(texts: list[str], seed: int = 7) -> tuple[Tokens, np.ndarray]:
    """Tagged lines: pieces of the texts' lines as they are, and half of them with a made-up secret in them.

    Pieces in which a pattern already finds a secret are left out, as their other parts are of unknown kind.
    """
    random = np.random.default_rng(seed)
    pieces = [piece for text in texts for line in text.split("\n") for piece in TRAINING_LINE.findall(line)]
    mixed = (pieces[k] for k in random.permutation(len(pieces)))
    lines = list(islice((piece for piece in mixed if not pattern_spans(piece)), TRAINING_LINES)) or ["no text to learn from"]
    rows, places = [], []
    for k in range(max(len(lines), FEWEST_TRAINING_LINES)):
        again, at = divmod(k, len(lines))
        line = lines[at]
        if (again + at) % 2:
            words = line.split(" ")
            at = int(random.integers(len(words) + 1))
            before, secret, after = _made_up(random)
            head = " ".join([*words[:at], before])
            places.append((len(head.encode()), len((head + secret).encode())))
            line = " ".join([head + secret + after, *words[at:]])
        else:
            places.append((-1, -1))
        rows.append(line)
    tokens = Tokens(pa.array(rows, pa.string()))
    place = np.array(places)[tokens.text]
    start, end = tokens.start - tokens.offsets[tokens.text], tokens.end - tokens.offsets[tokens.text]
    inside = (start >= place[:, 0]) & (end <= place[:, 1])
    tags = np.where(inside, np.where(start == place[:, 0], BEGIN, INSIDE), OUTSIDE).astype(np.int8)
    return tokens, tags


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the patterns' matches: leftmost, without overlaps within a kind, long enough."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind != "assign" or "=" in text or ":" in text:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    order = [kind for kind, *_ in PATTERNS]
    return sorted(found, key=lambda span: (span[0], order.index(span[1])))


def find_spans(field: Field, column: pa.Array) -> list[list[tuple[int, str, int]]]:
    """Spans of every text in code points: all pattern matches, and learned ones that reach beyond them."""
    texts = column.fill_null("").to_pylist()
    out = [pattern_spans(text) for text in texts]
    tokens = Tokens(column)
    tags = viterbi(field, field.scores(tokens.features), tokens.first, tokens.length)
    begin = np.flatnonzero(tags == BEGIN)
    if len(begin):
        after = np.flatnonzero(np.append(tags, OUTSIDE) != INSIDE)
        last = after[np.searchsorted(after, begin, "right")] - 1
        points = np.concatenate([[0], np.cumsum((tokens.data & 0xC0) != 0x80)])
        text = tokens.text[begin]
        base = points[tokens.offsets[text]]
        for row, start, end in zip(text.tolist(), (points[tokens.start[begin]] - base).tolist(), (points[tokens.end[last]] - base).tolist()):
            if not any(a <= start and end <= b for a, _, b in out[row]):
                out[row].append((start, LEARNED, end))
        for row in set(text.tolist()):
            out[row].sort(key=lambda span: span[0])
    return out


SPANS = "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"


def learn(docs: DataFrame) -> Field:
    """Train the field on at most ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of their ids.

    The ids are chosen first, so that no task sends the driver texts that it then drops.
    """
    ids = [row.doc_id for row in docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()]
    some = docs.where(F.col("doc_id").isin(ids)).select("doc_id", "text").dropDuplicates(["doc_id"]).orderBy("doc_id")
    return train(*training_data([row.text for row in some.collect() if row.text]))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the secrets in every row of ``docs``, by start.

    ``spans`` holds kind, start and end of each in code points, the end exclusive.  A null or empty text has none;
    repeated rows are scanned one by one; other columns are ignored.
    """
    field = learn(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        for batch in slices(batches, most=SLICE):
            spans = [[{"kind": k, "start": a, "end": b} for a, k, b in own] for own in find_spans(field, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id LONG, spans {SPANS}")


def redact(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """The rows of ``docs`` with each secret in ``text`` replaced by ``mask`` and ``n_chars`` brought up to date."""
    field = learn(docs)

    def masked(text: str, spans: list[tuple[int, str, int]]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            found = find_spans(field, batch.column("text"))
            texts = [t if not s else masked(t, s) for t, s in zip(batch.column("text").to_pylist(), found)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return with_length(docs.mapInArrow(run, docs.schema))


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, as the length of ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: matches by pattern, a digest of their places, and all spans."""
    found = scan(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    told = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(F.expr(told.format(f"filter(spans, s -> s.kind != '{LEARNED}')")), 256).alias("base_sha256"),
        F.expr(told.format("spans")).alias("spans"),
    )
