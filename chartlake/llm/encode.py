"""Token ids exactly as the ``tokenizers`` library gives them, with little work for each piece of text."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: White space as the tokenizers' patterns see it.  No token of the files in use reaches from a character that
#: isn't white space into white space after it, so a text may be cut there and its pieces encoded alone.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{_SPACE}]+")
PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: What tokenizers of lower-cased words do to a text, and how they split it, before they merge the bytes of each part.
LOWER_CASED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters from here on, and parts of a text longer than this, are left to the tokenizers library.
CHARACTERS, LONGEST = 0x20000, 1000
_WHITE, _LETTER, _NUMBER, _SYMBOL, _OTHER = range(5)

#: Pieces whose ids a Python worker remembers, about; beyond that it keeps those of the texts at hand.
REMEMBERED = 1_000_000
#: So many new words are encoded as one text.
TOGETHER = 512


#: Symbols that may end a word.  Tokenizers that mark the ends of words encode letters and symbols apart.
CLOSING = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


def words_of(text: str) -> list[str]:
    """``WORDS`` in a text; ``split`` is faster, but takes four control characters for white space."""
    return WORDS.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Bytes that print in Latin-1 stand for themselves, the others for the characters from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE = {chr(b): b for b in _SHOWN} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}


def _bytes(token: str) -> bytes:
    """The bytes that a byte-level token stands for."""
    return bytes(map(_BYTE.__getitem__, token))


def byte_merges(path: str) -> tiktoken.Encoding | None:
    """A plain byte-level tokenizer file for the faster ``tiktoken``, which gives the same ids; None for other files."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, split = saved["model"], saved["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and saved["normalizer"] is None and split.get("type") == "ByteLevel"
    plain = plain and split.get("use_regex", True) and not split["add_prefix_space"]
    plain = plain and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    plain = plain and not any(token[k] for token in saved["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized"))
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if not plain or merged != sorted(set(merged)):  # ids must be in the order of the merges
        return None
    ranks = {_bytes(token): k for token, k in model["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class LowerCased:
    """Whole texts for a tokenizer of lower-cased words whose last letter is marked, by the faster ``tiktoken``.

    A space after each part of a text stands for the mark, as no part holds white space.
    """

    def __init__(self, tokenizer: Tokenizer, saved: dict, ends: np.ndarray):
        self.ends, self.special = ends, [token["content"] for token in saved["added_tokens"]]
        suffix = saved["model"]["end_of_word_suffix"]
        ranks = {_bytes(token.removesuffix(suffix)) + b" " * token.endswith(suffix): k for token, k in saved["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in saved["added_tokens"]}
        self.merges = tiktoken.Encoding("lower-cased", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens=special)
        self.kind = np.full(CHARACTERS + 1, _OTHER, np.uint8)
        self.lower = np.arange(CHARACTERS + 1, dtype="<u4")
        white = re.compile(f"[{_SPACE}]")
        alone = []
        for c in map(chr, range(CHARACTERS)):
            kind = {"L": _LETTER, "N": _NUMBER, "P": _SYMBOL, "S": _SYMBOL}.get(unicodedata.category(c)[0], _OTHER)
            if white.match(c):
                self.kind[ord(c)] = _WHITE
            # Letters and numbers of later versions of Unicode may be unknown to the tokenizers library; jamo join their neighbours.
            elif kind == _SYMBOL or kind != _OTHER and unicodedata.ucd_3_2_0.category(c)[0] == unicodedata.category(c)[0] and not "\u1100" <= c <= "\u11ff":
                self.kind[ord(c)] = kind
                alone.append(c)
        for c, low in zip(alone, tokenizer.normalizer.normalize_str(" ".join(alone)).split(" "), strict=True):
            if len(low) == 1 and ord(low) < CHARACTERS and self.kind[ord(low)] == self.kind[ord(c)]:
                self.lower[ord(c)] = ord(low)
            else:
                self.kind[ord(c)] = _OTHER

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text; None for texts with marks that join letters, special tokens or very long parts."""
        codes = np.frombuffer(" ".join([*texts, "  "]).encode("utf-32-le"), "<u4")
        first = np.cumsum([0, *(len(text) + 1 for text in texts)])
        codes = np.minimum(codes, CHARACTERS)
        kind, low = self.kind[codes], self.lower[codes]
        last = (kind != _WHITE) & (np.append(kind[1:], _WHITE) != kind) | (kind == _NUMBER)
        quote = np.flatnonzero(low == ord("'"))
        quote = quote[(quote == 0) | (kind[quote - 1] != _SYMBOL)]
        one, two = low[quote + 1], low[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * CHARACTERS + two, [ord(a) * CHARACTERS + ord(b) for a, b in ("re", "ve", "ll")])
        last[quote[short | long]] = False
        last[quote[short] + 1] = last[quote[long] + 2] = True

        parts = np.flatnonzero(last)
        whole = np.add.reduceat(kind == _OTHER, first[:-1]) == 0
        whole[np.searchsorted(first, parts[1:][np.diff(parts) > LONGEST], "right") - 1] = False
        whole[np.searchsorted(first, parts[:1][parts[:1] > LONGEST], "right") - 1] = False
        for k, text in enumerate(texts):
            if whole[k] and any(token in text for token in self.special):
                whole[k] = False
        used = np.repeat(whole, np.diff(first))
        used = np.append(used, np.zeros(len(codes) - len(used), bool))
        last &= used
        inside = used & (kind != _WHITE)
        place = np.cumsum(inside.astype(np.int64) + last)
        marked = np.full(place[-1], ord(" "), "<u4")
        marked[place[inside] - 1 - last[inside]] = low[inside]
        ids = self.merges.encode_to_numpy(marked.tobytes().decode("utf-32-le"), disallowed_special=()).astype("<u4")
        cuts = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.append(0, np.cumsum(np.add.reduceat(last, first[:-1], dtype=np.int64)))]
        raw, cuts = ids.tobytes(), (4 * cuts).tolist()
        return [raw[a:b] if own else None for own, a, b in zip(whole.tolist(), cuts, cuts[1:])]


def lower_cased(path: str, tokenizer: Tokenizer, ends: np.ndarray) -> LowerCased | None:
    """For a plain tokenizer file of lower-cased words; None for other files."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, split = saved["model"], saved["pre_tokenizer"] or {}
    first, second = [*split.get("pretokenizers", []), {}, {}][:2]
    plain = (saved["normalizer"] or {}).get("normalizers") == LOWER_CASED and len(split.get("pretokenizers", [])) == 2
    plain = plain and first == {"type": "Split", "pattern": {"Regex": WORD_SPLIT}, "behavior": "Removed", "invert": True}
    plain = plain and second["type"] == "ByteLevel" and not second["use_regex"] and not second["add_prefix_space"]
    plain = plain and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
    plain = plain and not any(token[k] for token in saved["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized"))
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    # Ids must be in the order of the merges, and those of single bytes, with and without the mark, come before them.
    return LowerCased(tokenizer, saved, ends) if plain and merged == [*range(512, len(model["vocab"]))] else None


class Encoder:
    """Encodes whole texts without special tokens of the tokenizer's own, truncation or padding."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bytes = byte_merges(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        #: Whether an id ends a word, for tokenizers that mark the ends of words and drop white space.
        self.ends = self.lower_cased = None
        if suffix:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
            self.ends = np.isin(np.arange(self.tokenizer.get_vocab_size()), [k for token, k in vocabulary.items() if token.endswith(suffix)])
            self.lower_cased = lower_cased(path, self.tokenizer, self.ends)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.bytes:
            return [self.encode_bytes(text) for text in texts]
        if self.lower_cased and texts:
            found = self.lower_cased.encode(texts)
            others = iter(self.encode_pieces([text for text, ids in zip(texts, found) if ids is None]))
            return [next(others) if ids is None else ids for ids in found]
        return self.encode_pieces(texts)

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, put together from those of its pieces."""
        pieces = list(map(PIECES.findall if self.ends is None else words_of, texts))
        used = set(chain.from_iterable(pieces))
        if len(self.known) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in used & self.known.keys()}
        new = list(used - self.known.keys())
        self.known.update(zip(new, self.encode_each(new)))
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def encode_bytes(self, text: str) -> bytes:
        try:
            return self.bytes.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # its split pattern can't take millions of white space characters in a row
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_each(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, without remembering them."""
        if self.ends is None:
            return self.encode_alone(pieces)
        found: dict[str, bytes] = {}
        heads = [piece.rstrip(CLOSING) for piece in pieces]
        words = list({head for head in heads if head.isalpha()})
        for at in range(0, len(words), TOGETHER):
            own = words[at : at + TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(own)], add_special_tokens=False)[0].ids, "<u4")
            cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(cuts) == len(own):  # else letters of one word were split, and each is encoded alone
                raw = ids.tobytes()
                found.update(zip(own, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
        tails = [piece[len(head) :] if head in found else piece for piece, head in zip(pieces, heads)]
        rest = list(set(tails))
        ends = dict(zip(rest, self.encode_alone(rest)))
        return [found.get(head, b"") + ends[tail] for head, tail in zip(heads, tails)]

    def encode_alone(self, pieces: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, which the tasks of a Python worker share with all it remembers."""
    return Encoder(path)
