"""Main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into blocks of text at the tags that break lines.  A block is described by its number of words and its
link density, by those of the blocks before and after it, and by the kind of element it stands in.  The tree that
tells main text from the rest is grown from the small labelled table ``LABELLED``.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.words import slices

#: Elements whose text is never shown as prose.
HIDDEN = "script|style|noscript|template|svg|title|select|textarea|iframe|object|canvas"
#: Elements that hold what stands around an article, and names in ``class``, ``id`` or ``role`` that say so: those made
#: of these words alone, or of these and ``BESIDE``.  ``has-sidebar`` or ``category-social`` say something else.
AROUND = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
AROUND_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
BESIDE = set("area bar bottom box buttons form global icons item items links list posts primary secondary section signup site top".split())
#: After an article, these hold articles of other people or about other things.
OTHERS = set("comment comments disqus related replies reply".split())
MAIN = {"article", "main"}
#: Elements whose names say how a page is laid out, not what they hold.
WHOLE = {"html", "body", *MAIN}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: An element of the first kind ends where one of the second begins.
PARAGRAPH = {"p"}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z", re.S)
#: A comment, or a hidden element with what it holds: nothing if it closes itself.
SKIP = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])[^>]*>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Where a block stands: in an article, in neither, in something around an article.
ARTICLE, OPEN, SURROUNDING = 2, 1, 0
#: Something around an article in which no article begins.
CLOSED = -1

#: place, words, link density, words and density of the block before, of the block after, main text or not.
#: Outside an article too, short blocks are headings, list items, dialogue or last paragraphs, unless they are links.
LABELLED = """
2  12 0.0   0 0.0  90 0.0 1
2  90 0.0  12 0.0  45 0.0 1
2  45 0.0  90 0.0   1 0.0 1
2   1 0.0  45 0.0  60 0.0 1
2  60 0.1   1 0.0   3 0.0 1
2   3 0.0  60 0.1   0 0.0 1
2   8 0.0   6 1.0  30 0.0 1
2   2 0.0   2 0.0   2 0.0 1
2   5 1.0  40 0.0  35 0.0 1
2   1 0.0   9 0.0  12 0.0 1
2  25 0.3  30 0.0  20 0.0 1
2 400 0.0   7 0.0   9 0.0 1
0   1 1.0   0 0.0   1 1.0 0
0   1 1.0   1 1.0   1 1.0 0
0   1 1.0   1 1.0  12 0.0 0
0  12 0.0   1 1.0   9 0.0 0
0  40 0.0   1 1.0  60 0.0 0
0  10 0.0  55 0.0   0 0.0 0
0  25 0.5  10 0.0   3 1.0 0
0   3 0.0  80 0.0  14 0.0 0
0  60 0.0  12 0.0  50 0.0 0
0   6 0.0  70 0.0  30 0.0 0
0 120 0.0  15 0.0  22 0.0 0
1  80 0.0   8 0.0  60 0.0 1
1  30 0.0  90 0.0  40 0.0 1
1   8 0.0  35 0.0  70 0.0 1
1   2 0.0  50 0.0  45 0.0 1
1  24 0.1  60 0.0   4 0.0 1
1  18 0.0  40 0.0  33 0.0 1
1   4 0.0   2 1.0   3 1.0 1
1   3 1.0   2 1.0   4 1.0 0
1  20 0.9   5 1.0   6 1.0 0
1  14 0.8  30 0.0   2 1.0 0
1   5 0.0   3 1.0   2 0.0 1
1   6 0.0   4 0.0   0 0.0 1
1   1 0.0   0 0.0  30 0.0 1
1   3 0.0  60 0.0  12 0.0 1
1   2 0.0   3 0.0   4 0.0 1
1   4 0.0   2 0.0   1 0.0 1
1   7 0.0   5 0.0   6 0.0 1
1   3 0.0   7 0.0  25 0.0 1
1   9 0.3  14 0.0   8 0.0 1
1   5 0.4   6 0.0   3 0.0 1
1   9 0.0  40 0.0   0 0.0 1
1   2 0.0  11 0.0   1 1.0 1
1   2 1.0  40 0.0  50 0.0 0
"""


def grow(rows: np.ndarray, least: int = 1):
    """A decision tree: ``(feature, limit, tree up to it, tree above it)``, or the share of main text in a leaf.

    Each split is the one that lowers the Gini impurity most; the first of equal ones counts.
    """
    wanted = rows[:, -1]
    if len(set(wanted)) == 1 or len(rows) <= least:
        return float(wanted.mean())

    def impurity(part: np.ndarray) -> float:
        return 2 * len(part) * part.mean() * (1 - part.mean())

    splits = []
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            splits.append((impurity(wanted[low]) + impurity(wanted[~low]), feature, float(limit)))
    if not splits:
        return float(wanted.mean())
    _, feature, limit = min(splits)
    low = rows[:, feature] <= limit
    return feature, limit, grow(rows[low], least), grow(rows[~low], least)


@lru_cache(maxsize=1)
def default_tree():
    return grow(np.array([line.split() for line in LABELLED.split("\n") if line], float))


def is_main(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree >= 0.5


def around_words(attributes: str) -> set[str]:
    """The words by which an element's names say that it stands around an article."""
    found: set[str] = set()
    for value in NAMES.findall(attributes):
        for name in value.lower().split():
            words = set(re.findall(r"[a-z]{2,}", name))
            if words <= AROUND_WORDS | BESIDE:
                found |= words & AROUND_WORDS
    return found


def blocks(page: str) -> list[tuple[str, int, float, int]]:
    """``(text, words, link density, place)`` of each block with text, in page order."""
    found: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    linked = 0
    links = 0  # links open
    open_: list[tuple[str, int]] = [("", OPEN)]
    begun = False  # an article

    def close() -> None:
        nonlocal parts, linked
        words = html.unescape("".join(parts)).split()
        if words:
            found.append((" ".join(words), len(words), min(1.0, linked / len(words)), max(SURROUNDING, open_[-1][1])))
        parts, linked = [], 0

    def text(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if links:
            linked += len(html.unescape(piece).split())

    at, page = 0, SKIP.sub(lambda found: " " if found[1] else "", page)
    for tag in TAG.finditer(page):
        if tag.start() > at:
            text(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        if name in INLINE:
            continue
        close()
        if name in VOID or name in PARAGRAPH:
            continue
        if tag[1]:
            level = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == name), None)
            if level:
                del open_[level:]
        else:
            named = set() if name in WHOLE else around_words(tag[3])
            place = open_[-1][1]
            if name in MAIN and place != CLOSED:
                place, begun = ARTICLE, True
            elif place == CLOSED or (name in AROUND and name != "form") or (begun and named & OTHERS):
                place = CLOSED
            elif name in AROUND or named or (name == "header" and place == OPEN):
                place = SURROUNDING
            open_.append((name, place))
    text(page[at:])
    close()
    return found


def main_text(page: str, tree=None) -> str:
    """The blocks of main text, joined by line ends; white space within a block is one space."""
    tree = tree or default_tree()
    own = blocks(page)
    around = [(0, 0.0), *((words, density) for _, words, density, _ in own), (0, 0.0)]
    return "\n".join(
        text for k, (text, words, density, place) in enumerate(own) if is_main(tree, (place, words, density, *around[k], *around[k + 2]))
    )


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of each row of ``pages``.

    A null or empty page, or one without main text, has an empty text.  Pages cut off anywhere are read as far as
    they go.  Repeated rows are read one by one; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id LONG, url STRING, text STRING, n_chars LONG")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")))
