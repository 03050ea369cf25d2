"""Main text of web pages: flat text blocks, told apart by a small decision tree.

A page is read once into blocks of text between block-level tags. The tree sees a block's
words and link density, those of the blocks before and after it, and whether it stands in
the part of the page marked as the article or as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Quotes hold a ">" only around a whole value; elsewhere they are ordinary characters.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|select|button|object|canvas|audio|video)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[/a-z!?][^>]*(?:>|\Z)",
    re.I | re.S,
)

#: Tags that stay within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags that hold no text of the article.
OUTSIDE = frozenset("nav footer header menu dialog".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>\"'][^\s>]*))", re.I)
#: Classes, ids and roles of parts whose articles aren't the page's either.
_SIDE = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos "
    "promotion promotions promoted comment comments related complementary".split()
)
#: Those of parts that hold no text of the article, but may be wrapped around one.
_FRAME = frozenset(
    "nav navbar navigation menu toolbar breadcrumb breadcrumbs footer contentinfo cookie cookies consent newsletter".split()
)
#: Those that name a small part on one page and a wrapper's layout or topic on another.
_HINTS = frozenset(
    "banner sidebar notice alert popup modal subscribe signup login search share social masthead disclaimer".split()
)
#: Parts of longer names that mark readers' comments, and those of names that only tell of them.
_COMMENTS = frozenset("comment comments disqus".split())
_TELLING = frozenset("open closed enabled disabled count link no has with without".split())


def _marks(names: set[str]) -> tuple[bool, bool]:
    """Whether class names, ids and roles surely mark a part beside the article, and whether they may."""
    if not names.isdisjoint(_SIDE):
        return True, False
    joined = [set(re.split("[-_]+", name)) for name in names]
    joined = [parts for parts in joined if parts.isdisjoint(_TELLING)]
    comments = any(not parts.isdisjoint(_COMMENTS) for parts in joined)
    return comments, not names.isdisjoint(_HINTS) or any(not parts.isdisjoint(_SIDE) for parts in joined)


def _named(attributes: str) -> set[str]:
    return {n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}


class Part(NamedTuple):
    """An open element and what it and those around it say about their text."""

    name: str = ""
    place: int = 0
    side: bool = False
    article: int = 0  # number of the outermost article, 0 for none
    hints: tuple[int, ...] = ()  # numbers of the elements with such a name


@dataclass
class Block:
    text: str
    words: int
    linked: float  # share of words inside links
    place: int  # 1 in the article, -1 in something else, 0 unmarked


def _inside(around: Part, name: str, attributes: str, number: int) -> Part:
    """The element ``name``, the page's ``number``-th, within ``around``."""
    names = _named(attributes) if attributes and name not in ("html", "body") else set()
    # An article's longer names tell its topic or settings.
    side, hint = _marks(names) if name not in ("article", "main") else (not names.isdisjoint(_SIDE), False)
    if around.side or name == "aside" or side:
        return Part(name, -1, True)
    if name in ("article", "main"):
        return Part(name, 1, False, around.article or number)
    if not names.isdisjoint(_FRAME) or (name in OUTSIDE and not (name == "header" and around.place > 0)):
        return Part(name, -1)
    hinted = name == "form" or hint
    return around._replace(name=name, hints=(*around.hints, number) if hinted else around.hints)


def _settle(found: list[Block], parts: list[Part]) -> None:
    """Correct the blocks' places by how much unlinked text the marked parts hold."""
    plain = [b.words * (1 - b.linked) if b.place >= 0 else 0.0 for b in found]
    held: Counter = Counter()
    for part, n in zip(parts, plain):
        for hint in part.hints:
            held[hint] += n
    # An element with most of the page's text is its wrapper, whatever its name.
    small = {hint for hint, n in held.items() if 2 * n <= sum(plain)}
    articles: Counter = Counter()
    unmarked = 0.0
    for block, part, n in zip(found, parts, plain):
        if not small.isdisjoint(part.hints):
            block.place = -1
        elif block.place > 0:
            articles[part.article] += n
        elif block.place == 0:
            unmarked += n
    if not articles:
        return
    largest = max(articles.values())
    for block in found:
        if block.place == 0 and largest > 3 * unmarked:
            block.place = -1
        elif block.place > 0 and largest < unmarked:  # teasers around a story that isn't marked
            block.place = 0


def blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space joined."""
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    opened: list[Part] = []
    parts_of: list[Part] = []  # for each block found
    linking, last, number, html = False, 0, 0, html or ""
    hidden, depth = "", 0  # an advert within a line, and how many tags of its name are open

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            n = text.count(" ") + 1
            linked = len(unescape(" ".join(links)).split()) if links else 0
            parts_of.append(opened[-1] if opened else Part())
            found.append(Block(text, n, min(1.0, linked / n), parts_of[-1].place))
        parts.clear()
        links.clear()

    for tag in _TAG.finditer(html):
        if tag.start() > last and not hidden:
            parts.append(html[last : tag.start()])
            if linking:
                links.append(parts[-1])
        last = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == hidden:
                depth += -1 if tag[2] else 1
                hidden = hidden if depth else ""
            elif not hidden and tag[4] and not tag[2] and name not in ("img", "wbr") and _marks(_named(tag[4]))[0]:
                hidden, depth = name, 1
            if name == "a":
                linking = not tag[2]
            elif name == "br":
                parts.append(" ")
            continue
        close()
        linking = False
        if tag[2]:
            hidden = ""
            for at in range(len(opened) - 1, -1, -1):
                if opened[at].name == name:
                    del opened[at:]
                    break
                if opened[at].name in ("article", "main"):
                    break
            continue
        while opened and opened[-1].name in _CLOSED_BY_NEXT and opened[-1].name in ("p", name):
            opened.pop()
        number += 1
        if not tag[4].endswith("/") and name not in ("hr", "meta", "link", "input", "base", "col"):
            opened.append(_inside(opened[-1] if opened else Part(), name, tag[4], number))
    if last < len(html) and not hidden:
        parts.append(html[last:])
    close()
    _settle(found, parts_of)
    return found


#: Blocks judged by hand. Words and link density of the block, of the one before and of the one
#: after it, its place in the page, and whether it belongs to the main text.
LABELLED_BLOCKS = [
    (60, 0.0, 12, 0.0, 80, 0.0, 1, 1), (1, 0.0, 90, 0.0, 40, 0.0, 1, 1), (12, 0.0, 6, 1.0, 70, 0.0, 1, 1),
    (5, 0.0, 0, 0.0, 0, 0.0, 1, 1), (8, 1.0, 50, 0.0, 30, 0.1, 1, 1), (3, 1.0, 3, 1.0, 3, 1.0, 1, 1),
    (150, 0.2, 90, 0.0, 9, 0.0, 1, 1), (2, 0.0, 2, 0.0, 2, 0.0, 1, 1), (25, 0.6, 60, 0.1, 9, 0.0, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (9, 0.0, 1, 1.0, 12, 0.0, -1, 0), (70, 0.0, 1, 1.0, 60, 0.0, -1, 0),
    (14, 0.0, 80, 0.0, 0, 0.0, -1, 0), (40, 0.1, 30, 0.0, 35, 0.0, -1, 0), (2, 0.5, 2, 0.5, 2, 0.5, -1, 0),
    (120, 0.0, 90, 0.0, 14, 0.0, -1, 0), (5, 0.0, 120, 0.0, 60, 0.0, -1, 0), (30, 0.9, 90, 0.0, 5, 0.0, -1, 0),
    (80, 0.0, 10, 0.0, 90, 0.0, 0, 1), (45, 0.1, 60, 0.0, 70, 0.1, 0, 1), (25, 0.0, 50, 0.0, 40, 0.0, 0, 1),
    (22, 0.1, 9, 0.0, 0, 0.0, 0, 1), (200, 0.3, 5, 1.0, 4, 1.0, 0, 1), (35, 0.0, 1, 1.0, 3, 1.0, 0, 1),
    (7, 0.0, 6, 1.0, 90, 0.0, 0, 1), (4, 0.0, 70, 0.0, 60, 0.0, 0, 1), (9, 0.0, 40, 0.0, 55, 0.1, 0, 1),
    (3, 0.0, 45, 0.0, 38, 0.0, 0, 1), (11, 0.1, 33, 0.0, 64, 0.0, 0, 1), (10, 0.0, 0, 0.0, 75, 0.0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 60, 0.0, 0, 0), (12, 0.9, 50, 0.0, 10, 0.8, 0, 0),
    (40, 0.9, 30, 0.0, 20, 0.9, 0, 0), (25, 0.7, 3, 1.0, 4, 1.0, 0, 0), (6, 0.5, 80, 0.0, 40, 0.0, 0, 0),
    (5, 0.0, 3, 1.0, 3, 1.0, 0, 0), (6, 0.0, 9, 0.0, 4, 0.0, 0, 1),
    (10, 0.0, 60, 0.0, 5, 1.0, 0, 1), (4, 0.0, 5, 0.5, 6, 0.5, 0, 0), (7, 0.0, 45, 0.0, 2, 0.0, 0, 1),
]
#: Blocks beside every pair of neighbours: the page's edge, text and links. Marks decide where there are
#: any. Of unmarked blocks, linked ones aren't main text and long unlinked ones are. Short ones are unless
#: they stand between links, as labels do; a single word at the page's end isn't.
LABELLED_BLOCKS += [
    (words, linked, *before, *after, place, int(place > 0 or (
        place == 0 and linked < 0.4
        and (words > 16 or (min(before[1], after[1]) < 0.4 and (words > 1 or after[0] > 0)))
    )))
    for place in (-1, 0, 1)
    for words, linked in ((1, 0.0), (2, 0.0), (6, 0.1), (14, 0.0), (18, 0.3), (80, 0.0), (1, 1.0), (5, 0.5), (18, 0.5), (60, 0.9))
    for before in ((0, 0.0), (1, 0.0), (12, 0.3), (70, 0.0), (1, 1.0), (12, 0.5), (70, 0.9))
    for after in ((0, 0.0), (1, 0.0), (12, 0.3), (70, 0.0), (1, 1.0), (12, 0.5), (70, 0.9))
]


@dataclass
class Split:
    """Rows up to ``limit`` in a column go to ``low``, others to ``high``; ends are 0 or 1."""

    column: int
    limit: float
    low: "Split | int"
    high: "Split | int"


def learn_tree(rows: list[tuple], depth: int = 8) -> "Split | int":
    """Decision tree of labelled rows (the label last), by the purest split at each step."""
    data = np.array(rows, float)
    x, y = data[:, :-1], data[:, -1]
    most = int(y.mean() >= 0.5)
    best = (2 * y.mean() * (1 - y.mean()) - 1e-9, None)
    if depth:
        for column in range(x.shape[1]):
            values = np.unique(x[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                low = x[:, column] <= limit
                impure = sum(2 * y[side].mean() * (1 - y[side].mean()) * side.mean() for side in (low, ~low))
                if impure < best[0]:
                    best = (impure, (column, float(limit), low))
    if best[1] is None:
        return most
    column, limit, low = best[1]
    return Split(column, limit, learn_tree(data[low].tolist(), depth - 1), learn_tree(data[~low].tolist(), depth - 1))


def main_blocks(found: list[Block], tree: "Split | int") -> list[Block]:
    """The blocks that the tree takes for main text."""
    edge, kept = Block("", 0, 0.0, 0), []
    for before, block, after in zip([edge, *found], found, [*found[1:], edge]):
        row = (block.words, block.linked, before.words, before.linked, after.words, after.linked, block.place)
        node = tree
        while isinstance(node, Split):
            node = node.low if row[node.column] <= node.limit else node.high
        if node:
            kept.append(block)
    return kept


def main_text(html: str | Column, labelled: list[tuple] = LABELLED_BLOCKS) -> Column:
    """Main text of a column of web pages, a line for each block; empty for null or none."""
    tree = learn_tree(labelled)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(b.text for b in main_blocks(blocks(page), tree)) for page in pages], dtype=object)

    return extract(html)
