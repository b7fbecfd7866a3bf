"""The article text of web pages.

A page is read as a flat list of text blocks. A decision tree tells main text from
everything around it, by the words and the share of linked words of a block and its
two neighbours, and by what the page itself says about the block: whether it stands
inside an article, or inside something named as a menu, advert, notice and so on. The
tree is trained on the small table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table

# Elements whose content is never text of the page.
UNSEEN = {"head", "script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "canvas"}
# Elements that run on within a block; every other tag parts two blocks.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that can stand in a head; any other one ends it.
HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in a class, id or role that name something around the article.
AROUND_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "promotion", "related", "replies", "reply", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
# Such a name only says what a page has ("has-sidebar", "sidebar-layout").
LAYOUT_NAMES = {"has", "no", "with", "without", "layout", "page"}
# How a closing line starts or ends that stands outside the article.
_CLOSING_LINE = re.compile(r"(?:©|\(c\)|copyright\b)|.*all rights reserved\W*\Z", re.IGNORECASE)

PLAIN, IN_ARTICLE, IN_AROUND = 0, 1, 2
CLOSING_WORDS = 40

# Labelled blocks of made-up pages, in page order:
# page, where the block stands (as above), words, linked words, main text or not.
LABELLED_BLOCKS = [
    (1, 2, 1, 1, 0), (1, 2, 1, 1, 0), (1, 2, 2, 2, 0), (1, 2, 14, 0, 0), (1, 1, 8, 0, 1), (1, 1, 95, 2, 1), (1, 1, 60, 0, 1),
    (1, 1, 3, 0, 1), (1, 1, 120, 6, 1), (1, 2, 25, 1, 0), (1, 2, 40, 0, 0), (1, 2, 9, 3, 0),
    (2, 0, 1, 1, 0), (2, 0, 1, 1, 0), (2, 0, 2, 2, 0), (2, 0, 1, 1, 0), (2, 0, 9, 0, 1), (2, 0, 70, 1, 1), (2, 0, 45, 0, 1),
    (2, 0, 88, 3, 1), (2, 0, 12, 0, 1), (2, 0, 52, 0, 1), (2, 0, 3, 3, 0), (2, 0, 4, 4, 0), (2, 0, 5, 2, 0),
    (3, 2, 3, 3, 0), (3, 1, 6, 0, 1), (3, 1, 2, 0, 1), (3, 1, 14, 14, 1), (3, 1, 33, 0, 1), (3, 1, 1, 0, 1), (3, 2, 150, 0, 0),
    (3, 2, 61, 2, 0), (3, 2, 7, 0, 0),
    (4, 0, 2, 2, 0), (4, 0, 3, 3, 0), (4, 0, 7, 0, 1), (4, 0, 130, 4, 1), (4, 0, 26, 0, 1), (4, 0, 18, 0, 1), (4, 0, 64, 0, 1),
    (4, 2, 30, 0, 0), (4, 2, 12, 0, 0), (4, 0, 6, 6, 0), (4, 0, 5, 5, 0), (4, 0, 4, 0, 0),
    (5, 2, 45, 1, 0), (5, 2, 2, 2, 0), (5, 1, 11, 0, 1), (5, 1, 210, 0, 1), (5, 2, 17, 0, 0), (5, 1, 80, 9, 1), (5, 1, 5, 5, 1),
    (5, 1, 19, 0, 1), (5, 2, 3, 0, 0), (5, 2, 22, 5, 0),
    (6, 0, 1, 1, 0), (6, 0, 2, 2, 0), (6, 0, 4, 4, 0), (6, 0, 55, 0, 1), (6, 0, 9, 0, 1), (6, 0, 41, 2, 1), (6, 0, 8, 8, 0),
    (6, 0, 9, 9, 0), (6, 0, 7, 7, 0), (6, 0, 3, 0, 0),
    (7, 2, 2, 2, 0), (7, 2, 50, 0, 0), (7, 2, 1, 1, 0), (7, 1, 40, 0, 1), (7, 2, 3, 3, 0), (7, 1, 35, 8, 1), (7, 2, 1, 1, 0),
    (7, 2, 30, 0, 0), (7, 1, 20, 20, 1), (7, 2, 2, 1, 0), (7, 1, 90, 0, 1), (7, 2, 4, 4, 0), (7, 2, 75, 3, 0),
    # Pages that end with their article, and pages of one block.
    (8, 2, 2, 2, 0), (8, 1, 7, 0, 1), (8, 1, 64, 0, 1), (8, 1, 3, 0, 1), (9, 1, 1, 0, 1), (9, 1, 1, 0, 1), (10, 1, 48, 1, 1), (11, 1, 2, 0, 1),
    (12, 0, 1, 1, 0), (12, 0, 2, 2, 0), (12, 0, 8, 0, 1), (12, 0, 75, 1, 1), (12, 0, 38, 0, 1), (13, 0, 6, 0, 1), (13, 0, 52, 0, 1), (13, 0, 11, 0, 1),
    (14, 0, 57, 0, 1), (15, 0, 5, 0, 1), (16, 2, 40, 0, 0), (17, 0, 3, 3, 0),
    (18, 0, 1, 1, 0), (18, 0, 2, 0, 1), (18, 0, 66, 0, 1), (18, 0, 3, 0, 1), (18, 0, 58, 2, 1), (18, 0, 1, 0, 1), (18, 0, 31, 0, 1), (18, 0, 2, 0, 1),
    (19, 0, 2, 0, 1), (20, 0, 3, 0, 1), (20, 0, 44, 0, 1), (20, 0, 4, 0, 1),
    (21, 1, 50, 9, 1), (21, 1, 12, 0, 1), (22, 1, 72, 4, 1), (22, 1, 3, 3, 1), (22, 1, 6, 0, 1), (23, 1, 4, 4, 1), (23, 1, 2, 0, 1),
    (24, 0, 90, 0, 1), (24, 0, 2, 2, 0), (24, 0, 12, 12, 0), (24, 0, 3, 3, 0), (25, 0, 110, 2, 1), (25, 0, 11, 11, 0), (25, 0, 2, 2, 0), (25, 0, 5, 0, 0),
    (26, 0, 83, 7, 1), (26, 0, 29, 0, 1), (27, 0, 47, 5, 1), (27, 0, 3, 0, 1), (28, 0, 61, 0, 1), (28, 0, 14, 14, 0), (28, 0, 4, 4, 0), (28, 0, 6, 0, 0),
    (29, 0, 120, 0, 1), (29, 0, 40, 38, 0), (29, 0, 25, 25, 0), (29, 0, 18, 17, 0), (29, 0, 2, 2, 0), (30, 0, 150, 3, 1), (30, 0, 2, 2, 0), (30, 0, 60, 52, 0),
    (31, 1, 95, 0, 1), (31, 1, 2, 2, 1), (31, 1, 58, 1, 1), (31, 1, 3, 3, 1), (31, 1, 1, 1, 1), (31, 1, 24, 20, 1), (32, 1, 4, 4, 1), (32, 1, 9, 9, 1),
    (33, 0, 1, 1, 0), (33, 0, 2, 2, 0), (33, 0, 64, 0, 1), (34, 0, 3, 3, 0), (34, 0, 28, 0, 1), (35, 0, 2, 2, 0), (35, 0, 17, 1, 1),
    (36, 0, 1, 1, 0), (36, 0, 3, 0, 1), (36, 0, 85, 0, 1), (37, 0, 2, 2, 0), (37, 0, 5, 0, 1), (37, 0, 49, 0, 1), (38, 0, 4, 4, 0), (38, 0, 6, 0, 1),
    (38, 0, 70, 2, 1), (39, 0, 1, 1, 0), (39, 0, 4, 0, 1), (39, 0, 33, 0, 1), (40, 0, 120, 0, 1), (40, 0, 3, 3, 0), (40, 0, 2, 0, 0),
]

_NAME = re.compile(r"[a-z]+")


def names_surroundings(name: str) -> bool:
    """Whether a class, id or role names something around an article: "article-comments"
    does, whatever it belongs to, but "has-comments" does not."""
    words = _NAME.findall(name.lower())
    return not AROUND_NAMES.isdisjoint(words) and LAYOUT_NAMES.isdisjoint((*words[:1], *words[-1:])) and "with" not in words


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, where) of a page's blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int]] = []  # elements around the current place, and where it is
        # Where in ``open`` each tag stands, and where blocks other than paragraphs do. With
        # these no tag has to search the open elements, of which a page can have very many.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parting: list[int] = []
        self.paragraphs: list[int] = self.places["p"]
        self.unseen = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    @property
    def where(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def close_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            text, where = " ".join(words), self.where
            if where == PLAIN and len(words) < CLOSING_WORDS and _CLOSING_LINE.match(text):
                where = IN_AROUND
            self.blocks.append((text, len(words), min(self.linked, len(words)), where))
        self.parts, self.linked = [], 0

    def _inside(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if self.where == IN_AROUND or tag in AROUND:
            return IN_AROUND
        if tag == "header" and self.where != IN_ARTICLE:
            return IN_AROUND
        if tag not in ("html", "body"):
            names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
            if any(map(names_surroundings, names)) or self.where != IN_ARTICLE and any(n.lower().endswith("header") for n in names):
                return IN_AROUND
        return IN_ARTICLE if tag in ARTICLE else self.where

    def _end_head(self) -> None:
        """The end tag of a head may be left out."""
        if self.places["head"]:
            self._pop(self.places["head"][0])

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in HEAD and self.open and self.open[-1][0] == "head":
            self._end_head()
        # An open paragraph or item ends here, unless a list or the like began inside it.
        if tag in ("p", "li") and self.places[tag] and self.places[tag][-1] >= (self.parting or [0])[-1]:
            self.close_block()
            self._pop(self.places[tag][-1])
        inside = self._inside(tag, attrs)
        if tag not in INLINE or inside != self.where:
            self.close_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.places[tag].append(len(self.open))
        if tag not in INLINE and tag != "p":
            self.parting.append(len(self.open))
        self.open.append((tag, inside))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _pop(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.places[tag].pop()
            if tag not in INLINE and tag != "p":
                self.parting.pop()
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[i:]

    def handle_endtag(self, tag):
        if not self.places[tag]:
            return
        i = self.places[tag][-1]
        if tag in INLINE and i < max((self.parting or [-1])[-1], (self.paragraphs or [-1])[-1]):
            return  # a stray end tag doesn't close the block around it
        outer = self.open[i - 1][1] if i else PLAIN
        if tag not in INLINE or outer != self.where:
            self.close_block()
        self._pop(i)

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def blocks(html: str) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page in page order: text, words, linked words, where."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.close_block()
    return parser.blocks


def block_features(rows: list[tuple[int, int, int]]) -> list[tuple]:
    """Per block (where, words, linked words): where, then words and share of linked
    words of the block itself, the one before and the one after."""
    sizes = [(0, 0.0), *((w, k / w) for _, w, k in rows), (0, 0.0)]
    return [(row[0], *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, row in enumerate(rows)]


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree beyond it), or a label.
    Each split leaves the two sides as pure as possible."""
    share = y.mean()
    best = (share * (1 - share) * len(y) - 1e-9, None)
    for f in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= cut
            sides = [y[low], y[~low]]
            best = min(best, (sum(s.mean() * (1 - s.mean()) * len(s) for s in sides), (f, cut)), key=lambda b: b[0])
    if best[1] is None:
        return bool(share >= 0.5)
    f, cut = best[1]
    low = x[:, f] <= cut
    return f, float(cut), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@cache
def trained_tree() -> tuple | bool:
    """The tree for the labelled blocks."""
    x: list[tuple] = []
    for _, page in groupby(LABELLED_BLOCKS, key=lambda r: r[0]):
        x += block_features([row[1:4] for row in page])
    return grow(np.array(x, float), np.array([r[4] for r in LABELLED_BLOCKS], float))


def is_main(tree: tuple | bool, row: tuple) -> bool:
    while isinstance(tree, tuple):
        f, cut, low, high = tree
        tree = low if row[f] <= cut else high
    return tree


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks, white space inside them as one space,
    joined by line feeds. Empty for a null or empty page and one without main text."""
    found = blocks(html or "")
    rows = block_features([(where, words, linked) for _, words, linked, where in found])
    tree = trained_tree()
    return "\n".join(b[0] for b, row in zip(found, rows) if is_main(tree, row))


def extracted(html: str = "html") -> Column:
    """The main text of the pages in column ``html``."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return text(F.col(html))


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, text (the main text, never null) and n_chars
    (its code points). Repeated rows and null ids give rows like any other."""
    return pages.select("page_id", "url", extracted().alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
