"""The main text of web pages, found block by block.

A page is read as a flat list of text blocks.  Each block is described by its
number of words and the share of them inside links, by the same figures of the
blocks before and after it, and by whether the elements around it are marked as
the article or as something beside it.  A decision tree, trained on a small
labelled table, tells which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import text_function

#: Elements that stand inside a line of text; every other one begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not shown, or is part of a control.
SILENT = frozenset("audio button canvas datalist iframe noscript object option script select style svg template "
                   "textarea title video".split())
#: Elements and roles that never hold the article, whatever stands inside them.
BESIDE = frozenset("nav aside footer form dialog menu navigation contentinfo complementary search alert alertdialog "
                   "menubar toolbar".split())
MAIN = frozenset(["article", "main"])
#: Words in class names and ids for what stands beside the article.
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "disclaimer footer gdpr login menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination paywall popup privacy promo promoted promotion recommended related share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription teaser toolbar widget".split())
#: The same for what readers wrote; an article inside is a comment too.
COMMENT_WORDS = frozenset("comment comments disqus discussion replies reply respond".split())
HEADER_WORDS = frozenset("banner header masthead topbar".split())
MAIN_WORDS = frozenset("article content entry main post story".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A tag that the end of the page cuts off.
_OPEN_TAG = re.compile(r"</?[A-Za-z][^<>]*\Z")
#: Class names that only say what a page has, such as ``has-sidebar``.
_STATE = re.compile(r"(?:has|is|no|with|without)[-_]", re.IGNORECASE)

FEATURES = ("place", "words", "linked", "words_before", "linked_before", "words_after", "linked_after")

#: Labelled blocks: the place (1 in the article, -1 beside it, 0 unmarked), then words and percent of
#: them in links, of the block itself, the one before and the one after; last, whether it is main text.
LABELLED = [
    # Marked as the article: headings, long and short paragraphs.
    (1, 7, 0, 9, 0, 60, 0, True), (1, 60, 0, 7, 0, 45, 2, True), (1, 1, 0, 30, 0, 25, 0, True),
    (1, 2, 0, 1, 0, 90, 0, True), (1, 90, 5, 2, 0, 12, 100, True), (1, 4, 0, 80, 0, 9, 100, True),
    (1, 1, 0, 2, 0, 1, 0, True), (1, 25, 40, 40, 0, 30, 0, True), (1, 12, 0, 0, 0, 0, 0, True),
    (1, 3, 0, 5, 100, 4, 100, True), (1, 35, 30, 6, 100, 3, 0, True), (1, 8, 25, 50, 10, 20, 0, True),
    # Lists of links and tags inside the article.
    (1, 2, 100, 90, 0, 3, 100, False), (1, 3, 100, 2, 100, 2, 100, False), (1, 12, 100, 40, 0, 8, 100, False),
    (1, 5, 80, 60, 0, 4, 100, False), (1, 9, 90, 3, 100, 0, 0, False),
    # Marked as menus, notices, adverts, comments and footers.
    (-1, 1, 100, 0, 0, 1, 100, False), (-1, 2, 100, 1, 100, 9, 0, False), (-1, 9, 0, 1, 100, 7, 0, False),
    (-1, 40, 0, 60, 0, 35, 0, False), (-1, 80, 0, 40, 0, 80, 0, False), (-1, 12, 0, 90, 0, 0, 0, False),
    (-1, 25, 10, 30, 0, 3, 50, False), (-1, 4, 0, 50, 0, 60, 0, False), (-1, 150, 2, 8, 0, 20, 0, False),
    # Without marks: paragraphs, and short blocks between or before them.
    (0, 60, 0, 6, 0, 45, 0, True), (0, 45, 4, 60, 0, 80, 0, True), (0, 30, 0, 3, 100, 50, 0, True),
    (0, 80, 8, 45, 0, 4, 100, True), (0, 22, 0, 35, 0, 5, 0, True), (0, 120, 0, 0, 0, 0, 0, True),
    (0, 18, 10, 9, 0, 40, 0, True), (0, 6, 0, 45, 0, 60, 0, True), (0, 1, 0, 70, 0, 40, 0, True),
    (0, 7, 0, 2, 100, 65, 0, True), (0, 5, 0, 4, 100, 38, 0, True), (0, 9, 0, 30, 0, 28, 0, True),
    # Without marks: menus, lists of teasers, notes at the end.
    (0, 1, 100, 0, 0, 1, 100, False), (0, 2, 100, 2, 100, 3, 100, False), (0, 4, 100, 60, 0, 3, 100, False),
    (0, 25, 90, 30, 95, 28, 100, False), (0, 16, 70, 3, 100, 50, 0, False), (0, 6, 0, 3, 100, 2, 100, False),
    (0, 8, 0, 5, 100, 0, 0, False), (0, 7, 10, 50, 0, 3, 100, False), (0, 5, 0, 6, 0, 4, 0, False),
    (0, 3, 0, 70, 0, 0, 0, False), (0, 9, 20, 4, 50, 6, 100, False), (0, 2, 0, 8, 0, 7, 0, False),
]


class FlatPage(HTMLParser):
    """Collects the text blocks of a page as ``text, place, words, percent of words in links``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, float]] = []
        self._text: list[str] = []
        self._linked = 0
        # The open elements, each with its place, whether that is final, and whether its text counts.
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, True)]
        self._names: Counter[str] = Counter()
        if html.rfind("<!--") > html.rfind("-->"):
            html += "-->"  # an open comment hides the rest of the page
        self.feed(_OPEN_TAG.sub("", html))
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            self.blocks.append((" ".join(words), self._open[-1][1], len(words),
                                min(100.0, 100 * self._linked / len(words))))
        self._text, self._linked = [], 0

    def _close(self, tag: str) -> None:
        while self._names[tag]:
            name = self._open.pop()[0]
            self._names[name] -= 1
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            self._close("p")
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID or (tag in INLINE and tag != "a"):
            return
        if tag == "a":
            if not any(name == "href" for name, _ in attrs):
                return
            self._close("a")
        _, place, final, shown = self._open[-1]
        if not final and tag not in ("html", "body", "a"):
            place, final = place_of(tag, attrs, place)
        self._open.append((tag, place, final, shown and tag not in SILENT))
        self._names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][3]:
            self._text.append(data)
            if self._names["a"]:
                self._linked += len(data.split())


def place_of(tag: str, attrs: list[tuple[str, str | None]], around: int) -> tuple[int, bool]:
    """Where an element's text belongs (1 article, -1 beside it, 0 unknown), and whether that holds for all inside."""
    marks, role, hidden = "", "", False
    for name, value in attrs:
        if name in ("class", "id"):
            marks += " ".join(x for x in (value or "").split() if not _STATE.match(x)) + " "
        elif name == "role":
            role = (value or "").lower()
        hidden |= name == "hidden"
    words = {w.lower() for w in _WORD.findall(marks)}
    if tag in BESIDE or role in BESIDE or hidden or words & COMMENT_WORDS:
        return -1, True
    if tag in MAIN or role in MAIN:
        return (-1 if words & BESIDE_WORDS else 1), False
    if around < 1 and (tag == "header" or role == "banner" or words & HEADER_WORDS) or words & BESIDE_WORDS:
        return -1, False
    return (1 if words & MAIN_WORDS and around == 0 else around), False


def grow_tree(rows: list[tuple], depth: int = 6) -> bool | tuple:
    """A decision tree over rows of features and a last, boolean value: a verdict, or feature, bound and two trees.

    Each split is the one that leaves the least impurity, halfway between two neighbouring values.
    """
    true = sum(r[-1] for r in rows)
    if depth == 0 or true in (0, len(rows)):
        return 2 * true > len(rows)

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            bound = (low + high) / 2
            left, right = ([r for r in rows if (r[feature] <= bound) == side] for side in (True, False))
            splits.append((impurity(left) + impurity(right), feature, bound, left, right))
    if not splits:
        return 2 * true > len(rows)
    _, feature, bound, left, right = min(splits, key=lambda s: s[:3])
    return feature, bound, grow_tree(left, depth - 1), grow_tree(right, depth - 1)


def decide(tree: bool | tuple, row: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, bound, low, high = tree
        tree = low if row[feature] <= bound else high
    return tree


def main_text(html: str | None, tree: bool | tuple) -> str:
    """The blocks of a page that the tree takes for main text, with an empty line between them."""
    blocks = FlatPage(html or "").blocks
    around = [(0, 0.0), *(b[2:] for b in blocks), (0, 0.0)]
    return "\n\n".join(text for (text, place, *own), before, after in zip(blocks, around, around[2:], strict=False)
                       if decide(tree, (place, *own, *before, *after)))


def extract(pages: DataFrame, html: str = "html", labelled: list[tuple] | None = None) -> Column:
    """The main text of every whole page in a column, for use on ``pages``.

    White space within a block becomes one space, and character references are
    decoded.  A page without main text, a null one included, gives an empty text.
    ``labelled`` replaces the table that the tree is trained on.
    """
    tree = grow_tree(LABELLED if labelled is None else labelled)
    return text_function(lambda texts: [(main_text(t, tree),) for t in texts], "text string")(pages[html])["text"]
