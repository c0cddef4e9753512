"""Web pages as trees of elements, with the statistics by which their main text is told apart."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Elements without content, elements whose text is never shown, and those that hold form controls.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript svg math iframe object canvas datalist".split())
CONTROLS = frozenset("input select textarea button".split())
# Elements that belong to the line of text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr button select option input img".split())
# Cells are parts of their row's line.
LINE_PARTS = INLINE | {"td", "th"}
# An open element of the first kind ends where one of the second begins, unless one of the third lies between.
_ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}

TAGS = ("article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 header html li "
        "main menu nav ol p pre section span table td tr ul").split()
MEASURES = ("depth", "chars", "own_chars", "link_share", "density", "elements", "page_share", "line_chars",
            "text_before", "children", "place", "siblings", "alike_siblings", "chars_before", "chars_after",
            "parent_links", "controls")


class Element:
    """One element: where it hangs, and what its subtree holds."""

    __slots__ = ("parent", "tag", "tokens", "depth", "main", "chars", "own", "links", "elements", "lines",
                 "controls", "before", "children")

    def __init__(self, parent: int, tag: str, tokens: list[str], depth: int, main: bool | None, before: int):
        self.parent, self.tag, self.tokens, self.depth, self.main, self.before = parent, tag, tokens, depth, main, before
        self.chars = self.own = self.links = self.lines = self.controls = 0
        self.elements = 1
        self.children: list[int] = []


class Piece(NamedTuple):
    """Text of one element, and the number of the line of text that it is part of."""

    element: int
    line: int
    text: str


class PageParser(HTMLParser):
    """Builds ``elements`` (parents first) and ``pieces`` (in page order) from any markup, however broken.

    Elements within a line of text count only if they have a class, an id or
    a role; others lend their text to the element around them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "html", [], 0, None, 0)]
        self.pieces: list[Piece] = []
        self._open: list[tuple[str, int]] = []  # tag and element, also of uncounted ones
        self._count: Counter = Counter()
        self._line = self._chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br" and self._here() is not None:
                self.pieces.append(Piece(self._here(), self._line, " "))
            elif tag not in INLINE:
                self._line += 1
            elif tag in CONTROLS and self._here() is not None:
                self.elements[self._here()].controls += 1
            return
        if tag not in INLINE and self._count["p"]:
            self._close({"p"}, {"td", "th", "button"})
        if tag in _ITEMS:
            self._close(*_ITEMS[tag])
        if tag not in LINE_PARTS:
            self._line += 1
        at = self._here()
        if at is None:
            self._push(tag, at)
            return
        known = dict(attrs)
        tokens = [t for name in ("class", "id", "role", "aria-label", "itemprop") if known.get(name)
                  for t in words_of(known[name])]
        if tag in CONTROLS:
            self.elements[at].controls += 1
        if tag == "html" or (tag in INLINE and not tokens and "data-main" not in known):
            self._push(tag, at)
            return
        main = {"yes": True, "no": False}.get(known.get("data-main") or "")
        parent = self.elements[at]
        parent.children.append(len(self.elements))
        self.elements.append(Element(at, tag, tokens, parent.depth + 1, parent.main if main is None else main,
                                     self._chars))
        self._push(tag, len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body") or not self._count[tag]:
            return
        for at in range(len(self._open) - 1, -1, -1):
            found = self._open[at][0]
            if found == tag:
                self._cut(at)
                break
            if tag in INLINE and found not in INLINE:
                return
        if tag not in LINE_PARTS:
            self._line += 1
        elif tag not in INLINE and self._here() is not None:
            self.pieces.append(Piece(self._here(), self._line, " "))

    def handle_data(self, data: str) -> None:
        at = self._here()
        if at is None:
            return
        self.pieces.append(Piece(at, self._line, data))
        size = len(data.strip())
        if size:
            element = self.elements[at]
            element.own += size
            element.links += size if self._count["a"] else 0
            self._chars += size

    def _here(self) -> int | None:
        """The element that text here belongs to; none inside hidden elements."""
        return self._open[-1][1] if self._open else 0

    def _push(self, tag: str, element: int | None) -> None:
        self._open.append((tag, None if tag in HIDDEN else element))
        self._count[tag] += 1

    def _close(self, ends: set[str], within: set[str]) -> None:
        """End the innermost open element of ``ends``, if none of ``within`` is open inside it."""
        if any(self._count[tag] for tag in ends):
            for at in range(len(self._open) - 1, -1, -1):
                if self._open[at][0] in ends:
                    self._cut(at)
                    return
                if self._open[at][0] in within:
                    return

    def _cut(self, size: int) -> None:
        for tag, _ in self._open[size:]:
            self._count[tag] -= 1
        del self._open[size:]


def words_of(attribute: str) -> list[str]:
    """The words of an attribute's value: siteHeader and site-header both give site, header."""
    return [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", attribute)]


def parse_page(html: str | None) -> PageParser:
    """The elements and text of a page; subtree totals are filled in."""
    page = PageParser()
    page.feed(html or "")
    page.close()
    lines: dict[int, int] = {}
    for piece in page.pieces:
        if lines.get(piece.element) != piece.line and not piece.text.isspace():
            lines[piece.element] = piece.line
            page.elements[piece.element].lines += 1
    for element in page.elements:
        element.chars = element.own
    for element in reversed(page.elements[1:]):
        parent = page.elements[element.parent]
        for name in ("chars", "links", "elements", "lines", "controls"):
            setattr(parent, name, getattr(parent, name) + getattr(element, name))
    return page


def measures(page: PageParser) -> list[list[float]]:
    """For each element the numbers named in MEASURES."""
    elements, rows = page.elements, []
    total = max(1, elements[0].chars)
    place = [0] * len(elements)
    alike: dict[tuple[int, str], int] = Counter((e.parent, e.tag) for e in elements)
    for element in elements:
        for i, child in enumerate(element.children):
            place[child] = i
    for at, e in enumerate(elements):
        parent = elements[max(0, e.parent)]
        beside = parent.children if at else [0]
        before = elements[beside[place[at] - 1]].chars if place[at] else 0
        after = elements[beside[place[at] + 1]].chars if place[at] + 1 < len(beside) else 0
        chars = max(1, e.chars)
        rows.append([
            e.depth, math.log1p(e.chars), math.log1p(e.own), e.links / chars, math.log1p(e.chars / e.elements),
            math.log1p(e.elements), e.chars / total, math.log1p(e.chars / max(1, e.lines)),
            e.before / total, len(e.children), place[at], len(beside), alike[e.parent, e.tag] / len(beside),
            math.log1p(before), math.log1p(after), parent.links / max(1, parent.chars), e.controls])
    return rows


def page_features(pages: list[PageParser], leanings: dict[str, float]) -> np.ndarray:
    """One row for each element of each page: measures, its tag, and how its names and those above it lean.

    ``leanings`` tells for a word of an attribute, or a tag in angle brackets,
    how much more often it stands on main text than elsewhere, as log odds.
    """
    first, tags = len(MEASURES), {tag: i for i, tag in enumerate(TAGS, start=len(MEASURES))}
    table = np.zeros((sum(len(p.elements) for p in pages), first + len(TAGS) + 4), np.float32)
    at = 0
    for page in pages:
        table[at:at + len(page.elements), :first] = measures(page)
        around: list[tuple[float, float]] = []  # the lowest and highest leaning of an element and all above it
        for row, e in enumerate(page.elements, start=at):
            if e.tag in tags:
                table[row, tags[e.tag]] = 1
            own = [leanings[t] for t in e.tokens if t in leanings] or [0.0]
            above = around[e.parent] if e.parent >= 0 else (0.0, 0.0)
            table[row, -4:] = min(own), max(own), *above
            own.append(leanings.get(f"<{e.tag}>", 0.0))
            around.append((min(*own, above[0]), max(*own, above[1])))
        at += len(page.elements)
    return table
