"""Web pages as a sequence of text blocks with what lies around them."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = {"script", "style", "noscript", "template", "svg"}
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# Elements and class, id or role words that mark what surrounds an article.
AROUND = set("head nav header footer aside form button select menu dialog .nav .menu .navbar .header .footer .sidebar .ad .ads .advert "
             ".advertisement .banner .cookie .cookies .consent .notice .promo .sponsored .related .share .social .comment .comments "
             ".breadcrumb .breadcrumbs .pagination .newsletter .subscribe .login .popup .modal .widget .copyright".split())
PATH_SIZE = 96


@lru_cache(4096)
def _bit(name: str) -> int:
    return 1 << zlib.crc32(name.encode()) % PATH_SIZE


class Place(NamedTuple):
    """An element with all those it lies in.

    ``path`` has a bit for the hash of each of their names, classes, ids and roles, so it stays
    small at any depth. ``aside`` tells of surroundings within the innermost article, if there is one.
    """

    tag: str = ""
    path: int = 0
    article: bool = False
    aside: bool = False
    hidden: bool = False

    def inside(self, tag: str, marks: list[str]) -> Place:
        path = self.path | _bit(tag)
        for mark in marks:
            path |= _bit(mark)
        begins = tag in ("article", "main")
        aside = (self.aside and not begins) or not AROUND.isdisjoint((tag, *marks))
        return Place(tag, path, self.article or begins, aside, self.hidden or tag in _SILENT)


@dataclass
class Block:
    """Text between two block-level tags, and its place on the page."""

    place: Place
    text: str


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Place()]
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.stack[-1], text))
        self.parts = []

    def leave(self) -> str:
        tag = self.stack.pop().tag
        self.open[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs) -> None:
        if tag in _INLINE:
            return
        if tag in _EMPTY:
            self.parts.append(" ")
            return
        self.end_block()
        if self.stack[-1].tag == tag and tag in _CLOSES_ITSELF:
            self.leave()
        marks = [f".{w}" for key, value in attrs if key in ("class", "id", "role") and value for w in re.split(r"[\W_]+", value.lower()) if w]
        self.stack.append(self.stack[-1].inside(tag, marks))
        self.open[tag] += 1

    def handle_endtag(self, tag) -> None:
        if tag in _INLINE or tag in _EMPTY:
            return
        self.end_block()
        if self.open[tag]:
            while self.leave() != tag:
                pass

    def handle_data(self, data) -> None:
        if not self.stack[-1].hidden:
            self.parts.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """All text blocks of a page in order; broken and unfinished markup is read as far as it goes."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
