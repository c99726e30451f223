"""Main text of web pages by two-pass block rules.

First pass: each block of a page is judged by itself.  Blocks inside menus, headers,
footers, adverts, forms or comments are boilerplate, and so are blocks made mostly of links
outside an ``article`` or ``main`` element.
Long blocks with a usual density of stop words are text.  Second pass: the remaining
blocks, mostly short ones, take the label of the nearest decided neighbour.  Inside an
``article`` or ``main`` element, the element itself counts as such a neighbour.  A page
with neither such an element nor a block judged as text keeps all its remaining blocks:
it may have only short paragraphs, or a language whose stop words aren't listed.
"""

from __future__ import annotations

import collections
import functools
import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.common import read_table

# a comment, a tag with quoted attributes, or the start of a comment or tag that the page cuts off
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""",
                     re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

#: Elements whose content is no text for readers; the content of these may hold "<".
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
BOILERPLATE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head"}
TEXT_AREAS = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
#: Class, id and role names that mark an element as something other than the article.
BOILERPLATE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                     "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
                     "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "search", "share", "sidebar",
                     "social", "sponsor", "sponsored", "subscribe", "widget", "masthead", "complementary", "contentinfo"}
#: Words that such names are combined with, as in "ad-slot" or "site-footer".  Others change the meaning: "has-sidebar".
PLACE_NAMES = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "global", "group",
               "header", "holder", "icons", "inner", "item", "items", "left", "links", "list", "main", "mobile", "outer", "page",
               "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
COMMENT_NAMES = {"comment", "comments", "reply", "replies", "disqus"}
#: Names of elements that hold other articles, or what readers write, in article elements of their own.
OTHER_ARTICLES = COMMENT_NAMES | {"ad", "ads", "advert", "advertisement", "promo", "promoted", "related", "sponsor", "sponsored"}
STOP_WORDS = {
    # English
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "as", "with", "be", "this", "by", "from", "at",
    # German
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "ist", "ein", "eine", "für", "auf", "nicht", "auch", "dem", "im",
    # French
    "le", "la", "les", "des", "et", "est", "une", "un", "du", "que", "qui", "dans", "pour", "pas", "sur", "par", "au", "avec",
    # Spanish
    "el", "los", "las", "y", "se", "del", "una", "con", "no", "su", "para", "es", "al", "lo", "como", "más", "por", "en", "de"}

GOOD, BAD, OPEN = 1, -1, 0
WRAPPER, ALWAYS = 1, 2  # boilerplate unless it holds the page's article, and in any case


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    boilerplate: bool = False
    wrapped: bool = False  # in an article or main element inside an element with a boilerplate name
    area: int = 0


@functools.lru_cache(1 << 14)
def _named(name: str) -> frozenset[str]:
    """The boilerplate names that a class, id or role name consists of, if it has no other meaning."""
    parts = {part for part in re.split(r"[^a-z]+", name) if len(part) > 1}
    marks = parts & (BOILERPLATE_NAMES | COMMENT_NAMES)
    return frozenset(marks if parts - marks <= PLACE_NAMES else ())


class Open(NamedTuple):
    """An open element, with what it and the elements around it say about the text inside."""

    tag: str
    linked: bool = False
    always: bool = False  # in boilerplate of any case
    above: bool = False  # in an element with a boilerplate name, outside the first text area
    inside: bool = False  # the same, within that area
    area: int = 0  # the innermost text area
    last_block: int = -1  # place of the innermost element that isn't inline


class Elements:
    """The open elements.  No operation looks through all of them, however deep they are nested."""

    def __init__(self):
        self.stack, self.places = [], collections.defaultdict(list)

    @property
    def top(self) -> Open:
        return self.stack[-1] if self.stack else Open("")

    def open(self, tag: str, link: bool, kind: int, area: int) -> None:
        top, at = self.top, len(self.stack)
        in_area = area or top.area
        self.places[tag].append(at)
        self.stack.append(Open(tag, link or top.linked, kind == ALWAYS or top.always, top.above or bool(kind and not in_area),
                               top.inside or bool(kind and in_area), in_area, top.last_block if tag in INLINE else at))

    def cut(self, size: int) -> None:
        while len(self.stack) > size:
            self.places[self.stack.pop().tag].pop()

    def close(self, tag: str) -> None:
        # an inline element can't end beyond the block that it is in
        if self.places[tag] and (tag not in INLINE or self.places[tag][-1] > self.top.last_block):
            self.cut(self.places[tag][-1])

    def end_paragraph(self, tag: str) -> None:
        """Some elements end an open paragraph, and with it what it left open."""
        last = self.top.last_block
        if last >= 0 and self.stack[last].tag in ("p", tag):
            self.cut(last)
        elif tag == "p":
            self.cut(last + 1)


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with their text in links and the kind of element around them."""
    found, now, elements = [], Block(), Elements()
    at, n_areas = 0, 0

    def text(raw: str) -> None:
        if raw:
            piece = html.unescape(raw)
            now.parts.append(piece)
            if elements.top.linked:
                now.linked += len(piece.strip())

    def start_block() -> Block:
        if now.parts:
            found.append(now)
        top = elements.top
        return Block(boilerplate=top.always or (top.inside if top.area else top.above), wrapped=bool(top.area and top.above),
                     area=top.area)

    while match := _MARKUP.search(page, at):
        text(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag == "br":
            now.parts.append(" ")
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif closing:
            elements.close(tag)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                elements.end_paragraph(tag)
            names = {mark for m in _NAMED.finditer(attributes) for name in "".join(filter(None, m.groups())).lower().split()
                     for mark in _named(name)}
            bad = 0
            if (tag in BOILERPLATE or tag == "header" and not elements.top.area or _HIDDEN.search(attributes)
                    or tag == "article" and names & COMMENT_NAMES):
                bad = ALWAYS
            elif tag not in ("html", "body", *TEXT_AREAS) and names & BOILERPLATE_NAMES:
                bad = ALWAYS if names & OTHER_ARTICLES else WRAPPER
            n_areas += tag in TEXT_AREAS
            elements.open(tag, tag == "a", bad, n_areas if tag in TEXT_AREAS else 0)
        if tag not in INLINE:
            now = start_block()
    text(page[at:])
    start_block()
    return found


def main_text(page: str, long_words: int = 12, stop_density: float = 0.15, link_density: float = 0.5) -> str:
    """The article of one page, its blocks joined by line feeds."""
    texts, labels, areas = [], [], []
    found = blocks(page)
    # a name around the article is no reason to drop it, unless the page has its article elsewhere
    elsewhere = any(b.area and not b.boilerplate and not b.wrapped and "".join(b.parts).strip() for b in found)
    for block in found:
        words = "".join(block.parts).split()
        if not words:
            continue
        line = " ".join(words)
        texts.append(line)
        areas.append(block.area)
        if block.boilerplate or block.wrapped and elsewhere or not block.area and block.linked > link_density * len(line):
            labels.append(BAD)
        elif len(words) >= long_words and sum(w.strip(".,;:!?").lower() in STOP_WORDS for w in words) >= stop_density * len(words):
            labels.append(GOOD)
        else:
            labels.append(OPEN)
    return "\n".join(t for t, label in zip(texts, _settle(labels, areas)) if label == GOOD)


def _settle(labels: list[int], areas: list[int]) -> list[int]:
    """Give each open block the label of its nearest decided neighbour; a tie is text.

    Without any text to be near to, all open blocks are text.
    """
    if GOOD not in labels and not any(area for label, area in zip(labels, areas) if label == OPEN):
        return [GOOD if label == OPEN else label for label in labels]
    near = []
    for steps in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        seen, distance, out = BAD, len(labels) + 1, {}
        for i in steps:
            seen, distance = (labels[i], 0) if labels[i] != OPEN else (seen, distance + 1)
            out[i] = (distance, -seen)
        near.append(out)
    return [label if label != OPEN else GOOD if areas[i] else -min(near[0][i], near[1][i])[1]
            for i, label in enumerate(labels)]


def extract_text(page: Column) -> Column:
    """Column of the main text of HTML pages; empty for null, empty or text-free pages."""
    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.fillna("").map(main_text)

    return run(page)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
