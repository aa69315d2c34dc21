"""Main text of web pages, from shallow features of text blocks.

A page is cut into flat blocks of text. A decision tree tells from a block's number of words
and share of linked words, from those of the blocks around it, and from the kind of element
that holds it, whether it belongs to the main text. The tree is learned from the small table
of labelled blocks in this module.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerflow.llm.words import slices

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|template|noscript|textarea|select|button|iframe|object|svg|math|canvas|audio|video"
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that end the text block before them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words from which on a block of an article shows that links beside it belong to its text.
TEXT_WORDS = 20
#: Words from which on a linked list item after an article's text is a reference and not an entry of a menu.
REFERENCE_WORDS = 5
#: Elements that end where the next one of their group begins.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "td": "cell", "th": "cell", "tr": "tr", "dt": "dd", "dd": "dd"}
#: Elements around the main text, and names in class, id and role that mark them.
SIDE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
COMMENT_NAMES = "comment|comments|disqus|replies|reply|respond"
SIDE_NAMES = (
    f"{COMMENT_NAMES}|ad|ads|advert|advertisement|adverts|alert|banner|breadcrumb|breadcrumbs|byline|captcha|consent|contentinfo|"
    "cookie|cookies|copyright|footer|gdpr|login|masthead|menu|nav|navbar|navigation|newsletter|notice|notification|pager|"
    "pagination|popup|promo|promoted|promotion|related|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|tags|toolbar"
)
#: Names of places and boxes that may stand before and after them, as in site-footer and cookie-notice-box.
PLACES = "article|bottom|left|main|page|post|primary|right|secondary|site|top"
BOXES = "area|articles|bar|block|body|box|buttons|container|content|form|group|icons|inner|item|items|links|list|message|modal|overlay|panel|posts|row|section|slot|text|unit|widget|wrap|wrapper"
SIDE_NAME, COMMENT_NAME = (
    re.compile(rf"(?:(?:{PLACES})[-_]+)*(?:{names})(?:[-_]*(?:\d+|{PLACES}|{BOXES}|{SIDE_NAMES})(?![a-z]))*[-_]*") for names in (SIDE_NAMES, COMMENT_NAMES)
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
TARGET = re.compile(r"(?<![\w-])href\s*=", re.IGNORECASE)

#: Labelled blocks, made up after common page layouts. Columns: words, share of linked words, the
#: same of the block before and of the block after, inside an article or main element, inside a
#: side element, and whether the block is main text.
LABELLED = np.array([
    # words, linked, before, linked, after, linked, article, side, main text
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (1, 1.0, 2, 1.0, 30, 0.0, 0, 1, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0), (14, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0), (45, 0.0, 30, 0.0, 25, 0.0, 0, 1, 0),
    (80, 0.1, 4, 0.0, 60, 0.0, 1, 1, 0), (5, 0.0, 40, 0.0, 3, 0.5, 1, 1, 0), (25, 0.3, 90, 0.0, 2, 1.0, 0, 1, 0),
    (60, 0.0, 2, 0.0, 40, 0.0, 1, 1, 0), (3, 0.0, 3, 0.0, 5, 1.0, 0, 1, 0), (12, 0.0, 2, 0.0, 2, 0.0, 1, 1, 0),
    (150, 0.0, 120, 0.0, 140, 0.0, 0, 1, 0), (220, 0.05, 3, 0.0, 160, 0.0, 0, 1, 0), (130, 0.0, 180, 0.0, 2, 1.0, 1, 1, 0),
    (8, 0.0, 9, 0.0, 30, 0.0, 1, 0, 1), (1, 0.0, 0, 0.0, 70, 0.0, 1, 0, 1), (30, 0.0, 8, 0.0, 50, 0.0, 1, 0, 1),
    (120, 0.05, 30, 0.0, 2, 0.0, 1, 0, 1), (2, 0.0, 90, 0.0, 90, 0.0, 1, 0, 1), (55, 0.0, 2, 0.0, 14, 0.0, 1, 0, 1),
    (3, 0.0, 3, 0.0, 3, 0.0, 1, 0, 1), (1, 0.0, 2, 0.0, 1, 0.0, 1, 0, 1), (40, 0.25, 60, 0.0, 20, 0.0, 1, 0, 1),
    (6, 0.0, 40, 0.0, 5, 1.0, 1, 0, 1), (18, 0.2, 1, 1.0, 1, 1.0, 1, 0, 1), (4, 0.3, 25, 0.0, 30, 0.1, 1, 0, 1),
    (3, 1.0, 40, 0.0, 4, 1.0, 1, 0, 0), (6, 1.0, 5, 1.0, 6, 1.0, 1, 0, 0), (2, 1.0, 60, 0.0, 0, 0.0, 1, 0, 0), (9, 0.8, 7, 1.0, 12, 0.0, 1, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (7, 0.9, 2, 1.0, 60, 0.0, 0, 0, 0), (20, 0.8, 6, 1.0, 5, 1.0, 0, 0, 0),
    (4, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0), (2, 0.0, 2, 1.0, 3, 0.0, 0, 0, 0), (6, 0.0, 3, 0.0, 0, 0.0, 0, 0, 0), (5, 0.0, 2, 0.0, 4, 0.0, 0, 0, 0),
    (35, 0.0, 4, 0.0, 50, 0.0, 0, 0, 1), (80, 0.1, 35, 0.0, 60, 0.0, 0, 0, 1), (22, 0.0, 70, 0.0, 4, 0.0, 0, 0, 1), (150, 0.0, 1, 1.0, 3, 1.0, 0, 0, 1),
    (6, 0.0, 5, 0.0, 45, 0.0, 0, 0, 1), (5, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1), (8, 0.0, 1, 1.0, 40, 0.0, 0, 0, 1), (3, 0.0, 35, 0.0, 25, 0.0, 0, 0, 1),
], float)


@dataclass
class Node:
    """A question of the tree, or with ``feature`` -1 its answer."""

    feature: int
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None
    answer: bool = False


def grow(rows: np.ndarray, depth: int = 6) -> Node:
    """A decision tree for the last column (0 or 1), by the splits with the least Gini impurity."""
    answers = rows[:, -1]
    best = (np.inf, -1, 0.0)
    if depth and 0 < answers.mean() < 1:
        for feature in range(rows.shape[1] - 1):
            values = np.unique(rows[:, feature])
            for limit in (values[:-1] + values[1:]) / 2:
                sides = answers[rows[:, feature] <= limit], answers[rows[:, feature] > limit]
                best = min(best, (sum(len(x) * x.mean() * (1 - x.mean()) for x in sides), feature, limit))
    _, feature, limit = best
    if feature < 0:
        return Node(-1, answer=bool(answers.mean() > 0.5))
    low = rows[:, feature] <= limit
    return Node(feature, limit, grow(rows[low], depth - 1), grow(rows[~low], depth - 1))


@lru_cache(maxsize=1)
def default_tree() -> Node:
    return grow(LABELLED)


class Block(NamedTuple):
    """A block of text: its words and the share of them that is linked, whether it lies in an article and in
    a side element, and the element that holds it."""

    text: str
    words: int
    links: float
    article: bool
    side: bool
    element: str


@dataclass(slots=True)
class Holder:
    """An open element. What lies in it is side matter if it is ``marked``, and not if it ``lifts`` marks around it."""

    name: str
    article: bool
    marked: bool
    lifts: bool


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in their order."""
    blocks: list[Block] = []
    parts, linked = [], []
    holders: list[Holder] = []
    link, at = -1, 0  # the number of elements around the open link

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            n = text.count(" ") + 1
            links = len(unescape(" ".join(linked)).split())
            side = next((holder.marked for holder in reversed(holders) if holder.marked or holder.lifts), False)
            heading = next((holder.name for holder in holders if holder.name in HEADINGS), "")
            blocks.append(Block(text, n, min(1.0, links / n), bool(holders) and holders[-1].article, side, heading or (holders[-1].name if holders else "")))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link >= 0:
            linked.append(text)

    for found in MARKUP.finditer(html):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if name == "a":
            link = len(holders) if not closing and TARGET.search(attributes) else -1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if closing:
                if any(holder.name == name for holder in holders):
                    while holders.pop().name != name:
                        pass
            else:
                before = holders[-1].name if holders else ""
                if before == "p" or name in CLOSED_BY_NEXT and CLOSED_BY_NEXT.get(before) == CLOSED_BY_NEXT[name]:
                    holders.pop()
            if len(holders) < link:
                link = -1  # a link that isn't closed ends with the element around it
            if not closing and name != "hr":
                _open(holders, name, attributes)
    add(html[at:])
    end_block()
    return blocks


def _open(holders: list[Holder], name: str, attributes: str) -> None:
    """Add an element, and tell from its name and attributes whether it holds side matter."""
    article = bool(holders) and holders[-1].article
    names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower().split() if attributes else ()
    if name == "article":
        marked = any(map(COMMENT_NAME.fullmatch, names))
        around = (holder for holder in holders if holder.marked)
        lifts = not article and not marked and not any(holder.name in SIDE_ELEMENTS - {"form"} or holder.lifts for holder in around)
    else:
        lifts = name in ("html", "body", "main")
        marked = not lifts and (name in SIDE_ELEMENTS or name == "header" and not article or any(map(SIDE_NAME.fullmatch, names)))
    if name == "h1":
        for holder in holders:
            holder.marked &= holder.name != "form"  # a form with the page's heading is the whole page
    holders.append(Holder(name, article or name in ("article", "main"), marked, lifts))


def last_texts(blocks: Iterable[Block]) -> list[int]:
    """For each block the words of the last one before it that is an article's text and no links; 0 if none is."""
    found, last = [], 0
    for block in blocks:
        found.append(last)
        if block.article and not block.side and block.element not in HEADINGS and block.links <= 0.5:
            last = block.words
    return found


def outward_links(blocks: list[Block]) -> list[float]:
    """The share of linked words of each block, or 0 where links belong to an article's text.

    These are linked headings, links between text blocks, and after the last text linked paragraphs, lists
    under a heading and items too long for a menu.
    """
    found, headed = [], False
    for i, (block, before, after) in enumerate(zip(blocks, last_texts(blocks), reversed(last_texts(reversed(blocks))), strict=True)):
        heading = block.element in HEADINGS
        headed = heading or headed and block.links > 0.5 and i > 0
        ending = before >= TEXT_WORDS and (headed or block.element == "p" or block.words >= REFERENCE_WORDS)
        found.append(0.0 if heading or block.article and (min(before, after) >= TEXT_WORDS or ending) else block.links)
    return found


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page; a page without an article and without a longer text counts as one short article."""
    blocks = text_blocks(html)
    if any(block.article or not block.side and block.links <= 0.5 and block.words >= TEXT_WORDS for block in blocks):
        return blocks
    return [block._replace(article=True) for block in blocks]


def main_text(html: str | None, tree: Node | None = None) -> str:
    """The blocks that the tree takes for main text, joined by an empty line; empty if there are none."""
    blocks = page_blocks(html or "")
    sizes = [(0, 0.0), *((block.words, links) for block, links in zip(blocks, outward_links(blocks), strict=True)), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        node, features = tree or default_tree(), (*sizes[i + 1], *sizes[i], *sizes[i + 2], block.article, block.side)
        while node.feature >= 0:
            node = node.low if features[node.feature] <= node.limit else node.high
        if node.answer:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns, with the main text of ``html`` as ``text`` in the place of ``html``.

    Character references are decoded and white space within a block becomes one space. A null or
    empty page, or one without main text, has an empty text. A ``text`` column is replaced.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            rest = [i for i, name in enumerate(batch.schema.names) if name != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), pa.array(texts, pa.string())], [*(batch.schema.names[i] for i in rest), "text"])

    pages = pages.drop("text")
    fields = [field for field in pages.schema if field.name != "html"]
    return pages.mapInArrow(extract, T.StructType([*fields, T.StructField("text", T.StringType())]))
