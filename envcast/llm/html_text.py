"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut at block-level tags into text blocks.  The tree sees each
block's word count and link density, those of its two neighbours, and what the
enclosing elements say about themselves.  It is trained on a small table of
labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
#: Elements whose content is no markup: they reach to their end tag, or else to the end of the page.
_RAW = {name: re.compile(rf"</{name}\s*>|\Z", re.IGNORECASE) for name in "script style noscript textarea iframe title".split()}
#: Other elements whose text is not part of the page's; ``_FOREIGN`` ones may be empty tags, as may all tags in them.
_LEFT_OUT = set("template select datalist option button svg math object canvas".split())
_FOREIGN = {"svg", "math"}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements inside a line of text; every other tag ends a block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_END_OPTIONAL = set("p li td th tr dt dd".split())
_SIDE_TAGS = set("nav footer aside form dialog menu fieldset".split())
_MAIN_TAGS = {"article", "main"}
_SIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu modal nav navbar "
    "navigation newsletter notice popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Names whose elements hold other texts than the page's own: an article inside them is a comment, a teaser or an advert.
_OTHER_TEXTS = set("ad ads advert advertisement advertising comment comments disqus promo related replies sponsor sponsored".split())

#: What enclosing elements say: nothing, main content, or something beside it.
PLAIN, MAIN, SIDE = 0, 1, 2
#: Beside the main content by a layout name alone, which may also style a whole page; main content inside counts.
_BESIDE = 3


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    place: int


def _place(tag: str, attributes: str, inside: int) -> int:
    if inside == SIDE or tag in _SIDE_TAGS or (tag == "header" and inside != MAIN):
        return SIDE
    beside = False
    if tag not in ("body", "html", *_MAIN_TAGS):
        for found in _NAMED.finditer(attributes):
            for name in re.split(r"\s+", (found[1] or found[2] or found[3] or "").lower()):
                parts = re.split(r"[-_]+", name)
                said = {parts[0], parts[-1]} & _SIDE_NAMES
                if said and parts[0] not in ("has", "no", "with", "main"):
                    if said & _OTHER_TEXTS:
                        return SIDE
                    beside = True
    return MAIN if tag in _MAIN_TAGS else _BESIDE if beside else inside


def _last_open(opened: list[tuple], tag: str) -> int:
    """Place of the last open element with this name; there must be one."""
    k = len(opened) - 1
    while opened[k][0] != tag:
        k -= 1
    return k


def _tags(html: str) -> list[tuple[int, int, str, str, str]]:
    """Begin, end, slash, name and attributes of each tag; comments and elements left out are one entry without a name.

    An element is left out up to its own end tag.  If an enclosing element or
    the page ends first, only its tag goes, and the text of an option.
    """
    found: list[tuple[int, int, str, str, str]] = []
    opened: list[tuple[str, int, bool]] = []
    at, count = 0, Counter()

    def last(tag: str) -> int | None:
        return _last_open(opened, tag) if count[tag] else None

    def end_from(k: int) -> None:
        count.subtract(name for name, _, _ in opened[k:])
        del opened[k:]

    while token := _TOKEN.search(html, at):
        begin, at = token.span()
        slash, tag, attributes = token[1] or "", (token[2] or "").lower(), token[3] or ""
        if slash:
            if tag not in _INLINE and (k := last(tag)) is not None:
                first = opened[k][1]
                end_from(k)
                if tag in _LEFT_OUT:
                    begin, slash, tag = found[first][0], "", ""
                    del found[first:]
        elif tag:
            foreign = tag in _FOREIGN or bool(opened) and opened[-1][2]
            if foreign and attributes.endswith("/"):
                tag = ""
            elif tag in _RAW:
                at, tag = _RAW[tag].search(html, at).end(), ""
            elif tag not in _INLINE and tag not in _VOID and tag not in _END_OPTIONAL:
                # These do not nest: the next one ends the one before.
                if tag in ("button", "select") and (k := last(tag)) is not None or tag == "option" and opened and opened[k := len(opened) - 1][0] == tag:
                    end_from(k)
                opened.append((tag, len(found), foreign))
                count[tag] += 1
                if tag == "option":
                    following = _TOKEN.search(html, at)
                    at = following.start() if following else len(html)
        found.append((begin, at, slash, tag, attributes))
    return found


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, without markup, scripts, styles and form controls.

    White space is single spaces; character references are decoded.
    """
    blocks, pieces, linked = [], [], []
    open_tags: list[tuple[str, int]] = []
    in_link, at, count = False, 0, Counter()

    def close() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inside = " ".join(unescape(" ".join(linked)).split())
            blocks.append(Block(text, len(text.split()), min(1.0, len(inside) / len(text)), min(open_tags[-1][1], SIDE) if open_tags else PLAIN))
        pieces.clear()
        linked.clear()

    for begin, end, slash, tag, attributes in _tags(html):
        if begin > at:
            pieces.append(html[at:begin])
            if in_link:
                linked.append(pieces[-1])
        at = end
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not slash
            elif tag == "br":
                pieces.append(" ")
            if tag not in ("span", "small", "font"):
                continue
        else:
            close()
        if not slash:
            if tag not in _VOID and tag not in _END_OPTIONAL or _NAMED.search(attributes):
                inside = open_tags[-1][1] if open_tags else PLAIN
                own = _place(tag, attributes, inside)
                if own != inside and tag in _INLINE:
                    close()
                if tag not in _VOID:
                    open_tags.append((tag, own))
                    count[tag] += 1
        elif count[tag]:
            k = _last_open(open_tags, tag)
            if tag in _INLINE and open_tags[k][1] != (open_tags[k - 1][1] if k else PLAIN):
                close()
            count.subtract(name for name, _ in open_tags[k:])
            del open_tags[k:]
    pieces.append(html[at:])
    close()
    return blocks


FEATURES = ["words_before", "density_before", "words", "density", "words_after", "density_after", "place"]

#: Made-up blocks as they occur on article pages: the features in order, then 1 for main text.
LABELLED_BLOCKS = [
    # Menus, breadcrumbs and link lists.
    (0, 0.0, 1, 1.0, 1, 1.0, PLAIN, 0), (1, 1.0, 1, 1.0, 2, 1.0, PLAIN, 0), (2, 1.0, 3, 1.0, 9, 0.0, PLAIN, 0), (4, 1.0, 6, 0.9, 5, 1.0, PLAIN, 0),
    (60, 0.0, 5, 1.0, 6, 1.0, PLAIN, 0), (8, 1.0, 12, 1.0, 9, 1.0, PLAIN, 0), (30, 0.1, 25, 0.8, 14, 0.9, PLAIN, 0), (3, 1.0, 4, 0.7, 40, 0.0, PLAIN, 0),
    # Short scraps away from running text: dates, labels, copyright lines.
    (1, 1.0, 2, 0.0, 1, 1.0, PLAIN, 0), (0, 0.0, 3, 0.0, 2, 0.0, PLAIN, 0), (2, 0.0, 4, 0.0, 3, 0.5, PLAIN, 0), (5, 1.0, 7, 0.1, 0, 0.0, PLAIN, 0), (4, 0.0, 6, 0.2, 0, 0.0, PLAIN, 0),
    # Running text, and headings or one-line paragraphs next to it.
    (3, 1.0, 45, 0.0, 60, 0.0, PLAIN, 1), (50, 0.0, 80, 0.05, 40, 0.0, PLAIN, 1), (70, 0.0, 22, 0.0, 3, 1.0, PLAIN, 1), (2, 1.0, 120, 0.1, 0, 0.0, PLAIN, 1),
    (1, 1.0, 7, 0.0, 55, 0.0, PLAIN, 1), (40, 0.0, 4, 0.0, 70, 0.0, PLAIN, 1), (65, 0.0, 9, 0.0, 33, 0.0, PLAIN, 1), (0, 0.0, 30, 0.0, 0, 0.0, PLAIN, 1), (25, 0.1, 18, 0.2, 45, 0.0, PLAIN, 1),
    (1, 1.0, 2, 0.0, 24, 0.0, PLAIN, 1), (2, 1.0, 3, 0.0, 21, 0.0, PLAIN, 1), (0, 0.0, 2, 0.0, 35, 0.0, PLAIN, 1), (1, 1.0, 5, 0.0, 19, 0.0, PLAIN, 1), (30, 0.0, 1, 1.0, 1, 1.0, PLAIN, 0),
    # Inside an article: text of any length, quoted links included.
    (0, 0.0, 6, 0.0, 40, 0.0, MAIN, 1), (6, 0.0, 1, 0.0, 2, 0.0, MAIN, 1), (50, 0.0, 2, 0.0, 0, 0.0, MAIN, 1), (1, 1.0, 3, 0.0, 1, 1.0, MAIN, 1), (30, 0.0, 90, 0.1, 20, 0.0, MAIN, 1),
    (40, 0.0, 5, 1.0, 60, 0.0, MAIN, 1), (3, 0.0, 14, 0.6, 25, 0.0, MAIN, 1), (0, 0.0, 1, 0.0, 0, 0.0, MAIN, 1),
    # Beside the article: sidebars, adverts, notices, forms and comments, however long.
    (0, 0.0, 1, 1.0, 1, 1.0, SIDE, 0), (50, 0.0, 40, 0.0, 2, 1.0, SIDE, 0), (5, 1.0, 12, 0.0, 80, 0.0, SIDE, 0), (30, 0.0, 150, 0.0, 60, 0.0, SIDE, 0), (70, 0.0, 9, 0.0, 0, 0.0, SIDE, 0),
    (0, 0.0, 25, 0.1, 7, 0.0, SIDE, 0), (90, 0.0, 3, 0.0, 35, 0.0, SIDE, 0), (8, 0.0, 60, 0.0, 45, 0.0, SIDE, 0),
]


@dataclass(frozen=True)
class Leaf:
    keep: bool


@dataclass(frozen=True)
class Split:
    feature: int
    cut: float
    low: Split | Leaf
    high: Split | Leaf


def grow(x: np.ndarray, y: np.ndarray) -> Split | Leaf:
    """Split on the feature and cut with the least Gini impurity until all labels agree."""
    best = (np.inf, 0, 0.0)
    if 0 < y.sum() < len(y):
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                sides = y[x[:, f] <= cut], y[x[:, f] > cut]
                best = min(best, (round(sum(2 * s.mean() * (1 - s.mean()) * len(s) for s in sides), 9), f, float(cut)))
    if best[0] == np.inf:
        return Leaf(bool(y.mean() >= 0.5))
    low = x[:, best[1]] <= best[2]
    return Split(best[1], best[2], grow(x[low], y[low]), grow(x[~low], y[~low]))


@cache
def block_tree() -> Split | Leaf:
    table = np.array(LABELLED_BLOCKS, np.float64)
    return grow(table[:, :-1], table[:, -1])


def _kept(blocks: list[Block]) -> Iterator[Block]:
    around = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    for k, block in enumerate(blocks):
        x, node = (*around[k], *around[k + 1], *around[k + 2], block.place), block_tree()
        while isinstance(node, Split):
            node = node.low if x[node.feature] <= node.cut else node.high
        if node.keep:
            yield block


def page_text(html: str | None) -> str:
    """Main text of one page, a block per line; a NULL or empty page has none."""
    return "\n".join(block.text for block in _kept(text_blocks(html or "")))


def main_text(html: Column) -> Column:
    """Main text of each page of a column, never NULL."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py()) for page in pages], pa.string())

    return texts.asNondeterministic()(html)
