"""The main text of web pages, told from the rest by boosted trees over the page's elements."""

from __future__ import annotations

import functools
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.boosting import BoostedTrees, fit_trees
from almoner.llm.sampling import small_batches
from almoner.llm.training_pages import PageComposer

# Elements that start a block of their own; all others belong to the block around them.
BLOCKS = ("html body div section article main p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tfoot tr td th caption "
          "blockquote pre figure figcaption address nav header footer aside form fieldset details summary hr center").split()
# Elements whose content is never text of the page.
UNSEEN = "head title script style template noscript svg iframe object canvas select datalist option textarea button".split()
# Elements that can stand in a head; any other one, or text, ends a head without an end tag.
IN_HEAD = "html head title base basefont bgsound link meta style script noscript noframes template".split()
EMPTY = "area base br col embed hr img input link meta param source track wbr".split()
# Elements that an element of the same group ends when its end tag is missing.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = "ul ol dl table".split()
# What words in class, id and role say about an element.
NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs toolbar",
    "header": "header masthead topbar branding logo",
    "footer": "footer colophon copyright legal contentinfo",
    "side": "sidebar side aside widget related recommended popular more trending rail complementary",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe overlay gdpr banner message",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "share": "share sharing social follow",
    "comments": "comment comments reply replies response responses discussion disqus",
    "form": "form search login signup register",
    "main": "article content post entry story main body text",
}
KINDS = (("p",), ("h1", "h2", "h3", "h4", "h5", "h6"), ("li", "dt", "dd"), ("ul", "ol", "dl"), ("div", "section"), ("article", "main"),
         ("nav",), ("header",), ("footer",), ("aside",), ("form", "fieldset"), ("table", "tbody", "tr", "td", "th"), ("blockquote", "pre"))
_BIT_OF_NAME = {word: 1 << i for i, words in enumerate(NAMES.values()) for word in words.split()}
_BIT_OF_TAG = {tag: 1 << (len(NAMES) + i) for i, tags in enumerate(KINDS) for tag in tags}
_BITS = len(NAMES) + len(KINDS)
_BLOCKS, _UNSEEN, _EMPTY, _IN_HEAD = frozenset(BLOCKS), frozenset(UNSEEN), frozenset(EMPTY), frozenset(IN_HEAD)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class PageReader(HTMLParser):
    """Reads a page, however badly nested, into its block elements and the pieces of text in them.

    ``parent``, ``depth``, ``bits``, ``marked`` and ``links`` (characters inside of links) have one
    entry per element, parents first; ``pieces`` are (element, block number, text) in page order.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parent, self.depth, self.bits, self.marked, self.links = [0], [0], [0], [False], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._unseen, self._in_link, self._block = [], 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if (tag == "body" or (self._unseen == ["head"] and tag not in _IN_HEAD)
                or (tag == "option" and self._unseen[:1] == ["option"])):
            self._unseen.clear()
        if self._unseen or tag in _UNSEEN:
            # In an option outside of a list all elements are noted, to tell their end tags from those around it.
            if tag in _UNSEEN or (self._unseen[0] == "option" and tag not in _EMPTY):
                self._unseen.append(tag)
            return
        if tag == "a":
            self._in_link += 1
        elif tag == "br":
            self.pieces.append((self._open[-1][1], self._block, "\n"))
        if tag not in _BLOCKS:
            return
        self._block += 1
        self._end_open(("p",), HOLDERS)
        if tag in ENDED_BY:
            self._end_open(ENDED_BY[tag], HOLDERS)
        if tag in _EMPTY:
            return
        bits, marked = _BIT_OF_TAG.get(tag, 0), False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for word in _WORD.findall(value):
                    bits |= _BIT_OF_NAME.get(word.lower(), 0)
            marked = marked or name == "data-main"
        above = self._open[-1][1]
        self._open.append((tag, len(self.parent)))
        self._open_tags[tag] += 1
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.bits.append(bits)
        self.marked.append(marked)
        self.links.append(0)

    def _end_open(self, tags, within):
        """End the innermost open element of these tags, unless it lies outside of one of ``within``."""
        if not any(self._open_tags[t] for t in tags):
            return  # else each tag without a partner would go through all elements around it
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                self._open_tags.subtract(t for t, _ in self._open[i:])
                del self._open[i:]
                return
            if self._open[i][0] in within:
                return

    def handle_endtag(self, tag):
        if self._unseen:
            if tag in self._unseen:
                del self._unseen[self._unseen.index(tag):]
                return
            if self._unseen[0] != "option":
                return
            self._unseen.clear()  # the end of an element around an option ends the option too
        if tag == "a":
            self._in_link = max(0, self._in_link - 1)
        elif tag in _BLOCKS:
            self._block += 1
            self._end_open((tag,), ())

    def handle_data(self, data):
        if self._unseen == ["head"] and data.strip():
            self._unseen.clear()
        if self._unseen:
            return
        element = self._open[-1][1]
        self.pieces.append((element, self._block, data))
        if self._in_link:
            self.links[element] += len(data)


def _levels(depth: np.ndarray) -> list[np.ndarray]:
    """The elements at each depth, outermost first."""
    return np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])


def _element_features(pages: list[PageReader]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all elements of all pages, with each one's parent, depth and page start."""
    sizes = np.array([len(p.parent) for p in pages])
    starts = np.cumsum(sizes) - sizes
    parent = np.concatenate([np.array(p.parent) + s for p, s in zip(pages, starts, strict=True)])
    depth = np.concatenate([p.depth for p in pages])
    bits = np.concatenate([p.bits for p in pages]).astype(np.int64)
    count = len(parent)
    own, words, stops = np.zeros(count), np.zeros(count), np.zeros(count)
    at = [e + s for p, s in zip(pages, starts, strict=True) for e, _, _ in p.pieces]
    texts = [t for p in pages for _, _, t in p.pieces]
    np.add.at(own, at, [len(t) for t in texts])
    np.add.at(words, at, [t.count(" ") + 1 for t in texts])
    np.add.at(stops, at, [t.count(".") + t.count(",") for t in texts])
    links = np.concatenate([p.links for p in pages]).astype(float)
    total = np.stack([own, words, stops, links, np.ones(count)], axis=1)
    above, levels = bits.copy(), _levels(depth)
    for level in levels[1:]:
        above[level] |= above[parent[level]]
    for level in levels[:0:-1]:
        np.add.at(total, parent[level], total[level])
    siblings = np.bincount(parent, minlength=count)
    siblings[starts] -= 1
    before = np.zeros(count)
    order = np.argsort(parent, kind="stable")
    first = np.concatenate([[0], np.flatnonzero(np.diff(parent[order])) + 1])
    before[order] = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    text, word, stop, link, tags = total.T
    columns = [depth, siblings, siblings[parent], before / np.maximum(siblings[parent], 1), np.log1p(own), np.log1p(text),
               link / np.maximum(text, 1), text / tags, np.log1p(tags), word / tags, stop / np.maximum(word, 1),
               text / np.maximum(text[parent], 1), np.log1p(text[parent] / np.maximum(siblings[parent], 1))]
    columns += [bits >> i & 1 for i in range(_BITS)] + [above[parent] >> i & 1 for i in range(_BITS)]
    return np.stack(columns, axis=1), parent, depth, starts


@functools.lru_cache(maxsize=1)
def train_page_model(pages: int = 600, seed: int = 7) -> BoostedTrees:
    """Boosted trees that tell elements with main text in them, learned from composed pages."""
    composer = PageComposer(seed)
    read = [PageReader(composer.page()) for _ in range(pages)]
    rows, parent, depth, _ = _element_features(read)
    holds = np.concatenate([p.marked for p in read])
    for level in _levels(depth)[:0:-1]:
        np.logical_or.at(holds, parent[level], holds[level])
    return fit_trees(rows, holds.astype(float))


def extract(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, parted by an empty line.

    An element is kept only with all elements around it. Of the choices that obey this, the one
    with the largest sum of log-odds is taken, from the innermost elements outwards. So a kept
    paragraph never stands in a dropped part, nor is a part kept for one doubtful element in it.
    """
    pages = [PageReader(h or "") for h in htmls]
    if not pages:
        return []
    rows, parent, depth, starts = _element_features(pages)
    worth = model.log_odds(rows)
    levels = _levels(depth)
    for level in levels[:0:-1]:
        np.add.at(worth, parent[level], np.maximum(worth[level], 0))
    kept = np.ones(len(rows), bool)
    for level in levels[1:]:
        kept[level] = kept[parent[level]] & (worth[level] > 0)
    found = []
    for page, start in zip(pages, starts, strict=True):
        blocks: dict[int, list[str]] = {}
        for element, block, text in page.pieces:
            if kept[start + element]:
                blocks.setdefault(block, []).append(text)
        found.append("\n\n".join(t for parts in blocks.values() if (t := " ".join("".join(parts).split()))))
    return found


def extract_main_text(pages: DataFrame, model: BoostedTrees, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page; empty for NULL or empty pages and pages without any."""
    spark = pages.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(htmls: pa.Array) -> pa.Array:
        plain = htmls.to_pylist()
        return pa.array([t for i in range(0, len(plain), 200) for t in extract(plain[i:i + 200], shared.value)], pa.string())

    return pages.withColumn("text", text(html))
