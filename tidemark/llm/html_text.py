"""Main text of web pages: text-to-tag ratios, smoothed and clustered into content regions.

A page is read once as a stream of parser events. Its text falls into blocks (paragraphs, headings,
items), and each block has a ratio of its text to the tags in it. Ratios are smoothed along the page
with a Gaussian, so that a short paragraph between long ones scores like its neighbours, and blocks
above a threshold form clusters. If most of the clustered text is in articles, these are the content;
otherwise it is the innermost section that holds every long block and the heading above them. Of the
content all blocks are kept, short ones too, except for parts that are marked as navigation, adverts,
comments and the like. As such words also name layouts ("has-sidebar"), a mark only counts where the
text without the marked part is the longer one. The same holds for a form or navigation around large
parts of a page, as some frameworks wrap whole pages in a form and some pages never close their menu.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import corpus_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never belongs to an article.
LEFT_OUT = frozenset(
    "head title script style noscript template header footer aside button select textarea "
    "iframe object svg canvas menu dialog".split())
#: Elements left out as well, unless one of PAGE_PARTS begins in them.
WRAPPERS = frozenset(["form", "nav"])
PAGE_PARTS = frozenset("article main header footer h1".split())
#: Elements that lie within a line of text; any other element begins a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that group blocks; a region of content is made of blocks of one of them.
SECTIONS = frozenset("html body main article section div td".split())
#: Words in a class, id or role that mark such parts of a page.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav "
    "navbar navigation menu breadcrumb breadcrumbs sidebar complementary contentinfo footer masthead "
    "notice notices alert cookie cookies consent popup modal newsletter subscribe signup login share "
    "sharing social related recommended comment comments disqus replies reply widget toolbar pager "
    "pagination search".split())
WORDS = re.compile("[a-z]+")
#: Names of the comments themselves, which can be longer than the article.
THREAD = re.compile("(comments?|disqus|reply|replies)([-_](area|body|box|container|form|list|section|thread|wrapper))?")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element closes when one of these begins beside it.
CLOSED_BY = {"p": frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl div table section article main aside nav "
                            "header footer form pre blockquote figure hr address fieldset".split()),
             "li": frozenset(["li"]), "option": frozenset(["option"]),
             "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
             "tr": frozenset(["tr"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])}


class Block(NamedTuple):
    """A block of text: the section, outermost article and marked element around it (0: none)."""

    section: int
    article: int
    mark: int
    heading: bool
    text: str
    tags: int


class Element(NamedTuple):
    """An open element, and what a block in it is in."""

    tag: str
    section: int
    article: int
    mark: int
    left_out: bool


class PageBlocks(HTMLParser):
    """Collects the blocks of a page, without elements that never belong to an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parents = [0]                       # section: the one around it
        self.marks = [0]                         # marked element: the one around it
        self.closed: set[int] = set()            # marked elements that never belong to an article
        self.open = [Element("", 0, 0, 0, False)]
        self.text: list[str] = []
        self.tags = 0

    def end_block(self) -> None:
        if self.text:
            words = "".join(self.text).split()
            if words:
                _, section, article, mark, _ = self.open[-1]
                around = next(e.tag for e in reversed(self.open) if e.tag not in INLINE)
                self.blocks.append(Block(section, article, mark, around in HEADINGS, " ".join(words), self.tags))
                self.tags = 0
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += not self.open[-1].left_out
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self.close_before(tag)
        if tag in PAGE_PARTS:
            self.closed.difference_update([e.mark for e in self.open if e.tag in WRAPPERS])
        _, section, article, mark, left_out = self.open[-1]
        if tag in SECTIONS:
            self.parents.append(section)
            section = len(self.parents) - 1
        if tag in ("article", "main"):
            article = article or section
        elif tag in HEADINGS and left_out and article:
            outermost = next(e for e in self.open if e.left_out)
            left_out = outermost.tag != "header" or not outermost.article
        elif tag not in ("html", "body"):
            names = " ".join(value.lower() for name, value in attrs if name in ("class", "id", "role") and value)
            left_out = left_out or tag in LEFT_OUT or any(map(THREAD.fullmatch, names.split())) or any(
                name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
            if not left_out and (tag in WRAPPERS or not MARKS.isdisjoint(WORDS.findall(names))):
                self.marks.append(mark)
                mark = len(self.marks) - 1
                if tag in WRAPPERS:
                    self.closed.add(mark)
        self.open.append(Element(tag, section, article, mark, left_out))

    def close_before(self, tag: str) -> None:
        """End elements, such as a paragraph, that ``tag`` ends without an end tag."""
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at].tag
            if tag in CLOSED_BY.get(name, ()):
                del self.open[at:]
                return
            if name not in INLINE:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)         # as in browsers, "/" ends only void elements

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.open[-1].left_out
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.text.append(data)


def without_closed(page: PageBlocks) -> list[Block]:
    """The blocks of ``page`` that are in none of its closed elements."""
    closed = set(page.closed)
    for mark in range(1, len(page.marks)):       # a marked element comes after those around it
        if page.marks[mark] in closed:
            closed.add(mark)
    return [b for b in page.blocks if b.mark not in closed]


def smoothed(values: np.ndarray, width: float) -> np.ndarray:
    """``values`` averaged with a Gaussian of standard deviation ``width``; ends are repeated."""
    reach = int(np.ceil(3 * width))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def ratios(blocks: list[Block], width: float, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each block the length of its text if it is in a cluster, else 0; and whether it is long by itself."""
    length = np.array([len(b.text) for b in blocks], dtype=float)
    ratio = length / np.maximum([b.tags for b in blocks], 1)
    smooth = smoothed(ratio, width)
    least = threshold * smooth.mean()
    return np.where(smooth >= least, length, 0), ratio >= least


def unmarked(blocks: list[Block], marks: list[int], clustered: np.ndarray) -> list[Block]:
    """``blocks`` without those in marked elements, except where a mark covers the content itself.

    While a marked element holds more text than all that is left without it, it counts as unmarked,
    and so do those beside it with at least half as much. Of a page with articles only their text
    is compared.
    """
    if not any(b.mark for b in blocks):
        return blocks
    if any(b.article for b in blocks):
        clustered = np.array([len(b.text) if b.article else 0 for b in blocks], dtype=float)
    own = np.bincount([b.mark for b in blocks], clustered, len(marks))
    whole, inner = own.copy(), defaultdict(list)
    for mark in range(len(marks) - 1, 0, -1):    # a marked element comes after those around it
        whole[marks[mark]] += whole[mark]
        inner[marks[mark]].append(mark)
    shown, left, hidden = {0}, own[0], inner[0]
    while hidden and (most := max(whole[m] for m in hidden)) > left:
        freed = [m for m in hidden if whole[m] >= most / 2]
        shown.update(freed)
        left += sum(own[m] for m in freed)
        hidden = [m for m in hidden if whole[m] < most / 2] + [i for m in freed for i in inner[m]]
    return [b for b in blocks if b.mark in shown]


def content(blocks: list[Block], parents: list[int], clustered: np.ndarray, long: np.ndarray) -> list[Block]:
    """Those of ``blocks`` that are in the articles, or in the innermost section with all long blocks."""
    in_article = np.array([b.article > 0 for b in blocks])
    if in_article.any() and clustered[in_article].sum() >= 0.7 * clustered.sum():
        return [b for b in blocks if b.article]
    ends = np.flatnonzero(long | in_article)
    if not len(ends):
        return blocks
    first, last = ends[0], ends[-1]
    first = next((i for i in range(first, -1, -1) if blocks[i].heading), first)
    while first and blocks[first - 1].heading:
        first -= 1
    a, b = blocks[first].section, blocks[last].section
    while a != b:                                # a section comes after those around it
        a, b = (parents[a], b) if a > b else (a, parents[b])
    inside = {a}
    for section in range(a + 1, len(parents)):
        if parents[section] in inside:
            inside.add(section)
    return [block for block in blocks if block.section in inside]


def main_text(html: str | None, width: float = 1.0, threshold: float = 0.5) -> str:
    """The text of the page's main content, one line a block; empty if there is none.

    ``width`` is that of the smoothing in blocks; blocks with a smoothed ratio of at least
    ``threshold`` times the page's mean are clustered.
    """
    if not html:
        return ""
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = without_closed(page)
    if not blocks:
        return ""
    blocks = unmarked(blocks, page.marks, ratios(blocks, width, threshold)[0])
    if not blocks:
        return ""
    return "\n".join(b.text for b in content(blocks, page.parents, *ratios(blocks, width, threshold)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    A null or empty page has an empty text. Broken markup is read as browsers read it. Repeated
    rows and null ids are kept; other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(main_text)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                                "n_chars": text.map(len)})

    return pages.selectExpr("cast(page_id as long)", "cast(url as string)", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(corpus_table(spark, root, "pages"))
