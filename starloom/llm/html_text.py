"""The main text of web pages.

A streaming parser turns a page into lines, one per block of text, each with
the number of tags that it took.  Text-heavy lines have a high text-to-tag
ratio; menus and link lists a low one.  The ratios are smoothed with a
Gaussian, so that a short paragraph between long ones counts with them, and
lines above a threshold form clusters.  The clusters say which part of the
page is the article.  Parts that pages mark as something else (menus,
footers, adverts, comments and so on) do not count, unless they hold most of
the article: a wrapper is often named after what stands beside the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import read_corpus

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
THRESHOLD = 0.5  # of the mean smoothed ratio

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset("article main".split())
#: Elements whose text never belongs to an article.
NOT_TEXT = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object option script select style svg "
    "template textarea title video".split()
)
#: Elements that can hold several blocks; the parser keeps track of those that are open.
HOLDERS = NOT_TEXT | ARTICLES | frozenset("blockquote body center details div dl fieldset figure header ol section table td th ul".split())
#: Elements that start and end a line.
BLOCKS = HOLDERS | HEADINGS | frozenset("address caption dd dt figcaption hr legend li p pre summary tr".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Words in a class, id or role that mark a part as something other than the article.
MARKED = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banner|sidebar|complementary|menu|nav|navbar"
    r"|navigation|breadcrumbs?|footer|contentinfo|masthead|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe"
    r"|signup|share|sharing|social|related|recommended|comments?|commentlist|disqus|pagination|pager|widgets?|toolbar|search)(?![a-z])"
)


#: Names that say what stands beside an element, or doesn't, such as has-sidebar.
LAYOUT = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S*")


#: Elements that can be the part of a page that holds an article without an ``article`` or ``main`` element.
PARTS = ARTICLES | frozenset("body center div section td".split())


class Line(NamedTuple):
    text: str
    tags: int
    heading: bool
    article: int  # number of the outermost article or main element around it, -1 if there is none
    part: int  # number of the innermost part around it, 0 for the page


class Element(NamedTuple):
    tag: str
    number: int
    never: bool  # whether its text never belongs to an article
    out: bool  # whether it is left out


class PageLines(HTMLParser):
    """Collects the lines of a page that may belong to its article.

    Elements that can hold several blocks, or that are left out, are numbered
    in page order from 1; 0 is the page.  Marked elements are left out, but
    for those whose numbers are in ``wrappers``.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._wrappers = wrappers
        self._open: list[Element] = []
        self._above = [0]  # for each number, the element around it
        self._inner = [0]  # the innermost article or main element
        self._part = [0]  # the innermost part
        self._chars = [0]  # the characters of text right in it
        self._marked: list[int] = []
        self._never = 0
        self._left_out = 0
        self._articles = 0
        self._in_article = 0
        self._heading = False
        self._pieces: list[str] = []
        self._tags = 0

    def _around(self) -> int:
        return self._open[-1].number if self._open else 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            inside = self._articles if self._in_article else -1
            self.lines.append(Line(text, self._tags, self._heading, inside, self._part[self._around()]))
            self._tags = 0
        self._pieces = []

    def _is_never_text(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NOT_TEXT or tag == "header" and not self._in_article:
            return True
        return tag not in ARTICLES and tag != "body" and any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def _is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ARTICLES or tag == "body":
            return False
        return any(name in ("class", "id", "role") and value and MARKED.search(LAYOUT.sub("", value.lower())) for name, value in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
            self._heading = tag in HEADINGS
        elif tag == "br":
            self._pieces.append(" ")
        if tag in VOID:
            return
        never, marked = self._is_never_text(tag, attrs), self._is_marked(tag, attrs)
        if tag in HOLDERS or never or marked:
            number, around = len(self._above), self._around()
            if tag in ARTICLES:
                self._articles += not self._in_article
                self._in_article += 1
            if marked:
                self._marked.append(number)
            self._above.append(around)
            self._inner.append(number if tag in ARTICLES else self._inner[around])
            self._part.append(number if tag in PARTS else self._part[around])
            self._chars.append(0)
            out = never or marked and number not in self._wrappers
            self._never += never
            self._left_out += out
            self._open.append(Element(tag, number, never, out))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash does not close an element in HTML, unless it is one without content.
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.clear_cdata_mode()
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
            self._heading = False
        if any(element.tag == tag for element in self._open):
            while True:
                element = self._open.pop()
                self._never -= element.never
                self._left_out -= element.out
                self._in_article -= element.tag in ARTICLES
                if element.tag == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self._never:
            self._chars[self._around()] += len(data.strip())
        if not self._left_out:
            self._pieces.append(data)

    def read(self, html: str) -> list[Line]:
        self.feed(html)
        self.close()
        self._end_line()
        return self.lines

    def lines_around(self, chosen: np.ndarray) -> tuple[int, int]:
        """The first and last line of the innermost part that holds all ``chosen`` lines."""
        held = [0] * len(self._above)
        for i in chosen:
            held[self.lines[i].part] += 1
        for number in range(len(held) - 1, 0, -1):
            held[self._above[number]] += held[number]
        part = max(number for number, n in enumerate(held) if n == len(chosen) and self._part[number] == number)
        inside = [number == part for number in range(len(held))]
        for number in range(part + 1, len(held)):
            inside[number] = inside[self._above[number]]
        lines = [i for i, line in enumerate(self.lines) if inside[line.part]]
        return lines[0], lines[-1]

    def wrappers(self) -> frozenset[int]:
        """The marked elements with most text of the largest article or main element, or of the page if it has none."""
        sizes: dict[int, int] = {}
        for inner, chars in zip(self._inner, self._chars):
            if inner and chars:
                sizes[inner] = sizes.get(inner, 0) + chars
        largest = max(sizes, key=sizes.__getitem__, default=0)
        held = [chars if inner == largest else 0 for inner, chars in zip(self._inner, self._chars)]
        for number in range(len(held) - 1, 0, -1):
            held[self._above[number]] += held[number]
        return frozenset(number for number in self._marked if 2 * held[number] > held[0])


def content_lines(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines lie in clusters of text, and which of those are heavy with text themselves.

    In a cluster the smoothed text-to-tag ratio passes the threshold; in a heavy line, its own ratio does too.
    """
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    reach = int(np.ceil(3 * SMOOTHING))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(ratios, weights / weights.sum())[reach : reach + len(ratios)]
    inside = smooth >= THRESHOLD * smooth.mean()
    heavy = inside & (ratios >= THRESHOLD * ratios.mean())
    return inside, heavy if heavy.any() else inside


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line.

    If most clustered text stands in one ``article`` or ``main`` element, that
    element's lines are the article, short ones too.  Otherwise the article is
    the innermost part of the page that holds all text-heavy lines, with its
    short lines and the headings right before it.  A page without text, or null, gives an empty text.

    >>> main_text("<nav>Menu</nav><article><h1>A &amp; B</h1><p>Some<br>text</article><footer>(c)</footer>")
    'A & B\\nSome text'
    """
    page = PageLines()
    lines = page.read(html or "")
    if wrappers := page.wrappers():
        page = PageLines(wrappers)
        lines = page.read(html or "")
    if not lines:
        return ""
    inside, heavy = content_lines(lines)
    weight: dict[int, int] = {}
    for line, counts in zip(lines, inside):
        if counts:
            weight[line.article] = weight.get(line.article, 0) + len(line.text)
    best = max(weight, key=weight.__getitem__)
    if best >= 0 and 2 * weight[best] >= sum(weight.values()):
        return "\n".join(line.text for line in lines if line.article == best)
    first, last = page.lines_around(np.flatnonzero(heavy))
    while first and lines[first - 1].heading:
        first -= 1
    return "\n".join(line.text for line in lines[first : last + 1])


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "main_text") -> DataFrame:
    """Add the main text of the pages in column ``html`` as column ``text``, replacing a column of that name."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(text, extract(html))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    pages = read_corpus(spark, source_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return extract_main_text(pages, text="text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
