"""Main text of web pages from text-to-tag ratios.

The standard library's parser streams each page's events; block tags end a line.  Menus, adverts
and other furniture have little text for their tags, an article much.  The ratio of every line is
smoothed along the lines of its container, and containers with a line above a threshold are
content.  An article or main element around all content is returned whole; on other pages the
region runs from the first content to the last, with the headings in front of it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitewright.llm.tables import map_rows, read_table, text_bytes

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never part of an article.
FURNITURE = frozenset("""aside button datalist footer form head iframe menu nav noscript object option script
    select style svg template textarea title video audio canvas dialog""".split())
# Class and id words of furniture that is marked up as plain blocks.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"widget)(?:$|[\s_-])", re.IGNORECASE)
# Class words that tell what a block has or does, such as "no-sidebar", not what it is.
STATES = re.compile(r"(?:^|[_-])(?:has|no|not|with|without|enabled|disabled|open|closed)(?:$|[_-])", re.IGNORECASE)
CONTAINERS = frozenset("article body div html main section td".split())  # what can enclose an article
WHOLE_TEXTS = frozenset(("article", "main"))  # all that they hold belongs together
HEADERS_OF_TEXT = frozenset(("article", "main", "section"))  # their header belongs to the text
ENDED_BY_BLOCK = frozenset(("p",))  # an open paragraph ends where the next block starts
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPREAD = 1.0  # of the Gaussian window, in lines
PROSE = 25.0  # characters a tag that make a line content however long the other lines are


class Line(NamedTuple):
    """A block of text, the tags since the block before it, and the numbers of the containers around it."""

    text: str
    tags: int
    path: tuple[int, ...]
    heading: bool


class Lines(HTMLParser):
    """The lines of a page, as its parser events give them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number, furniture
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = 0
        self.elements = 0
        self.whole: set[int] = set()  # numbers of the elements that hold a whole text

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, tuple(number for tag, number, _ in self.open if tag in CONTAINERS),
                                   any(tag in HEADINGS for tag, _, _ in self.open)))
            self.tags = 0
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_line()
            places = [i for i, (name, _, _) in enumerate(self.open) if name in BLOCKS]
            if places and self.open[places[-1]][0] in ENDED_BY_BLOCK:
                del self.open[places[-1]:]
        self.tags += 1
        if tag in VOID:
            return
        inside = bool(self.open) and self.open[-1][2]
        names = " ".join(word for name, value in attrs if name in ("class", "id", "role")
                         for word in (value or "").split() if not STATES.search(word))
        furniture = inside or tag in FURNITURE or (
            tag not in ("html", "body", "article", "main") and bool(FURNITURE_NAMES.search(names))) or (
            tag == "header" and not any(name in HEADERS_OF_TEXT for name, _, _ in self.open))
        self.elements += 1
        if tag in WHOLE_TEXTS:
            self.whole.add(self.elements)
        self.open.append((tag, self.elements, furniture))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Means of ``ratios`` under a Gaussian window; at both ends only the lines that exist count."""
    reach = int(3 * spread)
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    around = lambda values: np.convolve(values, window, "full")[reach:reach + len(ratios)]
    return around(ratios) / around(np.ones(len(ratios)))


def content_lines(lines: list[Line], holders: list[int]) -> np.ndarray:
    """Which lines are content: those of every run of lines in one holder that has a smoothed ratio
    of half the page's mean, or of ``PROSE``; and the headings right before content."""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    starts = np.flatnonzero(np.diff(holders, prepend=-1))
    runs = [smoothed(run) for run in np.split(ratios, starts[1:])]
    enough = min(0.5 * float(np.concatenate(runs).mean()), PROSE)
    chosen = np.repeat([run.max() >= enough for run in runs], [len(run) for run in runs])
    for place in range(len(lines) - 2, -1, -1):
        chosen[place] |= lines[place].heading and chosen[place + 1]
    return chosen


def main_text(html: str) -> str:
    """The article's blocks joined by line breaks; empty if the page has no text of its own."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    blocks = Counter(element for line in page.lines for element in line.path)
    # a container of one block is a paragraph: what holds the line is the one around it
    holders = [max((element for element in line.path if blocks[element] > 1), default=0) for line in page.lines]
    content = np.flatnonzero(content_lines(page.lines, holders))
    around = set.intersection(*(set(page.lines[place].path) for place in content))
    if whole := around & page.whole:
        return "\n".join(line.text for line in page.lines if min(whole) in line.path)
    return "\n".join(line.text for line in page.lines[content[0]:content[-1] + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every whole page: page_id, url, text and n_chars (code points).

    A null or empty page gives an empty text.  Repeated rows are extracted alike; other columns
    of ``pages`` are ignored.
    """
    types = dict(pages.dtypes)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [main_text(raw.decode("utf-8", "replace")) for raw in text_bytes(batch.column(2))]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": list(map(len, texts))}

    return map_rows(pages.select("page_id", "url", "html"), rows,
                    f"page_id {types['page_id']}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, root, "pages"))
