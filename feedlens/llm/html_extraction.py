"""The main text of web pages, found by how much text stands between the tags.

The standard library's parser turns a page into lines: one for each block
between tags like <p> or <li>.  Each line's characters per tag are smoothed
over its neighbours, and two-means clustering sets the threshold between
content and the rest.  The innermost element that holds nearly all of the
content lines' text, and the title before it, is the content region; every
block in it belongs to the article, however short, except for parts that are
marked as something else.  Wrappers of the article can have such marks too,
as in ``class="content has-sidebar"``; there they don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "nav header footer aside form script style noscript template head title button select option textarea input "
    "iframe object svg canvas audio video dialog menu".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address hr details summary fieldset center".split()
)
#: Elements that can be the content region.
REGIONS = frozenset("body article main section div td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A heading so many lines before a region, or fewer, is its title.
TITLE_LINES = 3
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the start of another one of the same kind, or of a block, ends.
_ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words in class, id or role that mark menus, adverts, notices, forms and reader comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|popup|modal|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|recommended|sidebar|widget|breadcrumbs?|nav|navbar|"
    r"navigation|menu|toolbar|pagination|pager|header|masthead|footer|copyright|comments?|comment-list|disqus|respond|"
    r"replies|reply|search|complementary|contentinfo|hidden|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Marks of reader comments, which can be longer than the article and have <article> elements of their own.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|comment-list|disqus|respond|replies|reply)(?:$|[\s_-])", re.IGNORECASE)
#: Marks of adverts and notices, which can be longer than a short article.
INSERTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|cookies?|consent|gdpr|newsletter)(?:$|[\s_-])", re.IGNORECASE
)
#: Words for what stands, or doesn't stand, beside the text of an element.
BESIDE = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S*", re.IGNORECASE)


class _Line(NamedTuple):
    parts: list[tuple[str, int]]  #: texts, each with the innermost marked element around it
    tags: int
    region: int
    heading: bool

    def text(self, shown: list[bool]) -> str:
        return " ".join("".join([text for text, mark in self.parts if shown[mark]]).split())


class _Lines(HTMLParser):
    """Collects a page's lines, and the regions and marked elements that they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # name, whether its text is skipped, region, mark
        self.regions: list[tuple[str, int, int]] = [("", -1, 0)]  # name, parent and mark
        self.marks: list[tuple[int, int, str]] = [(0, 0, "")]  # parent, region around it, and words; the first is no mark
        self.lines: list[_Line] = []
        self.parts: list[tuple[str, int]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.parts or self.tags:
            name, _, region, _ = self.open[-1] if self.open else ("", False, 0, 0)
            self.lines.append(_Line(self.parts, self.tags, region, name in HEADINGS))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.open and tag in _ENDED_BY.get(self.open[-1][0], ()):
            self.handle_endtag(self.open[-1][0])
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append((" ", 0))
        if tag in VOID:
            return
        _, skipped, region, mark = self.open[-1] if self.open else ("", False, 0, 0)
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        if not skipped and tag not in ("html", "body", "article", "main") and MARKED.search(BESIDE.sub("", marks)):
            self.marks.append((mark, region, BESIDE.sub("", marks)))
            mark = len(self.marks) - 1
        if tag in REGIONS and not skipped:
            self.regions.append((tag, region, mark))
            region = len(self.regions) - 1
        self.open.append((tag, skipped or tag in SKIPPED or hidden, region, mark))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        else:  # an inline end tag closes nothing beyond its own block
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag or self.open[i][0] in BLOCKS), None)
            at = at if at is not None and self.open[at][0] == tag else None
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        self.tags += 1
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append((data, self.open[-1][3] if self.open else 0))


def _content_lines(texts: list[str], lines: list[_Line], spread: float) -> np.ndarray:
    """Which lines have much text for their tags, after smoothing over their neighbours."""
    ratios = np.array([len(text) / max(line.tags, 1) for text, line in zip(texts, lines)])
    reach = int(np.ceil(3 * spread))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        threshold = (low + high) / 2
        above = smooth >= threshold
        if above.all():
            break
        low, high = smooth[~above].mean(), smooth[above].mean()
    return smooth >= (low + high) / 2


def _held(parser: _Lines, texts: list[str], spread: float) -> list[int]:
    """The length of the content lines in each region."""
    held = [0] * len(parser.regions)
    for text, line, content in zip(texts, parser.lines, _content_lines(texts, parser.lines, spread).tolist()):
        held[line.region] += len(text) * content
    for region in range(len(held) - 1, 0, -1):  # parents come before their children
        held[parser.regions[region][1]] += held[region]
    return held


def _named(parser: _Lines, held: list[int], shown: list[bool]) -> int | None:
    """The <article> or <main> that holds most."""
    named = [r for r, (name, _, mark) in enumerate(parser.regions) if name in ("article", "main") and held[r] > 0 and shown[mark]]
    return max(named, key=lambda r: (held[r], r), default=None)


def _within(parser: _Lines, best: int, held: list[int] | None = None) -> list[bool]:
    """Which regions lie in one of them; with ``held``, also in its other parts.

    An article can come in several elements of one kind side by side: those
    with content of their own.
    """
    inside = [False] * len(parser.regions)
    inside[best] = True
    name, parent, _ = parser.regions[best]
    for region in range(1, len(inside)):
        part = held is not None and name in ("article", "main") and parser.regions[region][:2] == (name, parent) and held[region] > 0
        inside[region] = inside[region] or part or parser.regions[region][1] >= 0 and inside[parser.regions[region][1]]
    return inside


def _shown_marks(parser: _Lines, spread: float) -> list[bool]:
    """For each marked element whether its text counts all the same: it holds the article, or most of the article's content."""
    marks = parser.marks

    def with_parents(own: list[bool]) -> list[bool]:
        for mark in range(1, len(own)):
            own[mark] = own[mark] and own[marks[mark][0]]
        return own

    others = with_parents([not READERS.search(words) for _, _, words in marks])
    sizes = [0] * len(parser.regions)
    for line in parser.lines:
        sizes[line.region] += sum([len(text.strip()) for text, mark in line.parts if others[mark]])
    for region in range(len(sizes) - 1, 0, -1):
        sizes[parser.regions[region][1]] += sizes[region]
    article = _named(parser, sizes, others)
    needed, mark = {0}, parser.regions[article][2] if article is not None else 0
    while mark:
        needed.add(mark)
        mark = marks[mark][0]

    inside = _within(parser, article or 0)
    layout = [others[m] and inside[marks[m][1]] and not INSERTS.search(marks[m][2]) for m in range(len(marks))]
    if not any(layout[m] and m not in needed for m in range(len(marks))):
        return [m in needed for m in range(len(marks))]
    counted = with_parents([m in needed or layout[m] for m in range(len(marks))])
    texts = [line.text(counted) for line in parser.lines]
    held = [0] * len(marks)
    for line, content in zip(parser.lines, _content_lines(texts, parser.lines, spread).tolist()):
        if content and inside[line.region]:
            for text, mark in line.parts:
                held[mark] += len(text.strip()) * counted[mark]
    total = sum(held)
    for mark in range(len(marks) - 1, 0, -1):
        held[marks[mark][0]] += held[mark]
    return with_parents([m in needed or layout[m] and 2 * held[m] > total for m in range(len(marks))])


def _region(parser: _Lines, texts: list[str], held: list[int], share: float) -> int:
    """The innermost region with nearly all content of each region around it, and with its title."""
    filled = [line for text, line in zip(texts, parser.lines) if text]
    first: dict[int, int] = {}
    for at, line in enumerate(filled):
        region = line.region
        while region >= 0 and region not in first:
            first[region] = at
            region = parser.regions[region][1]
    best = 0
    for region in range(1, len(held)):
        if parser.regions[region][1] == best and held[region] > 0 and held[region] >= share * held[best]:
            before = filled[max(first[region] - TITLE_LINES, first[best]) : first[region]]
            if not any(line.heading for line in before):
                best = region
    return best


def main_text(html: str, spread: float = 1.0, share: float = 0.95) -> str:
    """The article of a page: its blocks, with white space made one space, joined by empty lines."""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match(r"[A-Za-z/!?]", html[last + 1 : last + 2]):
        html = html[:last]  # a tag that the end of the page cuts off is no text
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not any(text.strip() for line in parser.lines for text, _ in line.parts):
        return ""
    shown = _shown_marks(parser, spread) if len(parser.marks) > 1 else [True]
    texts = [line.text(shown) for line in parser.lines]
    held = _held(parser, texts, spread)
    best = _named(parser, held, shown)
    if best is None:
        best = _region(parser, texts, held, share)
    inside = _within(parser, best, held)
    return "\n\n".join(text for text, line in zip(texts, parser.lines) if text and inside[line.region])


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of each page: ``page_id, url, text, n_chars``.

    A page without an article, or a null one, has an empty text.  Broken or
    cut-off markup is read as far as it goes.  Repeated rows are returned as
    often as they occur.  Other columns are ignored, whatever their names.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.col(html).alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page", "url")]
    out = rows.mapInArrow(extract, f"page {kinds[0]}, url {kinds[1]}, text string, n_chars long")
    return out.select(F.col("page").alias(page_id), F.col("url").alias(url), "text", "n_chars")
