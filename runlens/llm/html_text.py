"""Main text of web pages by text-to-tag ratio.

The page's parser events are cut into lines, one per block of text, each with
the number of tags in it.  The text-to-tag ratios are smoothed with a Gaussian,
and a threshold splits the lines into two clusters.  The cluster of high ratios
shows which container holds the article; the text of that container, without
the parts that never belong to an article, is returned whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import ship_package

#: Elements whose text is code or form fields, not prose.
UNREAD = frozenset("script style noscript template svg iframe object canvas audio video "
                   "select option textarea button form datalist title".split())
#: Elements that hold navigation or notes about the page.
ASIDE = frozenset("nav footer aside menu dialog".split())
#: Containers that class, id or role can mark as such parts; a heading or paragraph belongs to the text around it.
MARKED_TAGS = frozenset("div section ul ol dl table tr td header form figure details blockquote".split())
#: Words in class, id or role that mark such parts where the element does not, unless it holds the article.
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav "
                        "navbar navigation newsletter notice popup promo promoted promotion related replies "
                        "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Of these words, those that stand for lists of links: a part with prose in it isn't one.
LINK_WORDS = frozenset("breadcrumb breadcrumbs menu nav navbar navigation related share sharing social toolbar".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
                   "ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out, and the start tags that end them.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
               "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
               "p": BLOCKS - {"body", "html", "caption", "legend"}}
#: Containers that can hold an article.
REGIONS = ("article", "main", "section", "div", "td", "body")

SMOOTHING_LINES = 1.0
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_WORD = re.compile(r"[a-z]+")


def _letters(text: str) -> str:
    return "".join(filter(str.isalnum, text.lower()))


@dataclass
class Element:
    tag: str
    number: int
    left_out: bool
    marked: int | None = None  # the innermost element around it, or itself, that its class, id or role leaves out


@dataclass
class Mark:
    """A part of the page that its class, id or role leaves out."""
    outer: int | None  # the next such part around it
    only_links: bool  # marked as a list of links
    name: str  # its id, as letters only
    text: int = 0
    linked: int = 0
    titled: bool = False  # a heading in it says the same as its id


@dataclass
class Line:
    """One block of text: its pieces, the tags met since the last one, and the element it lies in."""
    pieces: list[str] = field(default_factory=list)
    tags: int = 0
    tags_before: int = 0  # those of ``tags`` that come before its text
    inside: int | None = None


class LineParser(HTMLParser):
    """Collects the readable lines of a page from its parser events.

    Elements numbered in ``kept`` are read whatever their class, id or role says.
    The work grows with the page's length, also where tags are never closed.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.lines: list[Line] = []
        self.line = Line()
        self.tags: list[str] = []  # of each element, by its number
        self.last_inside: dict[int, int] = {}  # for closed containers, the last element in them
        self.kept = kept
        self.article_read = False
        self.marks: dict[int, Mark] = {}
        self.marked_articles: set[int] = set()
        self.unmarked_text = 0
        self.heading: list[str] = []

    def close_to(self, depth: int) -> None:
        """Close all elements from this depth on."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.tag in REGIONS:
                self.last_inside[element.number] = len(self.tags) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.open and tag in IMPLIED_END.get(self.open[-1].tag, ()):
            self.close_to(len(self.open) - 1)
        if tag in BLOCKS:
            self.end_line()
        self.line.tags += 1
        if tag == "br":
            self.line.pieces.append("\n")
        if tag in VOID:
            return
        if tag in HEADINGS:
            self.heading = []
        around = self.open[-1] if self.open else Element("", -1, False)
        inside_article = bool(self.places["article"] or self.places["main"])
        number, marked = len(self.tags), around.marked
        self.tags.append(tag)
        outer = around.left_out or self.is_aside(tag, attrs, inside_article)
        if not outer and number not in self.kept and tag in MARKED_TAGS:
            named = {name: (value or "").lower() for name, value in attrs}
            words = ASIDE_WORDS.intersection(_WORD.findall(" ".join(named.get(a, "") for a in ("class", "id", "role"))))
            if words:
                by_class = ASIDE_WORDS.intersection(_WORD.findall(f"{named.get('class', '')} {named.get('role', '')}"))
                self.marks[number] = Mark(marked, words <= LINK_WORDS, "" if by_class else _letters(named["id"]))
                marked = number
        if tag in ("article", "main") and not outer:
            if marked is None:
                self.article_read = True
            else:
                self.marked_articles.add(marked)
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, number, outer, marked))

    @staticmethod
    def is_aside(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
        if tag in UNREAD or tag in ASIDE or (tag == "header" and not inside_article):
            return True
        return tag not in ("html", "body", "main", "article") and any(name == "hidden" for name, _ in attrs)

    def wrongly_marked(self) -> frozenset[int]:
        """Marked elements to read after all.

        These are the ones around the page's article, be it its only ``article`` or
        ``main`` or most of the text; parts named after their own heading; and lists of
        links that are mostly prose.
        """
        prose = {n for n, m in self.marks.items() if m.titled or (m.only_links and m.text > max(200, 2 * m.linked))}
        around: set[int] = set()
        if self.marked_articles and not self.article_read:
            # An article in a further marked part of a wrapper, such as a comment, stays left out.
            in_article: dict[int | None, bool] = {None: False}
            for number, mark in self.marks.items():
                in_article[number] = in_article[mark.outer] or mark.outer in self.marked_articles
            for number in self.marked_articles:
                part = None if in_article[number] else number
                while part is not None and part not in around:
                    around.add(part)
                    part = self.marks[part].outer
        elif not self.article_read:
            sizes = {number: mark.text for number, mark in self.marks.items()}
            total = self.unmarked_text + sum(sizes.values())
            for number in reversed(self.marks):
                if self.marks[number].outer is not None:
                    sizes[self.marks[number].outer] += sizes[number]
            around = {number for number, size in sizes.items() if 2 * size > total}
        return frozenset(prose | around)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.line.tags += 1
        if tag in HEADINGS and self.open and self.open[-1].marked is not None:
            mark = self.marks[self.open[-1].marked]
            mark.titled |= bool(mark.name) and _letters("".join(self.heading)) == mark.name
        found = self.places[tag][-1] if self.places[tag] else -1
        # An inline end tag does not reach out of an article or a table.
        limit = -1 if tag in BLOCKS else max((self.places[t][-1] for t in ("article", "main", "table") if self.places[t]), default=-1)
        if found >= max(limit, 0):
            self.close_to(found)

    def handle_data(self, data: str) -> None:
        around = self.open[-1] if self.open else Element("", -1, False)
        if around.left_out:
            return
        size = len(data.strip())
        if around.marked is not None:
            self.heading.append(data)
            self.marks[around.marked].text += size
            self.marks[around.marked].linked += size if self.places["a"] else 0
            return
        self.unmarked_text += size
        if self.line.inside is None:
            self.line.inside = around.number
            self.line.tags_before = self.line.tags
        self.line.pieces.append(data)

    def containers(self) -> list[tuple[int, int]]:
        """Containers that can hold an article: their number, and that of the last element in them."""
        return [(number, self.last_inside.get(number, len(self.tags))) for number, tag in enumerate(self.tags) if tag in REGIONS]

    def end_line(self) -> None:
        text = " ".join("".join(self.line.pieces).split())
        if text:
            self.line.pieces = [text]
            self.lines.append(self.line)
            self.line = Line()
        else:
            self.line = Line(tags=self.line.tags)


def prose_ratio(ratios: np.ndarray) -> float:
    """The least text-to-tag ratio of prose: the threshold between the two clusters of smoothed ratios."""
    reach = int(3 * SMOOTHING_LINES)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    padded = np.pad(ratios, reach)
    smooth = np.convolve(padded, weights / weights.sum(), "valid")
    # Two means in one dimension: the threshold settles between the clusters' means.
    threshold = smooth.mean()
    for _ in range(50):
        high = smooth >= threshold
        if high.all():
            break
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if np.isclose(moved, threshold):
            break
        threshold = moved
    return float(threshold)


def read_lines(html: str, kept: frozenset[int] = frozenset()) -> LineParser:
    parser = LineParser(kept)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def main_text(html: str | None) -> str:
    """The article of a page as blocks joined by blank lines; empty if it has none.

    The article's container is the innermost one that holds all lines of high
    text-to-tag ratio; the outermost ``article`` or ``main`` around it takes its
    place.  All its readable blocks are kept, also short ones.
    """
    parser = read_lines(html or "")
    kept = parser.wrongly_marked()
    if kept:
        parser = read_lines(html or "", kept)
    lines = parser.lines
    if not lines:
        return ""
    sizes = np.array([len(line.pieces[0]) for line in lines], float)
    least = prose_ratio(sizes / np.array([max(1, line.tags) for line in lines], float))
    # Tags before a line belong to the containers around it, and say nothing about the line itself.
    high = sizes / np.array([max(1, line.tags - line.tags_before) for line in lines], float) >= least
    prose = [line.inside for line, is_high in zip(lines, high) if is_high]
    # Elements are numbered in page order: a container holds all numbers from its own to its last one.
    wide = [(first, last) for first, last in parser.containers() if prose and first <= min(prose) and max(prose) <= last]
    named = [held for held in wide if parser.tags[held[0]] in ("article", "main")]
    first, last = min(named) if named else max(wide, default=(-1, len(parser.tags)))
    return "\n\n".join(line.pieces[0] for line in lines if first <= line.inside <= last)


def page_text(html: Column) -> Column:
    """``main_text`` as a column expression: an empty text for null or empty pages."""
    @F.pandas_udf("string")
    def of_batch(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return of_batch(html)


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page in the pages table, with its length in code points."""
    ship_package(spark)
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return (pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
