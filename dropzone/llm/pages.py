"""Extract the main text of web pages.

The standard library's HTML parser streams through a page and yields lines: the
text of one block each, with the tags around it and how much of it is linked.
Lines of menus, footers, adverts, forms, comments and the like, known by their
element or by words in its class, id or role, hold no content, unless the marked
elements turn out to hold the article itself.  The others get a text-to-tag ratio.  The ratios are smoothed with a Gaussian along the page and
split into two clusters.  The smallest part of the page that holds nearly all
text of the upper cluster is its article, and all lines there are kept, so short
paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPREAD = 1.5  # lines; standard deviation of the smoothing
PARAGRAPH = 70  # characters outside links; shorter lines may be headings, slogans or labels
SHARE = 0.8  # of the content's text that its part of the page holds at least

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
_NO_CONTENT = frozenset("head script style noscript template svg math iframe object canvas audio video nav footer aside button select textarea dialog menu".split())
_ARTICLE = ("article", "main")
_UNMARKED = frozenset("body article main p pre blockquote h1 h2 h3 h4 h5 h6".split())
_CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SMOOTHING = np.exp(-0.5 * (np.arange(-4, 5) / SPREAD) ** 2)
_SMOOTHING /= _SMOOTHING.sum()

#: Words in a class, id or role that suggest that a part of a page is no part of its article.
_OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|signup|"
    r"sidebar|side|complementary|menu\w*|nav\w*|breadcrumbs?|footer|contentinfo|masthead|topbar|toolbar|comments?|commentlist|disqus|"
    r"replies|respond|related|recommended|share|sharing|social|widget|popup|modal|overlay|paywall|pagination|pager|login|search)(?=$|[\s_-])",
    re.IGNORECASE,
)


class _PageLines(HTMLParser):
    """Collects the lines of one page; elements are numbered in the order in which they open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.names = [-1], ["html"]
        self.stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, element, without content, inside an article
        self.marks: dict[int, set[str]] = {}  # by block element: what suggests that it is no part of the article
        self.opened: Counter[str] = Counter()
        self.lines: list[tuple[int, str, int, int]] = []  # element, text, tags, linked characters
        self.text: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.stack[-1][1], text, self.tags, self.linked))
            self.tags = self.linked = 0
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE and tag != "br":
            self.end_line()
            if tag in _CLOSES_PARAGRAPH and self.opened["p"]:
                self.handle_endtag("p")
            elif tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.stack[-1][0] == tag:
                self.handle_endtag(tag)
        if tag in _VOID:
            return
        _, _, without, inside = self.stack[-1]
        # Links, code and headings belong to the text around them, and within an article ids are made from headings.
        telling = () if tag in _INLINE or tag in _UNMARKED else ("class", "role") if inside else ("class", "id", "role")
        names = " ".join(v for k, v in attrs if v and k in telling).split()
        marks = {name[: m.end()].lower() for name in names for m in _OTHER_PARTS.finditer(name)}
        if tag == "form":
            marks.add("<form>")
        other = tag in _NO_CONTENT or (tag == "header" and not inside)
        if marks and not other:
            self.marks[len(self.parents)] = marks
        # An article inside a page-wide form or an unclosed menu is an article all the same.
        without = other or (without and tag not in _ARTICLE)
        self.parents.append(self.stack[-1][1])
        self.names.append(tag)
        self.stack.append((tag, len(self.parents) - 1, without, inside or tag in _ARTICLE))
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self.end_line()
        if self.opened[tag]:
            while True:
                closed = self.stack.pop()[0]
                self.opened[closed] -= 1
                if closed == tag:
                    break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown section; browsers skip it as a comment
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.text.append(data)
            if self.opened["a"]:
                self.linked += len(data.strip())


def content_clusters(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the upper of two clusters; all, if they are alike."""
    smooth = np.convolve(ratios, _SMOOTHING, mode="full")[4 : 4 + len(ratios)]
    limit = (smooth.min() + smooth.max()) / 2
    for _ in range(20):
        upper = smooth >= limit
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2 if 0 < upper.sum() < len(smooth) else limit
        if moved == limit:
            break
        limit = moved
    return smooth >= limit


def _article_lines(page: _PageLines) -> list[tuple[int, str, int, int]]:
    """The lines outside marked elements; marks of elements that hold the article don't count.

    An element with most of the page's text is kept if it has the heading, or if
    no paragraph lies outside marked elements.  If there is still none, marks
    that many elements share are ignored where these hold most of the text.
    """
    if not page.marks:
        return page.lines
    has_paragraphs = any(len(text) - linked >= PARAGRAPH for _, text, _, linked in page.lines)
    n, parents = len(page.parents), page.parents
    held, last = [0] * n, list(range(n))
    for element, text, _, linked in page.lines:
        held[element] += max(0, len(text) - linked)
    for e in range(n - 1, 0, -1):
        held[parents[e]] += held[e]
        last[parents[e]] = max(last[parents[e]], last[e])
    heading = next((e for e, *_ in page.lines if page.names[e] == "h1"), -1)
    # Elements with most of the text lie within each other.
    large = [e for e in page.marks if 2 * held[e] > held[0]]
    level, free = [0] * n, [True] * n
    for e in range(1, n):
        marked = e in page.marks
        level[e] = level[parents[e]] + (marked and 2 * held[e] > held[0])
        free[e] = (free[parents[e]] or page.names[e] in _ARTICLE) and not (marked and 2 * held[e] <= held[0])
    paragraphs = [0] * (len(large) + 1)
    for element, text, _, linked in page.lines:
        paragraphs[level[element]] += free[element] and len(text) - linked >= PARAGRAPH
    marks, outside = dict(page.marks), 0
    for k, e in enumerate(large):
        outside += paragraphs[k]
        if not has_paragraphs or (outside and not e <= heading <= last[e]):
            break
        del marks[e]
    else:
        outside += paragraphs[-1]
    if has_paragraphs and not outside:
        shared, end = Counter(), {}
        for e, names in marks.items():
            for name in names:
                if e > end.get(name, 0):
                    shared[name] += held[e]
                    end[name] = last[e]
        marks = {e: rest for e, names in marks.items() if (rest := {name for name in names if 2 * shared[name] <= held[0]})}
    dropped = [False] * n
    for e in range(1, n):
        # An article inside a page-wide form or an unclosed menu is an article all the same.
        dropped[e] = e in marks or (dropped[parents[e]] and page.names[e] not in _ARTICLE)
    lines, skipped = [], 0
    for element, text, tags, linked in page.lines:
        if dropped[element]:
            skipped += tags
        else:
            lines.append((element, text, tags + skipped, linked))
            skipped = 0
    return lines


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by single spaces; empty if there is none."""
    page = _PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = _article_lines(page)
    if not lines:
        return ""
    content = content_clusters(np.array([(len(text) - min(linked, len(text))) / (1 + tags) for _, text, tags, linked in lines]))
    held = [0] * len(page.parents)
    for (element, text, _, _), chosen in zip(lines, content, strict=True):
        held[element] += len(text) * bool(chosen)
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    # Elements with most of the content lie within each other; the innermost comes last.
    root = max(i for i, n in enumerate(held) if n >= SHARE * held[0] and (i == 0 or page.names[i] not in _INLINE))
    within = [root]
    while within[-1] > 0:
        within.append(page.parents[within[-1]])
    heading = next((e for e, *_ in lines if page.names[e] == "h1"), None)
    articles = [e for e in within if page.names[e] in _ARTICLE]
    if articles:
        root = next((e for e in reversed(articles) if page.names[e] == "article"), articles[-1])
    else:
        blocks = [e for e in within if page.names[e] in ("div", "section", "td", "body", "html")]
        around = set()
        while heading is not None and heading > 0:
            heading = page.parents[heading]
            around.add(heading)
        root = next((e for e in blocks if not around or e in around), 0)
    inside = [False] * len(page.parents)
    inside[root] = True
    for element in range(root + 1, len(inside)):
        inside[element] = inside[page.parents[element]]
    chosen = [k for k, (element, *_) in enumerate(lines) if inside[element]]
    if not articles:
        # Lists of links around the content are menus; those within it belong to it.
        first, final = np.flatnonzero(content)[[0, -1]]
        chosen = [k for k in chosen if first <= k <= final or page.names[lines[k][0]] != "li" or lines[k][3] < len(lines[k][1])]
    return " ".join(lines[k][1] for k in chosen)


def article_text(html: Column) -> Column:
    """The main text of a column of pages; null and empty pages have an empty one."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(html.cast("string"))
