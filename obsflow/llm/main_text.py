"""Main text of web pages by scoring the element tree.

Every paragraph gives points for its length and commas to the elements around
it, fewer the further out they are.  A container's score is discounted by the
share of its text that lies in links.  The best container is kept, with what
stands beside it and scores well itself, is a heading or quote, or holds few links.
Every step takes time in proportion to the page, however deeply it is nested.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.ragged import slices
from obsflow.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
DROPPED = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "button", "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Beside an article: kept even if they are mostly links.
ARTICLE_PARTS = {"p", *HEADINGS, "blockquote", "pre", "figure"}
# An element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Whole names and roles of elements that hold no part of an article: "main-menu" and
# "share-buttons", but neither "share-price" nor "has-sidebar".
ASIDE_WORDS = r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|share|sharing|social|related|recommended|complementary|contentinfo|search"
PLACE_WORDS = r"area|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|left|links?|lists?|panel|posts?|articles?|right|section|slot|thread|top|bottom|unit|widget|wrap|wrapper|\d+"
NAMES = re.compile(rf"(?!(?:has|with|no|without)[_-])(?:[^\W_]+[_-]+)*?(?:(?P<comments>comments?|respond|disqus)|(?P<header>header)|(?P<aside>{ASIDE_WORDS}))(?:[_-]+(?:{PLACE_WORDS}))*", re.I)

PROSE = 50
HEADINGS_ONLY, NOTHING = 1, 2


@lru_cache(maxsize=10_000)
def role_of(names: str) -> str:
    """What class names, id and role say of an element: comments, header, aside or nothing."""
    found = {m.lastgroup for name in names.split() if (m := NAMES.fullmatch(name))}
    return next((x for x in ("comments", "aside", "header") if x in found), "")


class Element:
    """An element and what its place in the page means for its text.

    ``article`` is the nearest article or main element around it, ``block`` the
    nearest that isn't inline, ``silent`` what of its text is left out, and
    ``out`` tells that the whole element is left out of the article.
    """

    __slots__ = ("tag", "parent", "parts", "silent", "article", "block", "linked", "role", "out", "inside_out", "letters", "plain", "size", "links", "points", "peak")

    def __init__(self, tag: str, parent: Element | None, role: str = "", silent: int = 0):
        self.tag, self.parent, self.role, self.silent = tag, parent, role, silent
        self.parts: list[Element | str] = []
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.block = parent.block if parent and tag in INLINE else self
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.out = role in ("comments", "aside")
        self.points = 0.0

    def worth(self) -> float:
        """Points, discounted by the share of the text in links."""
        return self.points * (1 - self.links / max(self.size, 1))


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, closing what the markup leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.handle_data("\n" if tag in ("br", "hr") else "")
            return
        if tag not in INLINE:
            self._close({"p"} | CLOSES.get(tag, set()))
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        role = role_of(names) if names and tag not in ("html", "body", "main") else ""
        if tag == "article" and role != "comments":
            role = ""
        elif tag == "form" and not role:
            role = "aside"
        silent = self.at.silent
        if "header" in (tag, role) and self.at.article:
            silent = max(silent, HEADINGS_ONLY)  # an article's own header holds its title
        elif tag in DROPPED or role == "header" or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs):
            silent = NOTHING
        elif tag in HEADINGS and silent == HEADINGS_ONLY:
            silent = 0
        element = Element(tag, self.at, role, silent)
        self.elements.append(element)
        self.at.parts.append(element)
        self.at = element
        self.open[tag] += 1

    def _end(self, element: Element) -> None:
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: set[str]) -> None:
        """Close the innermost open element of these tags, if only inline ones lie inside it."""
        if not any(self.open[t] for t in tags):
            return
        x = self.at.block
        if x.parent and x.tag in tags:
            self._end(x)
            if x.tag == "p":
                self._close(tags - {"p"})

    def handle_endtag(self, tag):
        if self.open[tag]:
            x = self.at
            while x.tag != tag:
                x = x.parent
            self._end(x)

    def handle_data(self, data):
        if not self.at.silent:
            self.at.parts.append(data)


def measure(elements: list[Element]) -> None:
    """Letters of every element, in all and in links, without what is left out inside it.

    ``letters`` and ``plain`` are those of a block's own text, with and without links.

    ``elements`` has every parent before its children.
    """
    for x in elements:
        x.inside_out = x.out or bool(x.parent and x.parent.inside_out)
        x.size = x.links = x.letters = x.plain = 0
    for x in reversed(elements):
        own = sum(len(p.strip()) for p in x.parts if isinstance(p, str))
        x.size += own
        x.links += own * x.linked
        x.block.letters += own
        x.block.plain += own * (not x.linked)
        if x.parent and not x.out:
            x.parent.size += x.size
            x.parent.links += x.links


def keep_wrappers(elements: list[Element]) -> None:
    """Keep forms and named elements around the article itself.

    They are kept if the only articles lie inside them or, on a page without
    articles, if no paragraph lies outside and they hold most of the text.
    Comments are never kept.
    """
    measure(elements)
    if not any(x.out for x in elements):
        return
    articles = [x for x in elements if x.article is x and x.size]
    if any(not x.inside_out for x in articles):
        return
    around: set[Element] = set()
    for x in articles:
        chain = []
        while x and x not in around:
            chain.append(x)
            x = x.parent
        if not any(y.role == "comments" for y in chain):
            around.update(chain)
    if not around:
        if any(x.plain and (x.plain >= PROSE or x.tag in ("p", "h1")) and not x.inside_out for x in elements):
            return
        whole = sum(x.plain for x in elements)
        sizes = Counter()
        for x in reversed(elements):
            sizes[x] += x.plain
            sizes[x.parent] += sizes[x]
        around = {x for x in elements if 2 * sizes[x] > whole and x.role != "comments"}
    for x in around:
        x.out = False
    measure(elements)


def text_of(root: Element) -> str:
    """Text of an element, with single spaces for white space and between blocks."""
    strings, stack = [], [root]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            strings.append(x)
        elif x is root or not x.out:
            edge = [] if x.tag in INLINE else ["\n"]
            stack += [*edge, *reversed(x.parts), *edge]
    return " ".join("".join(strings).split())


def main_text(html: str) -> str:
    """The article of a page, or an empty string if it has none."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    keep_wrappers(builder.elements)
    elements = [x for x in builder.elements if not x.inside_out]
    commas: Counter[Element] = Counter()
    for x in elements:
        commas[x.block] += sum(p.count(",") for p in x.parts if isinstance(p, str))
    for block in elements:
        if block.letters:
            points = 1 + commas[block] + min(block.letters / 100, 3)
            outer, level = block.parent or block, 1
            while outer and level < 5:
                outer.points += points / max(1, 2 * (level - 1))
                outer, level = outer.parent, level + 1
    best = max(elements, key=Element.worth)
    if not best.size:
        return ""
    top = best = best.article or best
    least = max(3.0, best.worth() / 5)
    if best.article:
        while top.parent and top.parent.article is top.parent:
            top = top.parent
    elif best.parent and best.tag != "body":
        # The article reaches as far out as other containers that score well.
        for x in elements:
            x.peak = x.worth()
        for x in reversed(elements):
            if x.parent:
                x.parent.peak = max(x.parent.peak, x.peak)
        inner, outer = best, best.parent
        top = outer
        while outer:
            if any(isinstance(x, Element) and x is not inner and not x.out and x.peak >= least for x in outer.parts):
                top = outer
            inner, outer = outer, outer.parent
    inner = best
    while inner is not top:
        for x in inner.parent.parts:
            if isinstance(x, Element) and x is not inner and not (x.tag in ARTICLE_PARTS or x.worth() >= least or 5 * x.links < x.size):
                x.out = True
        inner = inner.parent
    return text_of(top)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main text of every page's ``html``.

    Null or empty html gives an empty text.  Repeated rows and null ids are
    kept, other columns are ignored, and an empty table gives no rows.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "html")):
            texts = [main_text(h) for h in part.column("html").to_pylist()]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
