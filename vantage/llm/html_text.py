"""Main text of web pages by composite text density.

Every element gets its characters per tag, adjusted for the share of link text.
The element whose children have the largest sum of densities holds the main
text.  Text beside it belongs to it, too, except for containers that are less
dense than every element on its path to the body: lists of links, and small ones
without a heading, such as the name of the site.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
BOILERPLATE = frozenset(
    "head title script style noscript template nav header footer aside label button select textarea iframe object svg canvas "
    "menu dialog".split()
)
#: The same by role, or by a word of the class or id unless the element encloses the main text.
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "header masthead cookie cookies consent notice banner popup modal newsletter subscribe share social related comment "
    "comments reply replies respond disqus".split()
)
#: A class or id of these words only is never that of an element around the main text without ``article`` or ``main``.
OTHER_VOICES = frozenset("cookie cookies consent notice comment comments reply replies respond disqus".split())
WORDS = re.compile(r"[a-z]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A line such as "(c) 2020" outside the main text.
COPYRIGHT = re.compile(r"\s*(©|\(c\)|copyright\b)", re.IGNORECASE)
#: An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
#: A new one of these ends an open one of the same list.
ENDS_SIBLING = {
    **dict.fromkeys(("li",), ("li",)),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("tr", "td", "th"),
    "option": ("option",),
}
CONTAINERS = frozenset(
    "body div table ul ol dl section article main nav header footer aside form menu dialog button select template object".split()
)
#: An open head ends where anything else begins.
HEAD_CONTENT = frozenset("base link meta title style script noscript template".split())


class Element:
    """A node of the page with the sums that its density needs."""

    __slots__ = ("tag", "parent", "skipped", "names", "size", "headed", "prose", "parts", "characters", "tags", "link_characters", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False, names: str = ""):
        self.tag, self.parent, self.skipped, self.names = tag, parent, skipped, names
        self.size = 0
        self.headed = tag in HEADINGS
        self.prose = self.headed or tag == "p"
        self.parts: list[str | Element] = []
        self.characters = self.tags = self.link_characters = self.link_tags = 0
        self.density = self.total = 0.0


class PageParser(HTMLParser):
    """Builds the tree of a page's elements and marks those that are boilerplate by tag or role, with all below them.

    ``names`` keeps the class and id of an element where they have a boilerplate word, and marks every form.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("body", None)
        self.order = [self.root]

    def _leave(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        node = self.here
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                self.here = node.parent
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.here.tag == "head" and tag not in HEAD_CONTENT:
            self.here = self.here.parent
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._leave(("p",), CONTAINERS)
        if tag in ENDS_SIBLING:
            self._leave(ENDS_SIBLING[tag], CONTAINERS)
        skipped = self.here.skipped or self.skips(tag, attrs)
        names = "" if skipped else self.suspect_names(attrs)
        node = Element(tag, self.here, skipped, names or "form" * (tag == "form"))
        self.here.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.here = node

    @staticmethod
    def skips(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in BOILERPLATE:
            return True
        if tag in ("article", "main"):
            return False
        return any(name == "hidden" or name == "role" and value in BOILERPLATE_ROLES for name, value in attrs)

    @staticmethod
    def suspect_names(attrs: list[tuple[str, str | None]]) -> str:
        names = " ".join(value.lower() for name, value in attrs if value and (name == "class" or name == "id"))
        return "" if not names or BOILERPLATE_WORDS.isdisjoint(WORDS.findall(names)) else names

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        node = self.here
        while node.parent is not None and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return
            node = node.parent
        if node.parent is not None:
            self.here = node.parent

    def handle_data(self, data: str) -> None:
        if self.here.tag == "head" and data.strip():
            self.here = self.here.parent
        self.here.parts.append(data)


def without_boilerplate(order: list[Element]) -> list[Element]:
    """The elements that are not skipped, after a decision on those with a boilerplate word in their class or id.

    The largest ``article`` or ``main`` is never skipped with an element around
    it, nor is an element that has most of its text, or of the page's where there
    is none.  Some servers put the whole page into a form; one without paragraphs
    and headings is only a form.
    """
    order = [n for n in order if not n.skipped]
    for node in reversed(order):
        node.size += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.parent is not None:
            node.parent.size += node.size
            node.parent.headed |= node.headed
            node.parent.prose |= node.prose
    marked = [n for n in order if n.size and n.tag in ("article", "main") and not n.names]
    marked = marked or [n for n in order if n.size and n.tag in ("article", "main")]
    core = max(marked, key=lambda n: n.size, default=order[0])
    around, node = {id(core)}, core
    while node.parent is not None:
        node = node.parent
        around.add(id(node))
    inside = {id(core)}
    for node in order:
        if id(node.parent) in inside:
            inside.add(id(node))
        if node.parent is not None and node.parent.skipped:
            node.skipped = True
        elif node.names and node.tag not in ("article", "main") and id(node) not in around:
            other = any(OTHER_VOICES.issuperset(WORDS.findall(name)) for name in node.names.split())
            other |= node.tag == "form" and not node.prose
            node.skipped = other or id(node) not in inside or 2 * node.size <= core.size
    return [n for n in order if not n.skipped]


def measure(order: list[Element]) -> None:
    """Set every element's density and the sum of its children's; ``order`` lists parents first."""
    for node in reversed(order):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.characters += own
        if node.tag == "a":
            node.link_characters, node.link_tags = node.characters, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.characters += node.characters
            up.tags += node.tags + 1
            up.link_characters += node.link_characters
            up.link_tags += node.link_tags
    body = order[0]
    linked = body.link_characters / max(body.characters, 1)
    for node in order:
        c, t, lc, lt = node.characters, max(node.tags, 1), node.link_characters, max(node.link_tags, 1)
        if c:
            base = math.log(c / max(c - lc, 1) * lc + linked * c + math.e)
            node.density = c / t * math.log(c / max(lc, 1) * t / lt + 1) / math.log(base + 1)
        if node.parent is not None:
            node.parent.total += node.density


def main_element(order: list[Element]) -> Element:
    """The element that holds the main text; what does not belong to that text is marked as skipped."""
    measure(order)
    best = max(order, key=lambda n: n.total)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.tag in ("article", "main"):
            return node
    threshold = min(n.density for n in path)
    above, inside = set(map(id, path[1:])), set(map(id, path))
    for node in order:
        if id(node.parent) in above and id(node) not in inside and node.tag in CONTAINERS:
            between = node.characters - node.link_characters
            links = node.link_tags > 1 and between <= 3 * node.link_tags  # only separators besides
            small = not node.headed and 10 * between < best.characters
            owner = not node.headed and 2 * node.characters < best.characters and COPYRIGHT.match(text_of(node))
            node.skipped = (links or small) and node.density < threshold or bool(owner)
    return order[0]


def headline(header: Element) -> str:
    """The text of the headings below an element."""
    out: list[str] = []
    stack: list[tuple[str | Element, bool]] = [(header, False)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, Element):
            inside |= part.tag in HEADINGS
            out.append("" if part.tag in INLINE else " ")
            stack.extend((p, inside) for p in reversed(part.parts))
        elif inside:
            out.append(part)
    return "".join(out)


def text_of(node: Element) -> str:
    """The text below an element, with a space wherever a block begins or ends.

    Of the header of an ``article`` or ``main`` only the headings are taken.
    """
    out: list[str] = []
    stack: list[str | Element] = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.skipped:
            if part.tag == "header" and part.parent.tag in ("article", "main"):
                out.append(f" {headline(part)} ")
        elif part.tag in INLINE:
            stack.extend(reversed(part.parts))
        else:
            out.append(" ")
            stack.append(" ")
            stack.extend(reversed(part.parts))
    return "".join(out)


def main_text(html: str | None) -> str:
    """The main text of one page, its white space reduced to single spaces; empty if it has none."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return " ".join(text_of(main_element(without_boilerplate(parser.order))).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    A null or empty page, or one of boilerplate only, has the empty text.
    Unclosed and misplaced tags are read as browsers do in the common cases.
    Repeated rows keep a text each; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    rows = rows.mapInArrow(extract, "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.length("text"))
