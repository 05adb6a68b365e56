"""Main text of web pages: the article without menus, adverts, forms, comments and other page furniture."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead title tr ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
FURNITURE = set(
    "aside audio button canvas dialog footer form head iframe menu nav noembed noframes noscript object script select style svg template textarea title video".split())
IN_HEAD = set("base link meta noscript script style template title".split())
#: Elements whose end tag may be missing: the next one of the same kind ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids of page furniture.
NAMES = re.compile(
    "ad|ads|adv|adverts?|advertisements?|advertising|adsense|adbox|adslot|adunit|sponsor|sponsored|promo|promos|promotion|banner|"
    "nav|navbar|navigation|navigator|menu|menus|submenu|breadcrumb|breadcrumbs|pager|pagination|paging|toolbar|"
    "sidebar|sidebars|aside|widget|widgets|rail|footer|foot|copyright|colophon|header|masthead|topbar|"
    "notice|notices|notification|cookie|cookies|consent|gdpr|alert|disclaimer|popup|modal|overlay|paywall|"
    "comment|comments|commentlist|respond|reply|replies|disqus|discussion|"
    "newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|recommendations")
HEADER_NAMES = {"header", "masthead"}
NOT_OWN_NAME = re.compile("(no|not|has|have|with|without|is|type|status)[-_]")


class Element:
    """An open or closed element: its parent, and whether it is page furniture itself."""

    __slots__ = ("furniture", "parent", "tag")

    def __init__(self, tag: str, parent: Element | None, furniture: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture

    def chain(self) -> Iterator[Element]:
        element: Element | None = self
        while element:
            yield element
            element = element.parent


class PageLines(HTMLParser):
    """Turns parser events into lines, one for each block of text: (text, tags, letters in links, element, is heading)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, Element, bool]] = []
        self.stack, self.open = [Element("", None)], defaultdict(int)
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.muted = 0  # open furniture inside a line, such as scripts and buttons

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the parser would count here, are not needed."""
        return j

    def end_line(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            top = self.stack[-1]
            heading = top.tag in HEADINGS or any(e.tag in HEADINGS for e in self.stack[-4:])
            self.lines.append((text, self.tags, self.linked, top, heading))
        self.text, self.tags, self.linked = [], 0, 0

    def close_to(self, at: int) -> None:
        while len(self.stack) > at:
            element = self.stack.pop()
            self.open[element.tag] -= 1
            self.muted -= element.furniture and element.tag not in BLOCKS

    def end_open(self, kinds: set[str], within: set[str]) -> None:
        """Ends the innermost open element of ``kinds``, unless one of ``within`` lies inside it."""
        if any(self.open[k] for k in kinds):
            for at in range(len(self.stack) - 1, 0, -1):
                if self.stack[at].tag in kinds:
                    return self.close_to(at)
                if self.stack[at].tag in within:
                    return None
        return None

    def is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE:
            return True
        inside_article = self.open["article"] or self.open["main"]
        if tag == "header":
            return not inside_article
        whole = tag in ("html", "body", "main", "article")
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in ROLES or name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
            if name in ("class", "id") and value:
                for own in re.sub("([a-z])([A-Z])", r"\1-\2", value).lower().split():
                    words = [own] if whole else [] if NOT_OWN_NAME.match(own) else re.split("[^a-z]+", own)
                    if any(NAMES.fullmatch(w) and not (w in HEADER_NAMES and inside_article) for w in words):
                        return tag not in ("html", "body", "main")
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open["head"] and tag not in IN_HEAD:
            self.end_open({"head"}, set())
        if tag in BLOCKS:
            self.end_line()
            if self.open["p"]:
                self.end_open({"p"}, {"button", "td", "th"})
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in ENDED_BY:
            self.end_open(ENDED_BY[tag], {"ul", "ol", "dl", "table", "select"})
        self.tags += 1
        if tag in VOID:
            return
        if tag in ("article", "main", "h1"):  # some pages are one large form
            for element in self.stack:
                if element.tag == "form":
                    element.furniture = False
        furniture = self.is_furniture(tag, attrs)
        self.muted += furniture and tag not in BLOCKS
        self.stack.append(Element(tag, self.stack[-1], furniture))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if self.open[tag]:
            at = len(self.stack) - 1
            while self.stack[at].tag != tag:
                at -= 1
            self.close_to(at)

    def handle_data(self, data: str) -> None:
        if self.muted:
            return
        self.text.append(data)
        if self.open["a"]:
            self.linked += len(data.strip())


def completed(html: str) -> str:
    """``html`` without a tag cut off at its end; comments that never end count as empty."""
    last = html.rfind("-->") + 1
    html = html[:last] + html[last:].replace("<!--", "<!---->")
    last = html.rfind(">") + 1
    cut = re.compile("<[A-Za-z/!?]").search(html, last)
    return html[: cut.start()] if cut else html


#: A Gaussian window over a line and two on either side.
WINDOW = np.exp(-0.5 * np.arange(-2, 3) ** 2) / np.exp(-0.5 * np.arange(-2, 3) ** 2).sum()


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """``ratios`` under a Gaussian window; beyond the ends the outer values go on."""
    return np.convolve(np.concatenate([ratios[:1], ratios[:1], ratios, ratios[-1:], ratios[-1:]]), WINDOW, mode="valid")


def region(weights: dict[Element, float], share: float) -> Element:
    """The innermost element that holds at least ``share`` of the weight that each element above it holds.

    ``weights`` gives the text directly in each element. An article or main element ends the search,
    so none of its sections is lost.
    """
    total: dict[Element, float] = defaultdict(float)
    below: dict[Element, set[Element]] = defaultdict(set)
    for element, weight in weights.items():
        inner = None
        for outer in element.chain():
            total[outer] += weight
            if inner:
                below[outer].add(inner)
            inner = outer
    at = inner
    while below[at]:
        inner = max(below[at], key=lambda e: total[e])
        if total[inner] < share * total[at] or inner.tag == "p" or inner.tag in HEADINGS or inner.tag not in BLOCKS | {"td", "th"}:
            break
        at = inner
        if at.tag in ("article", "main") and not any(e.tag == "article" for e in below[at]):
            break
    return at


def main_text(html: str, share: float = 0.7) -> str:
    """The text of a page's article, one line for each block in page order; empty if there is none.

    Every line has a ratio of text to tags. Smoothed with a Gaussian and cut at its standard
    deviation, it clusters the lines into text and markup. The region that holds the clustered text is the article,
    and all its lines count, short ones too. Only named page furniture and lists of links in it are left out.
    """
    page = PageLines()
    page.feed(completed(html))
    page.close()
    page.end_line()
    known: dict[Element, bool] = {}

    def furniture(element: Element) -> bool:
        path = []
        for e in element.chain():
            if e in known:
                break
            path.append(e)
        for e in reversed(path):
            known[e] = e.furniture or (e.parent is not None and known[e.parent])
        return known[element]

    if not page.lines:
        return ""
    own = np.array([not furniture(line[3]) for line in page.lines])
    ratios = smoothed(np.array([len(text) / max(tags, 1) for text, tags, *_ in page.lines]) * own)
    weights: dict[Element, float] = defaultdict(float)
    chosen = own & (ratios >= ratios.std())
    for k in np.flatnonzero(chosen if chosen.any() else own):
        weights[page.lines[k][3]] += len(page.lines[k][0])
    if not weights:
        return ""
    inside, outer = region(weights, share), set()
    outer.update(inside.parent.chain() if inside.parent else ())
    links: dict[Element, list[int]] = defaultdict(lambda: [0, 0, 0])
    kept, started = [], False
    for k in np.flatnonzero(own):
        text, _, linked, element, heading = page.lines[k]
        within = any(e is inside for e in element.chain())
        started |= within
        title = heading and not started and element.parent in outer
        if within or title:
            group = next((e for e in element.chain() if e.tag in ("ul", "ol", "table", "div", "section") or e is inside), inside)
            found = links[group]
            found[0] += len(text)
            found[1] += linked
            found[2] += not chosen[k]
            kept.append((text, group))
    is_list = {g: g is not inside and 5 * linked > 4 * size and under > 1 for g, (size, linked, under) in links.items()}
    return "\n".join(text for text, group in kept if not is_list[group])


def page_text(html: Column) -> Column:
    """``main_text`` of a column of pages; null and empty pages give an empty text."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) if page else "" for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)
