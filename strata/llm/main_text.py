"""Extract the main text of web pages by smoothed text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one per block element, and notes
which lines each element spans. A line's text-to-tag ratio tells prose from link lists; ratios are
smoothed over neighbouring lines and split into two clusters by a threshold. The content region grows
from the innermost element that holds nearly all text of the high cluster to the article around it,
and every line in it is kept, however short. Elements that are never content (menus, footers, scripts
and the like) are left out as they are read; forms, and elements only named like adverts, sidebars or
reader comments, are left out unless they hold most of the article.

All steps take time in proportion to the page's length, however deep or broken its markup.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that hold no article text: those that are blocks, and those that may stand inside a sentence.
NEVER_BLOCKS = frozenset("aside dialog footer head header menu nav".split())
NEVER_INSIDE = frozenset(
    "audio button canvas datalist embed iframe input math noscript object script select style svg template textarea title video".split()
)
FORMS = frozenset(("form", "fieldset"))
# Words in class, id or role that mark an element as page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form header menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Open elements that end where a block begins, and those that end where a block of the given kind begins.
_ANY_ENDS = frozenset(("p", "head"))
_CELLS = frozenset(("p", "td", "th"))
_ENDS = {
    "li": frozenset(("p", "li")),
    **dict.fromkeys(("dt", "dd"), frozenset(("p", "dt", "dd"))),
    **dict.fromkeys(("td", "th"), _CELLS),
    "tr": _CELLS | {"tr"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), _CELLS | {"tr", "thead", "tbody", "tfoot"}),
}
_WORDS = re.compile(r"[a-z]+")
# Names like no-sidebar tell what an element has, not what it is.
_STATE = re.compile(r"(?<!\S)(?:no|has|with|without|hide|show)[-_]\S*")
_COMMENTS = re.compile(r"(?<!\S)(?:comment|disqus)")
_SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class _Element:
    """An element, the lines from ``first`` to before ``last`` in it, and what its name says of it."""

    tag: str
    parent: int
    first: int
    last: int = -1
    furniture: bool = False
    comments: bool = False


@dataclass(slots=True)
class _Open:
    """An open tag: its element (for inline tags the one around it) and the place of the nearest open block."""

    tag: str
    element: int
    block: int
    hidden: bool
    link: bool = False
    named: bool = False


class _Page(HTMLParser):
    """Collects the page's lines with their tag counts and owners, and its block elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tag_counts: list[int] = []
        self.owners: list[int] = []
        self.menus: list[bool] = []
        self.elements = [_Element("", 0, 0)]
        self.open = [_Open("", 0, 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.hidden = self.links = self.named = 0
        self.parts: list[str] = []
        self.tags = self.linked = self.plain = 0

    def flush(self) -> None:
        """End the current line. One made up of inline furniture, such as share links, is left out."""
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text and self.plain:
            self.texts.append(text)
            self.tag_counts.append(max(1, self.tags))
            self.owners.append(self.open[-1].element)
            self.menus.append(2 * self.linked > len(text))
            self.tags = 0
        self.parts = []
        self.linked = self.plain = 0

    def close_from(self, place: int) -> None:
        """Close the open tags from ``place`` on."""
        for at in range(len(self.open) - 1, place - 1, -1):
            ended = self.open[at]
            if ended.block == at:
                self.flush()
                self.elements[ended.element].last = len(self.texts)
            self.places[ended.tag].pop()
            self.hidden -= ended.hidden
            self.links -= ended.link
            self.named -= ended.named
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        inside = tag in INLINE or tag in NEVER_INSIDE
        if not inside:
            ends = _ENDS.get(tag, _ANY_ENDS)
            while self.open[self.open[-1].block].tag in ends:
                self.close_from(self.open[-1].block)
            self.flush()
        elif tag in ("br", "img") and not self.hidden:
            self.parts.append(" ")
        if tag in VOID:
            return
        name = _furniture_name(tag, attrs)
        around, place = self.open[-1], len(self.open)
        hidden = tag in NEVER_INSIDE or tag in NEVER_BLOCKS or _is_hidden(tag, attrs)
        if inside:
            link = tag == "a" and any(key == "href" for key, _ in attrs)
            opened = _Open(tag, around.element, around.block, hidden, link, bool(name))
        else:
            self.elements.append(_Element(tag, around.element, len(self.texts), -1, bool(name) or tag in FORMS, _COMMENTS.search(name) is not None))
            opened = _Open(tag, len(self.elements) - 1, place, hidden)
        self.open.append(opened)
        self.places[tag].append(place)
        self.hidden += opened.hidden
        self.links += opened.link
        self.named += opened.named

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        places = self.places[tag]
        # An inline end tag doesn't reach beyond its block.
        if places and (places[-1] > self.open[-1].block or tag not in INLINE and tag not in NEVER_INSIDE):
            self.close_from(places[-1])
        elif tag not in INLINE:
            self.flush()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            size = len(data.strip())
            self.linked += size if self.links else 0
            self.plain += 0 if self.named else size


def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag not in ("html", "body", "main", "article") and any(name in ("hidden", "aria-hidden") and value != "false" for name, value in attrs)


def _furniture_name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """The class, id or role that names an element as page furniture, or an empty string."""
    if tag not in ("html", "body", "main", "article"):
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                value = _STATE.sub("", value.lower())
                if not FURNITURE.isdisjoint(_WORDS.findall(value)):
                    return value
    return ""


class _Spans:
    """Elements' sums over the lines they span."""

    def __init__(self, page: _Page, values: np.ndarray) -> None:
        self.elements, self.before = page.elements, np.concatenate([[0], np.cumsum(values)])

    def __getitem__(self, n: int) -> float:
        return self.before[self.elements[n].last] - self.before[self.elements[n].first]


def _outside(page: _Page, elements: list[_Element]) -> np.ndarray:
    """Which lines lie outside all of ``elements``."""
    depth = np.zeros(len(page.texts) + 1, np.int64)
    for e in elements:
        depth[e.first] += 1
        depth[e.last] -= 1
    return np.cumsum(depth)[:-1] == 0


def _dense_text(page: _Page, kept: np.ndarray, spread: float) -> np.ndarray:
    """Sizes of the ``kept`` lines with a high smoothed text-to-tag ratio; 0 for all others."""
    sizes = np.array([len(text) for text in page.texts], float)
    ratios = (sizes / np.array(page.tag_counts))[kept]
    reach = int(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    smooth = np.convolve(ratios, kernel)[reach : reach + len(ratios)] / weight
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        new = (smooth[high].mean() + (smooth[~high].mean() if (~high).any() else smooth.min())) / 2
        if abs(new - threshold) < 1e-9:
            break
        threshold = new
    dense = np.zeros(len(sizes))
    dense[np.flatnonzero(kept)[smooth >= threshold]] = sizes[kept][smooth >= threshold]
    return dense


def _without_furniture(page: _Page, spread: float) -> np.ndarray:
    """Which lines lie outside furniture: forms and elements named like it that don't hold most of the article.

    The article is the article or main element with the most text of the high cluster, or else the
    page. Reader comments can be longer than it and don't count.
    """
    kept = _outside(page, [e for e in page.elements if e.comments])
    suspects = [n for n, e in enumerate(page.elements) if e.furniture and not e.comments]
    if not kept.any():
        return ~kept
    if not suspects:
        return kept
    dense = _dense_text(page, kept, spread)
    held = _Spans(page, dense)
    articles = [(e.tag == "article", held[n], n) for n, e in enumerate(page.elements) if e.tag in ("article", "main") and held[n]]
    article = page.elements[max(articles, default=(False, 0, 0))[2]]
    dense[: article.first] = dense[article.last :] = 0
    inside = _Spans(page, dense)
    return kept & _outside(page, [page.elements[n] for n in suspects if 2 * inside[n] <= dense.sum()])


def _content_region(page: _Page, kept: np.ndarray, spread: float, share: float) -> int:
    """The element that holds the article: around the innermost one with at least ``share`` of the dense
    text, the article or main element, or else all up to the first menu."""
    dense = _dense_text(page, kept, spread)
    held, elements = _Spans(page, dense), page.elements
    # Elements are numbered as they begin, so of those with most of the text the last is the innermost.
    region = max(n for n in range(len(elements)) if held[n] >= share * dense.sum())
    # A region that is itself a text block belongs to the element around it, with its neighbours.
    owners = {owner for owner, on in zip(page.owners, kept) if on}
    while region in owners and region:
        region = elements[region].parent
    for tag in ("article", "main"):
        n = region
        while n and elements[n].tag != tag:
            n = elements[n].parent
        if n:
            return n
    menus = _Spans(page, np.array(page.menus) & kept)
    while region and menus[elements[region].parent] == menus[region]:
        region = elements[region].parent
    return region


def main_text(html: str | None, spread: float = 1.0, share: float = 0.9) -> str:
    """The article of one page: its blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one space. A page
    without text, an empty or a null one gives an empty string.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.close_from(1)
    page.flush()
    page.elements[0].last = len(page.texts)
    kept = _without_furniture(page, spread)
    if not kept.any():
        return ""
    region = page.elements[_content_region(page, kept, spread, share)]
    return "\n".join(text for text, on in zip(page.texts[region.first : region.last], kept[region.first : region.last]) if on)


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every page; repeated pages keep a row each, and an
    empty table gives an empty result."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})

    read = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    found = read.mapInPandas(scan, f"id {read.schema['id'].dataType.simpleString()}, url string, text string")
    return found.select(F.col("id").alias(id), F.col("url").alias(url), "text")
