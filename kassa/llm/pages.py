"""Extracting the main text of web pages.

A page is read as one sequence of words and tags.  Words score positive and tags
negative, and the stretch with the greatest sum is the main text: tags are rare
within an article and dense around it.  One pass over the page finds it.

How much a tag costs is learnt from pages that mark their own main text with an
``article`` or ``main`` element: a tag that hardly ever stands inside one costs
many words.  Such pages also tell which classes never hold main text.  Elements
of these classes, menus, forms, adverts, comments and the like count for nothing,
neither their words nor their tags, as they may be long and stand anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import per_text, with_fields

#: About how many pages the weights are learnt from.
SAMPLE_PAGES = 2000
#: Words that a tag costs for each factor of e by which main text lacks it.
TAG_WORDS = 8
#: Words that any tag costs.  It is so little that short lines keep their words.
LEAST_COST = 0.01
#: Tags and classes seen less often have no weight of their own.
LEAST_SEEN = 5

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
                 |<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*+)>""", re.S | re.X)
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?![\w-])
                       (?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I | re.X)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

#: Elements whose content is text, not markup; it is never main text.
RAW = {"script", "style", "title", "textarea", "xmp"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand on lines of their own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre",
          "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that an element of the same kind closes, and those that keep them open.
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"},
         "option": {"select", "datalist"}}
MAIN = {"article", "main"}
#: Elements that never hold main text.
ASIDE = {"nav", "aside", "footer", "head", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "select",
         "button", "menu", "dialog", "audio", "video", "map", "datalist", "search"}
#: Parts of classes, ids and roles of elements beside the main text.
CUES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
        "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal",
        "newsletter", "subscribe", "subscription", "signup", "login", "comment", "comments", "disqus", "respond",
        "replies", "sidebar", "widget", "widgets", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs",
        "pagination", "pager", "footer", "masthead", "share", "sharing", "social", "related", "recommended", "toolbar",
        "contentinfo", "complementary", "search", "dialog"}
#: Before a cue, these tell that an element only lies beside it or lacks it.
BESIDE = {"has", "with", "no", "without"}


class Aside:
    """An element beside the main text, within another one or None.  A ``soft``
    one turns out to be a mere frame if the page's headline lies in it."""

    def __init__(self, outer: Aside | None, soft: bool):
        self.outer, self.soft, self.counts = outer, soft, True

    def holds(self) -> bool:
        return self.counts or (self.outer is not None and self.outer.holds())


class Item(NamedTuple):
    """A tag (its name, with a slash if it closes) or a piece of text."""

    tag: str
    text: str = ""
    aside: Aside | None = None
    classes: tuple[str, ...] = ()

    def counts(self) -> bool:
        return not (self.aside and self.aside.holds())


class Open(NamedTuple):
    name: str
    aside: Aside | None
    classes: tuple[str, ...]
    at: int


def _attributes(text: str) -> tuple[list[str], bool, bool]:
    """Classes and ids, whether one is a cue, and whether the element is hidden."""
    names, cue, hidden = [], False, False
    for found in ATTRIBUTE.finditer(text):
        name, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if name == "style":
            hidden |= bool(HIDDEN.search(value))
        elif name.endswith("hidden"):
            hidden |= name == "hidden" or value.lower() == "true"
        else:
            for label in value.lower().split():
                names.append(label)
                parts = re.split(r"[^a-z]+", label)
                cue |= not CUES.isdisjoint(parts) and BESIDE.isdisjoint(parts)
    return names, cue, hidden


def read_page(html: str, outside: frozenset[str] = frozenset()) -> tuple[list[Item], list[tuple[int, int]]]:
    """The page's words and tags, and where its main elements start and end.

    ``outside`` names further classes of elements beside the main text.
    """
    items: list[Item] = []
    mains: list[tuple[int, int]] = []
    stack = [Open("", None, (), 0)]
    at, end = 0, html.rfind(">") + 1

    def close(depth: int) -> None:
        while len(stack) > depth:
            gone = stack.pop()
            if gone.name in MAIN and not gone.aside:
                mains.append((gone.at, len(items)))

    def add_text(start: int, stop: int) -> None:
        if start < stop:
            items.append(Item("", html[start:stop], stack[-1].aside, stack[-1].classes))

    while at < end and (tag := TAG.search(html, at, end)):
        add_text(at, tag.start())
        at = tag.end()
        if not tag[2]:
            at = len(html) if tag[0].startswith("<!--") and not tag[0].endswith("-->") else at
            continue
        name = tag[2].lower()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), None)
            ended = stack[depth or -1].aside
            if depth:
                close(depth)
            items.append(Item("/" + name, aside=ended))
            continue
        if name in RAW:
            over = re.compile(f"</{name}(?![^\\s/>])[^>]*>", re.I).search(html, at)
            at = over.end() if over else len(html)
            continue
        # What HTML closes by itself: the head, a paragraph, a list item or a cell.
        if stack[-1].name == "head" and name not in VOID | ASIDE:
            close(len(stack) - 1)
        if name in BLOCKS:
            depth = len(stack) - 1
            while depth and stack[depth].name not in BLOCKS:
                depth -= 1
            if stack[depth].name == "p":
                close(depth)
        if name in ITEMS:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in ITEMS[name]:
                    break
                if stack[depth].name == name or {stack[depth].name, name} in ({"dt", "dd"}, {"td", "th"}):
                    close(depth)
                    break
        if name in VOID:
            items.append(Item(name, aside=stack[-1].aside))
            continue
        outer, classes = stack[-1].aside, stack[-1].classes
        names, cue, hidden = _attributes(tag[3]) if tag[3].strip() else ([], False, False)
        cue |= not outside.isdisjoint(names)
        within = any(e.name in MAIN for e in stack)
        if name in ("html", "body"):
            cue = hidden = False
        elif name in ("main", "h1") and not cue and not mains and not within:
            frame = outer
            while frame:
                frame.counts &= not frame.soft
                frame = frame.outer
            outer = outer if outer and outer.holds() else None
        if name in ASIDE or hidden or (name == "header" and not within):
            outer = Aside(outer, soft=False)
        elif cue or name == "form":
            outer = Aside(outer, soft=True)
        items.append(Item(name, aside=outer))
        stack.append(Open(name, outer, (*classes, *names), len(items)))
    add_text(at, len(html))
    close(1)
    return items, mains


def score(item: Item, costs: dict[str, float]) -> float:
    """Words for a text, minus the words that a tag costs."""
    if not item.counts():
        return 0.0
    return -costs.get(item.tag, LEAST_COST) if item.tag else len(item.text.split())


def main_region(items: list[Item], costs: dict[str, float]) -> tuple[int, int]:
    """The first stretch of items with the greatest sum of scores."""
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, item in enumerate(items):
        total += score(item, costs)
        if total > best:
            best, region = total, (start, i + 1)
        elif total <= 0:
            total, start = 0.0, i + 1
    return region


def region_text(items: list[Item]) -> str:
    """The text of the items, a line per block."""
    lines, line = [], []
    for item in [*items, Item("p")]:
        if item.tag.lstrip("/") in BLOCKS:
            lines.append(" ".join("".join(line).split()))
            line = []
        elif item.tag == "br":
            line.append(" ")
        elif item.text and item.counts():
            line.append(unescape(item.text))
    return "\n".join(filter(None, lines))


def _evidence(html: str | None) -> tuple:
    """For a page with one main element, how often each tag and how many words
    of each class stand in and outside of it."""
    items, mains = read_page(html or "")
    if len(mains) != 1:
        return ([],)
    inside, outside = Counter(), Counter()
    for i, item in enumerate(items):
        count = inside if mains[0][0] <= i < mains[0][1] else outside
        if item.tag:
            count[item.tag] += item.counts()
        else:
            count.update({f".{c}": len(item.text.split()) for c in set(item.classes)})
    return ([(k, inside[k], outside[k]) for k in inside | outside],)


def learn_weights(pages: DataFrame, sample: int = SAMPLE_PAGES) -> tuple[dict[str, float], frozenset[str]]:
    """The cost of each tag in words, and the classes without main text, from
    about ``sample`` pages chosen by a hash of their address and text."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    share = sample / max(1, marked.count())
    chosen = marked.where(F.pmod(F.xxhash64("page_id", "url", F.length("html")), F.lit(1 << 20)) < share * (1 << 20))
    seen = per_text("seen array<struct<key: string, inside: long, outside: long>>", lambda: _evidence)
    sums = (chosen.select(F.inline(seen(F.col("html"))["seen"])).groupBy("key")
            .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"), F.count("*").alias("pages"))
            .where(F.col("pages") >= LEAST_SEEN).collect())
    costs = {r["key"]: LEAST_COST + TAG_WORDS * log((r["inside"] + r["outside"] + 0.01) / (r["inside"] + 0.01))
             for r in sums if not r["key"].startswith(".")}
    return costs, frozenset(r["key"][1:] for r in sums if r["key"].startswith(".") and not r["inside"])


def extract_main_text(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) plus ``text``: the main text,
    a line per block, with white space inside a block as one space.

    A page without main text, a null and an empty page have an empty text.
    Repeated pages are read each by itself.  Of equally good stretches the first
    counts.  An input column ``text`` is replaced.
    """
    costs, outside = learn_weights(pages, sample)

    def start():
        def extract(html: str | None) -> tuple[str]:
            items, _ = read_page(html or "", outside)
            first, last = main_region(items, costs)
            return (region_text(items[first:last]),)
        return extract

    return with_fields(pages, per_text("text string", start)(F.col("html")), ["text"])
