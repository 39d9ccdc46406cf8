"""Main text of web pages: blocks judged by their words and links, then by their neighbours.

A page is cut into blocks at block-level tags.  The first pass calls a block good or bad by the part
it stands in, its length, its share of stop words and its share of linked text; short blocks without
clear signs stay open.  An article or main element lifts the label by one step, as pages also use
these elements for comments and teasers, or not at all.  The second pass gives open blocks the label
of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from trackloss.llm.quality import STOP_WORDS

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?][^>]*+>?|<[A-Za-z][^>]*+>", re.S)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"\bhidden(?=[\s/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Elements whose content is not text of the page.
SKIPPED = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "select", "object", "math", "head"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg", "select", "object", "math"}
#: Parts of a page that never belong to its article.
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CLOSED_BY_ITSELF = {"p", "li", "dd", "dt", "tr", "td", "th", "option"}
#: Words in class names, ids and roles that mark menus, notices, adverts and reader comments.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
         "notice", "menu", "nav", "navbar", "navigation", "sidebar", "footer", "comment", "comments", "respond", "replies", "share",
         "sharing", "social", "related", "newsletter", "subscribe", "breadcrumb", "breadcrumbs", "popup", "modal", "contentinfo",
         "complementary", "alert", "disclaimer", "widget", "pagination"}

#: A class name with one of these words tells how a page is laid out, not what the element is: with-sidebar, has-banner.
LAYOUT = {"has", "with", "without", "no", "is", "left", "right", "layout", "page"}

STOPS = frozenset(STOP_WORDS)
SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS, MANY_LINKS = 0.1, 0.2, 0.5

EXTRACTED = "page_id long, url string, text string, n_chars long"


@dataclass
class Element:
    """An open element, the one around it, and whether it is boilerplate by itself."""
    tag: str = ""
    around: Element | None = None
    boilerplate: bool = False
    in_main: bool = False
    closed: bool = False


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    element: Element = field(default_factory=Element)

    @property
    def in_main(self) -> bool:
        return self.element.in_main

    @property
    def excluded(self) -> bool:
        """Whether an element around it is boilerplate; one that is never closed ends where an article begins."""
        element = self.element
        while element is not None:
            if element.boilerplate and (element.closed or element.in_main or not self.in_main):
                return True
            element = element.around
        return False


def _is_marked(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main") or not attributes:
        return False
    names = [name for m in HINTS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    # Articles name their topics and settings: category-social.
    parts = [{name} if tag == "article" else set(re.split(r"[^a-z0-9]+", name)) for name in names]
    return any(p & MARKS and not p & LAYOUT for p in parts) or bool(HIDDEN.search(attributes))


def split_blocks(page: str) -> list[Block]:
    """Blocks with text in page order."""
    blocks, now = [], Block()
    open_elements = [now.element]  # the first one is the page itself
    links, at = 0, 0

    def end_block() -> None:
        nonlocal now
        if any(not p.isspace() for p in now.parts):
            blocks.append(now)
        now = Block(element=open_elements[-1])

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            now.parts.append(text)
            now.linked += len(text) if links else 0

    while match := TAG.search(page, at):
        add(page[at: match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            add(" ")
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in INLINE and not _is_marked(tag, match[3]) and (not closing or tag != open_elements[-1].tag):
            continue
        elif closing:
            if tag in (names := [e.tag for e in open_elements]):
                at_tag = len(names) - 1 - names[::-1].index(tag)
                for element in open_elements[at_tag:]:
                    element.closed = element is open_elements[at_tag] or element.tag in CLOSED_BY_ITSELF
                del open_elements[at_tag:]
            end_block()
            links = 0
        else:
            if open_elements[-1].tag in CLOSED_BY_ITSELF and open_elements[-1].tag in (tag, "p"):
                open_elements.pop().closed = True
            around = open_elements[-1]
            boilerplate = tag in BOILERPLATE or tag in SKIPPED or _is_marked(tag, match[3]) or (tag == "header" and not around.in_main)
            if tag not in VOID and tag not in ("html", "body", "head"):
                open_elements.append(Element(tag, around, boilerplate, around.in_main or tag in MAIN))
            end_block()
            links = 0
    add(page[at:])
    end_block()
    return blocks


def _stop_share(words: list[str]) -> float:
    return sum(w.strip(".,;:!?()\"'*#$%&") in STOPS for w in words) / max(len(words), 1)


def _first_label(text: str, block: Block, excluded: bool, known: bool) -> bool | None:
    """True for text, False for anything else, None if there are no clear signs.

    Stop words are a sign only on pages in a language whose stop words are ``known``."""
    if excluded or block.linked > MANY_LINKS * len(text):
        return False
    if len(text) < SHORT:
        return True if block.in_main else None
    if not known:
        return True if len(text) >= LONG or block.in_main else None
    stops = _stop_share(text.lower().split())
    if stops >= (FEW_STOPS if len(text) >= LONG or block.in_main else MANY_STOPS):
        return True
    return None if stops >= FEW_STOPS or block.in_main else False


def main_text(page: str | None) -> str:
    """The text of a page: its blocks in page order, one per line; empty if there is none.

    What stands around an article says nothing about open blocks inside it; without a decided one
    among its own blocks they are text."""
    blocks = [(b, " ".join("".join(b.parts).split()), b.excluded) for b in split_blocks(page or "")]
    known = _stop_share(" ".join(t for b, t, excluded in blocks if not excluded).lower().split()) >= FEW_STOPS / 2
    labels = [_first_label(t, b, excluded, known) for b, t, excluded in blocks]
    everywhere = [i for i, label in enumerate(labels) if label is not None]
    inside = [i for i in everywhere if blocks[i][0].in_main and not blocks[i][2]]
    result = []
    for i, (block, text, _) in enumerate(blocks):
        label = labels[i]
        if label is None:
            decided = inside if block.in_main else everywhere
            k = bisect(decided, i)
            near = decided[max(k - 1, 0): k + 1]
            label = labels[min(near, key=lambda j: abs(j - i))] if near else block.in_main
        if label:
            result.append(text)
    return "\n".join(result)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``), repeated rows too.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``; null or empty html gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, EXTRACTED)
