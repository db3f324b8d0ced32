"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A small classifier gives each block a cost
for being labelled content and one for boilerplate; these are the capacities to
the two terminals.  Blocks that follow each other, and blocks under the same
parent, are joined by smoothness edges.  The minimum cut, found by maximum flow,
labels all blocks of the page at once.

Defined cases: a null or empty page has an empty text; unclosed tags end where
HTML ends them, unclosed scripts and comments at the end of the page.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricewise.llm.words import small_batches

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>/]|/(?!>))*+/>|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
WORD = re.compile(r"[a-z]+")
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
CONTENT_NAMES = frozenset("article main content post entry story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form gdpr login menu modal nav navbar navigation newsletter notice popup "
    "promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
NEIGHBOURS, SIBLINGS = 0.4, 0.3


class _Element:
    """An element of the page and what it says, by itself, about the text inside."""

    __slots__ = ("tag", "parent", "content", "boilerplate", "named", "link", "size", "wraps", "divided")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        given = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = {n for key in ("class", "id", "role") if key in given for n in WORD.findall(given[key].lower())}
        inside = parent is not None and parent.content
        self.tag, self.parent = tag, parent
        self.content = inside or tag in ("article", "main") or not CONTENT_NAMES.isdisjoint(names)
        self.boilerplate = (tag in BOILERPLATE_TAGS or not inside and tag == "header" or "hidden" in given
                            or given.get("aria-hidden", "").strip().lower() == "true"
                            or NOT_SHOWN.search(given.get("style", "")) is not None)
        self.named = tag != "body" and (not BOILERPLATE_NAMES.isdisjoint(names) or not inside and "header" in names)
        self.link = tag == "a" or parent is not None and parent.link
        self.size, self.wraps, self.divided = 0, False, False

    def enclosing(self) -> _Element:
        """The innermost block-level element around this one."""
        element = self.parent or self
        while element.tag not in BLOCK_TAGS:
            element = element.parent
        return element


def _settle(elements: list[_Element]) -> None:
    """Pass boilerplate on to the elements inside, given all elements in the order of their start tags.

    A layout name such as ``has-sidebar`` says nothing on an element around the
    page's ``main`` or its longest ``article``.
    """
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    articles = [e for e in elements if e.tag == "article" and not e.named]
    for element in [e for e in elements if e.tag == "main"] + sorted(articles, key=lambda e: -e.size)[:1]:
        while (element := element.parent) is not None and not element.wraps:
            element.wraps = True
    for element in elements[1:]:
        element.boilerplate |= element.parent.boilerplate or element.named and not element.wraps


class Block:
    """Text between two block-level tags."""

    __slots__ = ("text", "linked", "element")

    def __init__(self, parts: list[str], linked: int, element: _Element):
        self.text = " ".join(html.unescape("".join(parts)).split())
        self.linked, self.element = linked, element
        element.size += len(self.text)

    @property
    def parent(self) -> _Element:
        """The element whose blocks are this one's siblings."""
        return self.element if self.element.divided else self.element.enclosing()

    @property
    def score(self) -> float:
        density = min(1.0, self.linked / len(self.text))
        return (0.8 * math.log1p(self.text.count(" ") + 1) - 1.5 + 3 * self.element.content
                - 9 * self.element.boilerplate - 4 * density)


def blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order."""
    root = _Element("html", "", None)
    stack, elements, found, parts, linked, at = [root], [root], [], [], 0, 0

    def end_block() -> None:
        nonlocal parts, linked
        if parts:
            block = Block(parts, linked, next(e for e in reversed(stack) if e.tag in BLOCK_TAGS))
            if block.text:
                found.append(block)
            parts, linked = [], 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += (token.start() - at) * stack[-1].link
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        elif tag not in EMPTY_TAGS and tag != "html":
            if tag in BLOCK_TAGS:  # an open paragraph, or an item of the same kind, ends here
                ends = {"p", tag} if tag in ("li", "dd", "dt", "td", "th", "tr", "option") else {"p"}
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in ends:
                        del stack[i:]
                        break
                    if stack[i].tag in BLOCK_TAGS:
                        break
            stack.append(_Element(tag, token[4], stack[-1]))
            elements.append(stack[-1])
            if tag in BLOCK_TAGS:
                stack[-1].enclosing().divided = True
    if at < len(page):
        parts.append(page[at:])
    end_block()
    _settle(elements)
    return found


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, when a node's score is its pull to the source (or, below 0, to the sink)."""
    excess, room = list(scores), [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    while True:
        came = {i: -1 for i, e in enumerate(excess) if e > 1e-9}
        queue, end = list(came), -1
        for node in queue:
            if excess[node] < -1e-9:
                end = node
                break
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if end < 0:
            return [i in came for i in range(len(scores))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([-excess[end], excess[path[-1]], *[room[a][b] for b, a in zip(path, path[1:])]])
        excess[end] += flow
        excess[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The content blocks of a page, one to a line."""
    found = blocks(page or "")
    scores = [b.score for b in found]
    if not any(score > 0 for score in scores):
        return ""
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        parent = id(block.parent)
        if parent in last:
            edges.append((last[parent], i, SIBLINGS))
        last[parent] = i
    # The classifier's costs are -log of its probabilities; their difference is the score itself.
    labels = minimum_cut(scores, edges)
    return "\n".join(b.text for b, content in zip(found, labels) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, -1):
        texts = [main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                         names=[*batch.schema.names[:-1], "text"])


def extracted(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """The columns ``keep`` of every page and its main ``text``."""
    given = pages.select(*keep, page)
    schema = ", ".join(f"`{c}` {given.schema[c].dataType.simpleString()}" for c in keep)
    return given.mapInArrow(_extract, f"{schema}, text string")
