"""Main text of web pages: text blocks divided into content and boilerplate by a minimum cut."""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whatever begins matches, if need be up to the end of the page, so no part of it is searched twice.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
                     r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements without text of the page: those that hold plain characters, and those that hold elements.
_RAW = frozenset("script style noscript iframe title".split())
_SILENT = frozenset("template svg math object canvas audio video".split())
# A head holds nothing but silent and void elements, and may be left open: its own tags say nothing.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
# Elements that hold no part of an article, and those that usually hold one.
_ASIDE = frozenset("nav footer aside form button select textarea menu dialog fieldset".split())
_MAIN = frozenset("article main".split())
# Words in class names, ids and roles of boilerplate.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice popup "
    "promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_MAIN_NAMES = frozenset("article content entry main post story".split())
# Class names such as has-sidebar tell of other parts of the page.
_ELSEWHERE = re.compile(r"(?<![\w-])(?:has|no|with|without)-[\w-]+", re.I)
ADJACENT, SIBLING = 0.6, 0.4    # cost of parting neighbours, and blocks of one parent
ASIDE, NAMED = 8.0, 6.0         # cost of content in an element for other things, and in one named so
LAYOUT = 0.8    # a name over this share of the page's text is one of its layout


@dataclass
class _Element:
    tag: str
    evidence: float = 0.0       # above 0 for content
    main: bool = False
    names: frozenset[str] = frozenset()     # doubtful names since the innermost article began
    # Cost of the elements for other things around that article, and the doubtful names there.
    asides: float = 0.0
    outer: frozenset[str] = frozenset()
    last: int | None = None     # the last block directly inside


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0             # characters inside links
    within: _Element = field(default_factory=lambda: _Element(""))
    text: str = ""
    near: dict[int, float] = field(default_factory=dict)


def _judge(tag: str, attributes: str, parent: _Element) -> _Element:
    """What an element says about the text in it.

    Doubt holds on the way down, but an article starts afresh and only remembers what it is in.
    """
    if tag in _MAIN:
        return _Element(tag, 3.0, True, asides=parent.asides - min(parent.evidence, 0.0), outer=parent.outer | parent.names)
    found = (_ELSEWHERE.sub(" ", "".join(values)).lower() for values in _NAMES.findall(attributes))
    names = {w for value in found for w in re.split(r"[^a-z]+", value)}
    main = parent.main or bool(names & _MAIN_NAMES)
    doubtful = frozenset() if tag in ("body", "html") else names & _ASIDE_NAMES
    if parent.main:     # an article's own header holds its title
        doubtful -= {"header"}
    against = min(parent.evidence, 0.0) - ASIDE * (tag in _ASIDE or tag == "header" and not parent.main)
    return _Element(tag, against or 3.0 * main, main and not against,
                    parent.names | doubtful, parent.asides, parent.outer)


def _visible_markup(page: str) -> Iterator[tuple[re.Match, int]]:
    """The page's tags and comments outside silent elements, and where the text after each begins.

    Of a silent element that is never closed only the tag is skipped, but an open script or
    style reaches to the end of the page.
    """
    found: list[tuple[re.Match, int]] = []
    opened: dict[str, list[int]] = {tag: [] for tag in _SILENT}
    unclosed: set[str] = set()
    at = 0
    for mark in _MARKUP.finditer(page):
        if mark.start() < at:
            continue
        at, tag = mark.end(), (mark[2] or "").lower()
        if tag in _RAW and not mark[1] and tag not in unclosed:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                unclosed.add(tag)
        elif tag in _SILENT and mark[1]:
            if opened[tag]:
                first = opened[tag].pop()
                found[first] = (found[first][0], at)
        elif tag in _SILENT and not (tag in ("svg", "math") and mark[3].endswith("/")):
            opened[tag].append(len(found))
        found.append((mark, at))
    at = 0
    for mark, after in found:
        if mark.start() >= at:
            at = after
            yield mark, after


def text_blocks(page: str) -> list[Block]:
    """The page's visible blocks of text in order, white space reduced to single spaces."""
    stack, blocks, current, links, at = [_Element("")], [], Block(), 0, 0
    opened: Counter[str] = Counter()    # elements in the stack by name

    def close() -> None:
        nonlocal current
        current.text = " ".join(html.unescape("".join(current.parts)).split())
        if current.text:
            top = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in _INLINE), 0)
            current.within = stack[-1]
            holder = stack[max(top - 1, 0)]
            number = len(blocks)
            if blocks:
                current.near[number - 1] = ADJACENT
            if holder.last is not None:
                current.near[holder.last] = current.near.get(holder.last, 0.0) + SIBLING
            holder.last = number
            blocks.append(current)
        current = Block()

    for found, after in _visible_markup(page):
        if found.start() > at:
            current.parts.append(page[at:found.start()])
            current.linked += (found.start() - at) * bool(links)
        at = after
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag not in _INLINE:
            close()
        if found[1]:
            if opened[tag] > 0:
                while (left := stack.pop().tag) != tag:
                    opened[left] -= 1
                opened[tag] -= 1
            links = max(links - (tag == "a"), 0)
        elif tag in _VOID or tag in _RAW or tag in _SILENT:
            current.parts.append(" " * (tag == "br"))
        else:
            if tag not in _INLINE:      # an open paragraph or item ends where the next block starts
                ends = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}.get(tag, ()) + ("p",)
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag in ends:
                        opened.subtract(e.tag for e in stack[depth:])
                        del stack[depth:]
                        break
                    if stack[depth].tag not in _INLINE:
                        break
            links += tag == "a"
            opened[tag] += 1
            stack.append(_judge(tag, found[3], stack[-1]))
    current.parts.append(page[at:])
    close()
    return blocks


def _leanings(blocks: list[Block]) -> list[float]:
    """Per block, the cost of calling it boilerplate less that of calling it content."""
    covered: Counter[str] = Counter()
    for block in blocks:
        covered.update(dict.fromkeys(block.within.names | block.within.outer, len(block.text)))
    total = sum(len(block.text) for block in blocks)
    telling = {name for name, size in covered.items() if size < LAYOUT * total}

    def around(e: _Element) -> float:
        return e.asides + NAMED * bool(e.outer & telling)

    # Doubt about what surrounds an article counts only if another article is less doubtful.
    least = min((around(b.within) for b in blocks if b.within.main and not b.within.names & telling), default=None)
    leanings = []
    for block in blocks:
        e, words = block.within, block.text.count(" ") + 1
        doubt = NAMED * bool(e.names & telling) + max(around(e) - (least or 0.0), 0.0)
        outside = 4.0 if least is not None and not e.main else 0.0
        links = 4.0 * min(block.linked / len(block.text), 1.0) * (e.evidence <= 0 or doubt > 0)
        leanings.append(e.evidence - doubt - outside + min(words / 10, 2.0) - 0.5 - links)
    return leanings


def minimum_cut(leaning: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Labels that minimise the costs of nodes and of neighbours with different labels.

    Nodes whose own cost outweighs all their neighbours are settled first, which changes no
    minimum; maximum flow through the others decides the rest.
    """
    cost, edges = list(leaning), [dict() for _ in leaning]
    for a, row in enumerate(near):
        for b, weight in row.items():
            edges[a][b] = edges[b][a] = weight
    label: list[bool | None] = [None] * len(cost)
    waiting = deque(range(len(cost)))
    while waiting:
        a = waiting.popleft()
        if label[a] is None and abs(cost[a]) >= sum(edges[a].values()):
            label[a] = cost[a] > 0
            for b, weight in edges[a].items():
                cost[b] += weight if label[a] else -weight
                del edges[b][a]
                waiting.append(b)
    room = {a: dict(edges[a]) for a in range(len(cost)) if label[a] is None}
    while True:
        # The shortest path from a node with supply to one with demand.
        came: dict[int, int | None] = {a: None for a in room if cost[a] > 1e-12}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-12 and b not in came:
                    came[b] = a
                    queue.append(b)
                    if cost[b] < -1e-12:
                        end = b
                        break
        if end is None:
            return [a in came if x is None else x for a, x in enumerate(label)]
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min([-cost[end], cost[path[-1]], *(room[a][b] for a, b in steps)])
        cost[end] += flow
        cost[path[-1]] -= flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str) -> str:
    """The page's article: its content blocks, with an empty line between them."""
    blocks = text_blocks(page)
    content = minimum_cut(_leanings(blocks), [b.near for b in blocks])
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` in place of the markup; empty for null or no content."""
    others = [c for c in pages.columns if c not in (html_column, text)]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*others, text])

    whole = pages.select(*[f"`{c}`" for c in others], F.col(f"`{html_column}`").cast("string").alias(text))
    return whole.mapInArrow(extract, whole.schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
