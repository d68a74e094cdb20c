"""Extract the main text of web pages with a minimum cut.

A page is cut into blocks of text.  A small classifier gives each block a cost for
calling it content and one for calling it boilerplate; blocks that stand next to each
other, the more so within one element, cost something when they are told apart.  The
cheapest labelling of all blocks is the minimum cut of a graph with these capacities.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's text.
SILENT = frozenset("head script style template noscript textarea select option button svg math iframe object canvas".split())
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
CONTENT = frozenset("article main".split())
#: Elements whose names describe the whole page or the content's topics, not what they are for.
NAMED_FREELY = CONTENT | {"html", "body"}
#: Words in class, id and role that tell what an element is for.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads\w*|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])", re.I)
#: Names of lists whose entries are often articles too, though not the page's own.
LIST_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies|reply)(?:$|[\s_-])", re.I)
#: Names that only tell whether something else is on the page.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)

#: Where words in a name meet without a sign between them, as in ``commentList``.
CAPITALS = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
LETTER = re.compile(r"[^\W\d_]")

#: Kinds of boilerplate: by name, which an article or main within overrides; lists of others' articles; by element.
NAMED, LISTED, FIRM = -1, -2, -3

#: The classifier: how much each sign speaks for content.
IN_BOILERPLATE, IN_CONTENT, LINKED, PROSE, OTHER = -12.0, 6.0, -4.0, 2.0, 0.5
#: What it costs to tell two neighbours apart, and two within one element.
NEXT_TO, SAME_PARENT = 0.5, 1.0


@dataclass
class Block:
    parent: int
    kind: int  # what the elements around it say: 1 content, 0 nothing, below 0 boilerplate
    form: int = 0  # number of the form around it
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageBlocks(HTMLParser):
    """The blocks of text of a page, in page order, with what the elements around them say."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # tag, number of the element, kind, form
        self.elements = self.silent = self.links = 0
        self.fresh, self.content_seen = True, False
        self.feed(html)
        self.close()
        self._judge_forms()

    def _judge_forms(self) -> None:
        """Forms are boilerplate, but for one around most of the text that nothing else marks as such."""
        sizes: dict[int, int] = {}
        for block in self.blocks:
            if block.kind >= 0:
                sizes[block.form] = sizes.get(block.form, 0) + len(block.text())
        half = sum(sizes.values()) / 2
        for block in self.blocks:
            if block.form and sizes.get(block.form, 0) <= half:
                block.kind = min(block.kind, FIRM)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        if tag == "body":
            self.silent = 0  # a head that was never closed ends here
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.fresh = True
        if tag in VOID:
            return
        if tag == "p":
            self._end("p", ("div", "article", "section", "td", "li", "blockquote"))
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs)
        _, _, kind, form = self.open[-1]
        self.elements += 1
        names = "" if tag in NAMED_FREELY else LAYOUT_NAMES.sub("", CAPITALS.sub("-", names))
        if tag in BOILERPLATE or hidden:
            kind = FIRM
        elif tag in CONTENT:
            if kind >= NAMED or kind == LISTED and (tag == "main" or not self.content_seen):
                kind, form, self.content_seen = 1, 0, True
        elif LIST_NAMES.search(names):
            kind = min(kind, LISTED)
        elif BOILERPLATE_NAMES.search(names) or tag == "header" and not any(t in CONTENT for t, *_ in self.open):
            kind = min(kind, NAMED)
        elif kind == 0 and CONTENT_NAMES.search(names):
            kind = 1
        if tag == "form" and not form:
            form = self.elements
        self.open.append((tag, self.elements, kind, form))
        self.silent += tag in SILENT

    def _end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.silent = max(0, self.silent - sum(t in SILENT for t, *_ in self.open[at:]))
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            self.fresh = True
            self.links = 0
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.fresh:
            if not data.strip():
                return
            _, number, kind, form = self.open[-1]
            parent = self.open[-2][1] if len(self.open) > 1 else number
            self.blocks.append(Block(parent, kind, form))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)


def lean_to_content(block: Block, text: str) -> float:
    """The classifier's score: above 0 if the block looks like content."""
    score = OTHER + (IN_BOILERPLATE if block.kind < 0 else IN_CONTENT * block.kind)
    score += LINKED * min(1.0, block.linked / max(len(text), 1))
    return score + PROSE * min(1.0, len(LETTER.findall(text)) / 50)


def cheapest_labels(lean: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling, found as a minimum cut by Dinic's algorithm.

    ``lean[i]`` is what node i costs as boilerplate if positive, as content if negative;
    an edge costs its weight if its ends are labelled differently.
    """
    n = len(lean)
    source, sink = n, n + 1
    to, left, out = [], [], [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        left.extend((there, back))

    for i, weight in enumerate(lean):
        if weight > 0:
            connect(source, i, weight, 0.0)
        elif weight < 0:
            connect(i, sink, -weight, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if left[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        at, path = [0] * (n + 2), []
        while True:
            a = to[path[-1]] if path else source
            if a == sink:
                flow = min(left[e] for e in path)
                for e in path:
                    left[e] -= flow
                    left[e ^ 1] += flow
                path = path[:next(i for i, e in enumerate(path) if left[e] <= 1e-9)]
                continue
            while at[a] < len(out[a]) and not (left[out[a][at[a]]] > 1e-9 and level[to[out[a][at[a]]]] == level[a] + 1):
                at[a] += 1
            if at[a] < len(out[a]):
                path.append(out[a][at[a]])
            elif path:
                at[to[path.pop() ^ 1]] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The page's content blocks in page order, joined by spaces; white space within a block becomes one space."""
    blocks = PageBlocks(html or "").blocks
    texts = [block.text() for block in blocks]
    lean = [lean_to_content(block, text) for block, text in zip(blocks, texts)]
    edges = [(i, i + 1, NEXT_TO + SAME_PARENT * (blocks[i].parent == blocks[i + 1].parent)) for i in range(len(blocks) - 1)]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):  # blocks of one element that others stand between
        before = latest.get(block.parent, i)
        if before < i - 1:
            edges.append((before, i, SAME_PARENT))
        latest[block.parent] = i
    return " ".join(text for text, content in zip(texts, cheapest_labels(lean, edges)) if content and text)


def extract(html: Column) -> Column:
    """The main text of whole pages; a null or empty page, or one of boilerplate alone, gives an empty text."""
    @F.pandas_udf("string")
    def work(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)
    return work(html)
