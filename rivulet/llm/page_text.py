"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  What encloses a block and what it looks like say how
much it would cost to call it content or boilerplate; blocks that follow one another,
more so those in the same element, cost something if they are labelled differently.
The cheapest labelling of all blocks is a minimum cut of that graph.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements within a line of text, which neither begin nor end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Evidence for content (above 0) or boilerplate (below) from an enclosing element.
ELEMENTS = {"article": 8, "main": 6, "nav": -20, "footer": -20, "aside": -20, "form": -20, "button": -20, "menu": -20, "dialog": -20, "head": -20, "header": -5}
#: Words of class, id and role attributes that tell the same.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|gdpr|popup|modal|overlay|nav\w*|menu\w*|breadcrumbs?|"
    r"sidebar|side|widget\w*|footer|header|masthead|comments?|disqus|repl(?:y|ies)|respond|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"signup|login|search|pagination|pager|tags|toolbar|copyright|legal|complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.I,
)
#: Parts of names that tell what a page has or is about, not what the element is: ``has-sidebar``, ``category-search``.
ABOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|without|no|category|tag|format|layout)[_-]\S*", re.I)
#: Elements and names whose articles are not the page's own: readers' comments, and teasers of other pages.
FOREIGN_ELEMENTS = frozenset("nav footer aside menu dialog".split())
FOREIGN = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|repl(?:y|ies)|respond|related|recommended)(?:$|[\s_-])", re.I)
#: What a short block without any evidence lacks to stand as content between menus.
NEUTRAL = 4
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?:$|[\s_-])", re.I)


def _blocks(html: str) -> tuple[list[str], list[int], list[int]]:
    """Text, evidence and parent element of each block."""
    open_tags, evidence, owners, foreign = [""], [0], [0], [False]
    stacks = (open_tags, evidence, owners, foreign)
    texts, scores, parents = [], [], []
    parts: list[str] = []
    length = linked = at = elements = 0
    link = False

    def close() -> None:
        nonlocal length, linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            score = evidence[-1] + (2 if length > 80 else 0 if length > 25 else -1) + (1 if text[-1] in ".!?:\"'”»…" else 0)
            texts.append(text)
            scores.append(score - (6 if 2 * linked > length else 0))
            parents.append(owners[-1])
        parts.clear()
        length = linked = 0

    for found in MARKUP.finditer(html):
        piece = html[at : found.start()]
        at = found.end()
        if piece:
            parts.append(piece)
            length += len(piece)
            linked += len(piece) if link else 0
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link = not found[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if found[2]:
            if tag in open_tags:
                while open_tags[-1] != tag:
                    for stack in stacks:
                        stack.pop()
                for stack in stacks:
                    stack.pop()
                link = False
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd") and open_tags[-1] == tag:
                for stack in stacks:
                    stack.pop()
            elements += 1
            score, before, other = ELEMENTS.get(tag, 0), evidence[-1], foreign[-1] or tag in FOREIGN_ELEMENTS
            names = ABOUT.sub("", " ".join(a or b or c for a, b, c in NAMED.findall(found[4]))) if found[4] and tag not in ("html", "body") else ""
            other = other or bool(FOREIGN.search(names))
            own = tag in ("article", "main") and not other
            if own:  # whatever encloses the page's own article is no boilerplate
                before = max(before, 0)
            if names:
                score += -20 if not own and BOILERPLATE.search(names) else 4 if CONTENT.search(names) else 0
            open_tags.append(tag)
            evidence.append(before + score)
            foreign.append(other)
            # paragraphs of one element are siblings: they share its number
            owners.append(owners[-1] if tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6") else elements)
    parts.append(html[at:])
    length += len(html) - at
    close()
    return texts, scores, parents


def minimum_cut(terminals: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source: ``terminals`` are capacities from it (above 0) or to the sink (below), ``edges`` join two nodes both ways."""
    left = list(terminals)
    room: list[dict[int, int]] = [{} for _ in terminals]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    if min(left, default=0) < 0 < max(left, default=0):
        for start in range(len(left)):
            while left[start] > 0:
                before, waiting, end = {start: start}, deque([start]), -1
                while waiting and end < 0:
                    x = waiting.popleft()
                    for y, capacity in room[x].items():
                        if capacity > 0 and y not in before:
                            before[y] = x
                            if left[y] < 0:
                                end = y
                                break
                            waiting.append(y)
                if end < 0:
                    break
                path, y = [], end
                while y != start:
                    path.append((before[y], y))
                    y = before[y]
                flow = min(left[start], -left[end], *(room[x][y] for x, y in path))
                for x, y in path:
                    room[x][y] -= flow
                    room[y][x] += flow
                left[start] -= flow
                left[end] += flow
    kept = [x > 0 for x in left]
    waiting = deque(i for i, x in enumerate(kept) if x)
    while waiting:
        x = waiting.popleft()
        for y, capacity in room[x].items():
            if capacity > 0 and not kept[y]:
                kept[y] = True
                waiting.append(y)
    return kept


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line."""
    texts, scores, parents = _blocks(html or "")
    if max(scores, default=1) <= 0:  # nothing looks like an article: short texts that are no boilerplate are the page's own
        scores = [score + NEUTRAL for score in scores]
    edges, last = [], {}
    for i, parent in enumerate(parents):
        if i:
            edges.append((i - 1, i, 3 if parents[i - 1] == parent else 1))
        if parent in last and last[parent] < i - 1:
            edges.append((last[parent], i, 2))
        last[parent] = i
    return "\n".join(text for text, kept in zip(texts, minimum_cut(scores, edges)) if kept)


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``: the main text of every page, empty if there is none or ``html`` is null.

    Character references are decoded and white space within a block is one space.  Markup
    that ends too early is read as far as it goes.  A column named ``text`` is replaced.
    """
    kept = [c for c in df.columns if c not in ("text", html)]
    rows = df.select(*kept, F.col(html).alias("_html"))
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("_html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(extract, schema)
