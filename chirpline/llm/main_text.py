"""The main text of web pages, separated from the rest by a minimum cut.

A page is read as a list of text blocks. Much of it states what it is: menus,
footers, forms or adverts by their elements and class names, the article by its
own element. Blocks that state nothing get a cost from a classifier, which
learns from those that do how text of either kind looks. All blocks of a page
form a graph: costs are capacities to the two terminals, and edges between
neighbours and between children of one element keep them together. The minimum
cut, found by maximum flow, separates content from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from chirpline.llm.columns import with_arrow_columns

CONTENT, UNSTATED, BOILERPLATE = 1, 0, -1

#: Elements that are not part of any text.
_SKIPPED = frozenset("script style title template svg iframe object noembed noframes xmp math".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav noscript ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open one of the same kind, up to the element that holds both.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
#: Elements and words of ``class``, ``id`` and ``role`` that name what is not main text.
_ASIDE_ELEMENTS = frozenset("nav footer aside form menu dialog search select button textarea label fieldset noscript".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination paywall popup promo promoted promotion recommended related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: An article's class names list its topics too, so fewer words count there.
_ASIDE_ARTICLES = frozenset("ad advert advertisement comment comments promo reply sponsored teaser".split())
_NO_STATEMENT = frozenset("has with no without main".split())

_TAG = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Block:
    """A piece of text between block elements, and where it stands."""

    text: str
    stated: int
    element: str
    parent: int
    distance: int
    linked: int


def _names_aside(attributes: str, words: frozenset[str]) -> bool:
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            parts = {x.lower() for x in _PART.findall(name)}
            if parts & words and not parts & _NO_STATEMENT:
                return True
    return False


def _statement(tag: str, attributes: str, above: int) -> int:
    """What an element says of its text; all within boilerplate is boilerplate."""
    if above == BOILERPLATE or tag in _ASIDE_ELEMENTS or (tag == "header" and above != CONTENT):
        return BOILERPLATE
    if attributes and tag not in ("html", "body", "main") and _names_aside(attributes, _ASIDE_ARTICLES if tag == "article" else _ASIDE_WORDS):
        return BOILERPLATE
    return CONTENT if tag in ("article", "main") else above


class _Reader:
    """Follows the open elements of a page and gathers its blocks.

    Missing and misplaced end tags are treated about as browsers do.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int, int]] = [("", UNSTATED, 0)]  # element, statement, number
        self._count: Counter[str] = Counter()
        self._elements = self._links = self._linked = self._lowest = self._depth = 0
        self._parts: list[str] = []
        self._owner = self._open[0]

    def text(self, raw: str) -> None:
        if not self._parts:
            if raw.isspace():
                return
            self._owner = next(x for x in reversed(self._open) if x[0] in _BLOCK or not x[0])
        if self._open[-1][1] == BOILERPLATE != self._owner[1]:
            return  # a button or label within a text
        part = html.unescape(raw) if "&" in raw else raw
        self._parts.append(part)
        self._linked += len(part) if self._count["a"] else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element, stated, parent = self._owner
            depth = len(self._open)
            low = min(self._lowest, depth)
            self.blocks.append(Block(text, stated, element, parent, self._depth + depth - 2 * low, self._linked))
            self._depth = self._lowest = depth
        self._parts, self._linked = [], 0

    def _pop(self) -> None:
        self._count[self._open.pop()[0]] -= 1
        self._lowest = min(self._lowest, len(self._open))

    def _close(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is closer."""
        if not any(self._count[tag] for tag in tags):
            return
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place][0] in tags:
                while len(self._open) > place:
                    self._pop()
                return
            if self._open[place][0] in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self.end_block()
            if self._count["p"]:
                self._close({"p"}, {"td", "th", "table", "button"})
            if tag in _SIBLINGS:
                self._close(*_SIBLINGS[tag])
        elif tag == "br":
            self._parts += [" "] if self._parts else []
        if tag not in _VOID and not attributes.endswith("/"):
            self._elements += 1
            self._open.append((tag, _statement(tag, attributes, self._open[-1][1]), self._elements))
            self._count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK:
            self.end_block()
        self._close({tag}, set() if tag in _BLOCK else _BLOCK)


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in their order, with white space squeezed and character references decoded."""
    reader, at = _Reader(), 0
    for found in iter(lambda: _TAG.search(page, at), None):
        if found.start() > at:
            reader.text(page[at : found.start()])
        at = found.end()
        end, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            reader.end(tag)
        elif tag in _SKIPPED:
            if not attributes.endswith("/"):
                closing = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = closing.end() if closing else len(page)
        else:
            reader.start(tag, attributes)
    if at < len(page):
        reader.text(page[at:])
    reader.end_block()
    return reader.blocks


def _traits(block: Block) -> tuple[tuple[str, int], ...]:
    """What the classifier sees of a block, without what the page states."""
    kind = 1 if block.element == "p" else 2 if re.fullmatch("h[1-6]", block.element) else 3 if block.element in ("li", "td", "dd") else 0
    words = min(8, (block.text.count(" ") + 1).bit_length())
    links = min(3, 4 * block.linked // len(block.text))
    return ("element", kind), ("words", words), ("links", links), ("sentence", int(block.text[-1] in ".!?…\"”»")), ("symbols", int(block.text[0] in "©|·•»"))


def fit_blocks(pages: DataFrame, page_col: str = "html", sample: int = 20_000) -> dict[tuple[str, int], float]:
    """Learn from blocks whose pages state what they are how much each trait speaks for content.

    About ``sample`` pages are read, chosen by a hash; fewer are all used.
    Returns log-odds by trait; traits that no example has are missing.
    """
    pages = pages.select(F.col(page_col).cast("string").alias("page")).where("page is not null")
    share = min(1.0, sample / max(1, pages.count()))
    if share < 1:
        pages = pages.where(F.xxhash64("page").bitwiseAND(0xFFFFFFFF) < int(share * 2**32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for page in batch.column(0):
                seen.update((*trait, b.stated) for b in page_blocks(page.as_py()) if b.stated for trait in _traits(b))
        rows = [(*key, n) for key, n in seen.items()]
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], names=["trait", "value", "stated", "n"])

    rows = pages.mapInArrow(count, "trait string, value long, stated long, n long").groupBy("trait", "value", "stated").agg(F.sum("n").alias("n")).collect()
    counts = {(r.trait, r.value, r.stated): r.n for r in rows}
    odds = {}
    for trait, value, _ in counts:
        shares = []
        for side in (CONTENT, BOILERPLATE):
            own = {v: n for (t, v, s), n in counts.items() if t == trait and s == side}
            shares.append((own.get(value, 0) + 1) / (sum(own.values()) + 10))
        odds[trait, value] = float(np.log(shares[0] / shares[1]))
    return odds


#: Capacities are whole numbers, so that flows end: log-odds times this.
_UNIT = 1000


def _edges(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Tie each block to the one before, the closer the stronger, and to the last one of the same element."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 2 * _UNIT // max(1, block.distance)))
        if last.get(block.parent, i - 1) != i - 1:
            edges.append((last[block.parent], i, _UNIT))
        last[block.parent] = i
    return edges


def _cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source of a minimum cut; those on neither side do.

    ``costs`` are capacities from the source, or to the sink if negative. Each
    node's surplus flows to the nearest node that can take it, until none is
    left within reach.
    """
    left = list(costs)
    room: list[dict[int, int]] = [{} for _ in costs]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    for start in range(len(costs)):
        while left[start] > 0:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 0 and other not in came:
                        came[other] = node
                        queue.append(other)
                        if left[other] < 0:
                            end = other
                            break
            if end is None:
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(left[start], -left[end], *(room[a][b] for a, b in steps))
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    drained = {i for i, x in enumerate(left) if x < 0}
    queue = deque(drained)
    while queue:
        node = queue.popleft()
        for other in room[node]:
            if other not in drained and room[other][node] > 0:
                drained.add(other)
                queue.append(other)
    return [i not in drained for i in range(len(costs))]


def label_blocks(blocks: list[Block], odds: dict[tuple[str, int], float]) -> list[bool]:
    """Which blocks are content.

    What a block's page states, or what outweighs all of its edges, is settled
    without the cut. Its edges then add to the costs of its neighbours.
    """
    costs = [int(_UNIT * sum(odds.get(trait, 0.0) for trait in _traits(b))) if b.stated == UNSTATED else 0 for b in blocks]
    label = [b.stated for b in blocks]
    near: list[dict[int, int]] = [{} for _ in blocks]
    if UNSTATED in label:
        for a, b, weight in _edges(blocks):
            near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    settled = deque(i for i, x in enumerate(label) if x)
    settled.extend(i for i, x in enumerate(label) if not x and abs(costs[i]) > sum(near[i].values()))
    while settled:
        node = settled.popleft()
        label[node] = label[node] or (CONTENT if costs[node] > 0 else BOILERPLATE)
        for other, weight in near[node].items():
            del near[other][node]
            if not label[other]:
                costs[other] += weight * label[node]
                if abs(costs[other]) > sum(near[other].values()):
                    settled.append(other)
        near[node] = {}
    open_ = [i for i, x in enumerate(label) if not x]
    place = {i: k for k, i in enumerate(open_)}
    edges = [(place[i], place[j], weight) for i in open_ for j, weight in near[i].items() if i < j]
    for i, content in zip(open_, _cut([costs[i] for i in open_], edges), strict=True):
        label[i] = CONTENT if content else BOILERPLATE
    return [x == CONTENT for x in label]


def extract_main_text(pages: DataFrame, odds: dict[tuple[str, int], float], page_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each whole page: its content blocks, joined by empty lines.

    ``odds`` comes from ``fit_blocks``; without any, all text is kept that its
    page does not state to be something else. A null or empty page has an empty
    text. All columns of ``pages`` stay, but for one called ``text_col``, which
    is replaced.
    """

    def extract(values: pa.Array) -> list[pa.Array]:
        texts = []
        for value in values:
            blocks = page_blocks(value.as_py() or "")
            texts.append("\n\n".join(b.text for b, content in zip(blocks, label_blocks(blocks, odds), strict=True) if content))
        return [pa.array(texts, pa.string())]

    return with_arrow_columns(pages, F.col(page_col).cast("string"), [StructField(text_col, StringType())], extract)
