"""Main text of web pages by a minimum cut.

A page becomes a sequence of text blocks. For each block a classifier gives the
cost of calling it content and of calling it boilerplate; these costs are the
capacities to the two terminals of a graph. Edges between neighbouring blocks
and between blocks of the same parent element make it dear to label them apart.
The maximum flow finds the labelling with the smallest total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown or isn't text.
HIDDEN = frozenset(
    "script style noscript template head title svg iframe object canvas textarea select annotation annotation-xml".split()
)
#: Elements that stand in a line of text; every other one starts a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr "
    # parts of formulas
    "math merror mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext "
    "munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that close an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
#: Elements that close an open one of the same kind.
CLOSES_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table menu".split())

#: What an element's own name says about the text in it, in favour of content.
ELEMENT_WEIGHT = {"article": 4.0, "main": 4.0, "nav": -9.0, "footer": -9.0, "header": -7.0, "aside": -9.0, "form": -9.0, "button": -9.0, "dialog": -9.0, "menu": -9.0}
#: What words in its class, id or role say.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|popup|modal|cookie\w*|consent|gdpr|notice|notification|alert|"
    r"nav\w*|menu\w*|breadcrumbs?|pagination|pager|footer|header|masthead|side-?bar|aside|widget\w*|related|recommend\w*|"
    r"trending|share|sharing|social|follow|subscri\w*|newsletter|signup|login|search|comments?\w*|disqus|respond|replies|"
    r"reply|toolbar|copyright|legal|disclaimer|skip\w*|complementary|contentinfo|navigation)(?=$|[\s_-]|\d)",
    re.I,
)
#: Class names that say how a page is laid out, such as has-sidebar or comments-open, not what an element holds.
LAYOUT_NAMES = re.compile(
    r"(?:^|(?<=\s))(?:(?:has|no|with|without|is|show|hide|sticky|fixed)[-_]\S+|"
    r"\S+[-_](?:open|opened|closed|enabled|disabled|active|inactive|on|off|left|right|visible))(?=$|\s)",
    re.I,
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article\w*|content|main\w*|post|entry|story|body|text)(?=$|[\s_-]|\d)", re.I)

#: Elements that mark where the page's own text is.
ANCHORS = frozenset(("h1", "article", "main"))
#: Words of a paragraph that counts as running text, and of running text that needs no such element.
PARAGRAPH_WORDS, LONG_TEXT_WORDS = 10, 100

#: Smoothness: cost of labelling neighbours, and blocks of one parent, apart.
NEIGHBOUR_COST = 0.6
SIBLING_COST = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?][^>]*>?)|</([a-zA-Z][^\s/>]*)[^>]*>?|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)>?",
    re.S,
)
_NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I | re.S)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_RAW = {name: re.compile(rf"</{name}[\s/>]|\Z", re.I) for name in ("script", "style", "textarea", "title", "iframe", "noscript")}


@dataclass
class Element:
    name: str
    number: int
    weight: float = 0.0
    hidden: bool = False
    named: tuple[int, ...] = ()  # the elements around it, and itself, whose class says boilerplate
    boilerplate: bool = False  # in an element whose own name says so


@dataclass
class TextBlock:
    parent: int
    weight: float
    named: tuple[int, ...] = ()
    boilerplate: bool = False
    anchored: bool = False
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _attributes(name: str, text: str, plain: bool) -> tuple[float, bool, bool]:
    """Weight in favour of content, whether it's hidden, and whether its class says boilerplate.

    Of a ``plain`` element such a class is ignored.
    """
    weight, hidden, named = ELEMENT_WEIGHT.get(name, 0.0), False, False
    for m in _NAMES.finditer(text):
        key, value = m[1].lower(), (m[2] or "").strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and _INVISIBLE.search(value):
            hidden = True
        elif key in ("class", "id", "role") and name not in ("html", "body"):
            if BOILERPLATE_NAMES.search(LAYOUT_NAMES.sub("", value)):
                named = True
                weight -= 0.0 if plain else 9.0
            elif CONTENT_NAMES.search(value):
                weight += 2.0
    return weight, hidden, named and not plain


def text_blocks(page: str, plain: frozenset[int] = frozenset()) -> list[TextBlock]:
    """Visible text in page order, one block for each run between block elements.

    ``plain`` are the numbers of elements whose class says nothing about their text. Forgives what browsers forgive: unclosed elements and quotes, stray end tags.
    """
    stack = [Element("", 0)]
    found: list[TextBlock] = []
    current: TextBlock | None = None
    number, at, links = 0, 0, 0

    def add(text: str) -> None:
        nonlocal current
        if stack[-1].hidden or not text:
            return
        if "&" in text:
            text = html.unescape(text)
        if current is None:
            if text.isspace():
                return
            holder = next(e for e in reversed(stack) if e.name not in INLINE)
            inner = stack[-1]
            anchored = any(e.name in ANCHORS for e in stack)
            current = TextBlock(holder.number, inner.weight, inner.named, inner.boilerplate, anchored)
            found.append(current)
        current.text.append(text)
        if links:
            current.linked += len(text.strip())

    def close(name: str, within: frozenset | set = frozenset()) -> None:
        nonlocal links
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name == name:
                links -= sum(e.name == "a" for e in stack[i:])
                del stack[i:]
                return
            if stack[i].name in within:
                return

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            add(page[at:])
            break
        m = _TOKEN.match(page, start)
        if not m:  # a lone "<" is text
            add(page[at : start + 1])
            at = start + 1
            continue
        add(page[at:start])
        at = m.end()
        if m[1]:
            name = m[1].lower()
            if name not in INLINE:
                current = None
            # an inline end tag doesn't close the block around it
            if name in INLINE:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].name == name:
                        del stack[i]
                        links -= name == "a"
                        break
                    if stack[i].name not in INLINE:
                        break
            else:
                close(name)
        elif m[2]:
            name = m[2].lower()
            if name == "br":
                add("\n")
                continue
            if name not in INLINE:
                current = None
                if name in CLOSES_PARAGRAPH:
                    close("p", LISTS | {"td", "th", "li", "div", "article", "section"})
                for other in CLOSES_SAME.get(name, ()):
                    close(other, LISTS)
            if name in VOID:
                continue
            outer = stack[-1]
            number += 1
            weight, hidden, named = 0.0, False, False
            if m[3] or name in ELEMENT_WEIGHT:
                weight, hidden, named = _attributes(name, m[3], number in plain)
            # the innermost landmark of boilerplate outweighs content around it
            total = weight + (min(outer.weight, 0) if weight < 0 else outer.weight)
            stack.append(
                Element(
                    name,
                    number,
                    max(-18.0, min(total, 6.0)),
                    outer.hidden or hidden or name in HIDDEN,
                    (*outer.named, number) if named else outer.named,
                    outer.boilerplate or ELEMENT_WEIGHT.get(name, 0.0) < 0,
                )
            )
            links += name == "a"
            if name in _RAW:
                at = _RAW[name].search(page, at).start()
    return found


def content_weight(text: str, linked: int, weight: float) -> float:
    """How much a block looks like running text: the classifier's log odds."""
    words = text.count(" ") + 1
    share = min(1.0, linked / max(1, len(text)))
    marks = sum(map(text.count, ".!?;:"))
    return weight + 0.2 + min(words, 40) / 20 + min(marks, 4) / 4 - 4.0 * share - (text[:1] in "©|»") * 2


def wrappers(found: list[tuple[str, TextBlock]]) -> set[int]:
    """Elements with a boilerplate class that hold the page's running text all the same.

    That is one with a title, an article or long text, where all elements without such
    a class have a twentieth of its text at most.
    """
    inside: dict[int, int] = {}
    anchored: set[int] = set()
    outside = 0
    for text, block in found:
        if not block.named and block.boilerplate:
            continue
        words = text.count(" ") + 1
        running = words if words >= PARAGRAPH_WORDS and 2 * block.linked < len(text) and not block.boilerplate else 0
        if block.named:
            inside[block.named[0]] = inside.get(block.named[0], 0) + running
            if block.anchored:
                anchored.add(block.named[0])
        else:
            outside += running
    if not inside:
        return set()
    most = max(inside, key=lambda number: (number in anchored, inside[number]))
    needed = 1 if most in anchored else LONG_TEXT_WORDS
    return {most} if inside[most] >= max(needed, 20 * outside) else set()


def minimum_cut(source: list[float], sink: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay on the source's side of the cheapest cut.

    ``source`` and ``sink`` are capacities from and to the terminals; ``edges``
    cost their capacity in either direction. Augments along shortest paths.
    """
    n = len(source)
    s, t = n, n + 1
    near: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i in range(n):
        direct = min(source[i], sink[i])
        near[s][i], near[i][s] = source[i] - direct, 0.0
        near[i][t], near[t][i] = sink[i] - direct, 0.0
    for (i, j), cost in edges.items():
        near[i][j] = near[i].get(j, 0.0) + cost
        near[j][i] = near[j].get(i, 0.0) + cost
    while True:
        came = {s: s}
        queue = deque([s])
        while queue and t not in came:
            i = queue.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if t not in came:
            return [i in came for i in range(n)]
        path, j = [], t
        while j != s:
            path.append((came[j], j))
            j = came[j]
        flow = min(near[i][j] for i, j in path)
        for i, j in path:
            near[i][j] -= flow
            near[j][i] += flow


def main_text(page: str | None) -> str:
    """The content blocks' text in page order, white space collapsed, joined by spaces.

    A null, empty or textless page gives an empty text.
    """
    plain: set[int] = set()
    while True:
        found = []
        for block in text_blocks(page or "", frozenset(plain)):
            text = " ".join("".join(block.text).split())
            if text:
                found.append((text, block))
        more = wrappers(found)
        if not more:
            break
        plain |= more
    weights = [content_weight(text, block.linked, block.weight) for text, block in found]
    if all(w > 0 for w in weights):
        return " ".join(text for text, _ in found)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, block) in enumerate(found):
        if i:
            edges[i - 1, i] = NEIGHBOUR_COST
        if block.parent in last:
            before = last[block.parent], i
            edges[before] = edges.get(before, 0.0) + SIBLING_COST
        last[block.parent] = i
    content = minimum_cut([max(w, 0.0) for w in weights], [max(-w, 0.0) for w in weights], edges)
    return " ".join(text for (text, _), keep in zip(found, content) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``, from its whole ``html``.

    Rows that repeat are answered each; ids and addresses may be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema if f.name in ("page_id", "url")}
    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )
