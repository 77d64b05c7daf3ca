"""Extract the main text of web pages from the statistics of their tag paths.

A page is cut into blocks of text. Each block has a tag path, from the root to the element that
holds it, with class names. Text length and punctuation are added up per path: running text
sits in few paths with long, punctuated blocks, while menus and notes have short ones. Both
ratios are smoothed along the page and multiplied; paths above a share of the page's best are
content. They only show where the article is: the ``article`` or ``main`` element around them,
or else the smallest element that holds them all. Every block in it belongs to the article.
Elements whose tag, role or class says what they are (menus, footers, adverts, forms,
comments and the like) never count. Class names also describe layout, as in ``has-sidebar``, so
they say nothing about an element, or in all on a page, that holds most of the running text. The
same goes for a form around the whole page.

Elements are kept as a tree, each once, so deeply nested pages take time and memory in
proportion to their length.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

SHARE = 0.15
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[/!?]?[a-zA-Z](?:[^<>"']|"[^"<>]*"|'[^'<>]*')*+>|<[/!?]?[a-zA-Z][^>]*+>?""", re.S)
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([^\s"'<>/=]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Elements whose content is no text of the page; it ends only at their own closing tag.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Tags that end an open paragraph.
_ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                   "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
_ENDS_ITSELF = {"li", "dt", "dd", "tr", "td", "th", "option"}
_CONTAINERS = {"article", "aside", "body", "div", "main", "section", "table", "ul", "ol", "dl"}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
_BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Marks an element with a listed word as a whole name (``ad``, not ``has-ad``).
_PLAIN = "*"
#: Adverts and comments can be longer than the article; only around the page's headline do these mean nothing.
_PLAIN_WORDS = {_PLAIN, "comment", "comments", "disqus"}
_PUNCTUATION = re.compile(r"[.,;:!?、。]")


class _Element(NamedTuple):
    """An element of a page's tree. ``path`` numbers its tag path; ``text_path`` is that of the
    nearest element around it that is no inline one."""

    tag: str
    parent: int
    path: int
    text_path: int
    boilerplate: bool
    in_article: bool
    in_headline: bool
    words: frozenset[str]


class _Block(NamedTuple):
    """A text with its length in links and the numbers of its tag path and innermost element."""

    path: int
    text: str
    linked: int
    element: int

    @property
    def running(self) -> int:
        """Length of running text: all that is not mostly links."""
        return len(self.text) if 2 * self.linked <= len(self.text) else 0


class _Tree:
    """All elements of a page, parents before children, and which of them are open."""

    def __init__(self) -> None:
        self.elements = [_Element("", 0, 0, 0, False, False, False, frozenset())]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}

    @property
    def innermost(self) -> _Element:
        return self.elements[self.open[-1]]

    def add(self, tag: str, token: str) -> None:
        """Open an element below the innermost open one."""
        values = {name.lower(): next(filter(None, value), "") for name, *value in _ATTRIBUTE.findall(token)}
        marks = " ".join(filter(None, map(values.get, ("class", "id", "role")))).lower()
        says = frozenset()
        if tag not in ("html", "body", "article", "main"):
            says = _BOILERPLATE_WORDS & set(re.split(r"[^a-z]+", marks))
            if says & set(marks.split()):
                says |= {_PLAIN}
        if tag == "form":
            says |= {tag}
        above = self.innermost
        path = self.paths.setdefault((above.path, f"{tag}.{marks}"), len(self.paths) + 1)
        boilerplate = above.boilerplate or tag in _BOILERPLATE_TAGS or (tag == "header" and not above.in_article)
        self.elements.append(_Element(
            tag, self.open[-1], path, above.text_path if tag in _INLINE else path, boilerplate,
            above.in_article or tag in ("article", "main"), above.in_headline or tag == "h1", frozenset(says)))
        self.open.append(len(self.elements) - 1)
        self.open_tags[tag] += 1

    def close(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag``, unless an element of ``within`` lies in between."""
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            found = self.elements[self.open[i]].tag
            if found == tag:
                self.open_tags.subtract(self.elements[number].tag for number in self.open[i:])
                del self.open[i:]
                return
            if found in within:
                return

    def totals(self, blocks: list[_Block], amounts: Iterable[int]) -> list[int]:
        """Sum of the blocks' amounts inside each element."""
        sums = [0] * len(self.elements)
        for block, amount in zip(blocks, amounts, strict=True):
            sums[block.element] += amount
        for number in range(len(sums) - 1, 0, -1):
            sums[self.elements[number].parent] += sums[number]
        return sums


def _blocks(page: str, tree: _Tree) -> Iterator[_Block]:
    """Blocks of text outside elements whose tag makes them boilerplate, in page order."""
    pieces: list[str] = []
    linked = at = 0

    def flush() -> Iterator[_Block]:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text and not tree.innermost.boilerplate:
            yield _Block(tree.innermost.text_path, text, linked, tree.open[-1])
        pieces.clear()
        linked = 0

    while match := _TOKEN.search(page, at):
        if match.start() > at:
            pieces.append(page[at : match.start()])
            if any(tree.elements[number].tag == "a" for number in tree.open[-3:]):
                linked += match.start() - at
        at, token = match.end(), match[0]
        name = _NAME.match(token)
        if not name:
            continue
        tag, closing = name[1].lower(), token[1] == "/"
        # Only drawings can close themselves; browsers read <script/> as an open tag.
        if tag == "svg" and token.endswith("/>"):
            continue
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in _INLINE:
            yield from flush()
        if closing:
            tree.close(tag, _CONTAINERS if tag in _INLINE | {"p"} else set())
            continue
        if tag in _ENDS_PARAGRAPH:
            tree.close("p", _CONTAINERS)
        if tag in _ENDS_ITSELF:
            tree.close(tag, {"ul", "ol", "dl", "table", "select"} - {tag})
        if tag not in _VOID and not token.endswith("/>"):
            tree.add(tag, token)
    pieces.append(page[at:])
    yield from flush()


def _smooth(values: list[float]) -> list[float]:
    """Weighted means of each value and its two neighbours on either side."""
    weights = (1, 2, 4, 2, 1)
    out = []
    for i in range(len(values)):
        near = [(w, values[i + d]) for d, w in zip(range(-2, 3), weights, strict=True) if 0 <= i + d < len(values)]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def _without_boilerplate(blocks: list[_Block], tree: _Tree) -> list[_Block]:
    """Leave out blocks in forms and in elements whose class, id or role says that they are
    boilerplate."""
    if not any(element.words for element in tree.elements):
        return blocks
    total = sum(block.running for block in blocks)
    held = tree.totals(blocks, (block.running for block in blocks))
    number = next((block.element for block in blocks if tree.elements[block.element].in_headline), 0)
    headline = set()
    while number:
        headline.add(number)
        number = tree.elements[number].parent
    # With a headline elsewhere, a long form is a form and not the page's frame.
    plain = _PLAIN_WORDS | {"form"} if headline else _PLAIN_WORDS
    says = [frozenset()]
    for number, element in enumerate(tree.elements[1:], 1):
        layout = 2 * held[number] > total and (number in headline or not element.words & plain)
        above = says[element.parent]
        says.append(above if layout or element.words <= above else above | element.words)
    by_word: Counter[str] = Counter()
    for block in blocks:
        by_word.update(dict.fromkeys(says[block.element], block.running))
    usual = {word for word, length in by_word.items() if 2 * length > total} - plain - {"form"}
    return [block for block in blocks if says[block.element] <= usual]


def _article(strong: list[_Block], tree: _Tree) -> int:
    """The article or main element around all ``strong`` blocks, or else the smallest element
    that holds them; 0 is the whole page."""
    counts = tree.totals(strong, [1] * len(strong))
    common = [number for number, count in enumerate(counts) if count == len(strong)]
    named = [number for tag in ("article", "main") for number in common if tree.elements[number].tag == tag]
    return named[0] if named else common[-1]


def main_text(page: str | None) -> str:
    """Main text of an HTML page: its content blocks, one per line; empty if there is none."""
    tree = _Tree()
    blocks = _without_boilerplate(list(_blocks(page or "", tree)), tree)
    if not blocks:
        return ""
    length, marks, nodes, links = (defaultdict(int) for _ in range(4))
    for block in blocks:
        length[block.path] += len(block.text)
        marks[block.path] += len(_PUNCTUATION.findall(block.text))
        nodes[block.path] += 1
        links[block.path] += block.linked
    text_ratio = _smooth([length[b.path] / nodes[b.path] for b in blocks])
    mark_ratio = _smooth([(1 + marks[b.path]) / nodes[b.path] for b in blocks])
    score: dict[int, float] = defaultdict(float)
    for block, text, mark in zip(blocks, text_ratio, mark_ratio, strict=True):
        if 2 * links[block.path] <= length[block.path]:
            score[block.path] += text * mark
    if not score:
        return ""
    # A path counts by all its blocks, so many paragraphs outweigh one long note.
    least = SHARE * max(score.values())
    strong = [block for block in blocks if score.get(block.path, 0) >= least]
    article = _article(strong, tree)
    inside = [article == 0]
    for number, element in enumerate(tree.elements[1:], 1):
        inside.append(number == article or inside[element.parent])
    named = tree.elements[article].tag in ("article", "main")
    kept = [b for b in blocks if inside[b.element] and (named or 2 * b.linked <= len(b.text) or score.get(b.path, 0) >= least)]
    if not named and not any(tree.elements[b.element].in_headline for b in kept):
        # The headline may stand before the element that holds the paragraphs.
        kept = [b for b in blocks[: blocks.index(kept[0])] if tree.elements[b.element].in_headline][-1:] + kept
    return "\n".join(b.text for b in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every row of ``pages`` from its whole
    ``html``. Null pages and pages without content have an empty text."""
    pages = pages.drop("text", "n_chars")
    place = pages.columns.index("html")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pages.dtypes)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                texts = [main_text(page) for page in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                    names=[*part.schema.names, "text", "n_chars"])

    return pages.mapInArrow(of_batches, f"{schema}, text string, n_chars long")
