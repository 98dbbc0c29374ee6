"""The main text of web pages: the article without what surrounds it.

A page becomes a flat list of text blocks in page order.  Each block is described by its
number of words and the share of them in links, by the same two numbers of the blocks
before and after it, by whether it is a heading, and by its zone: inside an article or main
element, inside a part that is named as a menu, footer, advert, comment or the like, or
neither.  A decision tree, trained on the small table in ``labelled_pages``, says
which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.labelled_pages import LABELLED_PAGES
from starmart.llm.words import slices

# A comment, a tag or a declaration.  Quoted attribute values may hold ">".
_MARKUP = re.compile(
    r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)|[!?/][^>]*>)")
_COMMENT_END = re.compile(r"--!?>")
# Elements whose content is never text of the page.
_SKIPPED = frozenset("script style title textarea select button option template noscript iframe svg object "
                     "canvas audio video noframes noembed xmp".split())
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in _SKIPPED}
# Elements that do not begin a new block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label map mark q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_CLOSED_BY_BLOCKS = _HEADINGS | {"p"}
_APART_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# What parts of a page outside its main text are called in class, id and role.
_APART_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|nav|side|alert|search|login|signup|share|sharing|social|related|legal|tools?|complementary|"
    r"contentinfo)(?![a-z])|advert|banner|breadcrumb|comment|consent|cookie|copyright|disqus|footer|masthead|menu|"
    r"modal|navbar|navigation|newsletter|notice|notification|pagination|popup|promo|recommend|repl(?:y|ies)|"
    r"sidebar|sponsor|subscri|toolbar|widget")
_HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])")
_MAIN_NAMES = re.compile(r"(?<![a-z])(?:article|main|post|entry|story)(?![a-z])")
_NOWHERE, _MAIN, _ARTICLE, _APART = 0, 1, 2, -2
_ELSEWHERE = -1  # the page has an article or main part, and the block is outside
FEATURES = ("words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after",
            "zone", "heading")


@dataclass
class Blocks:
    """A page's text blocks in order, with one row of ``FEATURES`` for each."""

    texts: list[str]
    features: list[tuple[float, ...]]


def _zone(name: str, attributes: str, around: tuple[int, int]) -> tuple[int, int]:
    """The zones of an element's text and of the headings in it, given those around it."""
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    if name in _APART_ELEMENTS or (names and _APART_NAMES.search(names)):
        return _APART, _APART
    if name == "header" or (names and name not in _HEADINGS and _HEADER_NAMES.search(names)):
        # An article's own header holds its title.
        return _APART, around[1] if around[1] > 0 else _APART
    if name == "article":
        return _ARTICLE, _ARTICLE
    if name == "main" or (names and name != "body" and _MAIN_NAMES.search(names)):
        return max(around[0], _MAIN), max(around[1], _MAIN)
    return around


def text_blocks(html: str) -> Blocks:
    """Split a page into text blocks; markup that is not closed ends with the page."""
    found: list[tuple[str, int, int, int, bool]] = []  # text, words, words in links, zone, heading
    parts: list[str] = []
    links: list[str] = []
    in_link = False
    stack: list[tuple[str, tuple[int, int]]] = [("", (_NOWHERE, _NOWHERE))]
    open_names: Counter[str] = Counter()
    without_end: set[str] = set()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                links.append(text)

    def finish() -> None:
        if parts:
            words = unescape("".join(parts)).split()
            if words:
                name, zones = stack[-1]
                heading = name in _HEADINGS
                found.append((" ".join(words), len(words), len("".join(links).split()), zones[heading], heading))
            parts.clear()
            links.clear()

    def close(name: str) -> None:
        while open_names[name]:
            top = stack.pop()[0]
            open_names[top] -= 1
            if top == name:
                return

    at, last = 0, html.rfind(">") + 1
    while (tag := _MARKUP.search(html, at, last)) is not None:
        add(html[at:tag.start()])
        at = tag.end()
        comment, closing, name, attributes = tag.groups()
        if comment:
            end = _COMMENT_END.search(html, max(at - 2, 0))
            at = end.end() if end else len(html)
        elif name:
            name = name.lower()
            if name in _INLINE:
                if name == "a":
                    in_link = not closing
                elif name == "br":
                    add(" ")
                continue
            if name in _SKIPPED:
                add(" ")
                if not closing and name not in without_end:
                    if end := _ENDS[name].search(html, at):
                        at = end.end()
                    elif name in ("script", "style"):
                        at = len(html)
                    else:
                        without_end.add(name)
                continue
            finish()
            in_link = False
            if closing:
                close(name)
            elif name not in _VOID:
                if stack[-1][0] in _CLOSED_BY_BLOCKS or stack[-1][0] == name == "li":
                    close(stack[-1][0])
                stack.append((name, _zone(name, attributes, stack[-1][1])))
                open_names[name] += 1
    rest = html[at:]
    # A page cut off inside a tag ends before it.
    cut = re.search(r"<(?:[a-zA-Z/!?]|$)", rest)
    add(rest[:cut.start()] if cut else rest)
    finish()
    return Blocks([f[0] for f in found], _described(found))


def _described(found: list[tuple[str, int, int, int, bool]]) -> list[tuple[float, ...]]:
    best = max((zone for _, _, _, zone, _ in found), default=_NOWHERE)
    sizes = [(0.0, 0.0), *((float(n), linked / n) for _, n, linked, _, _ in found), (0.0, 0.0)]
    return [(*sizes[k + 1], *sizes[k], *sizes[k + 2],
             float(_APART if zone == _APART else zone if zone == best == _NOWHERE else
                   _MAIN if zone == best else _ELSEWHERE), float(heading))
            for k, (_, _, _, zone, heading) in enumerate(found)]


@dataclass
class Tree:
    """A node of the decision tree; a leaf has no feature."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        """Which rows of features are main text."""
        if self.feature < 0 or not len(rows):
            return np.full(len(rows), self.main)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), dtype=bool)
        out[low], out[~low] = self.below.decide(rows[low]), self.above.decide(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray) -> Tree:
    """Fit a tree that splits where the two labels part best (Gini impurity), until each leaf has one label."""
    main = bool(labels.mean() >= 0.5) if len(labels) else False
    best = (len(labels) * labels.var() if len(labels) else 0.0, -1, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = low.sum() * labels[low].var() + (~low).sum() * labels[~low].var()
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(limit))
    _, feature, limit = best
    if feature < 0:
        return Tree(main)
    low = rows[:, feature] <= limit
    return Tree(main, feature, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low]))


def train(labelled_pages: str = LABELLED_PAGES) -> Tree:
    """Fit the tree on pages whose blocks are labelled (see ``labelled_pages``)."""
    rows, labels = [], []
    for page in labelled_pages.strip().split("\n\n"):
        lines = page.split("\n")
        html = "".join(line[2:] for line in lines)
        blocks = text_blocks(re.sub(r"\{(\d+)\}", lambda n: "word " * int(n[1]), html))
        if len(blocks.texts) != len(lines):
            raise ValueError(f"{len(lines)} labels for {len(blocks.texts)} blocks: {html[:80]}")
        rows += blocks.features
        labels += [float(line[0]) for line in lines]
    return grow(np.array(rows), np.array(labels))


def main_text(html: str | None, tree: Tree) -> str:
    """The main text of one page, one line for each block."""
    blocks = text_blocks(html or "")
    if not blocks.texts:
        return ""
    return "\n".join(t for t, main in zip(blocks.texts, tree.decide(np.array(blocks.features))) if main)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line breaks.  A null, empty or textless page has an empty ``text``; a
    page that breaks off is read as far as it goes.  Repeated rows stay.
    """
    tree = tree or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html, tree) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")
