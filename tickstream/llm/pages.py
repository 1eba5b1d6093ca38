"""The main text of web pages, without menus, adverts, notices, comments and other surroundings.

A page is read as a flat sequence of text blocks. Each is described by its own and its neighbours' word counts and link
densities, and by what the elements around it say they are. A decision tree, trained on the small table of labelled blocks
below, tells which blocks belong to the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickstream.llm.shared import read, slices

#: What surrounds a block: named as something beside the main text, not named, or named as main text.
BESIDE, UNNAMED, MAIN = -1, 0, 1

#: Labelled blocks of typical layouts, a page on each line. A block is: surroundings, words, words inside links, and 1 if
#: it is main text. Where elements aren't named, only lengths and links tell.
LABELLED_PAGES = """
-1 1 1 0, -1 1 1 0, -1 2 2 0, -1 7 0 0, 1 9 0 1, 1 60 0 1, 1 3 0 1, 1 41 2 1, 1 1 0 1, -1 6 0 0
-1 3 3 0, -1 2 2 0, -1 30 0 0, 1 6 0 1, 1 1 0 1, -1 12 3 0, 1 80 1 1, 1 25 9 1, -1 45 1 0, -1 60 0 0, -1 4 4 0
-1 12 0 0, 1 8 0 1, 1 120 6 1, 1 2 2 0, 1 4 4 0, 1 5 5 0, -1 9 1 0
1 5 0 1, 1 35 0 1, 1 6 1 1, 1 9 0 1, 1 150 0 1, -1 80 2 0, -1 22 0 0
0 1 1 0, 0 1 1 0, 0 2 2 0, 0 8 0 1, 0 70 1 1, 0 45 0 1, 0 5 0 1, 0 66 4 1, 0 3 3 0, 0 4 4 0, 0 6 0 0
0 2 2 0, 0 3 3 0, 0 1 1 0, 0 11 0 1, 0 38 0 1, 0 90 0 1, 0 24 2 1, 0 7 3 0, 0 2 2 0
0 14 14 0, 0 6 6 0, 0 7 0 1, 0 130 5 1, 0 33 0 1, 0 18 0 1, 0 52 1 1, 0 10 9 0, 0 12 12 0, 0 8 1 0
0 4 4 0, 0 5 4 0, 0 210 8 1, 0 16 0 1, 0 95 0 1, 0 9 8 0, 0 3 0 0
-1 2 2 0, -1 1 1 0, 0 9 0 1, 0 48 0 1, 0 12 0 1, 0 77 3 1, -1 30 0 0, -1 5 1 0
0 3 3 0, 0 3 3 0, 0 4 4 0, 0 20 20 0, 0 18 17 0, 0 22 22 0, 0 5 2 0
0 2 2 0, 0 9 0 1, 0 40 0 1, 0 64 0 1
0 60 1 1
0 7 0 1, 0 80 0 1, 0 2 0 1
1 40 2 1
1 12 0 1, 1 55 0 1, 1 3 0 1
-1 2 2 0, -1 3 3 0, 1 1 0 1, 1 4 1 1, 1 2 0 1
-1 25 0 0
-1 3 3 0, 1 8 0 1, 1 1 0 1, 1 30 0 1, -1 5 0 0
-1 1 1 0, 1 6 0 1
"""

#: Elements that never hold main text.
_BESIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "noscript", "template", "svg", "object", "video", "audio"}
#: Words in a class, id or role that name what stands beside the main text.
_BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget".split()
)
_MAIN_WORDS = {"article", "entry", "post", "story"}
#: Elements that begin and end a block.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Open elements that an element of the given kind ends, where their own end is left out.
_ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}, "option": {"option"}}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|title|textarea|iframe|xmp)\b.*?(?:</(?P=raw)\b[^>]*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(10_000)
def surroundings(tag: str, attributes: str) -> int:
    """What an element says it is, by its kind and its class, id and role."""
    if tag in _BESIDE_TAGS:
        return BESIDE
    if tag in ("html", "body"):
        return UNNAMED
    words = {w.lower() for groups in _NAMING.findall(attributes) for w in _WORDS.findall("".join(groups))}
    if words & _BESIDE_WORDS:
        return BESIDE
    return MAIN if tag in ("article", "main") or words & _MAIN_WORDS else UNNAMED


@dataclass
class Block:
    text: str
    words: int
    linked: int
    around: int


def text_blocks(html: str) -> list[Block]:
    """A page's text in blocks: character references decoded, white space as single spaces, empty blocks left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, int]] = []
    opened: Counter = Counter()
    parts: list[str] = []
    linked, link = 0, None  # words inside links; how many elements were open where the present link began

    def finish() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), stack[-1][1] if stack else UNNAMED))
        parts.clear()
        linked = 0

    def close() -> None:
        nonlocal link
        opened[stack.pop()[0]] -= 1
        if link is not None and link > len(stack):
            link = None

    at = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            text = unescape(html[at : markup.start()])
            parts.append(text)
            linked += len(text.split()) if link is not None else 0
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            link = None if markup["end"] else len(stack)
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCK_TAGS or tag in _BESIDE_TAGS:
            finish()
            if markup["end"]:
                while opened[tag]:
                    if stack[-1][0] == tag:
                        close()
                        break
                    close()
            elif tag != "hr":
                while stack and stack[-1][0] in _ENDS.get(tag, {"p"}):
                    close()
                over = stack[-1][1] if stack else UNNAMED
                own = surroundings(tag, markup["attributes"])
                if tag == "header" and over != MAIN:
                    own = BESIDE
                # What lies beside the text stays so, whatever is inside; only a main element begins anew.
                stack.append((tag, own if tag == "main" or over != BESIDE and own else over))
                opened[tag] += 1
    parts.append(unescape(html[at:]))
    finish()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """For each block of a page: surroundings, then words and link density of itself, the block before and the one after."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.array([[b.around] for b in blocks], float).reshape(-1, 1)
    return np.hstack([around, own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:]])


@dataclass
class Node:
    """A question about one feature, or without one an answer."""

    answer: bool
    feature: int | None = None
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None


def grow_tree(features: np.ndarray, labels: np.ndarray) -> Node:
    """A decision tree that splits, while labels differ, where both sides are purest."""
    node, best = Node(bool(labels.mean() > 0.5)), np.inf
    if labels.all() or not labels.any():
        return node
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean())
    for feature, column in enumerate(features.T):
        values = np.unique(column)
        for limit in (values[1:] + values[:-1]) / 2:
            below = column < limit
            left = impurity(labels[below]) + impurity(labels[~below])
            if left < best - 1e-9:
                node.feature, node.limit, best = feature, limit, left
    if node.feature is not None:
        below = features[:, node.feature] < node.limit
        node.below, node.above = grow_tree(features[below], labels[below]), grow_tree(features[~below], labels[~below])
    return node


def answers(node: Node, features: np.ndarray) -> np.ndarray:
    """The tree's answer for each row."""
    if node.feature is None:
        return np.full(len(features), node.answer)
    below = features[:, node.feature] < node.limit
    out = np.empty(len(features), bool)
    out[below], out[~below] = answers(node.below, features[below]), answers(node.above, features[~below])
    return out


def train_blocks(pages: str = LABELLED_PAGES) -> Node:
    """The decision tree for labelled pages, written as ``LABELLED_PAGES`` is."""
    features, labels = [], []
    for page in pages.strip().splitlines():
        rows = [tuple(map(int, block.split())) for block in page.split(",")]
        features.append(block_features([Block("", words, linked, around) for around, words, linked, _ in rows]))
        labels += [main for *_, main in rows]
    return grow_tree(np.vstack(features), np.array(labels))


def extract_text(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """The main text of every page, its blocks joined by line breaks.

    ``pages``: page_id, url, html; other columns are ignored. One row per input row, repeated rows included: page_id, url,
    text, n_chars. Null and empty pages, and pages without main text, give an empty text. An article's own heading belongs to
    it. Markup that isn't closed, at the page's end too, is read as browsers do. An empty table gives an empty result.
    """
    tree = tree or train_blocks()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            read_pages = [text_blocks(html or "") for html in batch.column("html").to_pylist()]
            main = iter(answers(tree, np.vstack([block_features(blocks) for blocks in read_pages])).tolist())
            texts = ["\n".join([b.text for b in blocks if next(main)]) for blocks in read_pages]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(each, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read(spark, folder, "pages"))
