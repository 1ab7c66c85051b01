"""The main text of web pages, by a graphical model over the tree of page elements.

Every block element and every run of text is a node that either belongs to the main text or
doesn't. What a node looks like (its tag, the words of its class and id, the length of its
text and how much of it is linked) speaks for one or the other, and parent-child potentials tie
each node to the element around it. Messages passed from the leaves to the root and back (the
sum-product algorithm, exact on trees) give each node's probability. All weights are learned
together from labelled pages, by the likelihood of their labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FITTED_PAGES = 1_500
STEPS = 200
PENALTY = 0.02
SLICE_CHARS = 4_000_000

# Elements of HTML that begin a block of their own.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements whose content isn't text of the page; those of the first kind hold no markup and may end with the page.
RAW = set("iframe noembed noframes script style textarea title".split())
SILENT = RAW | set("button datalist head math noscript object select svg template".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of these kinds ends where the next of its kind begins, unless a list or table lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    **{t: ({"thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
_tag = re.compile(
    r"""<(?:!--|([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)>|/([a-zA-Z][^\s/>]*+)[^>]*+>|[!?/][^>]*+>)"""
)
_opened = re.compile(r"<[a-zA-Z/!?]")
_names = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


@dataclass
class Page:
    """The nodes of one page in page order; a parent comes before its children."""

    parent: list[int]
    look: list[str]  # tag and attributes of an element, empty for text
    text: list[str]  # empty for elements
    linked: list[float]  # share of the text inside links


def read_page(html: str | None) -> Page:
    """The tree of a page's blocks, built as leniently as browsers do: missing end tags are
    added, stray ones ignored, and an unfinished tag at the end dropped."""
    html = html or ""
    page = Page([-1], ["page"], [""], [0.0])
    stack, opened = [(0, "page")], Counter()
    parts: list[str] = []
    links = in_links = 0

    def end_text() -> None:
        nonlocal in_links
        text = " ".join("".join(parts).split())
        if text:
            page.parent.append(stack[-1][0])
            page.look.append("")
            page.text.append(text)
            page.linked.append(min(1.0, in_links / len(text)))
        parts.clear()
        in_links = 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] in tags or stack[i][1] in within), 0)
        if depth and stack[depth][1] in tags:
            opened.subtract(tag for _, tag in stack[depth:])
            del stack[depth:]

    def add(text: str) -> None:
        nonlocal in_links
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                in_links += len(text)

    at, last, endless = 0, html.rfind(">") + 1, set()
    while found := _tag.search(html, at, last):
        add(html[at : found.start()])
        at = found.end()
        start, end = found[1], found[3]
        tag = (start or end or "").lower()
        if found[0] == "<!--":
            end = html.find("-->", found.start() + 2)
            at = end + 3 if end >= 0 else len(html)
        elif start and tag in SILENT:
            closing = None if tag in endless else re.compile(f"</{tag}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            if closing:
                at = closing.end()
            elif tag in RAW:
                at = len(html)
            else:
                endless.add(tag)
        elif tag == "a":
            links = 1 if start else 0
        elif tag == "br":
            parts.append(" ")
        elif tag not in BLOCKS:
            continue
        elif start:
            end_text()
            if stack[-1][1] == "p":
                close({"p"})
            if tag in SIBLINGS and any(opened[t] for t in SIBLINGS[tag][0]):
                close(*SIBLINGS[tag])
            page.parent.append(stack[-1][0])
            page.look.append(f"{tag} {found[2]}" if found[2] else tag)
            page.text.append("")
            page.linked.append(0.0)
            if tag not in EMPTY:
                stack.append((len(page.parent) - 1, tag))
                opened[tag] += 1
        else:
            end_text()
            if opened[tag]:
                close({tag})
    if at < len(html):
        rest = _opened.search(html, max(at, last))
        add(html[at : rest.start() if rest else len(html)])
    end_text()
    return page


def text_blocks(html: str | None) -> list[str]:
    """All blocks of text of a page or of a part of one."""
    return [t for t in read_page(html).text if t]


@lru_cache(100_000)
def element_features(look: str) -> tuple[str, ...]:
    """Names for the tag and for the words of its class, id and role. Long words also
    count by their beginnings, so that ``comments`` and ``commentlist`` have one in common."""
    tag, _, attributes = look.partition(" ")
    words = {w.lower() for names in _names.findall(attributes) for w in _words(names)}
    return (f"<{tag}>", *sorted(words | {f"{w[:5]}-" for w in words if len(w) > 5}))


def text_features(text: str, linked: float) -> tuple[str, ...]:
    return ("text", f"length {min(10, len(text).bit_length())}", f"linked {round(3 * linked)}", f"stop {text[-1] in '.!?:'}")


@dataclass
class Forest:
    """The nodes of many pages in arrays, ordered by depth."""

    parent: np.ndarray
    kind: np.ndarray  # 1 for text, 0 for elements
    levels: list[slice]  # below the roots
    feature: np.ndarray
    owner: np.ndarray  # node of each feature
    place: list[np.ndarray]  # for each page, its nodes in page order


def forest(pages: list[Page], names: dict[str, int]) -> Forest:
    """Features without a number in ``names`` are left out."""
    counts = np.array([len(p.parent) for p in pages], np.int64)
    offset = np.cumsum(counts) - counts
    parent = np.concatenate([np.array(p.parent) + o for p, o in zip(pages, offset)] or [np.empty(0, np.int64)])
    parent[offset] = -1
    depth, above = (parent >= 0).astype(np.int64), parent.copy()
    while (inside := above >= 0).any():  # each step doubles the distance that is looked up
        depth[inside] += depth[above[inside]]
        above[inside] = above[above[inside]]
    order = np.argsort(depth, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    known, owner, kind, node = [], [], np.zeros(len(parent), np.int8), 0
    for page in pages:
        for look, text, linked in zip(page.look, page.text, page.linked):
            found = [names[f] for f in (text_features(text, linked) if text else element_features(look)) if f in names]
            known += found
            owner += [node] * len(found)
            kind[node] = bool(text)
            node += 1
    ends = np.cumsum(np.bincount(depth)) if len(depth) else []
    sorted_parent = parent[order]
    return Forest(
        np.where(sorted_parent >= 0, place[sorted_parent], -1), kind[order], [slice(a, b) for a, b in zip(ends, ends[1:])],
        np.array(known, np.int64), place[np.array(owner, np.int64)] if owner else np.empty(0, np.int64),
        [place[o : o + c] for o, c in zip(offset, counts)],
    )


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(*np.moveaxis(x, axis, 0))


def marginals(nodes: Forest, weights: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each node belongs to the main text, and the probabilities of both
    labels of each node's parent and its own. ``edges`` holds the parent-child potentials
    by kind of child, label of the parent and label of the child."""
    up = np.zeros((len(nodes.parent), 2))
    up[:, 1] = np.bincount(nodes.owner, weights[nodes.feature], len(up))
    tie = edges[nodes.kind]
    sent = np.zeros_like(up)
    for level in reversed(nodes.levels):
        sent[level] = _log_sum(up[level, None, :] + tie[level], 2)
        np.add.at(up, nodes.parent[level], sent[level])
    belief, joint = up.copy(), np.zeros((len(up), 2, 2))
    for level in nodes.levels:
        rest = belief[nodes.parent[level]] - sent[level]
        joint[level] = rest[:, :, None] + tie[level] + up[level, None, :]
        belief[level] += _log_sum(rest[:, :, None] + tie[level], 1)
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint / joint.sum(axis=(1, 2), keepdims=True)


def node_labels(page: Page, main: str | None) -> np.ndarray:
    """Labels of the nodes, from the lines of a page's main text. An element belongs to it
    if it holds some of it and lies within the smallest element that holds all."""
    lines = {" ".join(line.split()) for line in (main or "").split("\n")}
    held = np.array([bool(t) and t in lines for t in page.text], np.int64)
    total = held.sum()
    for i in range(len(held) - 1, 0, -1):
        held[page.parent[i]] += held[i]
    whole = np.flatnonzero(held == total) if total else [0]
    top = next((i for i in reversed(whole) if not page.text[i]), 0)
    return (held > 0) & (np.arange(len(held)) >= top) if total else np.zeros(len(held), bool)


@dataclass
class PageModel:
    names: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray

    def main_texts(self, pages: list[Page]) -> list[str]:
        nodes = forest(pages, self.names)
        likely = marginals(nodes, self.weights, self.edges)[0] > 0.5
        return ["\n".join([t for t, yes in zip(p.text, likely[at]) if yes and t]) for p, at in zip(pages, nodes.place)]


def fit_pages(pages: list[Page], mains: list[str | None]) -> PageModel:
    """Maximize the likelihood of the labels of all nodes, less a penalty on large weights."""
    seen = Counter(f for p in pages for x, t, k in zip(p.look, p.text, p.linked) for f in (text_features(t, k) if t else element_features(x)))
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n > 1))}
    nodes, edges = forest(pages, names), np.zeros((2, 2, 2))
    label = np.zeros(len(nodes.parent), np.int64)
    for page, main, at in zip(pages, mains, nodes.place):
        label[at] = node_labels(page, main)
    inner = np.flatnonzero(nodes.parent >= 0)
    wanted = np.zeros_like(edges)
    np.add.at(wanted, (nodes.kind[inner], label[nodes.parent[inner]], label[inner]), 1)
    weights, n = np.zeros(len(names)), len(names)
    mean, square, scale = np.zeros(n + 8), np.zeros(n + 8), 1 / max(1, len(pages))
    for step in range(1, STEPS + 1):
        likely, joint = marginals(nodes, weights, edges)
        expected = np.stack([joint[inner[nodes.kind[inner] == k]].sum(axis=0) for k in (0, 1)])
        slope = np.concatenate([np.bincount(nodes.feature, (label - likely)[nodes.owner], n), (wanted - expected).ravel()]) * scale
        slope -= PENALTY * scale * np.concatenate([weights, edges.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, edges = weights + move[:n], edges + move[n:].reshape(2, 2, 2)
    return PageModel(names, weights, edges)


def learn_main_text(labelled: DataFrame, pages: int = FITTED_PAGES, html: str = "html", main: str = "main_text") -> PageModel:
    """Fit the model on at most ``pages`` labelled pages, drawn by hash. ``main`` holds the
    main text of a page, one block a line; a page where it is null or empty has none. Rows
    without html are not used. A model of no pages finds no text."""
    rows = labelled.select(F.col(html).alias("html"), F.col(main).alias("main")).where("html is not null")
    drawn = rows.orderBy(F.xxhash64("html"), "html", "main").limit(pages).toPandas()
    return fit_pages([read_page(h) for h in drawn["html"]], list(drawn["main"]))


def extract_main_text(pages: DataFrame, model: PageModel, html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of each page as column ``to``: its blocks in page order, one a
    line, with white space as single spaces and character references decoded. Null and empty pages,
    and pages without main text, give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)  # as large as its features

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for batch in batches:
            texts: list[str] = []
            some, size = [], 0
            for html in batch:
                some.append(read_page(html))
                size += len(html or "")
                if size >= SLICE_CHARS:
                    texts += model.main_texts(some)
                    some, size = [], 0
            yield pd.Series(texts + model.main_texts(some), dtype=object)

    return pages.withColumn(to, extract(F.col(html)))
