"""Main text of web pages, from a graphical model on the page's element tree.

Every block element either belongs to the main text or not. Its own looks speak
for one or the other, and so does what its parent and children are. Messages sent
up the tree and down again give each element's exact probability. The model's
weights are learnt from labelled pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.labelled_pages import PAGES

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<open>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</(?P<close>[a-zA-Z][^\s/>]*)[^>]*>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S)
WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
LABEL = re.compile(r"""\s(keep|drop)(?=[\s>/]|$)""")

#: Elements whose content is no text, those of them that hold no elements, and elements without content.
SKIPPED = frozenset("script style noscript template title textarea select option button iframe object svg math canvas audio video head".split())
RAW = frozenset("script style title textarea iframe noscript template".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand on lines of their own. All others, unknown ones included, are part of a line.
BLOCKS = frozenset(
    "html body address article aside blockquote center details dialog dir div dl dt dd fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup"
    " legend li main menu nav ol p pre search section summary table caption thead tbody tfoot tr td th ul".split())
#: Elements that end an open element of the same group.
SIBLINGS = {"li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}

#: What an element is called, by tag, and words in class and id names that tell its purpose.
TAGS = {t: k for k, names in {
    "article": "article main", "paragraph": "p blockquote pre figcaption dd dt", "heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl menu", "item": "li",
    "navigation": "nav", "header": "header", "footer": "footer address", "aside": "aside dialog", "form": "form fieldset", "table": "table tbody thead tr td th"}.items() for t in names.split()}
HINTS = {w: k for k, names in {
    "side": "nav navigation menu header footer sidebar side breadcrumb breadcrumbs toolbar pagination related recommended widget copyright masthead",
    "advert": "ad ads advert adverts advertisement banner promo promotion sponsor sponsored popup modal newsletter subscribe share social buttons",
    "notice": "cookie cookies consent notice disclaimer alert warning gdpr privacy", "comment": "comment comments reply replies respond discussion",
    "main": "article content main post entry story text body"}.items() for w in names.split()}
LENGTHS = (1, 30, 100, 250)
FEATURES = {name: i for i, name in enumerate([
    "any", *(f"tag {k}" for k in sorted({*TAGS.values(), "other"})), *(f"name {k}" for k in sorted(set(HINTS.values()))), *(f"length {i}" for i in range(len(LENGTHS) + 1)), "links", "some links"])}


@dataclass
class Tree:
    """Block elements of pages in page order, and the blocks of text with the element that each stands in."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    labels: list[bool] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    owner: list[int] = field(default_factory=list)

    def element(self, parent: int, tag: str, rest: str) -> int:
        found = {FEATURES["any"], FEATURES["tag " + TAGS.get(tag, "other")]}
        for name in NAMES.findall(rest) if rest else ():
            found |= {FEATURES["name " + HINTS[w]] for w in re.split(r"[^a-z]+", "".join(name).lower()) if w in HINTS}
        label = LABEL.search(rest) if rest else None
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.labels.append(label[1] == "keep" if label else parent >= 0 and self.labels[parent])
        self.features.append(list(found))
        self.chars.append(0)
        self.link_chars.append(0)
        return len(self.parent) - 1

    def read(self, html: str) -> None:
        """Add the elements and texts of one page."""
        page = self.element(-1, "page", "")
        open_: list[tuple[str, int, bool]] = [("", page, True)]  # tag, the block it is or stands in, and whether it is one
        places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        pieces: list[str] = []
        at = skipped = links = linked = 0

        def end_block() -> None:
            nonlocal linked
            text = WHITE_SPACE.sub(" ", "".join(pieces)).strip(" ")
            if text:
                owner = open_[-1][1]
                self.texts.append(text)
                self.owner.append(owner)
                self.chars[owner] += len(text)
                self.link_chars[owner] += min(linked, len(text))
            pieces.clear()
            linked = 0

        def close(depth: int) -> None:
            nonlocal skipped, links
            if any(block for _, _, block in open_[depth:]):
                end_block()
            for tag, _, _ in open_[depth:]:
                skipped -= tag in SKIPPED
                links -= tag == "a"
                places[tag].pop()
            del open_[depth:]

        def nearest(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> int:
            """The innermost open element of ``tags`` that isn't outside of one of ``within``; 0 if there is none."""
            last = lambda names: max((places[t][-1] for t in names if places[t]), default=0)
            depth = last(tags)
            return depth if depth > last(within) else 0

        def add(text: str) -> None:
            nonlocal linked
            if text and not skipped:
                text = unescape(text)
                pieces.append(text)
                linked += len(text) * (links > 0)

        while found := TOKEN.search(html, at):
            add(html[at : found.start()])
            at = found.end()
            if found["open"]:
                tag = found["open"].lower()
                if tag in EMPTY and tag != "hr":
                    if tag == "br":
                        pieces.append(" ")
                    continue
                if tag in RAW:
                    end = re.compile(f"</{tag}", re.I).search(html, at)
                    at = end.start() if end else len(html)
                block = not skipped and (tag in BLOCKS or tag == "hr")
                if tag in SIBLINGS:
                    group = tuple(t for t, k in SIBLINGS.items() if k == SIBLINGS[tag])
                    if depth := nearest(group, ("ul", "ol", "dl", "table", "select")):
                        close(depth)
                elif block and (depth := nearest(("p",), ("td", "th", "li", "div", "article", "section", "button", "object"))):
                    close(depth)
                if block:
                    end_block()
                if tag == "hr":
                    continue
                skipped += tag in SKIPPED
                links += tag == "a"
                places[tag].append(len(open_))
                open_.append((tag, self.element(open_[-1][1], tag, found["rest"]) if block else open_[-1][1], block))
            elif found["close"]:
                if depth := nearest((found["close"].lower(),)):
                    close(depth)
        add(html[at:])
        close(1)
        end_block()

    def describe(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parents, depths and a row of features for every element."""
        parent, depth, chars, linked = (np.array(x, np.int64) for x in (self.parent, self.depth, self.chars, self.link_chars))
        rows = np.repeat(np.arange(len(parent)), [len(f) for f in self.features])
        table = np.zeros((len(parent), len(FEATURES)), np.float32)
        table[rows, np.concatenate([np.array(f, np.int64) for f in self.features])] = 1
        table[np.arange(len(parent)), FEATURES["length 0"] + np.searchsorted(LENGTHS, chars, "right")] = 1
        table[:, FEATURES["links"]] = 2 * linked > chars
        table[:, FEATURES["some links"]] = (linked > 0) & (2 * linked <= chars)
        return parent, depth, table


def _either(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(x[..., 0], x[..., 1])


def marginals(parent: np.ndarray, depth: np.ndarray, own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product on trees: each element's log-probabilities, and those of it with its parent as [element, parent's state, own state].

    ``own`` holds each element's potentials, ``pair`` those of [parent's state, child's state]; both are logarithms.
    """
    up, down, message = own.copy(), np.zeros_like(own), np.zeros_like(own)
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])[1:]
    for level in reversed(levels):
        message[level] = _either(up[level][:, None, :] + pair)
        np.add.at(up, parent[level], message[level])
    both = np.zeros((len(own), 2, 2))
    for level in levels:
        above = up[parent[level]] + down[parent[level]] - message[level]
        down[level] = _either(above[:, None, :] + pair.T)
        both[level] = above[:, :, None] + pair + up[level][:, None, :]
    alone = up + down
    return alone - _either(alone)[:, None], both - np.logaddexp(_either(both[:, 0]), _either(both[:, 1]))[:, None, None]


@dataclass
class ContentModel:
    """How much each feature speaks for main text, and the potentials of parent and child."""

    weights: np.ndarray
    pair: np.ndarray

    def content(self, tree: Tree) -> np.ndarray:
        """Each element's probability to belong to the main text."""
        parent, depth, table = tree.describe()
        own = np.stack([np.zeros(len(parent)), table @ self.weights], 1)
        return np.exp(marginals(parent, depth, own, self.pair)[0][:, 1])


def fit_content_model(pages: Sequence[str] = PAGES, steps: int = 400, rate: float = 0.5, decay: float = 0.002) -> ContentModel:
    """Fit by gradient ascent on the likelihood of the pages' labels: what they show less what the model expects."""
    tree = Tree()
    for page in pages:
        tree.read(page)
    parent, depth, table = tree.describe()
    label, child = np.array(tree.labels, int), parent >= 0
    seen_pair = np.zeros((2, 2))
    np.add.at(seen_pair, (label[parent[child]], label[child]), 1)
    model = ContentModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    for _ in range(steps):
        own = np.stack([np.zeros(len(parent)), table @ model.weights], 1)
        alone, both = marginals(parent, depth, own, model.pair)
        model.weights += rate * (table.T @ (label - np.exp(alone[:, 1])) / len(pages) - decay * model.weights)
        model.pair += rate * ((seen_pair - np.exp(both[child]).sum(0)) / len(pages) - decay * model.pair)
    return model


def extract_texts(pages: list[str | None], model: ContentModel) -> list[str]:
    """The main text of each page, its blocks joined by line breaks."""
    tree, ends = Tree(), [0]
    for html in pages:
        tree.read(html or "")
        ends.append(len(tree.texts))
    kept = (model.content(tree)[np.array(tree.owner, np.int64)] > 0.5).tolist()
    return ["\n".join(t for t, k in zip(tree.texts[a:b], kept[a:b]) if k) for a, b in zip(ends, ends[1:])]


def extract_main_text(pages: DataFrame, labelled: Sequence[str] = PAGES) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars`` per row of ``pages`` (``page_id, url, html``; other columns are ignored).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. Character references are decoded, white space within a
    block becomes one space, and blocks are joined by line breaks. Null and empty
    pages have an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit_content_model(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                some = batch.slice(first, 200)
                texts = extract_texts(some.column(2).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
