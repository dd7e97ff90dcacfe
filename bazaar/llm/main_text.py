"""The main text of web pages, by gradient-boosted trees over their elements.

Every block element of a page is described by its tag, the words in its
attributes, its depth and place among its siblings, and the density of text,
links and paragraphs below it. Boosted trees give the probability that an
element holds main text if the one around it does. Decoding goes from the
page's body down and enters kept elements only, so an article can shed an
advert but a menu can't keep one of its links.

The trees are fitted to made-up pages with known main text (see ``layouts``).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import text_blocks
from bazaar.llm.layouts import MAIN, example_pages

EXAMPLES = 800
TREES = 40
DEPTH = 5
BINS = 24
STEP = 0.25
NAMES = 60
MEASURES = 19
UNLIKELY = -2.5

SILENT = {"script", "style", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: What a head may hold. Anything else ends it, because HTML lets its end tag be left out.
IN_HEAD = {"html", "head", "title", "meta", "link", "base", "script", "style", "template", "noscript"}
BLOCKS = (
    "body div section article main header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr pre "
    "blockquote figure figcaption form fieldset address details summary button label"
).split()
TAG = {tag: k for k, tag in enumerate(BLOCKS)}
#: Elements that an opening tag closes when they are still open, because HTML lets their end tags be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}} | {
    tag: {"p"} for tag in BLOCKS if tag not in ("li", "dt", "dd", "tr", "button", "label", "body")
}
HOLDS_ITEMS = {"ul", "ol", "dl", "table"}


class Page(HTMLParser):
    """Block elements of a page in order, and its pieces of text with the element and block each is in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends, self.names = [0], [-1], [0], [""]
        self.texts: list[tuple[int, int, str]] = []
        self.link_chars: Counter[int] = Counter()
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.held: Counter[str] = Counter()
        self.silent: list[str] = []
        self.block = self.links = 0
        self.head = False
        self.feed(html)
        self.close()
        while self.open:
            self._close_last()

    def _close_last(self) -> None:
        tag, element = self.open.pop()
        self.held[tag] -= 1
        self.ends[element] = len(self.tags)
        self.block += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in TAG and set(self.silent) == {"svg"}:
            self.silent.clear()  # a block element ends a drawing without an end tag
        if not self.silent:
            self.head = tag == "head" or (self.head and tag in IN_HEAD)
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.links = 1
        elif tag in ("td", "th"):
            self.handle_data(" ")
        elif tag in TAG and tag != "body":
            closed = CLOSES.get(tag, ())
            for k in range(len(self.open) - 1, 0, -1) if any(self.held[t] for t in closed) else ():
                if self.open[k][0] in closed:
                    while len(self.open) > k:
                        self._close_last()
                    break
                if tag in ("li", "dt", "dd", "tr") and self.open[k][0] in HOLDS_ITEMS:
                    break
            self.open.append((tag, len(self.tags)))
            self.held[tag] += 1
            self.parents.append(self.open[-2][1])
            self.tags.append(TAG[tag])
            self.ends.append(0)
            self.names.append(" ".join(v for n, v in attrs if v and n in ("class", "id", "role", "aria-label")))
            self.block += 1
            self.links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            if tag in self.silent:
                self.silent.remove(tag)
        elif tag == "head":
            self.head = False
        elif tag == "a":
            self.links = 0
        elif self.held[tag] > 0:
            while self.open[-1][0] != tag:
                self._close_last()
            self._close_last()

    def handle_data(self, data: str) -> None:
        if not self.silent and not self.head:
            element = self.open[-1][1]
            self.texts.append((element, self.block, data))
            if self.links:
                self.link_chars[element] += len(data)


def attribute_words(names: str) -> set[str]:
    """Lower-case words of attribute values: ``siteHeader`` and ``site-header`` have ``site`` and ``header``."""
    return {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}


def describe(page: Page, names: dict[str, int]) -> np.ndarray:
    """A row of features per element."""
    n = len(page.tags)
    own = np.zeros((8, n))
    for element, _, text in page.texts:
        length = len(text)
        if length > 1 or not text.isspace():
            own[0, element] += length
            own[1, element] += text.count(".") + text.count(",")
    for element, chars in page.link_chars.items():
        own[2, element] = chars
    tags, parents, ends = np.array(page.tags), np.array(page.parents), np.array(page.ends)
    own[3] = tags == TAG["p"]
    own[4] = (tags == TAG["li"]) | (tags == TAG["button"]) | (tags == TAG["label"])
    own[5] = 1
    own[6] = (tags == TAG["article"]) | (tags == TAG["main"])
    own[7] = tags == TAG["h1"]
    before = np.concatenate([np.zeros((8, 1)), np.cumsum(own, axis=1)], axis=1)
    text, stops, links, paragraphs, items, elements, holders, titles = before[:, ends] - before[:, :-1]

    depth, place, siblings, alike = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    count: Counter[int] = Counter()
    same: Counter[tuple[int, int]] = Counter()
    for k in range(1, n):
        up = page.parents[k]
        depth[k] = depth[up] + 1
        place[k] = count[up]
        count[up] += 1
        same[up, page.tags[k]] += 1
    for k in range(1, n):
        siblings[k] = count[page.parents[k]]
        alike[k] = same[page.parents[k], page.tags[k]]
    total = max(1.0, text[0])
    above = np.maximum(parents, 0)
    rows = np.zeros((n, MEASURES + len(BLOCKS) + len(names)), np.float32)
    rows[:, :MEASURES] = np.stack([
        np.log1p(text), np.log1p(own[0]), text / total, links / np.maximum(text, 1), stops / np.maximum(text, 1),
        text / elements, paragraphs, items / elements, elements, depth, place, siblings, alike / np.maximum(siblings, 1),
        before[0, :-1] / total, text / np.maximum(text[above], 1), np.log1p(text[above]), tags[above], holders, titles,
    ], axis=1)
    rows[np.arange(n), MEASURES + tags] = 1
    at = MEASURES + len(BLOCKS)
    for k, given in enumerate(page.names):
        for word in attribute_words(given) if given else ():
            if word in names:
                rows[k, at + names[word]] = 1
    return rows


class Model(NamedTuple):
    """Trees of one depth as rows of inner nodes (feature, limit) and leaves, and the attribute words they know."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float
    names: dict[str, int]


def boost(rows: np.ndarray, target: np.ndarray, names: dict[str, int]) -> Model:
    """Fit trees to the gradient of the logistic loss, splitting at quantiles of each feature."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) if len(np.unique(c)) > 2 else np.array([0.5]) for c in rows.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, rows.T, strict=True)])
    base = float(np.log(target.mean() / (1 - target.mean())))
    score = np.full(len(target), base)
    features, limits, leaves = [], [], []
    for _ in range(TREES):
        guess = 1 / (1 + np.exp(-score))
        slope, bend = target - guess, guess * (1 - guess)
        at, tree, bounds = np.zeros(len(target), int), [], []
        for level in range(DEPTH):
            width = 2**level
            best = np.full(width, -1.0)
            chosen = np.zeros((2, width), int)
            for f, column in enumerate(binned):
                where = at * BINS + column
                g, h = (np.bincount(where, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                gain = gain[:, : len(cuts[f])]
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best[better], chosen[0, better], chosen[1, better] = gain[np.arange(width), cut][better], f, cut[better]
            at = 2 * at + (binned[chosen[0, at], np.arange(len(at))] > chosen[1, at])
            tree += chosen[0].tolist()
            bounds += [cuts[f][c] for f, c in chosen.T]
        g, h = (np.bincount(at, w, 2**DEPTH) for w in (slope, bend))
        leaf = STEP * g / (h + 1)
        score += leaf[at]
        features.append(tree)
        limits.append(bounds)
        leaves.append(leaf)
    return Model(np.array(features), np.array(limits, np.float32), np.array(leaves), base, names)


def log_odds(model: Model, rows: np.ndarray) -> np.ndarray:
    """The trees' sum for each row."""
    score, every = np.full(len(rows), model.base), np.arange(len(rows))
    for features, limits, leaves in zip(model.features, model.limits, model.leaves, strict=True):
        at = np.zeros(len(rows), int)
        for level in range(DEPTH):
            node = at + 2**level - 1
            at = 2 * at + (rows[every, features[node]] > limits[node])
        score += leaves[at]
    return score


@cache
def fitted_model(examples: int = EXAMPLES) -> Model:
    """Trees fitted to example pages. An element's label says whether main text lies in it.

    Elements inside one without main text are left out: decoding never asks about them.
    """
    pages = [Page(html) for html in example_pages(examples)]
    seen = Counter(w for page in pages for names in page.names for w in attribute_words(names))
    names = {word: k for k, (word, _) in enumerate(seen.most_common(NAMES))}
    rows, target = [], []
    for page in pages:
        own = np.zeros(len(page.tags) + 1)
        for k, (element, block, text) in enumerate(page.texts):
            own[element + 1] += MAIN in text
            page.texts[k] = (element, block, text.replace(MAIN, ""))
        inside = np.cumsum(own)
        holds = inside[np.array(page.ends)] > inside[:-1]
        open_to_choice = holds[np.maximum(page.parents, 0)]
        rows.append(describe(page, names)[open_to_choice])
        target.append(holds[open_to_choice])
    return boost(np.concatenate(rows), np.concatenate(target).astype(float), names)


def kept_elements(page: Page, odds: np.ndarray) -> list[bool]:
    """From the body down, the elements that rather hold main text than not and lie in kept ones only.

    A kept element without text of its own must have its main text further
    down, so at least its likeliest part is kept too, if not very unlikely.
    """
    likely, own = odds.tolist(), {element for element, _, text in page.texts if not text.isspace()}
    parts: dict[int, list[int]] = {}
    for k, up in enumerate(page.parents):
        parts.setdefault(up, []).append(k)
    kept = [False] * len(likely)
    kept[0] = True
    for k, inner in sorted(parts.items()):
        if k >= 0 and kept[k]:
            chosen = [c for c in inner if likely[c] > 0]
            best = max(inner, key=likely.__getitem__)
            if not chosen and k not in own and likely[best] > UNLIKELY:
                chosen = [best]
            for c in chosen:
                kept[c] = True
    return kept


def assemble(page: Page, kept: list[bool]) -> str:
    """Text of the kept elements: white space as single spaces, blocks apart by an empty line."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def main_texts(model: Model, pages: list[str]) -> list[str]:
    """The main text of each page; empty where there is none."""
    parsed = [Page(html) for html in pages]
    rows = [describe(page, model.names) for page in parsed]
    odds = np.split(log_odds(model, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [assemble(p, kept_elements(p, o)) for p, o in zip(parsed, odds, strict=True)]


def _extractor(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html", 2 << 20):
            texts = main_texts(model, [html or "" for html in block.column("html").to_pylist()])
            columns = [block.column("page_id"), block.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    return extract


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id, url, text``: the main text of each page of ``page_id, url, html``.

    A page without main text, or whose html is null or empty, has an empty text.
    """
    rows = pages.select("page_id", "url", "html")
    schema = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(_extractor(model or fitted_model()), schema)


def with_length(texts: DataFrame) -> DataFrame:
    """Add ``n_chars``, the text's length in code points."""
    return texts.withColumn("n_chars", F.length("text").cast("long"))
