"""Main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Every element of a page is described by its tag, the words of its class and
id, its depth, its siblings, and how much text and link text its subtree
holds.  Boosted regression trees turn this into log-odds that the element
carries the article.  The best choice for the whole tree then keeps an
element only together with all elements around it, so that what is kept
never lies in something dropped.

No page comes with labels.  The trees learn from layouts made here, whose
parts are known: text of a bounded sample of real pages is laid out with
many kinds of menus, adverts, notices, forms, comments and wrappers.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import with_columns

# Elements that have no content, that hold no text to read, and that stand inside a line.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("head script style noscript template iframe object svg canvas select option textarea button title".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": set("option optgroup hr select input textarea".split()), "select": {"select", "input", "textarea"}, "button": {"button"},
    "svg": set("b blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li ol p pre s small span strong sub sup table tt u ul var".split()),
}
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())  # any other element ends the head
# Words in tags, classes and ids that tell what a part of a page is for.
HINTS = [
    set("article main content post entry story body text".split()),
    set("nav menu navbar navigation breadcrumb breadcrumbs tabs toc pagination pager".split()),
    set("header masthead topbar banner logo footer bottom copyright legal colophon".split()),
    set("aside sidebar side widget related recommended popular trending tags author bio".split()),
    set("ad ads advert advertisement sponsor sponsored promo promotion outbrain taboola".split()),
    set("cookie consent notice alert popup modal overlay newsletter subscribe signup paywall gdpr message".split()),
    set("comment comments reply replies respond disqus discussion reviews".split()),
    set("form search login social share sharing follow buttons tools".split()),
]
KNOWN = "data-known"  # marks the parts of made-up layouts
TAGS = ["html", "body", "article", "main", "section", "div", "p", "h1", "ul", "li", "a", "table"]


@dataclass
class Node:
    tag: str
    words: frozenset
    parent: int
    depth: int
    nth: int = 0
    parts: list = field(default_factory=list)  # texts, and numbers of child nodes
    known: bool | None = None


class _Tree(HTMLParser):
    """Elements in page order; tolerates missing and stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes, self.open = [Node("", frozenset(), -1, 0)], [0]
        self.silent: list[str] = []  # a silent element and the open ones in it

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def end_silence(self, tag: str) -> None:
        """Close the silent elements whose end tag is left out before ``tag``."""
        if tag == "body" and self.silent[0] == "head":
            self.silent.clear()
        for back in range(len(self.silent) - 1, -1, -1):
            outer = self.silent[back]
            if tag not in IN_HEAD if outer == "head" else tag in ENDED_BY.get(outer, ()):
                del self.silent[back:]
            elif outer in SILENT or outer == "foreignobject":
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent:
            self.end_silence(tag)
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        for back in range(len(self.open) - 1, 0, -1):
            open_tag = self.nodes[self.open[back]].tag
            if tag in ENDED_BY.get(open_tag, ()):
                del self.open[back:]
                break
            if open_tag not in INLINE:
                break
        parent = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
        words = frozenset([tag, *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())]) if named else frozenset([tag])
        node = Node(tag, words, parent, len(self.open), len(self.nodes[parent].parts))
        if attrs and attrs[0][0] == KNOWN:
            node.known = attrs[0][1] == "1"
        self.nodes[parent].parts.append(len(self.nodes))
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        for back in range(len(self.silent) - 1, -1, -1):
            if self.silent[back] == tag:
                del self.silent[back:]
                return
        for back in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[back]].tag == tag:
                del self.open[back:]
                self.silent.clear()
                return

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            self.nodes[self.open[-1]].parts.append(data)


def parse_page(html: str) -> list[Node]:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.nodes


@lru_cache(maxsize=10_000)
def _indicators(tag: str, words: frozenset) -> tuple[float, ...]:
    return tuple(float(tag == t) for t in TAGS) + tuple(float(not hint.isdisjoint(words)) for hint in HINTS)


def describe(nodes: list[Node]) -> np.ndarray:
    """One row of features for each node."""
    n = len(nodes)
    text, linked, below, marks = [0] * n, [0] * n, [1] * n, [0] * n
    for k in range(n - 1, -1, -1):
        node = nodes[k]
        for part in node.parts:
            if part.__class__ is str:
                text[k] += len(part)
                marks[k] += part.count(",") + part.count(".")
        if node.tag == "a":
            linked[k] = text[k]
        if k:
            up = node.parent
            text[up] += text[k]
            linked[up] += linked[k]
            below[up] += below[k]
            marks[up] += marks[k]
    parents = np.array([max(node.parent, 0) for node in nodes])
    places = np.array([(node.depth, node.nth, len(node.parts)) for node in nodes], float)
    shown = np.array([_indicators(node.tag, node.words) for node in nodes])
    hints = shown[:, len(TAGS) :]
    for _ in range(6):  # a hint counts half for each element between
        np.maximum(hints, hints[parents] * 0.5, out=hints)
    text, linked, below, marks = np.array([text, linked, below, marks], float)
    siblings = places[parents, 2]
    own = np.stack([np.log1p(text), text / below, linked / (text + 1), marks / (text + 1) * 100, text / (text[0] + 1), text / (text[parents] + 1), np.log1p(below), places[:, 0], siblings, places[:, 1] / (siblings + 1)], 1)
    return np.concatenate([own, shown], 1).astype(np.float32)


@dataclass
class BoostedTrees:
    """Regression trees of equal depth as arrays: feature and threshold of each inner node, value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            at = np.zeros(len(rows), int)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, features[at]] > thresholds[at])
            out += values[at - inner]
        return out


def boost(rows: np.ndarray, target: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Gradient boosting for the logistic loss, with thresholds at quantiles."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    codes = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], 1)
    inner, share = 2**depth - 1, np.clip(target.mean(), 0.01, 0.99)
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    score = np.full(len(rows), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, at = target - p, p * (1 - p), np.zeros(len(rows), int)
        for node in range(inner):
            mine = np.flatnonzero(at == node)
            best = 1e-6
            for f, cut in enumerate(cuts):
                g = np.bincount(codes[mine, f], slope[mine], len(cut) + 1).cumsum()
                h = np.bincount(codes[mine, f], curve[mine], len(cut) + 1).cumsum()
                gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                if len(gain) and gain.max() > best:
                    best = gain.max()
                    model.features[t, node], model.thresholds[t, node] = f, cut[gain.argmax()]
            at[mine] = 2 * node + 1 + (rows[mine, model.features[t, node]] > model.thresholds[t, node])
        for leaf in range(inner + 1):
            mine = at == leaf + inner
            model.values[t, leaf] = rate * slope[mine].sum() / (curve[mine].sum() + 1)
            score[mine] += model.values[t, leaf]
    return model


def choose(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest set of nodes that holds, with a node, all nodes around it."""
    gain = log_odds.copy()
    for k in range(len(nodes) - 1, 0, -1):
        gain[nodes[k].parent] += max(gain[k], 0)
    kept = gain > 0
    kept[0] = True
    for k in range(1, len(nodes)):
        kept[k] &= kept[nodes[k].parent]
    return kept


def read_blocks(nodes: list[Node], kept: np.ndarray) -> str:
    """Text of the kept nodes: blocks in page order, one a line, white space inside a block as one space."""
    blocks: list[list[str]] = [[]]
    todo: list = [iter(nodes[0].parts)]
    ends = [False]
    while todo:
        part = next(todo[-1], None)
        if part is None:
            todo.pop()
            if ends.pop():
                blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        else:
            node = nodes[part]
            own_line = node.tag not in INLINE
            if own_line:
                blocks.append([])
            elif node.tag == "br":
                blocks[-1].append(" ")
            if kept[part]:
                todo.append(iter(node.parts))
                ends.append(own_line)
    return "\n".join(line for block in blocks if (line := " ".join("".join(block).split())))


def make_page(rng: random.Random, texts: list[str]) -> str:
    """A page in a made-up layout whose elements say whether they carry the article."""
    said = lambda least=20, most=400: rng.choice(texts)[: rng.randint(least, most)]
    mark = lambda tag, known, inside, name="": f'<{tag} {KNOWN}="{known}"' + (f' class="{name}"' if name else "") + f">{inside}</{tag}>"
    links = lambda known=0: mark("ul", known, "".join(mark("li", known, mark("a", known, said(3, 25))) for _ in range(rng.randint(2, 8))))
    prose = lambda known, most=4: "".join(mark("p", known, said()) for _ in range(rng.randint(1, most)))

    def clutter() -> str:
        hint = rng.randrange(1, len(HINTS))
        name = rng.choice(sorted(HINTS[hint])) + rng.choice(["", "", "-box", " block", "-list"])
        inside = rng.choice([said(10, 150), prose(0), links(), mark("form", 0, mark("p", 0, said(5, 40))), mark("div", 0, prose(0, 2))])
        tag = rng.choice(["div", "div", "section"])
        plain = {1: "nav", 2: rng.choice(["header", "footer"]), 3: "aside", 7: "form"}.get(hint)
        return mark(plain, 0, rng.choice([inside, links()])) if plain and rng.random() < 0.5 else mark(tag, 0, inside, name)

    body = [mark(rng.choice(["h1", "h1", "h2"]), 1, said(5, 80))]
    for _ in range(rng.choice([1, 1, 2, 4, 8, 15])):
        kind = rng.random()
        inside = said(1, 600) if kind < 0.8 else mark("b", 1, said(3, 60)) + " " + said()
        body.append(links(1) if kind > 0.97 else mark("blockquote", 1, prose(1, 2)) if kind > 0.93 else mark(rng.choice(["h2", "h3"]), 1, said(5, 50)) if kind > 0.88 else mark("p", 1, inside))
        if rng.random() < 0.06:
            body.append(clutter())
    article = "".join(body)
    if rng.random() < 0.3:
        article = mark("header", 1, body[0]) + "".join(body[1:])
    article = mark("article", 1, article) if rng.random() < 0.6 else mark(rng.choice(["div", "div", "section", "main"]), 1, article, rng.choice(sorted(HINTS[0]) + ["", ""]))
    around = [clutter() for _ in range(rng.randint(0, 4))] + [article] + [clutter() for _ in range(rng.randint(1, 5))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        around = [mark(rng.choice(["div", "main"]), 1, "".join(around), rng.choice(["", "wrap", "container", "page", "content"]))]
    return mark("html", 1, mark("body", 1, "".join(around)))


def fit_extractor(pages: DataFrame, sample: int = 200, layouts: int = 800) -> BoostedTrees:
    """Train on ``layouts`` made-up pages with text from ``sample`` pages at most, 20 passages of each."""
    ids = pages.select(F.xxhash64("html").alias("order")).where(F.col("order").isNotNull()).distinct().orderBy("order").limit(sample)
    passages = F.slice(F.regexp_extract_all("html", F.lit(">([^<>&]{5,600})"), F.lit(1)), 1, 20).alias("texts")
    rows = pages.withColumn("order", F.xxhash64("html")).join(F.broadcast(ids), "order").groupBy("order").agg(F.first(passages).alias("texts")).orderBy("order").collect()
    texts = [t for r in rows for t in r.texts or ()] or ["text"]
    rng = random.Random(7)
    made = [parse_page(make_page(rng, texts)) for _ in range(layouts)]
    features = np.concatenate([describe(nodes)[1:] for nodes in made])
    return boost(features, np.array([bool(node.known) for nodes in made for node in nodes[1:]], float))


def extract_text(html: str | None, model: BoostedTrees) -> str:
    nodes = parse_page(html or "")
    return read_blocks(nodes, choose(nodes, model.log_odds(describe(nodes))))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Append ``text`` and ``n_chars`` to rows with ``html``: the article, one block a line.

    Null, empty and textless pages give an empty text.  Existing columns of
    those names are replaced.
    """

    def extract(pages: pa.Array) -> list:
        texts = []
        htmls = pages.to_pylist()
        for at in range(0, len(htmls), 64):
            trees = [parse_page(h or "") for h in htmls[at : at + 64]]
            odds = model.log_odds(np.concatenate([describe(nodes) for nodes in trees]))
            ends = np.cumsum([len(nodes) for nodes in trees])
            texts += [read_blocks(nodes, choose(nodes, own)) for nodes, own in zip(trees, np.split(odds, ends[:-1]))]
        return [pa.array(texts, pa.string())]

    return with_columns(pages, T.StructType([T.StructField("text", T.StringType())]), extract, "html").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(pages.select("page_id", "url", "html"), fit_extractor(pages)).drop("html")
