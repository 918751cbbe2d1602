"""Find and remove benchmark passages in training text with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton.
Training text streams through it word by word, which tells for every word
how long a passage ending there also occurs in some item.  Wherever that
length reaches a window (a fixed number of words, or a whole shorter item)
the words are hit.  Only runs of words that the benchmark uses at all can
hold a window, so all other text is skipped after one dictionary look-up.
"""

from __future__ import annotations

import hashlib
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import with_columns
from burst.llm.words import WORD_BYTES, words_of


class SuffixAutomaton:
    """All passages of some items' words; knows the windows, and the items each window comes from."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min([window, *(len(codes) for _, codes in coded)])
        # Windows that end in a state: length of the window -> items that have it.
        self.windows: dict[int, dict[int, set]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            for end, (state, _) in enumerate(self.stream(codes), 1):
                if end >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def _add(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length), self.link.append(link), self.step.append(step)
        return len(self.length) - 1

    def _split(self, source: int, code: int) -> int:
        """The state for ``source`` followed by ``code``, parted from longer passages if need be."""
        target = self.step[source][code]
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._add(self.length[source] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = part
        while source >= 0 and self.step[source].get(code) == target:
            self.step[source][code] = part
            source = self.link[source]
        return part

    def _extend(self, last: int, code: int) -> int:
        if code in self.step[last]:
            return self._split(last, code)
        new, at = self._add(self.length[last] + 1, 0, {}), last
        while at >= 0 and code not in self.step[at]:
            self.step[at][code] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, code)
        return new

    def stream(self, codes: list[int]):
        """After each word: the state, and the length of the longest passage ending there."""
        state = length = 0
        for code in codes:
            while state and code not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.step[state]:
                state, length = self.step[state][code], length + 1
            yield state, length

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        edges, found = np.zeros(len(words) + 1, np.int64), set()
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        turns = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]]).astype(np.int8)))
        for begin, end in turns.reshape(-1, 2)[np.diff(turns.reshape(-1, 2), axis=1)[:, 0] >= self.shortest].tolist():
            for at, (state, length) in enumerate(self.stream(codes[begin:end].tolist()), begin + 1):
                while state > 0 and length >= self.shortest:
                    for size, items in self.windows.get(state, {}).items():
                        if size <= length:
                            edges[at - size] += 1
                            edges[at] -= 1
                            found |= items
                    state = self.link[state]
                    length = self.length[state]
        return np.cumsum(edges[:-1]) > 0, found


def automata(benchmark: DataFrame, window: int, block_chars: int = 20_000_000) -> list:
    """Broadcast automata of ``benchmark`` (item_id, text), each over about ``block_chars`` characters at most."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    context = benchmark.sparkSession.sparkContext
    part = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    return [context.broadcast(SuffixAutomaton([(r.item, words_of(r.text)) for r in part.where(F.col("block") == k).collect()], window)) for k in range(blocks)]


def match_all(words: list[bytes], sources: list) -> tuple[np.ndarray, set]:
    hit, found = np.zeros(len(words), bool), set()
    for source in sources:
        more, items = source.value.match(words)
        hit |= more
        found |= items
    return hit, found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Append to documents how many words they have and how many lie in benchmark windows.

    Adds ``n_words``, ``n_hit``, ``n_items`` (items with an occurring
    window), ``items_sha256`` (of those item ids as text, sorted and
    comma-joined) and ``contaminated``.  A null or empty text has no words;
    an item without words has no window; an item without an id counts for
    hits but isn't listed; repeated items count once.  Existing columns of
    those names are replaced.
    """
    sources = automata(benchmark, window)

    def count(texts: pa.Array) -> list:
        rows = []
        for text in texts.to_pylist():
            words = words_of(text)
            hit, found = match_all(words, sources)
            names = sorted(found - {None})
            rows.append((len(words), int(hit.sum()), len(names), hashlib.sha256(",".join(names).encode()).hexdigest()))
        return [list(c) for c in zip(*rows)] or [[]] * 4

    long = T.LongType()
    added = T.StructType([T.StructField("n_words", long), T.StructField("n_hit", long), T.StructField("n_items", long), T.StructField("items_sha256", T.StringType())])
    return with_columns(docs, added, count, "text").withColumn("contaminated", F.col("n_hit") > 0)


def cut_passages(text: str | None, sources: list, coverage: float) -> str | None:
    """The text without its benchmark passages; null if they cover more than ``coverage`` of its words."""
    total = 0
    while text:
        hit, _ = match_all(words_of(text), sources)
        if not hit.any():
            break
        total = total or len(hit)
        raw = text.encode()
        spans = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
        keep, at = [], 0
        for begin, end in turns.tolist():
            keep.append(raw[at : spans[begin][0]])
            at = spans[end - 1][1]
        text = b"".join([*keep, raw[at:]]).decode()
        if len(words_of(text)) < (1 - coverage) * total:
            return None
    return text


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """Documents with benchmark passages cut out, ``n_chars`` counted anew; all other columns as they are.

    Documents that consist of such passages by more than ``coverage`` of
    their words go.  Null and empty texts stay as they are.
    """
    sources = automata(benchmark, window)
    cut = lambda texts: [pa.array([cut_passages(t, sources, coverage) for t in texts.to_pylist()], pa.string()), texts.is_null()]
    added = T.StructType([T.StructField("text", T.StringType()), T.StructField("__was_null", T.BooleanType())])
    clean = with_columns(docs.withColumn("__text", F.col("text")).drop("text"), added, cut, "__text").where("text is not null or __was_null")
    return clean.select(*(F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(c) for c, t in docs.dtypes))
