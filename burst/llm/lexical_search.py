"""The best documents for each of many word queries, by a length-normalised term score.

Tasks read documents a block at a time.  For every query, packed bits tell
which of its terms each document of the block holds; documents with equal
bits form one group, and a group can't score higher than its terms allow
within the block.  Groups are scored from the highest such limit down, until
the next limit is below the worst result still held.  Tasks pass on their
best documents only.

    weight of a term  = floor(1000 ln((2N + 2) / (2df + 1)))
    length of a text  m = 50 + 50 n N div L
    score             = sum of weight * (10^9 tf div (1000 tf + 20 m))

N is the number of documents with words, L the number of all their words,
n a document's own, df the number of documents with the term and tf its
occurrences in one; everything but the weight is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.words import words_of
from burst.session import ship_package

BLOCK_CELLS = 1 << 23  # terms times documents held at once
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which ranks last


@dataclass
class Queries:
    """Queries over one vocabulary; a query's terms are numbers in it, each once."""

    names: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, rows: list) -> Queries:
        """From (item_id, text) rows; rows of one id are one query."""
        words: dict[object, set[bytes]] = {}
        for name, text in rows:
            words.setdefault(name, set()).update(words_of(text))
        vocabulary = {w: k for k, w in enumerate(sorted(set().union(*words.values())))}
        return cls(list(words), [np.array(sorted(map(vocabulary.get, own)), np.int64) for own in words.values()], vocabulary)

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text; then text, term and occurrences of each term found."""
        each, size = [words_of(t) for t in texts], len(self.vocabulary)
        sizes = np.array([len(w) for w in each], np.int64)
        terms = np.fromiter((k for words in each for k in map(self.vocabulary.get, words, repeat(-1))), np.int64, sizes.sum())
        known = terms >= 0
        cells, times = np.unique(np.repeat(np.arange(len(each)), sizes)[known] * size + terms[known], return_counts=True)
        return sizes, cells // max(size, 1), cells % max(size, 1), times


def _statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with words, all words, and the documents that hold each term, counted over the whole corpus."""
    shared, size = docs.sparkSession.sparkContext.broadcast(queries), len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                sizes, _, terms, _ = shared.value.count(batch.column(0).slice(begin, 1000).to_pylist())
                total[:size] += np.bincount(terms, minlength=size)
                total[size:] += np.count_nonzero(sizes), sizes.sum()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["at", "n"])

    total = np.zeros(size + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        total[row["at"]] = row["n"]
    return int(total[size]), int(total[size + 1]), total[:size]


class Best:
    """The ``keep`` best (score, doc_id) of one query so far: highest score first, then smallest id."""

    def __init__(self, keep: int):
        self.keep, self.scores, self.ids = keep, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        """What a document must reach to be held."""
        return int(self.scores[-1]) if len(self.scores) == self.keep else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.keep]
        self.scores, self.ids = scores[order], ids[order]


def rank_block(best: Best, parts: np.ndarray, weights: np.ndarray, ids: np.ndarray) -> None:
    """Add a block's documents to a query's best ones.

    ``parts`` holds each of the query's terms' share in each document, 0
    where it doesn't occur; ``weights`` are the terms' weights.
    """
    present = np.packbits(parts > 0, axis=0).T.copy()
    masks, group = np.unique(present.view(f"V{present.shape[1]}")[:, 0], return_inverse=True)
    held = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(weights))
    limits = held @ (weights * parts.max(axis=1))
    order = np.argsort(-limits)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    documents = np.argsort(place[group], kind="stable")
    ends, limits = np.cumsum(np.bincount(place[group])), limits[order]
    done = at = 0
    while at < len(limits) and limits[at] >= best.floor:
        # As many groups as hold the wanted number of documents, then twice as many each time.
        at = max(at + 1, int(np.searchsorted(ends, max(best.keep, 2 * done))))
        chosen = documents[done : ends[min(at, len(ends)) - 1]]
        scores = weights @ parts[:, chosen]
        high = scores >= best.floor
        best.add(scores[high], ids[chosen[high]])
        done += len(chosen)


def _ranked(docs: DataFrame, queries: Queries, name_type: T.DataType, keep: int) -> DataFrame:
    """The best documents of each task, for every query of one block."""
    n_docs, n_words, holders = _statistics(docs, queries)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))
    at_once = min(max(BLOCK_CELLS // max(len(weights), 1), 16), 1000)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best(keep) for _ in queries.names]
        for batch in batches:
            for begin in range(0, len(batch), at_once):
                ids, texts = (c.slice(begin, at_once) for c in batch.columns)
                sizes, text, term, times = queries.count(texts.to_pylist())
                lengths = np.array([50 + 50 * n * n_docs // max(n_words, 1) for n in sizes.tolist()], np.int64)
                parts = np.zeros((len(weights), len(sizes)), np.int32)
                parts[term, text] = 1_000_000_000 * times // (1000 * times + 20 * lengths[text])
                ids = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
                for own, terms in zip(best, queries.terms):
                    if len(terms):
                        rank_block(own, parts[terms].astype(np.int64), weights[terms], ids)
        for name, own in zip(queries.names, best):
            found = pa.array(own.ids, mask=own.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), kind), found, pa.array(own.scores)], names=["item_id", "doc_id", "score"])

    kind = pa.int64() if isinstance(name_type, T.LongType) else pa.string()
    long = T.LongType()
    schema = T.StructType([T.StructField("item_id", name_type), T.StructField("doc_id", long), T.StructField("score", long)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rank, schema)


def search(docs: DataFrame, items: DataFrame, keep: int = 50, block_chars: int = 1_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``keep`` best of ``docs`` for each of ``items`` (item_id, text).

    Words are runs of ASCII letters and digits and of everything beyond
    ASCII, with A-Z in lower case.  Documents without any of an item's
    terms aren't ranked, so an item may have fewer results or none.  Equal
    scores rank by ascending doc_id, nulls last; repeated documents rank
    one by one.  Item rows that share an id, null included, are one item.
    Items are read ``block_chars`` characters at a time, whatever their
    number; each block reads the documents twice.
    """
    ship_package(docs.sparkSession)
    kind = T.LongType() if isinstance(items.schema["item_id"].dataType, T.IntegralType) else T.StringType()
    items = items.select(F.col("item_id").cast(kind), "text")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    of_block = lambda k: items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
    found = reduce(DataFrame.unionAll, [_ranked(docs, Queries.of(of_block(k)), kind, keep) for k in range(blocks)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select("item_id", "rank", "doc_id", "score")
