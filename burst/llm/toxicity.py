"""Toxicity scores from maximum-scoring segments of word log-odds.

Words, and their beginnings, which inflected and compound words share, are
weighed by the log-odds of toxic against clean training text, under a
Dirichlet prior that the whole corpus provides.  Each distinct pair of one
and the word before it counts once, so that copies and boilerplate don't
pass for evidence.  One scan of a text in linear time
finds every maximal segment whose summed weight can't be raised by growing
or shrinking it.  The chance that clean text of the same length holds a
segment as high follows an extreme-value law; a logistic curve turns the
surprise at a document's best segment into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat
from math import exp, expm1, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import in_fold, sample_per_label, with_columns
from burst.llm.words import words_of
from burst.operators.components import stored
from burst.session import ship_package

SURPRISE_LIMIT = 30.0


def maximal_segments(events: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score) of a text.

    ``events`` holds the words of positive weight by position; every other
    word costs ``gap``.  Segments that may still be joined wait on a stack
    with the totals before and after them, and each joins it and leaves it
    at most once.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for at, weight in events:
        total -= gap * (at - last - 1)
        first, before = at, total
        total += weight
        last = at
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            first, _, before, _ = stack[k]
            del stack[k:]
        stack.append((first, at, before, total))
    return [(first, end, after - before) for first, end, before, after in stack]


def tokens_of(word: bytes) -> tuple[bytes, ...]:
    """What may give a word its weight, the most specific first: the whole word, its first 6 and its first 4 bytes."""
    return word + b" ", word[:6], word[:4]


class Lookup(dict):
    """What ``of`` finds for a word; remembers a bounded number of words."""

    def __init__(self, of: Callable[[bytes], object], limit: int = 300_000):
        super().__init__()
        self.of, self.limit = of, limit

    def __missing__(self, word: bytes):
        value = self.of(word)
        if len(self) < self.limit:
            self[word] = value
        return value


@dataclass
class ToxicityModel:
    """Token weights, the cost of any other word, and the logistic curve over the surprise."""

    weights: dict[bytes, float] = field(default_factory=dict)
    gap: float = 0.02
    bias: float = 0.0
    slope: float = 0.0

    def weight(self, word: bytes) -> float:
        return next((self.weights[t] for t in tokens_of(word) if t in self.weights), 0.0)

    def passages(self, text: str | None, weigh: Lookup) -> list[tuple[int, int, float]]:
        """Segments of a text as word positions with their surprise, -log of the chance under clean text."""
        weights = list(map(weigh.__getitem__, words_of(text)))
        events = [(k, w) for k, w in enumerate(weights) if w] if any(weights) else []
        found = []
        for first, last, score in maximal_segments(events, self.gap):
            expected = exp(min(log(len(weights)) - score, 50))  # segments as high as this in clean text of this length
            found.append((first, last, min(-log(max(-expm1(-expected), 1e-300)), SURPRISE_LIMIT)))
        return found


def _contexts(texts: DataFrame, keep: list[str], vocabulary: set[bytes] | None, most: int = 100_000) -> DataFrame:
    """(``keep`` columns, token, word before it), distinct within every ``most`` of them.

    With a vocabulary only its tokens count, and one more, the empty token,
    stands before every pair of words as a whole.
    """
    ship_package(texts.sparkSession)

    def batch_of(found: set, types: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*keep, "token", "before"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Lookup(tokens_of if vocabulary is None else lambda word: tuple(t for t in tokens_of(word) if t in vocabulary))
        for batch in batches:
            found, types = set(), [*(batch.column(c).type for c in keep), pa.binary(), pa.binary()]
            for text, *key in zip(*(batch.column(c).to_pylist() for c in ("text", *keep))):
                words = [b"", *words_of(text)]
                for at in range(0, len(words) - 1, most):
                    befores, part = words[at : at + most], words[at + 1 : at + 1 + most]
                    each = list(map(tokens.__getitem__, part))
                    if any(each):
                        found.update((*key, t, before) for before, own in zip(befores, each) for t in own)
                    if vocabulary is not None:
                        found.update(zip(*map(repeat, key), repeat(b""), map(b" ".join, zip(befores, part))))
                    if len(found) > most:
                        yield batch_of(found, types)
                        found.clear()
            yield batch_of(found, types)

    added = [T.StructField(c, T.BinaryType()) for c in ("token", "before")]
    return texts.select("text", *keep).mapInArrow(pairs, T.StructType([*(texts.schema[c] for c in keep), *added]))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000, prior_weight: float = 1000.0, least_contexts: int = 4, significance: float = 4.0) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    ``per_class`` texts of each label bound the sample; the prior is each
    token's share of all pairs of words in ``docs``, whatever their number,
    and the share of toxic texts is that over all labels.  With one class only, or none, every text scores that share or
    0.5.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label")).dropna()
    share = known.agg(F.avg("label")).first()[0]
    if share is None or not 0 < share < 1:
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return ToxicityModel(bias=log(share / (1 - share)))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(sample_per_label(known, per_class)), "doc_id").select("label", "text"))
    once = _contexts(sample, ["label"], None).distinct()
    by_token = stored(once.groupBy("token").agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")))
    sizes = [max(n or 0, 1) for n in by_token.where(F.substring("token", -1, 1) == b" ").agg(F.sum("clean"), F.sum("toxic")).first()]
    rare = (F.col("toxic") >= least_contexts) & (F.col("toxic") / sizes[1] > 3 * (F.col("clean") + 1) / sizes[0])
    counts = {bytes(r.token): (r.clean, r.toxic) for r in by_token.where(rare).collect()}
    corpus = {bytes(r.token): r.n for r in _contexts(docs, [], set(counts)).groupBy("token").agg(F.approx_count_distinct("before").alias("n")).collect()} if counts else {}
    total, model = corpus.pop(b"", 0), ToxicityModel()
    for token, n in corpus.items():
        prior, seen = prior_weight * n / (max(total, n) + 1), counts[token]
        clean, toxic = (log((k + prior) / (size + prior_weight - k - prior)) for k, size in zip(seen, sizes))
        # Half a context at least: a word that clean text never has isn't thereby uncertain.
        if (toxic - clean) / sum(1 / (k + max(prior, 0.5)) for k in seen) ** 0.5 >= significance:
            model.weights[token] = toxic - clean
    judged = find_passages(sample, model).select("label", _best()).toPandas()
    model.bias, model.slope = _logistic(judged["surprise"].to_numpy(float), judged["label"].to_numpy(float), share)
    return model


def _best():
    return F.coalesce(F.array_max(F.col("passages.surprise")), F.lit(0.0)).alias("surprise")


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Bias and slope of a lightly penalised logistic regression, with classes weighted to their share in the corpus."""
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        penalty = np.array([0, 0.1])
        slope = design.T @ (weight * (y - p)) - penalty * beta
        beta = beta + np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(penalty + 1e-6), slope)
    return float(beta[0]), float(max(beta[1], 0))


def find_passages(docs: DataFrame, model: ToxicityModel, least_surprise: float = 0.0) -> DataFrame:
    """Append ``passages``: first and last word (from 0) of each toxic segment, and its surprise.

    Null and empty texts have none; an existing column ``passages`` is replaced.
    """
    names, kinds = ("first_word", "last_word", "surprise"), (T.IntegerType(), T.IntegerType(), T.DoubleType())
    item = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    arrow = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("surprise", pa.float64())]))

    def find(texts: pa.Array) -> list:
        weigh = Lookup(model.weight)
        return [pa.array([[dict(zip(names, s)) for s in model.passages(t, weigh) if s[2] >= least_surprise] for t in texts.to_pylist()], arrow)]

    return with_columns(docs, T.StructType([T.StructField("passages", T.ArrayType(item))]), find, "text")


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Append ``passages``, ``score`` and ``predicted`` (1 from ``threshold`` on) from the whole of each text.

    A text without a toxic segment, a null or empty one among them, gets
    the share of toxic texts among such.  Repeated rows are judged alike;
    existing columns of those names are replaced.
    """
    score = 1 / (1 + F.exp(-(F.lit(model.bias) + F.lit(model.slope) * _best())))
    return find_passages(docs, model).withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fold."""
    held_out = in_fold("doc_id", folds, fold)
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "score", "predicted", "passages")
