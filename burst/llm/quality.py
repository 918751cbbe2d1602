"""Quality classification with a byte-level convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned
filters slide over each chunk's bytes, each filter's strongest response in
the chunk is kept, and the mean of these over the chunks gives one
probability.  A filter's weights for a byte come from the byte's embedding,
so that applying a filter is a sum of table look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import PAD, Adam, in_fold, labelled_windows, window_blocks, with_columns

REACH = 6  # bytes that a filter sees
CHUNK = 250  # positions of a filter in a chunk
WIDTH = CHUNK + REACH - 1
FILTERS = 16
EMBEDDING = 8


@dataclass
class QualityModel:
    """The network's arrays; without them every text scores ``prior``."""

    params: dict[str, np.ndarray]
    prior: float = 0.5

    def tables(self) -> np.ndarray:
        """What a byte code adds to each filter at each place of its reach; padding adds nothing."""
        tables = np.einsum("ce,jef->jcf", self.params["bytes"], self.params["filters"])
        tables[:, PAD] = 0
        return tables

    def respond(self, codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Responses (chunk, position, filter) before pooling."""
        out = tables[0].take(codes[:, :CHUNK], 0)
        for j in range(1, REACH):
            out += tables[j].take(codes[:, j : j + CHUNK], 0)
        return out

    def features(self, codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(codes, tables).max(1) + self.params["shift"], 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality; an empty or null text has no chunks and scores by the bias."""
        if not self.params:
            return np.full(len(texts), self.prior)
        tables, totals, counts = self.tables(), np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        for owner, codes in window_blocks(texts, WIDTH, CHUNK, 64):
            np.add.at(totals, owner, self.features(codes, tables))
            counts += np.bincount(owner, minlength=len(texts))
        logit = totals / np.maximum(counts, 1)[:, None] @ self.params["out"] + self.params["bias"]
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit_network(owner: np.ndarray, codes: np.ndarray, target: np.ndarray, prior: float, passes: int = 15, batch: int = 64, rate: float = 0.01) -> QualityModel:
    """Train on texts given as chunks; ``owner`` numbers each chunk's text, ascending."""
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    params = {"bytes": draw(PAD + 1, EMBEDDING), "filters": draw(REACH, EMBEDDING, FILTERS), "shift": np.zeros(FILTERS, np.float32), "out": draw(FILTERS), "bias": np.zeros(1, np.float32)}
    model, adam = QualityModel(params, prior), Adam(params, rate)
    begins = np.searchsorted(owner, np.arange(len(target) + 1))
    for _ in range(passes):
        order = rng.permutation(len(target))
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            rows = np.concatenate([np.arange(begins[d], begins[d + 1]) for d in docs])
            counts = begins[docs + 1] - begins[docs]
            text = np.repeat(np.arange(len(docs)), counts)
            adam.step(_gradients(model, codes[rows], text, counts, target[docs]))
    share = target.mean()
    params["bias"] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))  # the sample is balanced, the corpus isn't
    return model


def _gradients(model: QualityModel, codes: np.ndarray, text: np.ndarray, counts: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    p = model.params
    responses = model.respond(codes, model.tables())
    peak = responses.argmax(1)
    best = np.take_along_axis(responses, peak[:, None], 1)[:, 0] + p["shift"]
    pooled = np.zeros((len(target), FILTERS), np.float32)
    np.add.at(pooled, text, np.maximum(best, 0) / counts[text, None])
    error = (1 / (1 + np.exp(-(pooled @ p["out"] + p["bias"]))) - target).astype(np.float32) / len(target)
    d_best = (error[:, None] * p["out"])[text] / counts[text, None] * (best > 0)
    d_tables = np.zeros((REACH, PAD + 1, FILTERS), np.float32)
    for j in range(REACH):
        np.add.at(d_tables[j], (np.take_along_axis(codes, peak + j, 1), np.arange(FILTERS)), d_best)
    d_tables[:, PAD] = 0
    return {
        "bytes": np.einsum("jcf,jef->ce", d_tables, p["filters"]),
        "filters": np.einsum("ce,jcf->jef", p["bytes"], d_tables),
        "shift": d_best.sum(0),
        "out": pooled.T @ error + 1e-4 * p["out"],
        "bias": error.sum(keepdims=True),
    }


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000, per_text: int = 12) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    ``per_class`` texts of each label and ``per_text`` chunks of each text
    bound the sample; the share of good texts is counted over all labels.
    With one class only, or none, every text scores that share or 0.5.
    """
    known = labels.select("doc_id", F.col("quality").alias("label")).dropna()
    prior = known.agg(F.avg("label")).first()[0]
    owner, target, codes = labelled_windows(docs, known, WIDTH, CHUNK, per_class, per_text)
    if len(set(target.tolist())) < 2 or not 0 < prior < 1:
        return QualityModel({}, 0.5 if prior is None else float(prior))
    return fit_network(owner, codes, target, prior)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Append ``score`` and ``predicted`` (1 from ``threshold`` on) from the whole of each text.

    Null and empty texts get the model's score of a text without content.
    Repeated rows are judged alike; existing columns of those names are
    replaced, all others pass through.
    """
    scored = with_columns(docs, T.StructType([T.StructField("score", T.DoubleType())]), lambda texts: [model.score(texts).astype(float)], "text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fold."""
    held_out = in_fold("doc_id", folds, fold)
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
