"""Language identification with a bidirectional gated recurrent network over bytes.

Each window of a text is read forwards and backwards by gated recurrent
units; every byte position gets a probability for each language, and a
document's probabilities are the means over all its positions.  Gates and
candidates use piecewise-linear squashing, which numpy evaluates several
times faster than exponentials.  The network is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import PAD, Adam, in_fold, labelled_windows, window_blocks, with_columns

WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"


def _read(weights: dict[str, np.ndarray], side: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (position, window, unit) of one direction.

    ``gates_in`` and ``new_in`` map a byte code to what it adds to the
    update and reset gates and to the candidate state; ``gates`` and
    ``new`` do so for the state before.
    """
    gates_in, new_in, gates, new = (weights[f"{side}_{k}"] for k in ("gates_in", "new_in", "gates", "new"))
    n = len(gates)
    h = np.zeros((codes.shape[1], n), np.float32)
    states = np.empty((len(codes), *h.shape), np.float32)
    for t, code in enumerate(codes):
        g = gates_in.take(code, 0)
        g += h @ gates
        np.minimum(np.maximum(g, 0, out=g), 1, out=g)
        c = new_in.take(code, 0)
        c += (g[:, n:] * h) @ new
        np.minimum(np.maximum(c, -1, out=c), 1, out=c)
        if trace is not None:
            trace.append((h, g, c.copy()))
        c -= h
        c *= g[:, :n]
        h = np.add(h, c, out=states[t])
    return states


def _unread(weights: dict[str, np.ndarray], side: str, codes: np.ndarray, trace: list, grad: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time: gradients of one direction's weights from those of its states."""
    gates, new = weights[f"{side}_gates"], weights[f"{side}_new"]
    n, dh = len(gates), np.zeros_like(grad[0])
    grads = {k: np.zeros_like(weights[f"{side}_{k}"]) for k in ("gates_in", "new_in", "gates", "new")}
    for t in range(len(codes) - 1, -1, -1):
        h, g, c = trace[t]
        keep, reset = g[:, :n], g[:, n:]
        dh = dh + grad[t]
        d_new = dh * keep * (np.abs(c) < 1)
        d_reset_h = d_new @ new.T
        d_gates = np.concatenate([dh * (c - h), d_reset_h * h], 1) * ((g > 0) & (g < 1))
        grads["gates"] += h.T @ d_gates
        grads["new"] += (reset * h).T @ d_new
        np.add.at(grads["gates_in"], codes[t], d_gates)
        np.add.at(grads["new_in"], codes[t], d_new)
        dh = dh * (1 - keep) + d_reset_h * reset + d_gates @ gates.T
    grads["gates_in"][PAD] = 0  # padding keeps leaving the state as it is
    return {f"{side}_{k}": v for k, v in grads.items()}


@dataclass
class LanguageModel:
    """Learned languages and the network's arrays; no languages if there was nothing to learn from."""

    languages: list[str]
    params: dict[str, np.ndarray]

    def positions(self, codes: np.ndarray, trace: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States of both directions, and language probabilities (language, position, window), of ``codes`` (position, window)."""
        ahead = _read(self.params, "ahead", codes, trace and trace[0])
        back = _read(self.params, "back", codes[::-1], trace and trace[1])[::-1]
        out = self.params["out"]
        odds = out[:, :HIDDEN] @ ahead.reshape(-1, HIDDEN).T
        odds += out[:, HIDDEN:] @ back.reshape(-1, HIDDEN).T
        odds += self.params["bias"][:, None]
        odds -= odds.max(0)
        np.exp(odds, out=odds)
        odds /= odds.sum(0)
        return ahead, back, odds.reshape(-1, *codes.shape)

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the positions that hold a byte, and its gradients."""
        p, trace = self.params, ([], [])
        ahead, back, probs = self.positions(codes, trace)
        real = codes != PAD
        loss = -np.log(probs[target, :, np.arange(len(target))].T[real] + 1e-9).mean()
        d_logits = (probs - np.eye(len(self.languages), dtype=np.float32)[:, None, target]) * (real / np.float32(real.sum()))
        grads = {"out": np.concatenate([np.einsum("ltb,tbh->lh", d_logits, x) for x in (ahead, back)], 1), "bias": d_logits.sum((1, 2))}
        d_states = np.einsum("ltb,lh->tbh", d_logits, p["out"])
        grads |= _unread(p, "ahead", codes, trace[0], d_states[..., :HIDDEN])
        grads |= _unread(p, "back", codes[::-1], trace[1], d_states[::-1, :, HIDDEN:])
        return float(loss), grads

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 where there is no letter."""
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for owner, codes in window_blocks(texts, WINDOW, WINDOW, 2048) if self.languages else ():
            codes = np.ascontiguousarray(codes.T)
            real = codes != PAD
            probs = self.positions(codes)[2]
            probs *= real
            for k, sums in enumerate([*probs.sum(1), real.sum(0)]):
                totals[:, k] += np.bincount(owner, sums, len(texts))
        probs = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (len(self.languages) > 0)
        best = probs.argmax(1) if self.languages else np.zeros(len(texts), int)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
        return names, np.where(lettered, np.minimum(probs.max(1, initial=0), 1), 0.0)


def fit_network(codes: np.ndarray, target: np.ndarray, languages: list[str], passes: int = 4, batch: int = 256, rate: float = 0.02) -> LanguageModel:
    """Train on windows (window, position) of known language."""
    rng = np.random.default_rng(7)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    params = {"out": draw(len(languages), 2 * HIDDEN, scale=0.3), "bias": np.zeros(len(languages), np.float32)}
    for side in ("ahead", "back"):
        params |= {f"{side}_gates": draw(HIDDEN, 2 * HIDDEN, scale=0.1), f"{side}_new": draw(HIDDEN, HIDDEN, scale=0.3)}
        params |= {f"{side}_gates_in": 0.5 + draw(PAD + 1, 2 * HIDDEN, scale=0.1), f"{side}_new_in": draw(PAD + 1, HIDDEN, scale=0.3)}
        params[f"{side}_gates_in"][PAD, :HIDDEN] = -1e4
    model = LanguageModel(languages, params)
    adam = Adam(params, rate)
    for _ in range(passes):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            adam.step(model.gradients(np.ascontiguousarray(codes[rows].T), target[rows])[1])
    return model


def fit_language_model(docs: DataFrame, per_language: int = 400, per_text: int = 4) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; ``per_language`` texts and ``per_text`` windows of each bound the sample.

    Rows with a null in any of the three teach nothing.
    """
    known = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    owner, labels, codes = labelled_windows(docs, known, WINDOW, WINDOW, per_language, per_text)
    languages, target = np.unique(labels, return_inverse=True) if len(labels) else (np.array([]), labels)
    return fit_network(codes, target[owner], languages.tolist()) if len(languages) else LanguageModel([], {})


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred`` and ``score`` to documents, from the whole of each text.

    A null text, an empty one and one without any letter get ``und`` and
    0.  Repeated rows are judged alike.  Existing columns of those two
    names are replaced; all others pass through.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return with_columns(docs, added, lambda texts: list(model.predict(texts)), "text")


def document_languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Predict every document's language with a model that never saw the documents of the held-out fold."""
    held_out = in_fold("doc_id", folds, fold)
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
