"""Texts as fixed-width byte windows, labelled samples of them, and Adam steps.

Both byte-level networks read documents this way: a text of any length
becomes rows of ``width`` byte codes, every byte in at least one row, so
memory depends on the block size and not on the longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.session import ship_package

ROWS = 1000  # rows held as Python objects at once
PAD = 256  # the code that fills the end of a text's last window


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's decimal text leaves this remainder; false for null keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def with_columns(df: DataFrame, added: T.StructType, compute: Callable[[pa.Array], list], source: str) -> DataFrame:
    """Append columns that ``compute`` derives from one column, ROWS rows at a time.

    Columns of ``df`` that carry an added name are replaced.
    """
    ship_package(df.sparkSession)
    df = df.drop(*(c for c in added.names if c != source))
    names = df.columns + added.names
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, compute(part.column(at)))], names=names)

    return df.mapInArrow(run, T.StructType(df.schema.fields + added.fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets at which each text begins and ends."""
    flat = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def window_blocks(texts: pa.Array, width: int, step: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (index of the text, byte codes): windows start every ``step`` bytes; empty texts have none."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // step)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][owner] + nth * step
    left = sizes[owner] - nth * step
    rows = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)
    for at in range(0, len(owner), block):
        part = slice(at, at + block)
        codes = rows[starts[part]].astype(np.int16)
        short = np.flatnonzero(left[part] < width)
        codes[short] = np.where(np.arange(width) < left[part][short, None], codes[short], PAD)
        yield owner[part], codes


def sample_per_label(labels: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label in ``labels`` (doc_id, label), all if there are fewer; chosen by hash."""
    sizes = labels.groupBy("label").count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < per_class * 1_000_000
    return labels.join(F.broadcast(sizes), "label").where(chosen).select("doc_id", "label")


def labelled_windows(docs: DataFrame, labels: DataFrame, width: int, step: int, per_class: int, per_text: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bounded training sample: (text number, label, codes) of windows spread evenly over the sampled texts.

    ``labels`` holds (doc_id, label).  About ``per_class`` texts of each
    label, and ``per_text`` windows of each text at most, are taken.
    """
    chosen = sample_per_label(labels.dropna(), per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                codes = np.concatenate([np.empty((0, width), np.int16), *(c for _, c in window_blocks(pa.array([text.as_py()], pa.string()), width, step, 4096))])
                if len(codes):
                    codes = codes[np.unique(np.linspace(0, len(codes) - 1, per_text).astype(int))]
                    yield pa.RecordBatch.from_arrays([pa.array([label], batch.column(1).type), pa.array([codes.tobytes()])], names=["label", "codes"])

    kind = sample.schema["label"].dataType
    rows = sorted(sample.mapInArrow(cut, T.StructType([T.StructField("label", kind), T.StructField("codes", T.BinaryType())])).collect())
    each = [np.frombuffer(r.codes, np.int16).reshape(-1, width) for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(c) for c in each]).astype(int)
    return owner, np.array([r.label for r in rows]), np.concatenate([np.empty((0, width), np.int16), *each])


class Adam:
    """Adam updates of a dict of arrays, in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.params[k] -= self.rate * (self.mean[k] / (1 - 0.9**self.t)) / (np.sqrt(self.square[k] / (1 - 0.99**self.t)) + 1e-8)
