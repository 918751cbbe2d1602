"""Passages that occur more than once anywhere in a corpus, found behind a count-min sketch.

A window is a fixed number of consecutive words.  The smallest hash of the
short word groups in a window is its anchor: equal windows have equal
anchors at equal places, so a window can't occur more often than its anchor
is chosen, and neighbouring windows mostly share one.  Every task counts its
anchors in a sparse count-min sketch; the merged sketch is never too low.
Only windows whose anchor it estimates at two or more are then shuffled and
grouped exactly, by 128-bit digests of their words.

Windows that already repeat within a block of documents travel once for the
block, with their count, so no window gathers more rows than there are
blocks, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import ROWS, with_columns
from burst.session import ship_package

GRAM = 10  # words in an anchor; windows of fewer words are their own anchors
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd 64-bit numbers
CELL_BITS = 27  # cells of a sketch row, as a power of two: one bit each in the merged sketch
SEGMENT_BITS = 20  # cells that are merged together
ANCHORS_AT_ONCE = 1 << 21


def slide(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = op(values[:-step], values[step:])
        done += step
    return values


class WordSpans:
    """The words of several texts in a row, as hashes of any stretch of them."""

    def __init__(self, texts: list[str | None], window: int):
        each = [(t or "").encode().split() for t in texts]
        self.window, self.sizes = window, np.array([len(w) for w in each], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(each)), self.sizes)
        self.words = np.fromiter((h for words in each for h in map(xxhash.xxh3_64_intdigest, words)), np.uint64, len(self.owner))
        count = max(len(self.words) - window + 1, 0)
        self.whole = self.owner[:count] == self.owner[window - 1 :]  # windows that lie in one text

    def digests(self, size: int, factor: int) -> np.ndarray:
        """A 64-bit polynomial hash of every ``size`` consecutive words, wherever they stand."""
        n = len(self.words)
        powers, inverse = (np.cumprod(np.full(n, x, np.uint64)) for x in (factor, pow(factor, -1, 1 << 64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * powers)])
        return (sums[size:] - sums[: n - size + 1]) * inverse[: n - size + 1]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Every window's anchor, and the anchors as often as they are chosen at different places."""
        if not self.whole.any():
            return np.zeros(len(self.whole), np.uint64), np.empty(0, np.uint64)
        gram = min(GRAM, self.window)
        grams, span = self.digests(gram, FACTORS[0]), self.window - gram + 1
        lowest = slide(np.minimum, grams, span)
        around = np.zeros(span - 1, np.uint64)
        chosen = slide(np.maximum, np.concatenate([around, np.where(self.whole, lowest, np.uint64(0)), around]), span)
        return lowest, grams[chosen == grams]


def sketch_cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch, numbered through."""
    return [(anchors * np.uint64(f) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits) for row, f in enumerate(FACTORS)]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    for begin in range(0, len(texts), ROWS):
        yield begin, texts.slice(begin, ROWS).to_pylist()


def repeated_cells(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch of all texts: one bit for each cell, set where it counts two or more.

    Its size depends on ``bits`` alone.  A fuller sketch lets more windows
    through to the exact count; it never holds one back.
    """
    ship_package(docs.sparkSession)
    segment_bits = min(SEGMENT_BITS, bits)

    def segments(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells, counts = np.unique(np.concatenate(sketch_cells(np.concatenate(anchors), bits)), return_counts=True)
        names, begins = np.unique(cells >> segment_bits, return_index=True)
        ends = [*begins[1:].tolist(), len(cells)]
        inside, counts = (cells & ((1 << segment_bits) - 1)).astype(np.uint32), np.minimum(counts, 2).astype(np.uint8)
        parts = [[column[a:b].tobytes() for a, b in zip(begins.tolist(), ends)] for column in (inside, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], names=["segment", "cells", "counts"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.uint64)]
        for batch in batches:
            for _, texts in _blocks(batch.column(0)):
                held.append(WordSpans(texts, window).anchors()[1])
                if sum(map(len, held)) > ANCHORS_AT_ONCE:
                    yield from segments(held)
                    held = held[:1]
        yield from segments(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total, at = merged.setdefault(name, np.zeros(1 << segment_bits, np.uint8)), np.frombuffer(cells, np.uint32)
                total[at] = np.minimum(total[at] + np.frombuffer(counts, np.uint8), 2)
        for name, total in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])], names=["segment", "bits"])

    sparse = docs.select("text").mapInArrow(sketch, "segment int, cells binary, counts binary")
    out = np.zeros(len(FACTORS) << bits >> 3, np.uint8)
    size = 1 << segment_bits >> 3
    for row in sparse.repartition("segment").mapInArrow(merge, "segment int, bits binary").toLocalIterator():
        out[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _claims(spans: WordSpans, sketch: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """(text, count, stretch, digest, second digest): windows of a text that repeat if their digests count two or more.

    A stretch is one number, its first window times 2^32 plus its last.
    """
    lowest, _ = spans.anchors()
    at = np.flatnonzero(spans.whole)
    for cells in sketch_cells(lowest, bits):
        at = at[sketch[cells[at] >> 3] >> (7 - (cells[at] & 7)).astype(np.uint8) & 1 == 1]
    high, low = (spans.digests(spans.window, f)[at] if len(at) else np.empty(0, np.uint64) for f in FACTORS)
    order = np.lexsort((low, high))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    copies = np.diff(np.append(np.flatnonzero(fresh), len(at)))
    first = order[fresh]
    # Further copies within the block are known to repeat: neighbours travel as one stretch, under a digest of its own.
    rest = np.sort(order[~fresh])
    begins = np.flatnonzero(np.diff(at[rest], prepend=-2) != 1)
    ends = np.append(begins[1:], len(rest))[: len(begins)] - 1
    begins, ends = rest[begins], rest[ends]
    place = (at[begins].astype(np.uint64) + np.uint64(1)) * np.uint64(FACTORS[1])
    begin, end = (at[np.concatenate([first, own])] for own in (begins, ends))
    text = spans.owner[begin]
    return (
        text,
        np.concatenate([np.minimum(copies, 2), np.full(len(begins), 2)]),
        (begin - spans.starts[text] << 32) + end - spans.starts[text],
        np.concatenate([high[first], high[begins] ^ place]).view(np.int64),
        np.concatenate([low[first], low[begins] + place]).view(np.int64),
    )


def repeated_windows(docs: DataFrame, window: int = 35, bits: int = CELL_BITS) -> DataFrame:
    """(doc_id, text_hash, windows): the places of all windows that also start elsewhere, as stretches."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, bits))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def claim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in _blocks(batch.column(2)):
                text, *claims = _claims(WordSpans(texts, window), sketch.value, bits)
                keys = [batch.column(k).slice(begin, ROWS).take(pa.array(text)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, claims)], names=names)

    long = T.LongType()
    schema = T.StructType([*keyed.schema.fields[:2], *(T.StructField(c, long) for c in ("copies", "stretch", "high", "low"))])
    names = schema.names
    total = F.sum("copies").over(Window.partitionBy("high", "low"))
    found = keyed.mapInArrow(claim, schema).withColumn("total", total).where("total > 1")
    return found.groupBy("doc_id", "text_hash").agg(F.collect_set("stretch").alias("windows"))


def drop_repeated_passages(docs: DataFrame, window: int = 35, bits: int = CELL_BITS) -> DataFrame:
    """Append ``n_words``, ``n_removed`` and ``kept``: the words outside all repeated windows, joined by spaces.

    Words are parted by ASCII white space and compared unchanged.  A word
    goes if a window that covers it also starts anywhere else, in the same
    text or another; a repeated row is another text.  All copies go, none
    is kept.  Null and empty texts have no words and keep an empty text.
    Existing columns of those names are replaced.
    """
    names = ["n_words", "n_removed", "kept"]
    docs = docs.drop(*names)
    found = repeated_windows(docs.select("doc_id", "text"), window, bits)
    found = found.select(F.struct("*").alias("__found"))
    same = F.col("doc_id").eqNullSafe(F.col("__found.doc_id")) & (F.xxhash64("text") == F.col("__found.text_hash"))
    joined = docs.join(found, same, "left").select(*docs.columns, F.struct("text", "__found.windows").alias("__source"))

    def keep(sources: pa.Array) -> list:
        rows = []
        for source in sources.to_pylist():
            words = (source["text"] or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            for stretch in source["windows"] or ():
                edges[stretch >> 32] += 1
                edges[(stretch & 0xFFFFFFFF) + window] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = [words[k] for k in np.flatnonzero(~gone).tolist()] if gone.any() else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return [list(c) for c in zip(*rows)] or [[]] * 3

    added = T.StructType([T.StructField(n, t) for n, t in zip(names, (T.LongType(), T.LongType(), T.StringType()))])
    return with_columns(joined, added, keep, "__source").drop("__source")


def document_repeats(docs: DataFrame) -> DataFrame:
    """How many words of every document lie in repeated passages, and the digest of the others."""
    kept = drop_repeated_passages(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
