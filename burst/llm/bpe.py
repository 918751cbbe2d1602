"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks that are split into pre-tokens
independently of one another.  The split pattern only looks ahead, so as
soon as a chunk shares a pre-token boundary with the chunk before it, in
their overlap, the two agree on all that follows; there the text is cut.
The pieces between these cuts are encoded on their own and give the same
ids as the whole text.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.byte_windows import with_columns

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
AHEAD = 2  # characters after a pre-token that can decide where it ends


def stitch_points(text: str, chunk: int, overlap: int) -> Iterator[int]:
    """Pre-token boundaries, about one for each ``chunk`` characters, at which the text may be cut."""

    def boundaries(start: int, stop: int) -> list[int]:
        return list(accumulate(map(len, SPLIT.findall(text, start, stop)), initial=start))

    right = boundaries(0, chunk + overlap)
    for start in range(chunk, len(text), chunk):
        sure = [at for at in right if at <= start + overlap - AHEAD]
        own, shared = boundaries(start, start + chunk + overlap), set(sure)
        meet = next((k for k, at in enumerate(own) if at in shared), None)
        if meet is None:  # one pre-token covers the overlap: go on from the last boundary known
            right = boundaries(sure[-1], start + chunk + overlap)
        else:
            right = own[meet:]
            # White space before a cut would be split as at a text's end.
            yield from islice((at for at in right[:-1] if not text[at - 1].isspace()), 1)


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str, chunk: int = 1 << 15, overlap: int = 256) -> np.ndarray:
    cuts = [0, *stitch_points(text, chunk, overlap), len(text)] if len(text) > chunk else [0, len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Append ``ids``, the token ids of each whole text, by the ranks in a file that the driver reads.

    Null and empty texts have no ids; strings that look like special tokens
    are ordinary text.  An existing column ``ids`` is replaced.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> list:
        each = [encode_text(load_encoding(ranks.value), t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *each]).astype(np.int32))]

    return with_columns(docs, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]), encode, "text")


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Append ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    with open(ranks_path, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(ids: pa.Array) -> list:
        flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        return [[load_encoding(ranks.value).decode_bytes(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]]

    return with_columns(tokens, T.StructType([T.StructField("decoded", T.BinaryType())]), decode, "ids")


def document_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number and digests of every document's token ids, and the digest of the bytes they decode to."""
    tokens = decode_documents(encode_documents(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
