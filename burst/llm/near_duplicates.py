"""SimHash near-duplicate groups, found with Burkhard-Keller trees.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are near copies.  Equal fingerprints are
one node.  Nodes are dealt to shards that agree in all but a few of eight
8-bit blocks: two fingerprints within the distance leave at least that many
blocks equal, so every close pair meets in a shard, and a shard can't hold
more than the codes its free bits allow (65,536 at distance 2) however many
copies a text has.  Each shard's tree keys the children of a node by their
Hamming distance to it, so a search follows only the edges within the
radius.  A shard reports a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from burst.llm.byte_windows import with_columns
from burst.operators.components import smallest_reachable, stored
from burst.session import ship_package

BLOCKS = 8
HOT_SHARE = 1000  # a fingerprint of over one in so many rows is hot, so there are fewer hot ones than that


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Bits that are set in over half of the hashes of the text's shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    spans = map(slice, [0, *ends[:-width].tolist()], (ends[width - 1 :] - 1).tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(seed)), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


class BKTree:
    """Codes in a tree whose edges are labelled with the Hamming distance of child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, code: int) -> None:
        if self.root is None:
            self.root = (code, {})
            return
        at = self.root
        while distance := (at[0] ^ code).bit_count():
            if distance not in at[1]:
                at[1][distance] = (code, {})
                return
            at = at[1][distance]

    def within(self, code: int, radius: int) -> Iterator[int]:
        """Codes in the tree at most ``radius`` bits away."""
        todo = [self.root] if self.root else []
        while todo:
            here, children = todo.pop()
            distance = (here ^ code).bit_count()
            if distance <= radius:
                yield here
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])


def shard_links(codes: list[int], names: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links (name, smallest name) that connect what is connected within one shard."""
    tree, top = BKTree(), {}

    def find(code: int) -> int:
        while top[code] != code:
            top[code] = code = top[top[code]]
        return code

    name = dict(zip(codes, names))
    for code in sorted(name, key=name.get):
        top[code] = code
        for near in tree.within(code, radius):
            a, b = sorted((find(code), find(near)), key=name.get)
            top[b] = a
        tree.add(code)
    return ((name[c], name[find(c)]) for c in name if find(c) != c)


def fingerprint_documents(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of whole texts; a null text counts as one without words."""
    prints = lambda texts: [[fingerprint(t or b"", shingle, seed) for t in texts.cast(pa.binary()).to_pylist()]]
    return with_columns(docs.select("doc_id", "text"), T.StructType([T.StructField("fingerprint", T.LongType())]), prints, "text").drop("text")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Texts link at ``distance`` or fewer differing bits; ``component_id`` is
    the smallest doc_id that links reach.  Texts without words, empty or
    null, share fingerprint 0 and link like any other.  A row without a
    doc_id joins its fingerprint's component but can't name one; null if
    no row with an id has that fingerprint.  Repeated rows each get theirs.
    """
    prints = stored(fingerprint_documents(docs, shingle, seed))
    ship_package(docs.sparkSession)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(blocks, max(BLOCKS - distance, 1))]
    shards = F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("kept")) for k, m in enumerate(masks))))
    dealt = nodes.dropna().select("fingerprint", "node", shards.alias("shard")).repartition("shard")
    shared = dealt.groupBy("shard").agg(F.collect_list("fingerprint").alias("codes"), F.collect_list("node").alias("names")).where(F.size("codes") > 1)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {x for codes, names in zip(*(c.to_pylist() for c in batch.columns)) for x in shard_links([c % (1 << 64) for c in codes], names, distance)}
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    roots = smallest_reachable(shared.select("codes", "names").mapInArrow(connect, "a long, b long"))
    components = stored(nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"), "copies"))
    # Rows of hot fingerprints stay where they are; only the others are shuffled to their component.
    hot = F.broadcast(components.where(F.col("copies") * HOT_SHARE > prints.count()))
    rest = prints.join(hot, "fingerprint", "left_anti").join(components, "fingerprint")
    return prints.join(hot, "fingerprint").unionByName(rest).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, that of the smallest doc_id, with all columns.

    Of repeated rows of one doc_id one stays.  Rows without a doc_id can't
    be told apart from others and stay.
    """
    found = near_duplicates(docs, shingle, distance)
    kept = docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return kept.select("*", F.struct(nth.alias("nth")).alias("__copy")).where("__copy.nth = 1 or doc_id is null").select(docs.columns)


def document_near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups with fingerprints as 16 hexadecimal digits."""
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
