"""How the tokens of two tokenizers line up in the same text.

Wherever a token of each ends at the same byte, the text is cut; the tokens
between two cuts form a group, and every token of the one tokenizer is
linked to every token of the other in its group.

A stretch of text yields a fragment: the tokens before its first cut, the
closed groups, and the tokens after its last cut.  Joining neighbouring
fragments closes the group between them and is associative, so a very long
text is dealt out in byte ranges, aligned by many tasks and joined as a
tree.  Both tokenizers start afresh at a space after any other character.
Such pieces of text are aligned once while a task remembers them, and a
byte range is read from the piece it begins in to the piece it ends in.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.llm.bpe import PATTERN
from burst.session import output_root, ship_package

# From a space after any other character up to the next such space; white space at a text's end belongs to its last piece.
PIECE = re.compile(r" \s*\S*(?:[^\S ]\s*\S*| \s*\Z)*")
SPACE_MARK = "▁"  # how sentence pieces write a space
CHUNK = 1 << 16  # characters of a byte range
FAN = 16  # fragments joined at once
REMEMBERED = 150_000  # pieces whose alignment a task keeps
ROWS = 200  # texts aligned at once
HOT_PAIRS = 500_000  # a pair that makes up over one in so many (document, pair) rows is hot, so there are fewer hot ones

MARKS = ",|;\n"  # what follows an id: another of its group, B's ids, another group, another piece
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokenizers:
    """A byte-level BPE (A, from JSON) and a sentence-piece model with byte fallback (B), with the bytes of their tokens."""

    def __init__(self, json_a: bytes, model_b: bytes):
        # Byte-level BPE writes each byte as a printable character: itself, or the next one from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        of_char = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        model = json.loads(json_a)["model"]
        merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        ranked = dict.fromkeys([*of_char, *merged])  # tokens in the order in which they are merged
        spelt = [bytes(map(of_char.__getitem__, token)) for token in ranked]
        self.a = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(spelt)}, special_tokens={})
        self.id_of_rank = np.array([model["vocab"][token] for token in ranked], np.int64)
        self.bytes_a = [b""] * (1 + int(self.id_of_rank.max()))
        for k, token in zip(self.id_of_rank.tolist(), spelt):
            self.bytes_a[k] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        names = [self.b.id_to_piece(k) for k in range(len(self.b))]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.b.is_byte(k) else t.replace(SPACE_MARK, " ").encode() for k, t in enumerate(names)]
        self.sizes = [np.array(list(map(len, own)), np.int64) for own in (self.bytes_a, self.bytes_b)]

    def encode(self, pieces: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """A's and B's ids of all pieces in a row, how many of A's each piece has, and which pieces a tokenizer changes.

        Every piece begins with a space.  Changed pieces have no ids.
        """
        each = [self.a.encode_ordinary(p) for p in pieces], self.b.encode([p[1:] for p in pieces], num_threads=1)
        flat = lambda: [np.fromiter(chain.from_iterable(own), np.int64) for own in each]
        spelt = lambda a, b: (b"".join(map(self.bytes_a.__getitem__, self.id_of_rank[a].tolist())), b"".join(map(self.bytes_b.__getitem__, b)))
        ids, changed, raw = flat(), np.zeros(len(pieces), bool), "".join(pieces).encode()
        if spelt(ids[0], ids[1].tolist()) != (raw, raw):
            changed = np.array([spelt(np.array(a, np.int64), b) != (p.encode(),) * 2 for p, a, b in zip(pieces, *each)], bool)
            for own in each:
                for k in np.flatnonzero(changed).tolist():
                    own[k] = []
            ids = flat()
        return [self.id_of_rank[ids[0]], ids[1]], np.fromiter(map(len, each[0]), np.int64, len(pieces)), changed


@lru_cache(maxsize=1)
def load_tokenizers(files: tuple[bytes, bytes]) -> Tokenizers:
    return Tokenizers(*files)


@dataclass
class Fragment:
    """A stretch of text: tokens of A and B before its first cut and after its last one, and the groups between.

    Without a cut all tokens are in ``head``.  ``sound`` is false if a
    tokenizer doesn't reproduce the text.  A pair of ids is one number,
    A's id times ``width`` plus B's.
    """

    width: int
    head: tuple[list[int], list[int]] = ((), ())
    cut: bool = False
    tail: tuple[list[int], list[int]] = ((), ())
    groups: list[str] = field(default_factory=list)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))  # tokens of A, of B, groups, links
    pairs: Counter = field(default_factory=Counter)
    sound: bool = True

    def close(self, a: list[int], b: list[int]) -> None:
        """Append a group."""
        if a or b:
            self.groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            self.counts = self.counts + (len(a), len(b), 1, len(a) * len(b))
            often = Counter(b).items()
            for x, m in Counter(a).items():
                for y, n in often:
                    self.pairs[x * self.width + y] += m * n

    def __add__(self, other: Fragment) -> Fragment:
        sound = self.sound and other.sound
        join = lambda x, y: tuple([*p, *q] for p, q in zip(x, y))
        if not self.cut:
            return Fragment(self.width, join(self.head, other.head), other.cut, other.tail, other.groups, other.counts, other.pairs, sound)
        if not other.cut:
            return Fragment(self.width, self.head, True, join(self.tail, other.head), self.groups, self.counts, self.pairs, sound)
        middle = Fragment(self.width)
        middle.close(*join(self.tail, other.head))
        groups, counts = self.groups + middle.groups + other.groups, self.counts + middle.counts + other.counts
        return Fragment(self.width, self.head, True, other.tail, groups, counts, self.pairs + middle.pairs + other.pairs, sound)


def align(a: list[tuple[int, int]], b: list[tuple[int, int]], width: int) -> Fragment:
    """The fragment of neighbouring tokens, each given as its id and the byte at which it ends."""
    cuts = sorted({end for _, end in a} & {end for _, end in b})
    out, i, j = Fragment(width, cut=bool(cuts)), 0, 0
    for k, cut in enumerate(cuts):
        first = i, j
        while i < len(a) and a[i][1] <= cut:
            i += 1
        while j < len(b) and b[j][1] <= cut:
            j += 1
        own = [t for t, _ in a[first[0] : i]], [t for t, _ in b[first[1] : j]]
        if k:
            out.close(*own)
        else:
            out.head = own
    rest = [t for t, _ in a[i:]], [t for t, _ in b[j:]]
    if cuts:
        out.tail = rest
    else:
        out.head = rest
    return out


class Pieces:
    """The groups, counts and pairs of pieces of text, each aligned once while it is remembered."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.widths = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
        self.texts = [f"{k}{mark}" for k in range(max(self.widths)) for mark in MARKS]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)  # tokens of A, of B, groups, links, and 1 for a piece whose bytes change
        self.ends = np.zeros(1, np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)

    def learn(self, pieces: set[str]) -> None:
        """Align the pieces that aren't known yet, all at once: a piece's end is a cut, so none reaches into the next."""
        if len(self.number) + len(pieces) > REMEMBERED:
            self.forget()
        new = list(pieces.difference(self.number))
        if not new:
            return
        ids, tokens, changed = self.tokenizers.encode(new)
        ends = [np.cumsum(size[own]) for size, own in zip(self.tokenizers.sizes, ids)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, own) for own in ends]
        # Tokens before each group, and the piece it belongs to.
        before = [np.searchsorted(own, np.arange(len(cuts) + 1)) for own in group]
        piece = np.repeat(np.arange(len(new)), tokens)[before[0][:-1]]
        each = [np.diff(own) for own in before]
        counts = np.zeros((len(new), 5), np.int64)
        for column, of_group in enumerate((*each, np.ones(len(cuts), np.int64), each[0] * each[1])):
            np.add.at(counts[:, column], piece, of_group)
        counts[:, 4] = changed
        # Distinct ids of a group with their number, so that a long run of one token stays small.
        (a, often_a), (b, often_b) = (np.unique(g * w + t, return_counts=True) for g, w, t in zip(group, self.widths, ids))
        first_b = np.searchsorted(b, np.arange(len(cuts) + 1) * self.widths[1])
        partners = np.diff(first_b)[a // self.widths[0]]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first_b[a // self.widths[0]][left]
        sizes = np.bincount(piece[a[left] // self.widths[0]], minlength=len(new))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.pairs = np.concatenate([self.pairs, a[left] % self.widths[0] * self.widths[1] + b[right] % self.widths[1]])
        self.times = np.concatenate([self.times, often_a[left] * often_b[right]])
        self.counts = np.concatenate([self.counts, counts])
        self.number.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += self._written(ids, group, before, piece, len(new))

    def _written(self, ids: list[np.ndarray], group: list[np.ndarray], before: list[np.ndarray], piece: np.ndarray, n: int) -> list[str]:
        """The groups of each piece as text: ids of A, a bar and ids of B, with semicolons between groups."""
        order = np.concatenate([np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]])
        last = [np.diff(g, append=-1) != 0 for g in group]
        ends_piece = np.diff(piece, append=-1) != 0
        mark = np.concatenate([np.where(last[0], 1, 0), np.where(last[1], np.where(ends_piece[group[1]], 3, 2), 0)])
        codes = np.empty(len(order), np.int64)
        codes[order] = np.concatenate(ids) * len(MARKS) + mark
        written = [""] * n
        for k, own in zip(np.unique(piece).tolist(), "".join(map(self.texts.__getitem__, codes.tolist())).split("\n")):
            written[k] = own
        return written

    def read(self, texts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For texts given as pieces: their groups as text, their counts, the end of each one's pairs, the pairs, and how often each is linked."""
        self.learn(set().union(*texts))
        sizes = list(map(len, texts))
        flat = np.fromiter(map(self.number.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
        owner, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum([0, *sizes])
        total = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.counts[flat], axis=0)])
        counts = total[ends[1:]] - total[ends[:-1]]
        written = list(map(self.groups.__getitem__, flat.tolist()))
        size = self.ends[flat + 1] - self.ends[flat]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - self.ends[flat], size)
        space = self.widths[0] * self.widths[1]
        keys = np.repeat(owner * space, size) + self.pairs[at]
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(self.times[at][order], firsts) if len(firsts) else self.times[:0]
        keys = keys[firsts]
        groups = [";".join(written[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return groups, counts, np.searchsorted(keys, np.arange(1, len(texts) + 1) * space), keys % space, times

    def fragment(self, stretch: str, first: int, last: int) -> Fragment:
        """A byte range: ``stretch`` without the tokens that end in its first ``first`` bytes, or after byte ``last`` of its last piece."""
        width, pieces = self.widths[1], PIECE.findall(stretch)
        edge = Fragment(width, cut=True)
        inner = pieces[bool(first) : len(pieces) - bool(last)]
        (groups,), (counts,), _, pairs, times = self.read([inner])
        out = Fragment(width, cut=True, groups=[groups] * bool(inner), counts=counts[:4], pairs=Counter(dict(zip(pairs.tolist(), times.tolist()))), sound=not counts[4])

        def part(piece: str, keep) -> Fragment:
            ids, _, changed = self.tokenizers.encode([piece])
            if changed.any():
                return Fragment(width, sound=False)
            ended = (zip(own.tolist(), accumulate(size[own].tolist())) for own, size in zip(ids, self.tokenizers.sizes))
            return align(*([t for t in own if keep(t[1])] for own in ended), width)

        begin = part(pieces[0], lambda end: end > first) if first else edge
        return begin + out + (part(pieces[-1], lambda end: end <= last) if last else edge)


def stretches(text: str, chunk: int) -> Iterator[tuple[str, int, int]]:
    """A text with a space before it, cut into byte ranges of about ``chunk`` characters, as Pieces.fragment takes them.

    A piece lies in two ranges at most, however long it is.
    """
    whole = " " + text
    starts = [m.start() for m in PIECE.finditer(whole)]
    at = first = 0
    for border in range(chunk, len(whole), chunk):
        k = bisect_right(starts, border) - 1
        if k > at:
            inside = len(whole[starts[k] : border].encode())
            yield whole[starts[at] : starts[k + 1] if inside and k + 1 < len(starts) else None if inside else starts[k]], first, inside
            at, first = k, inside
    yield whole[starts[at] :], first, 0


def _result(groups: str, counts: list[int], changed: bool) -> tuple:
    """Counts and digest of a text; zeros and an empty digest for one without tokens or whose bytes change."""
    return (*counts, hashlib.sha256(groups.encode()).hexdigest()) if groups and not changed else (0, 0, 0, 0, "")


def _result_type(docs: DataFrame) -> T.StructType:
    long = T.LongType()
    own = [*((c, long) for c in COUNTS), ("groups_sha256", T.StringType()), ("pairs", T.ArrayType(long)), ("times", T.ArrayType(long))]
    return T.StructType([docs.schema["doc_id"], *(T.StructField(*f) for f in own)])


def _short_texts(docs: DataFrame, files) -> DataFrame:
    """Alignment of texts that one task reads whole."""
    schema = _result_type(docs)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(load_tokenizers(files.value))
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                groups, counts, ends, pairs, times = pieces.read([PIECE.findall(" " + t) if t else [] for t in part.column(1).to_pylist()])
                columns = zip(*map(_result, groups, counts[:, :4].tolist(), counts[:, 4].tolist()))
                sizes, kept = np.diff(ends, prepend=0), counts[:, 4] == 0
                offsets, inside = np.cumsum([0, *np.where(kept, sizes, 0)]).astype(np.int32), np.repeat(kept, sizes)
                lists = [pa.ListArray.from_arrays(offsets, own[inside]) for own in (pairs, times)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns), *lists], names=names)

    return docs.mapInArrow(run, schema)


def _long_texts(docs: DataFrame, files, chunk: int) -> DataFrame:
    """Alignment of texts that many tasks share: their byte ranges become fragments, which are joined as a tree."""
    schema, keys = _result_type(docs), ["doc_id", "row"]
    kind = docs.schema["doc_id"]
    of_range = T.StructType([kind, *(T.StructField(c, T.LongType()) for c in ("row", "at"))])
    dealt_type, joined_type = (T.StructType([*of_range.fields, *more]) for more in (
        [T.StructField("stretch", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())],
        [T.StructField("fragment", T.BinaryType())],
    ))
    names, last_names, dealt_names = joined_type.names, schema.names, dealt_type.names

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column(1)):
                for at, (stretch, first, last) in enumerate(stretches(text.as_py(), chunk)):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), batch.column(2).slice(k, 1), *(pa.array([v]) for v in (at, stretch, first, last))], names=dealt_names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(load_tokenizers(files.value))
        for batch in batches:
            for k, stretch in enumerate(zip(*(c.to_pylist() for c in batch.columns[3:]))):
                made = pa.array([pickle.dumps(pieces.fragment(*stretch))])
                yield pa.RecordBatch.from_arrays([*(c.slice(k, 1) for c in batch.columns[:3]), made], names=names)

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("at")
        made = reduce(Fragment.__add__, map(pickle.loads, parts["fragment"].to_pylist()))
        return pa.Table.from_arrays([parts["doc_id"][:1], parts["row"][:1], pa.array([parts["at"][0].as_py() // FAN]), pa.array([pickle.dumps(made)])], names=names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, made in enumerate(map(pickle.loads, batch.column(3).to_pylist())):
                pairs = sorted(made.pairs.items()) if made.sound else []
                values = *_result(";".join(made.groups), made.counts.tolist(), not made.sound), [p for p, _ in pairs], [n for _, n in pairs]
                types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), *(pa.array([v], t) for v, t in zip(values, types))], names=last_names)

    ranges = 1 + int(docs.agg(F.max(F.length("text"))).first()[0] or 0) // chunk
    dealt = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(deal, dealt_type)
    fragments = dealt.repartition(*keys, "at").mapInArrow(read, joined_type)
    while ranges > 1:
        fragments = fragments.groupBy(*keys, F.floor(F.col("at") / FAN)).applyInArrow(join, joined_type)
        ranges = -(-ranges // FAN)
    return fragments.mapInArrow(finish, schema)


def align_documents(docs: DataFrame, json_a: str, model_b: str, chunk: int = CHUNK) -> DataFrame:
    """How the tokens of every text line up, and how usual its links are in the whole corpus.

    ``json_a`` and ``model_b`` are files that the driver reads.  A text is
    read with a space before it; strings of special tokens are plain text.
    Returns for each row of ``docs`` its doc_id, ``n_a`` and ``n_b``
    tokens, ``n_groups``, ``n_links``, ``n_best`` (links to the partner
    that A's token is linked to in most documents, ties included),
    ``count_sum`` (the documents that hold a link's pair, summed over all
    links) and ``groups_sha256`` (of the ids, as ``a1,a2|b1;a3|b2``).  Null
    and empty texts, and texts whose bytes a tokenizer changes, have no
    tokens: zeros and an empty digest.  Repeated rows count as documents of
    their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    contents = []
    for path in (json_a, model_b):
        with open(path, "rb") as file:
            contents.append(file.read())
    files, width = spark.sparkContext.broadcast(tuple(contents)), len(Tokenizers(*contents).bytes_b)
    folder = os.path.join(output_root(spark), f"alignment-{uuid.uuid4().hex}")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    docs, long = docs.select("doc_id", "text"), F.coalesce(F.length("text") > chunk, F.lit(False))
    aligned = _short_texts(docs.where(~long), files).unionAll(_long_texts(docs.where(long), files, chunk))
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "documents")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    own = Window.partitionBy(F.floor(F.col("pair") / width))
    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    counts = stored(counts.withColumn("best", (F.col("n") == F.max("n").over(own)).cast("int")), "pairs")
    # Most links are of hot pairs and find their count where they are; only the others are shuffled to it.
    rows = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("n") * HOT_PAIRS > rows))
    sums = [F.sum(F.col("times") * F.col(c)).alias(name) for c, name in (("best", "n_best"), ("n", "count_sum"))]
    found = links.join(hot, "pair").groupBy("row").agg(*sums)
    rest = links.join(hot, "pair", "left_anti").join(counts, "pair").groupBy("row").agg(*sums)
    total = found.unionAll(rest).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    return aligned.join(total, "row", "left").select("doc_id", *COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
