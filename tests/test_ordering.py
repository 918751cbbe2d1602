"""The chunked file-order helpers agree with a plain sort, across many chunks and skewed groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from burst.operators.ordering import ordered_collect, ordered_concat, ordered_rank, prefix_max_before, top_k


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(600):
        # One hot group holds about a third of the rows; ids are sparse.
        g = "hot" if rnd.random() < 0.35 else f"g{rnd.randint(0, 20)}"
        v = rnd.choice([None, rnd.randint(0, 50)])
        out.append((i * 3 + rnd.randint(0, 2), g, v, f"t{i}" if i % 11 else None))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, g string, v int, t string").repartition(5)


@pytest.mark.parametrize("span", [1, 7, 64, 1 << 16])
def test_ordered_rank(spark, rows, span):
    got = {(r.g, r.row_id): (r.rank, r.group_size) for r in ordered_rank(_df(spark, rows), ["g"], chunk_span=span).collect()}
    by_group = {}
    for rid, g, _, _ in rows:
        by_group.setdefault(g, []).append(rid)
    want = {}
    for g, ids in by_group.items():
        for i, rid in enumerate(sorted(ids), start=1):
            want[(g, rid)] = (i, len(ids))
    assert got == want


@pytest.mark.parametrize("span", [1, 5, 1 << 16])
def test_prefix_max_before(spark, rows, span):
    got = {r.row_id: r.m for r in prefix_max_before(_df(spark, rows), "v", "m", chunk_span=span).collect()}
    best, want = None, {}
    for rid, _, v, _ in sorted(rows):
        want[rid] = best
        if v is not None and (best is None or v > best):
            best = v
    assert got == want


@pytest.mark.parametrize("span", [1, 9, 1 << 16])
def test_ordered_concat_and_collect(spark, rows, span):
    df = _df(spark, rows)
    got = {r.g: (r.s, r.n, r.u) for r in ordered_concat(df.withColumn("u", F.col("t")), ["g"], "t", "s", chunk_span=span, count_col="n", first_col="u").collect()}
    coll = {r.g: r.items for r in ordered_collect(df, ["g"], F.col("t"), "items", chunk_span=span).collect()}
    by_group = {}
    for rid, g, _, t in sorted(rows):
        by_group.setdefault(g, []).append(t)
    assert got == {g: ("".join(t or "" for t in ts), len(ts), ts[0]) for g, ts in by_group.items()}
    assert coll == by_group


def test_top_k_ties(spark):
    data = [("a", "x", 3), ("a", "y", 3), ("a", "w", 1), ("a", "z", 5), ("b", "q", 1)]
    df = spark.createDataFrame(data, "g string, k string, n int")
    got = sorted(tuple(r) for r in top_k(df, ["g"], [F.col("n").desc(), F.col("k")], 2).select("g", "rank", "k").collect())
    assert got == [("a", 1, "z"), ("a", 2, "x"), ("b", 1, "q")]
