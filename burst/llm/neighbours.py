"""Approximate nearest neighbours by largest inner product, with pruned graphs.

Distinct vectors are dealt to shards of bounded size.  Each shard links its
vectors in a directed graph: a greedy search proposes neighbours for every
vector, and pruning keeps a far one only if no nearer one kept already leads
towards it, with some slack.  A query walks each shard's graph with a beam
of the best vectors met so far.  Inner products become distances by one
more coordinate that gives all vectors of a shard the same length.  It is
held as what it lacks to that length, so that short vectors keep exact
distances beside a very long one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burst.operators.components import stored
from burst.session import ship_package

DEGREE = 32
SLACK = 1.2  # how much nearer a kept neighbour must be to a candidate for the candidate to go
STARTS = 32


def level_lengths(vectors: np.ndarray) -> np.ndarray:
    """Vectors with two more coordinates: what the levelling one lacks to the greatest length, negated, and that times the length.

    Half the squared distance of two points is the last coordinate of one
    less the inner product of the other with its ``seen_from``.
    """
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    length = np.sqrt(squares.max())
    lacking = squares / (length + np.sqrt(squares.max() - squares))
    return np.column_stack([vectors, -lacking, length * lacking])


def seen_from(points: np.ndarray) -> np.ndarray:
    """Queries whose inner products with points are the greater the nearer these are to ``points``."""
    return np.concatenate([points[..., :-1], np.full_like(points[..., :1], -1)], -1)


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` nearest points met, as numbers and inner products, in no order; -1 and -inf fill up."""
    n, many = len(points), len(queries)
    starts = np.unique(np.linspace(0, n - 1, min(n, max(width, STARTS) if n <= width else STARTS)).astype(int))
    found, near = np.full((many, width), -1), np.full((many, width), -np.inf)
    found[:, : len(starts)], near[:, : len(starts)] = starts, queries @ points[starts].T
    tried, seen = near == -np.inf, np.zeros((many, n), bool)
    seen[:, starts] = True
    active = np.arange(many)
    while len(active):
        rows = np.arange(len(active))
        best = np.where(tried[active], -np.inf, near[active]).argmax(1)
        tried[active, best] = True
        ahead = graph[found[active, best]]
        fresh = ~seen[active[:, None], ahead]
        seen[active[:, None], ahead] = True
        scores = np.where(fresh, np.einsum("brd,bd->br", points[ahead], queries[active]), -np.inf)
        every = np.concatenate([near[active], scores], 1)
        keep = np.argpartition(-every, width - 1, 1)[:, :width]
        near[active] = every[rows[:, None], keep]
        found[active] = np.concatenate([found[active], ahead], 1)[rows[:, None], keep]
        tried[active] = np.concatenate([tried[active], ~fresh], 1)[rows[:, None], keep]
        active = active[~tried[active].all(1)]
    return np.where(near > -np.inf, found, -1), near


def prune(points: np.ndarray, owners: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each owner out of its row of options (-1: none); the owner itself fills up."""
    rows = np.arange(len(owners))
    options = np.sort(options, 1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    there = points[options]
    away = np.maximum(points[owners, -1:] - np.einsum("bcd,bd->bc", there, seen_from(points[owners])), 0)
    away[(options < 0) | (options == owners[:, None])] = np.inf
    between = np.maximum(there[:, :, -1:] - seen_from(there) @ there.transpose(0, 2, 1), 0)
    out = np.repeat(owners[:, None], DEGREE, 1)
    left = away.copy()
    for k in range(DEGREE):
        best = left.argmin(1)
        more = left[rows, best] < np.inf
        out[more, k] = options[rows, best][more]
        left[between[rows, best] * SLACK**2 <= away] = np.inf
        left[rows, best] = np.inf
        if not more.any():
            break
    return out


def build_graph(vectors: np.ndarray, width: int = 64, batch: int = 512) -> np.ndarray:
    """Neighbours (vector, DEGREE) of each vector; a vector's own number fills short rows."""
    points, rng = level_lengths(vectors), np.random.default_rng(7)
    n = len(points)
    graph = rng.integers(0, n, (n, DEGREE))
    order = rng.permutation(n)
    for at in range(0, n, batch):
        owners = order[at : at + batch]
        met, _ = beam_search(points, graph, seen_from(points[owners]), min(width, n))
        graph[owners] = prune(points, owners, np.concatenate([met, graph[owners]], 1))
        # The new neighbours get a way back, and prune theirs if they have too many.
        source, target = np.repeat(owners, DEGREE), graph[owners].ravel()
        source, target = source[source != target], target[source != target]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        heads, first, counts = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, counts)
        for wave in range(0, int(counts.max(initial=0)), DEGREE):
            due = (nth >= wave) & (nth < wave + DEGREE)
            back = np.full((len(heads), DEGREE), -1)
            back[np.searchsorted(heads, target[due]), nth[due] - wave] = source[due]
            some = np.flatnonzero((back >= 0).any(1))
            for part in np.array_split(some, -(-len(some) // batch)):
                graph[heads[part]] = prune(points, heads[part], np.concatenate([back[part], graph[heads[part]]], 1))
    return graph


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) as doubles, without null and zero vectors and those with null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select("vec_id", vector.alias("vector"))


def build_index(vectors: DataFrame, k: int = 20, shard_size: int = 8192) -> DataFrame:
    """(size, shard, place, vector, ids, neighbours): the graphs over all of ``vectors`` (vec_id, vector).

    Equal vectors are one point, which keeps its ``k`` + 1 smallest ids: as
    ties go to smaller ids, no other can be among a query's ``k`` nearest.
    Vectors of different sizes never share a shard.
    """
    ship_package(vectors.sparkSession)
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = stored(vectors.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    shards = 1 + points.count() // shard_size
    dealt = points.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "vector", "ids")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.str[0]).reset_index(drop=True)
        return rows.assign(place=rows.index, neighbours=list(build_graph(np.stack(rows["vector"]))))

    schema = "size int, shard long, vector array<double>, ids array<long>, place long, neighbours array<long>"
    return stored(dealt.repartition(4 * shards, "size", "shard").groupBy("size", "shard").applyInPandas(link, schema))


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, width: int = 128, block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each of ``queries`` (vec_id, vector), but for itself.

    Every query searches every shard of its vectors' size, ``block``
    queries at a time.  Ties go to the smaller vec_id.
    """
    blocks = 1 + queries.count() // block
    shards = index.select(F.col("size").alias("size"), F.col("shard").alias("shard")).distinct()
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    graphs = index.withColumn("block", every)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).join(shards, "size")
    keys, parts = ["size", "shard", "block"], 4 * blocks * max(shards.count(), 1)

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(graph) and len(asked):
            graph = graph.sort_values("place")
            vectors, ids, links = np.stack(graph["vector"]), graph["ids"].to_numpy(), np.stack(graph["neighbours"])
            points = level_lengths(vectors)
            for at in range(0, len(asked), 512):
                part = np.stack(asked["query"].iloc[at : at + 512])
                met, near = beam_search(points, links, np.pad(part, ((0, 0), (0, 2))), min(width, len(points)))
                best = np.argsort(-near, 1)[:, : 2 * k + 1]
                met = np.take_along_axis(met, best, 1)
                scores = np.einsum("bcd,bd->bc", vectors[met], part)
                own, place = np.nonzero(met >= 0)
                found.append(pd.DataFrame({"query_id": asked["query_id"].to_numpy()[at + own], "ids": ids[met[own, place]], "score": scores[own, place]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "ids": [], "score": []})

    deal = lambda df: df.repartition(parts, *keys).groupBy(*keys)
    met = deal(graphs).cogroup(deal(asked)).applyInPandas(search, "query_id long, ids array<long>, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    others = met.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each vector whose vec_id is divisible by ``every``.

    Vectors that are null, zero or hold a null or non-finite component take
    no part; where fewer than ``k`` others exist, all are returned.
    """
    vectors = usable(vectors)
    return search_index(build_index(vectors, k), vectors.where(F.col("vec_id") % every == 0), k)
