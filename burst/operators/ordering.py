"""File-order operations that stay distributed when one group is huge.

Row order is carried by a unique orderable ``row_id``.  A plain window
``over (partition by g order by row_id)`` sorts a whole group in one
task, and an unpartitioned window sorts the whole table in one task.
These helpers cut the order into row_id chunks instead: a chunk holds at
most ``chunk_span`` rows (row ids are unique), per-chunk results are
small, and a short prefix over chunk summaries stitches them together.
A manager holding a third of all rows is then spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SPAN = 1 << 16


def chunk_of(order_col: str, chunk_span: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk_span)).cast("bigint")


def ordered_rank(
    df: DataFrame, group_cols: Sequence[str], order_col: str = "row_id", chunk_span: int = DEFAULT_CHUNK_SPAN
) -> DataFrame:
    """Add rank (from 1, by ascending order_col within the group) and group_size.

    Equivalent to row_number over (partition by group order by order_col),
    computed as rows of earlier chunks plus the position inside the chunk.
    """
    g = list(group_cols)
    chunked = df.withColumn("_chunk", chunk_of(order_col, chunk_span))
    per_chunk = chunked.groupBy(*g, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_chunk.select(
        *g,
        "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("group_size"),
    )
    inside = Window.partitionBy(*g, "_chunk").orderBy(order_col)
    ranked = chunked.withColumn("_pos", F.row_number().over(inside))
    return (
        ranked.join(offsets, on=[*g, "_chunk"], how="inner")
        .withColumn("rank", (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .withColumn("group_size", F.col("group_size").cast("bigint"))
        .drop("_chunk", "_pos", "_offset")
    )


def prefix_max_before(
    df: DataFrame, value_col: str, out_col: str, order_col: str = "row_id", chunk_span: int = DEFAULT_CHUNK_SPAN
) -> DataFrame:
    """Add out_col: the greatest value_col among rows with a smaller order_col (NULL if none)."""
    chunked = df.withColumn("_chunk", chunk_of(order_col, chunk_span))
    chunk_max = chunked.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    # One row per non-empty chunk: a short global prefix over chunk maxima.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value_col).over(inside))
    return (
        local.join(carried, on="_chunk", how="inner")
        .withColumn(out_col, F.greatest(F.col("_carry"), F.col("_local")))
        .drop("_chunk", "_carry", "_local")
    )


def ordered_concat(
    df: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    out_col: str,
    order_col: str = "row_id",
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    count_col: str | None = None,
    first_col: str | None = None,
) -> DataFrame:
    """Concatenate text_col per group in ascending order_col, NULL text as empty.

    count_col, if given, names a column for the group's number of rows;
    first_col is a column whose value on the group's first row is kept.

    Each chunk is ordered and joined on its own task (``listagg ... WITHIN
    GROUP``); the group's result then joins at most (group rows /
    chunk_span) pieces in chunk order.
    """
    g = list(group_cols)
    first = [first_col] if first_col else []
    pieces = (
        df.select(*g, *first, F.col(order_col).alias("_o"), F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
        .withColumn("_chunk", chunk_of("_o", chunk_span))
        .groupBy(*g, "_chunk")
        .agg(
            F.expr("listagg(_t, '') WITHIN GROUP (ORDER BY _o)").alias("_piece"),
            F.count(F.lit(1)).alias("_n"),
            *(F.min_by(c, "_o").alias(c) for c in first),
        )
    )
    aggs = [F.coalesce(F.expr("listagg(_piece, '') WITHIN GROUP (ORDER BY _chunk)"), F.lit("")).alias(out_col)]
    if count_col:
        aggs.append(F.sum("_n").cast("bigint").alias(count_col))
    aggs += [F.min_by(c, "_chunk").alias(c) for c in first]
    return pieces.groupBy(*g).agg(*aggs)


def ordered_collect(
    df: DataFrame,
    group_cols: Sequence[str],
    item: Column,
    out_col: str,
    order_col: str = "row_id",
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Gather item per group into an array in ascending order_col, duplicates kept."""
    g = list(group_cols)
    pieces = (
        df.withColumn("_chunk", chunk_of(order_col, chunk_span))
        .groupBy(*g, "_chunk")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), item.alias("v")))), lambda s: s["v"]
            ).alias("_piece")
        )
    )
    return pieces.groupBy(*g).agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_piece").alias("p")))), lambda s: s["p"])
        ).alias(out_col)
    )


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows per group by order, numbered from 1.

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_by_order(df: DataFrame, group_cols: Sequence[str], cols: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Per group, the columns of its lowest-order row, NULL values kept (an algebraic aggregate)."""
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_first")
    return (
        df.groupBy(*group_cols)
        .agg(F.min(order_col).alias(f"first_{order_col}"), first)
        .select(*group_cols, f"first_{order_col}", *[F.col("_first")[c].alias(c) for c in cols])
    )
