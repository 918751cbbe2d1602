"""Distinct counts, status buckets, subtotals and the division summary.

Plans are chosen for very large request tables with skewed keys:

* Distinct counts over different columns (managers, doctors, requests)
  use ``count_distinct``; Spark expands the rows once per counted column
  and aggregates by (keys, value) first, so even a division holding a
  third of all rows is spread over many tasks by value.
* The nine status buckets all count the same column, request_id, so
  they are planned in two levels instead of nine distinct aggregates:
  one row per (keys, request) carrying the max of each bucket flag,
  then a plain sum per key.  No Expand, and both levels combine
  partially on the map side.
* Subtotals sum the head rows (a sum of distinct counts, so a doctor in
  two divisions counts twice), never a distinct count over the affiliate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burst.schema import BUCKET_NAMES, BUCKETS, SUMMARY_KEYS, SUMMARY_MEASURES, Bucket


def bucket_predicate(bucket: Bucket) -> Column:
    """Boolean column, never NULL: does a line fall into the bucket?"""
    col = F.col(bucket.column)
    values = [F.lit(v) for v in bucket.values]
    if bucket.kind == "any":
        return F.lit(True)
    if bucket.kind == "in":
        test = col.isin(*values)
    elif bucket.kind == "not_in":
        test = col.isNotNull() & ~col.isin(*values)
    else:
        raise ValueError(f"unknown bucket kind {bucket.kind!r}")
    return F.coalesce(test, F.lit(False))


def not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with any missing grouping key leave the grouping (Spark keeps NULL groups otherwise)."""
    return df.where(not_null(keys))


def distinct_counts(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Exact distinct non-null values of each measure column per group of non-null keys."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(*[F.count_distinct(F.col(src)).cast("bigint").alias(name) for name, src in measures.items()])
    )


def bucket_counts(
    df: DataFrame, keys: Sequence[str], id_col: str = "request_id", buckets: Sequence[Bucket] = BUCKETS, with_lines: bool = False
) -> DataFrame:
    """Distinct non-null ids per group and bucket, 0 where none, and their lines if asked; one row per group of non-null keys."""
    id_present = F.col(id_col).isNotNull()
    flags = drop_null_keys(df, keys).select(
        *keys,
        id_col,
        *[F.when(id_present & bucket_predicate(b), 1).otherwise(0).alias(b.name) for b in buckets],
    )
    lines = [F.count(F.lit(1)).alias("lines")] if with_lines else []
    per_id = flags.groupBy(*keys, id_col).agg(*[F.max(b.name).alias(b.name) for b in buckets], *lines)
    summed = [b.name for b in buckets] + ["lines"] * with_lines
    return per_id.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in summed])


def attach_counts(heads: DataFrame, counts: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Left-join per-key counts onto rows, 0 where a key has none."""
    joined = heads.join(counts, on=key, how="left")
    return joined.select(
        *[F.col(c) for c in heads.columns],
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
    )


def head_counts(requests: DataFrame) -> DataFrame:
    """Managers, doctors and requests per (affiliate, division code, division name)."""
    return distinct_counts(
        requests, SUMMARY_KEYS, {"tbms": "tbm_code", "doctors": "doctor_code", "raised": "request_id"}
    )


def division_head_rows(requests: DataFrame, with_lines: bool = False) -> DataFrame:
    """Summary head rows: head counts plus the buckets, and the lines if asked, of their division code."""
    heads = head_counts(requests)
    buckets = bucket_counts(requests, ["division_code"], with_lines=with_lines)
    lines = ["lines"] * with_lines
    return attach_counts(heads, buckets, "division_code", BUCKET_NAMES + lines).select(*SUMMARY_KEYS, *SUMMARY_MEASURES, *lines)


def subtotals(head_rows: DataFrame, level: str = "affiliate", measures: Sequence[str] = SUMMARY_MEASURES) -> DataFrame:
    """One row per value of level summing each measure over its rows."""
    return head_rows.groupBy(level).agg(*[F.sum(m).cast(head_rows.schema[m].dataType).alias(m) for m in measures])


def append_subtotals(head_rows: DataFrame, totals: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES) -> DataFrame:
    """Union head and total rows with an is_total flag and a position column.

    Totals are labelled '<affiliate> Total' with NULL code and name.
    position orders by affiliate, its head rows by code and name, then its
    total.  The summary has one row per head group, so it is small next to
    the request table; the global ordering runs over that result only.
    """
    heads = head_rows.select(
        F.col("affiliate").alias("base_affiliate"),
        *SUMMARY_KEYS,
        F.lit(False).alias("is_total"),
        *measures,
    )
    tots = totals.select(
        F.col("affiliate").alias("base_affiliate"),
        F.concat(F.col("affiliate"), F.lit(" Total")).alias("affiliate"),
        F.lit(None).cast("bigint").alias("division_code"),
        F.lit(None).cast("string").alias("division_name"),
        F.lit(True).alias("is_total"),
        *measures,
    )
    return _with_positions(heads.unionByName(tots), measures)


def _with_positions(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    order = Window.orderBy("base_affiliate", "is_total", "division_code", "division_name")
    return rows.withColumn("position", F.row_number().over(order).cast("bigint")).select(*SUMMARY_KEYS, "is_total", *measures, "position")


def division_summary(requests: DataFrame) -> DataFrame:
    """The division summary: head rows and one subtotal row per affiliate, positioned.

    Each head row counts once as itself and once towards its affiliate's
    total, so the head rows are computed a single time.
    """
    row = lambda affiliate, code, name, is_total: F.struct(
        affiliate.alias("affiliate"), code.cast("bigint").alias("division_code"), name.cast("string").alias("division_name"), F.lit(is_total).alias("is_total")
    )
    head = row(*[F.col(c) for c in SUMMARY_KEYS], False)
    total = row(F.concat("affiliate", F.lit(" Total")), F.lit(None), F.lit(None), True)
    rows = division_head_rows(requests).select(F.col("affiliate").alias("base_affiliate"), F.inline(F.array(head, total)), *SUMMARY_MEASURES)
    summed = rows.groupBy("base_affiliate", *SUMMARY_KEYS, "is_total").agg(*[F.sum(m).cast("bigint").alias(m) for m in SUMMARY_MEASURES])
    return _with_positions(summed, SUMMARY_MEASURES)


def member_summary(
    requests: DataFrame,
    key: str,
    distinct: dict[str, str],
    with_lines: bool = False,
    buckets: Sequence[Bucket] = BUCKETS,
) -> DataFrame:
    """Summary measures per manager: distinct counts, optional line count and the buckets."""
    aggs = [F.count_distinct(F.col(src)).cast("bigint").alias(name) for name, src in distinct.items()]
    if with_lines:
        aggs = [F.count(F.lit(1)).cast("bigint").alias("lines"), *aggs]
    heads = drop_null_keys(requests, [key]).groupBy(key).agg(*aggs)
    return attach_counts(heads, bucket_counts(requests, [key], buckets=buckets), key, [b.name for b in buckets])

