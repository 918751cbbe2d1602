"""Approximate summaries for dashboards: mergeable sketches instead of exact distincts.

Exact distinct counts shuffle every distinct value.  HLL sketches
(``hll_sketch_agg``) are built map-side and merged, so only a few
kilobytes per group cross the network, whatever the data size.  The
sketch keeps exact coupon lists while a group is small, so small counts
come out exact; with lg_k = 16 the relative standard error is about
0.4%, far inside a 5% bound.  Quantiles use ``percentile_approx`` with
an accuracy that bounds the rank error at 1/accuracy of the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burst.operators.clean import with_days
from burst.operators.summarize import append_subtotals, bucket_predicate, drop_null_keys
from burst.schema import BUCKETS, SUMMARY_KEYS, SUMMARY_MEASURES

LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column, lg_k: int = LG_K) -> Column:
    """Estimated number of distinct non-null values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_division_summary(requests: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """The division summary with estimated counts; totals sum the estimated head rows."""
    heads = drop_null_keys(requests, SUMMARY_KEYS).groupBy(*SUMMARY_KEYS).agg(
        approx_distinct(F.col("tbm_code"), lg_k).alias("tbms"),
        approx_distinct(F.col("doctor_code"), lg_k).alias("doctors"),
        approx_distinct(F.col("request_id"), lg_k).alias("raised"),
    )
    buckets = drop_null_keys(requests, ["division_code"]).groupBy("division_code").agg(
        *[approx_distinct(F.when(bucket_predicate(b), F.col("request_id")), lg_k).alias(b.name) for b in BUCKETS]
    )
    head_rows = heads.join(buckets, "division_code", "left").select(
        *SUMMARY_KEYS,
        "tbms",
        "doctors",
        "raised",
        *[F.coalesce(b.name, F.lit(0.0)).alias(b.name) for b in BUCKETS],
    )
    totals = head_rows.groupBy("affiliate").agg(*[F.sum(m).cast("double").alias(m) for m in SUMMARY_MEASURES])
    return append_subtotals(head_rows, totals)


def approx_doctor_reach_by_month(requests: DataFrame, lg_k: int = LG_K) -> DataFrame:
    d = with_days(requests).where(F.col("request_day").isNotNull() & F.col("doctor_code").isNotNull())
    return d.groupBy(F.trunc("request_day", "month").alias("month")).agg(
        approx_distinct(F.col("doctor_code"), lg_k).alias("active_doctors"),
        approx_distinct(F.col("request_id"), lg_k).alias("requests"),
    )


def lead_time_quantiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per division code: number of request-to-delivery spans and their approximate median and 90th percentile."""
    d = with_days(requests).where(F.col("division_code").isNotNull())
    days = F.datediff("delivery_day", "request_day")
    spans = d.select("division_code", days.alias("days")).where(F.col("days").isNotNull())
    q = spans.groupBy("division_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("division_code", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
