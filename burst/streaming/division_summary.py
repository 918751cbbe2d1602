"""Keep the division summary current while request lines arrive as a stream.

Exact distinct counts cannot be kept as running totals: a request seen
again must not count twice.  The stream is therefore turned into
membership tuples (measure, affiliate, division code, division name,
value) -- one per head measure and one per status bucket a line falls
into -- and Structured Streaming's own deduplication keeps each tuple
once in its state store.  A streaming count per (measure, keys) over the
deduplicated tuples is then exactly the distinct count.  State and
source offsets live in the checkpoint, so a restart resumes without
losing or double counting any line.  After every micro-batch the
complete counts (one row per group and measure, small) are pivoted into
the summary with subtotals and written over the summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burst.operators.summarize import append_subtotals, bucket_predicate
from burst.schema import BUCKETS, REQUEST_SCHEMA, SUMMARY_KEYS, SUMMARY_MEASURES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 512 << 20
HEAD_SOURCES = {"tbms": "tbm_code", "doctors": "doctor_code", "raised": "request_id"}


def membership_tuples(lines: DataFrame) -> DataFrame:
    """One row per (measure, keys, value) a line contributes to; head measures use all three keys."""
    head_ok = F.col("affiliate").isNotNull() & F.col("division_code").isNotNull() & F.col("division_name").isNotNull()
    code_ok = F.col("division_code").isNotNull() & F.col("request_id").isNotNull()
    entries = [
        F.when(head_ok & F.col(src).isNotNull(), F.struct(F.lit(name).alias("measure"), F.col("affiliate").alias("a"),
                                                           F.col("division_name").alias("n"), F.col(src).alias("value")))
        for name, src in HEAD_SOURCES.items()
    ]
    entries += [
        F.when(code_ok & bucket_predicate(b), F.struct(F.lit(b.name).alias("measure"), F.lit(None).cast("string").alias("a"),
                                                       F.lit(None).cast("string").alias("n"), F.col("request_id").alias("value")))
        for b in BUCKETS
    ]
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return lines.select("division_code", F.inline(arr)).select(
        "measure", F.col("a").alias("affiliate"), "division_code", F.col("n").alias("division_name"), "value"
    )


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """Pivot (measure, keys, count) rows into the division summary with subtotals and positions."""
    head_names = list(HEAD_SOURCES)
    heads = (
        counts.where(F.col("measure").isin(*head_names))
        .groupBy(*SUMMARY_KEYS)
        .agg(*[F.sum(F.when(F.col("measure") == m, F.col("count")).otherwise(0)).cast("bigint").alias(m) for m in head_names])
    )
    buckets = (
        counts.where(~F.col("measure").isin(*head_names))
        .groupBy("division_code")
        .agg(*[F.sum(F.when(F.col("measure") == b.name, F.col("count")).otherwise(0)).cast("bigint").alias(b.name) for b in BUCKETS])
    )
    head_rows = heads.join(buckets, "division_code", "left").select(
        *SUMMARY_KEYS, *head_names, *[F.coalesce(b.name, F.lit(0)).cast("bigint").alias(b.name) for b in BUCKETS]
    )
    totals = head_rows.groupBy("affiliate").agg(*[F.sum(m).cast("bigint").alias(m) for m in SUMMARY_MEASURES])
    return append_subtotals(head_rows, totals)


def start(spark: SparkSession, source_glob: str, summary_path: str, checkpoint_path: str, max_bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True):
    """Start the streaming summary over Parquet files of request lines; returns the StreamingQuery.

    Batches are cut by size, not by number of files: each costs some seconds
    of its own, which many small files would multiply.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lines = spark.readStream.schema(REQUEST_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_glob)
    tuples = membership_tuples(lines).dropDuplicates(["measure", "affiliate", "division_code", "division_name", "value"])
    counts = tuples.groupBy("measure", "affiliate", "division_code", "division_name").count()

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        summary_from_counts(batch).write.mode("overwrite").parquet(summary_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_summary).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.parquet(summary_path).select(*SUMMARY_KEYS, "is_total", *SUMMARY_MEASURES, "position")
