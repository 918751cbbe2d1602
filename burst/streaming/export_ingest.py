"""Ingest export file lines continuously, with the same records and quarantine as the batch ingest.

A file's lines may arrive over several micro-batches, and a line can
only be parsed once its file's header (line 1) has arrived.  Each batch
therefore appends its header lines to a header table, parses every line
whose header is known -- its own lines plus those held back earlier --
and holds back the rest for the next batch.  All writes of batch n go to
folders named for n and replace them, and batch n reads only what
batches before n wrote, so a replayed batch rewrites exactly the same
output: after a restart from the checkpoint no record is lost or
written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burst.schema import EXPORT_LINES_SCHEMA
from burst.sources.export_csv import QUARANTINE_COLUMNS, RECORD_COLUMNS, classify_lines, quarantine_of, records_of

BATCH_BYTES = 512 << 20
LINE_COLUMNS = ["file_name", "line_no", "line", "received_at"]


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id}")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Parse one micro-batch of lines into the per-batch record, quarantine, header and pending tables."""
    lines = batch.select(*LINE_COLUMNS)
    lines.where(F.col("line_no") == 1).write.mode("overwrite").parquet(_batch_dir(root, "headers", batch_id))
    headers = spark.read.parquet(os.path.join(root, "headers")).where(F.col("batch") <= batch_id).select(*LINE_COLUMNS)
    if batch_id > 0:
        # Every batch writes its pending lines, even none, so the previous batch's folder exists.
        lines = lines.unionByName(spark.read.schema(EXPORT_LINES_SCHEMA).parquet(_batch_dir(root, "pending", batch_id - 1)).select(*LINE_COLUMNS))
    known = headers.select("file_name").distinct()
    ready = lines.join(known, "file_name", "left_semi")
    waiting = lines.join(known, "file_name", "left_anti")
    classified = classify_lines(ready, headers).persist()
    records_of(classified).write.mode("overwrite").parquet(_batch_dir(root, "records", batch_id))
    quarantine_of(classified).write.mode("overwrite").parquet(_batch_dir(root, "quarantine", batch_id))
    classified.unpersist()
    waiting.write.mode("overwrite").parquet(_batch_dir(root, "pending", batch_id))


def start(spark: SparkSession, source_glob: str, root: str, checkpoint_path: str, max_bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True):
    """Start the ingest over Parquet files of export lines; returns the StreamingQuery.

    Batches are cut by size, not by number of files: each reads the headers
    of all before it, so their number must not follow that of the files.
    """
    lines = spark.readStream.schema(EXPORT_LINES_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_glob)
    writer = lines.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, root)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "records")).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "quarantine")).select(*QUARANTINE_COLUMNS)
