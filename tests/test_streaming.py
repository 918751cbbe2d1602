"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os

from burst.operators import summarize
from burst.sources import export_csv, tables
from burst.streaming import division_summary as stream_summary
from burst.streaming import export_ingest as stream_ingest


def _split(df, folder, parts, order="row_id"):
    """Write df as numbered Parquet files of consecutive row_id ranges, as arriving batches."""
    rows = df.orderBy(order).collect()
    step = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * step : (i + 1) * step]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def test_streaming_summary_survives_restarts(spark, small_tables_dir, scratch):
    requests = tables.request_lines(spark, small_tables_dir)
    staged = os.path.join(scratch, "staged")
    _split(requests, staged, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    summary, cp = os.path.join(scratch, "summary"), os.path.join(scratch, "cp")
    for i in range(4):
        # Files arrive one by one; the job is stopped and restarted from its checkpoint after each.
        part = os.path.join(staged, f"part{i:02d}")
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(os.path.join(part, name), os.path.join(source, f"lines{i:02d}.parquet"))
        stream_summary.start(spark, os.path.join(source, "*.parquet"), summary, cp).awaitTermination()
    got = sorted(tuple(r) for r in stream_summary.read_summary(spark, summary).collect())
    want = sorted(tuple(r) for r in summarize.division_summary(requests).collect())
    assert got == want


def test_streaming_export_ingest_matches_batch(spark, small_tables_dir, scratch):
    lines = tables.export_lines(spark, small_tables_dir)
    staged = os.path.join(scratch, "staged")
    # Order by line number so that body lines arrive before their file's header.
    _split(lines, staged, 3, order="line_no")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    root, cp = os.path.join(scratch, "tables"), os.path.join(scratch, "cp")
    for i in reversed(range(3)):
        part = os.path.join(staged, f"part{i:02d}")
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(os.path.join(part, name), os.path.join(source, f"lines{2 - i:02d}.parquet"))
        stream_ingest.start(spark, os.path.join(source, "*.parquet"), root, cp).awaitTermination()
    recs, quar = export_csv.ingest_export_lines(lines)
    assert sorted(tuple(r) for r in stream_ingest.read_records(spark, root).collect()) == sorted(tuple(r) for r in recs.collect())
    assert sorted(tuple(r) for r in stream_ingest.read_quarantine(spark, root).collect()) == sorted(tuple(r) for r in quar.collect())


def test_small_files_share_a_batch(spark, small_tables_dir, scratch):
    for job, name in ((stream_summary, "request_lines"), (stream_ingest, "export_lines")):
        source = os.path.join(scratch, name)
        spark.read.parquet(tables.table_path(small_tables_dir, name)).repartition(3).write.parquet(source)
        query = job.start(spark, os.path.join(source, "*.parquet"), os.path.join(scratch, f"{name}-out"), os.path.join(scratch, f"{name}-cp"))
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
