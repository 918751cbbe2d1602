"""The summary kept from export files equals one counted afresh, in whatever order files arrive, change and go."""

from __future__ import annotations

from burst.plans import jobs
from burst.session import OUTPUT_DIR_CONF
from burst.operators.summarize import division_summary
from burst.sources import tables
from burst.sources.export_csv import classify_lines, export_requests


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_summary_follows_its_files(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    lines = tables.export_lines(spark, small_tables_dir)
    # Three files out of one, so that requests, doctors and managers lie in several.
    part = "CASE WHEN line_no = 1 THEN array('a', 'b', 'c') ELSE array(element_at(array('a', 'b', 'c'), 1 + cast(line_no % 3 AS int))) END"
    lines = lines.where(f"file_name = '{lines.agg({'file_name': 'min'}).first()[0]}'").selectExpr("row_id", f"explode({part}) AS file_name", "line_no", "line", "received_at")
    fresh = lambda *files: _rows(division_summary(export_requests(classify_lines(lines.where(lines.file_name.isin(*files))))))
    own = lambda *files: lines.where(lines.file_name.isin(*files))
    assert _rows(jobs.update_division_summary(spark, own("c", "a"))) == fresh("a", "c")
    assert _rows(jobs.update_division_summary(spark, own("b"))) == fresh("a", "b", "c")
    assert _rows(jobs.update_division_summary(spark, own("b"))) == fresh("a", "b", "c")
    assert _rows(jobs.update_division_summary(spark, own("c").where("line_no = 1"), ["a"])) == fresh("b")
