"""Plan shapes: pushdown and pruning reach the scan, buckets avoid Expand, no Python in SQL-only jobs."""

from __future__ import annotations

from burst.operators import summarize
from burst.plans import jobs, params, reports
from burst.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucket_counts_have_no_expand(spark, tables_dir):
    plan = _plan(jobs.bucket_counts(spark, tables_dir))
    assert "Expand" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, tables_dir):
    plan = _plan(jobs.pilot_allow_list(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(tbm_code)" in plan or "PushedFilters: [In(tbm_code" in plan
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "doctor_name" not in read_schema and "tbm_code" in read_schema


def test_summary_jobs_run_without_python(spark, tables_dir):
    for name in ("division_summary", "territory_summary", "render_html", "late_arriving_lines", "split_large_groups"):
        plan = _plan(getattr(jobs, name)(spark, tables_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_top_k_limits_before_shuffle(spark, tables_dir):
    df = jobs.top_items_per_division(spark, tables_dir)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_summary_and_division_messages_read_the_requests_twice(spark, tables_dir):
    lines = tables.request_lines(spark, tables_dir)
    # Only the requests are read from files here, so every file scan counts.
    directory, rules = (spark.createDataFrame(t.collect(), t.schema) for t in (tables.division_directory(spark, tables_dir), tables.cc_rules(spark, tables_dir)))
    messages = reports.division_report(lines, directory, rules, params.RUN_DATE, "", "", "")
    assert _plan(summarize.division_summary(lines)).count("FileScan parquet") == 2
    assert _plan(messages).count("FileScan parquet") == 2


def test_territory_messages_read_the_requests_once(spark, tables_dir):
    messages = reports.territory_digest(tables.request_lines(spark, tables_dir), params.RUN_DATE, "", "")
    assert _plan(messages).count("FileScan parquet") == 1


def test_column_widths_make_no_rows_before_grouping(spark, tables_dir):
    plan = _plan(jobs.column_widths(spark, tables_dir))
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Exchange")
