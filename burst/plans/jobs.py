"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` and keyword parameters with the
defaults of :mod:`burst.plans.params`.  Jobs are lazy unless they must
persist output (the cleaned table, the outbox, workbooks, streams);
those write under the session's output root and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burst.functions.dates import DATE_COLUMNS
from burst.operators import accounts, approx, changes, clean, hierarchy, profile, render, route, summarize
from burst.plans import params, reports
from burst.schema import (
    AREA_LAYOUT, DIRECTORY_SCHEMA, DIVISION_LAYOUT, OUTBOX_COLUMNS, RECIPIENT_LABELS, REQUEST_SCHEMA, SHEET_MAX_DATA_ROWS, SOURCE_LABELS,
)
from burst.session import checkpoint_dir, output_root
from burst.sinks import ledger, outbox, status_history, summary_state, workbooks
from burst.sinks.mail_files import write_mail_files
from burst.sinks.run_store import Run
from burst.sources import csv_files, export_csv, tables
from burst.sources.workbooks import workbook_label_faults, workbook_recipients, workbook_requests
from burst.streaming import division_summary as stream_summary
from burst.streaming import export_ingest as stream_ingest

# ----------------------------------------------------------------- summaries


def division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per affiliate and division: distinct managers, doctors, requests and the nine buckets, with subtotals."""
    return summarize.division_summary(tables.request_lines(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize.head_counts(tables.request_lines(spark, tables_dir))


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize.bucket_counts(tables.request_lines(spark, tables_dir), ["division_code"])


def attach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    heads = summarize.division_head_rows(tables.request_lines(spark, tables_dir))
    return heads.select(*summarize.SUMMARY_KEYS, *summarize.BUCKET_NAMES)


def subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize.subtotals(summarize.division_head_rows(tables.request_lines(spark, tables_dir)))


MANAGER_MEASURES = {"tbms": "tbm_code", "doctors": "doctor_code", "raised": "request_id"}


def zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize.member_summary(tables.request_lines(spark, tables_dir), "zbm_code", MANAGER_MEASURES)


def area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize.member_summary(tables.request_lines(spark, tables_dir), "abm_code", MANAGER_MEASURES)


def territory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize.member_summary(
        tables.request_lines(spark, tables_dir), "tbm_code", {"doctors": "doctor_code", "raised": "request_id"}, with_lines=True
    )


def monthly_division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = clean.with_days(tables.request_lines(spark, tables_dir)).where(F.col("request_day").isNotNull())
    d = d.withColumn("month", F.trunc("request_day", "month"))
    buckets = [b for b in summarize.BUCKETS if b.name in ("delivered", "returned")]
    heads = summarize.drop_null_keys(d, ["division_code", "month"]).groupBy("division_code", "month").agg(
        F.count_distinct("request_id").cast("bigint").alias("raised"),
        F.count_distinct("doctor_code").cast("bigint").alias("doctors"),
    )
    counts = summarize.bucket_counts(d, ["division_code", "month"], buckets=buckets)
    return heads.join(counts, ["division_code", "month"], "left").select(
        "division_code", "month", "raised", "doctors",
        *[F.coalesce(b.name, F.lit(0)).cast("bigint").alias(b.name) for b in buckets],
    )


# ------------------------------------------------------------------ cleaning


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = clean.parse_dates(tables.request_lines(spark, tables_dir))
    return d.select("row_id", *DATE_COLUMNS.values())


DISPLAY_DATES = {"request_day": "request_date_text", "dispatch_day": "dispatch_date_text", "delivery_day": "delivery_date_text"}


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = clean.format_dates(clean.parse_dates(tables.request_lines(spark, tables_dir)), DISPLAY_DATES)
    return d.select("row_id", *DISPLAY_DATES.values())


def fill_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = clean.format_dates(clean.parse_dates(tables.request_lines(spark, tables_dir)), DISPLAY_DATES)
    filled = ["dispatch_date_text", "delivery_date_text", "rto_reason", "invoice_number", "docket_number", "transporter_name"]
    return clean.fill_placeholders(d, filled).select("row_id", "request_date_text", *filled)


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables.request_lines(spark, tables_dir)
    return d.select(
        "row_id",
        clean.normalize_key(F.col("tbm_code")).alias("tbm_key"),
        clean.normalize_key(F.col("abm_code")).alias("abm_key"),
        clean.normalize_key(F.col("zbm_code")).alias("zbm_key"),
        clean.normalize_key(F.col("division_code"), numeric=True).alias("division_key"),
    )


def blank_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = clean.blank_sentinels(
        tables.request_lines(spark, tables_dir), {"tbm_email": "tbm_to", "abm_email": "abm_to", "zbm_email": "zbm_cc"}
    )
    return d.select("row_id", "tbm_to", "abm_to", "zbm_cc")


def project_area_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.project_area_layout(tables.request_lines(spark, tables_dir))


def project_division_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.project_division_layout(tables.request_lines(spark, tables_dir))


def project_territory_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.project_territory_layout(tables.request_lines(spark, tables_dir))


def filter_addressable(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = clean.filter_addressable(tables.request_lines(spark, tables_dir))
    return d.select("row_id", "abm_code", "abm_email", "zbm_email")


def pilot_allow_list(spark: SparkSession, tables_dir: str, codes=params.PILOT_CODES) -> DataFrame:
    d = clean.filter_in(tables.request_lines(spark, tables_dir), "tbm_code", list(codes))
    return d.select("row_id", "tbm_code", "request_id")


def dispatched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dispatched_lines(tables.request_lines(spark, tables_dir)).select("row_id", "request_id", "request_status")


REPORT_GROUPINGS = {
    "territory": ["tbm_code"],
    "area": ["abm_code"],
    "division_head": ["affiliate", "division_code", "division_name"],
    "division_bucket": ["division_code"],
    "request": ["request_id"],
}


def dropped_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dropped_key_rows(tables.request_lines(spark, tables_dir), REPORT_GROUPINGS)


# ------------------------------------------------------------------- audits


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_values(tables.request_lines(spark, tables_dir), "affiliate")


def status_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.status_text_profile(tables.request_lines(spark, tables_dir))


def rto_reason_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rto_reason_profile(tables.request_lines(spark, tables_dir))


def unparseable_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.unparseable_dates(tables.request_lines(spark, tables_dir))


def dispatch_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dispatch_lead_times(tables.request_lines(spark, tables_dir))


def transporter_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.transporter_outcomes(tables.request_lines(spark, tables_dir))


def doctor_reach_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.doctor_reach_by_month(tables.request_lines(spark, tables_dir))


def top_doctors_per_division(spark: SparkSession, tables_dir: str, k: int = params.TOP_K) -> DataFrame:
    return profile.top_doctors_per_division(tables.request_lines(spark, tables_dir), k)


def top_items_per_division(spark: SparkSession, tables_dir: str, k: int = params.TOP_K) -> DataFrame:
    return profile.top_items_per_division(tables.request_lines(spark, tables_dir), k)


def largest_groups(spark: SparkSession, tables_dir: str, k: int = params.LARGEST_K) -> DataFrame:
    groupings = {
        "territory": F.col("tbm_code"),
        "area": F.col("abm_code"),
        "division": F.col("division_code").cast("string"),
    }
    return profile.largest_groups(tables.request_lines(spark, tables_dir), groupings, k)


def sample_volume_by_item_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sample_volume_by_item_month(tables.request_lines(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(tables.request_lines(spark, tables_dir))


def conflicting_manager_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.conflicting_manager_addresses(tables.request_lines(spark, tables_dir))


def doctors_sharing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.doctors_sharing_names(tables.request_lines(spark, tables_dir))


def sap_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sap_code_conflicts(tables.request_lines(spark, tables_dir))


def item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.item_name_variants(tables.request_lines(spark, tables_dir))


def shared_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shared_territories(tables.request_lines(spark, tables_dir))


def division_affiliate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.division_affiliate_conflicts(tables.request_lines(spark, tables_dir))


def hierarchy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.hierarchy_conflicts(tables.request_lines(spark, tables_dir))


def division_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.division_name_conflicts(
        tables.request_lines(spark, tables_dir), tables.division_directory(spark, tables_dir)
    )


def request_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.request_consistency(tables.request_lines(spark, tables_dir))


def mixed_status_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.mixed_status_requests(tables.request_lines(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.repeated_lines(tables.request_lines(spark, tables_dir))


def dedup_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dedup_request_lines(tables.request_lines(spark, tables_dir))


def invalid_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.invalid_addresses(tables.request_lines(spark, tables_dir), tables.division_directory(spark, tables_dir))


def month_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.month_label_mismatch(tables.request_lines(spark, tables_dir))


def date_order_anomalies(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    return profile.date_order_anomalies(tables.request_lines(spark, tables_dir), run_date)


def aging_open_requests(
    spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE, min_age_days: int = params.MIN_AGE_DAYS
) -> DataFrame:
    return profile.aging_open_requests(tables.request_lines(spark, tables_dir), run_date, min_age_days)


def stale_in_transit(
    spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE, max_days: int = params.MAX_TRANSIT_DAYS
) -> DataFrame:
    return profile.stale_in_transit(tables.request_lines(spark, tables_dir), run_date, max_days)


def late_arriving_lines(spark: SparkSession, tables_dir: str, lag_days: int = params.LAG_DAYS) -> DataFrame:
    return profile.late_arriving_lines(tables.request_lines(spark, tables_dir), lag_days)


def directory_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.directory_coverage(tables.request_lines(spark, tables_dir), tables.division_directory(spark, tables_dir))


def cc_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cc_rule_coverage(tables.request_lines(spark, tables_dir), tables.cc_rules(spark, tables_dir))


def first_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route.first_per_group(tables.request_lines(spark, tables_dir), "abm_code", ["abm_email", "abm_territory", "zbm_email"])


def weekly_backlog(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    return changes.weekly_backlog(tables.request_lines(spark, tables_dir), run_date)


def double_requests(spark: SparkSession, tables_dir: str, days: int = params.REPEAT_DAYS) -> DataFrame:
    return changes.double_requests(tables.request_lines(spark, tables_dir), days)


def merge_doctor_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.merge_doctor_accounts(tables.request_lines(spark, tables_dir))


def open_requests_after_moves(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    return hierarchy.open_requests_after_moves(tables.request_lines(spark, tables_dir), tables.sales_hierarchy(spark, tables_dir), run_date)


# ------------------------------------------------------------ routing, render


def join_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route.join_addresses(tables.division_directory(spark, tables_dir)).select(
        "division_code", "to_addr", "n_addresses", "n_null"
    )


def lookup_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route.lookup_recipients(tables.request_lines(spark, tables_dir), tables.division_directory(spark, tables_dir))


def route_by_rules(spark: SparkSession, tables_dir: str, bcc_addr: str = params.BCC_ADDR) -> DataFrame:
    heads = summarize.division_head_rows(tables.request_lines(spark, tables_dir))
    return route.route_by_rules(heads, tables.cc_rules(spark, tables_dir), bcc_addr)


def detail_for_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route.detail_for_groups(tables.request_lines(spark, tables_dir)).select("row_id", "division_code")


def nest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.nest_rows(tables.request_lines(spark, tables_dir), "tbm_code", ["row_id", "request_id", "request_status"])


def render_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.territory_table_rows(tables.request_lines(spark, tables_dir))


def column_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.area_widths(reports.area_groups(tables.request_lines(spark, tables_dir)))


def split_large_groups(spark: SparkSession, tables_dir: str, max_rows: int = params.MAX_ROWS) -> DataFrame:
    return render.split_parts(reports.area_groups(tables.request_lines(spark, tables_dir)), "abm_code", max_rows)


# ------------------------------------------------------------ reports and runs


def _territory(spark, tables_dir, run_date, sender, subject_prefix, requests=None) -> DataFrame:
    requests = tables.request_lines(spark, tables_dir) if requests is None else requests
    return reports.territory_digest_parts(requests, run_date, sender, subject_prefix, params.DIGEST_HEADER, params.DIGEST_FOOTER)


def _area(spark, tables_dir, run_date, sender, subject_prefix, requests=None, sheet_rows=SHEET_MAX_DATA_ROWS) -> DataFrame:
    requests = tables.request_lines(spark, tables_dir) if requests is None else requests
    return reports.area_report(requests, run_date, sender, subject_prefix, params.AREA_BODY, sheet_rows=sheet_rows)


def _division(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, requests=None, sheet_rows=SHEET_MAX_DATA_ROWS) -> DataFrame:
    return reports.division_report(
        tables.request_lines(spark, tables_dir) if requests is None else requests,
        tables.division_directory(spark, tables_dir),
        tables.cc_rules(spark, tables_dir),
        run_date,
        sender,
        subject_prefix,
        bcc_addr,
        params.DIVISION_HEADER,
        sheet_rows,
    )


def _store_reports(
    spark: SparkSession,
    run_date,
    messages: dict[str, DataFrame],
    requests: DataFrame,
    named: dict[str, list[str] | None] | None = None,
    sheet_rows: int = SHEET_MAX_DATA_ROWS,
    publish: bool = True,
) -> DataFrame:
    """Store the messages of some reports and their workbooks as one run, publish it and return its messages.

    The stored messages name the workbooks, so the requests are read once
    more for their rows and not again for names or sizes.  ``named`` lists,
    for a report, the groups that ``messages`` cover; all others stay as
    they were published last.
    """
    root = output_root(spark)
    run, named = Run(spark, root, run_date), named or {}
    for report, made in messages.items():
        made, keys = outbox.stored_messages(made), named.get(report)
        if keys is not None:
            others = ~F.col("group_key").isin(*keys)
            made = made.unionByName(outbox.stored_messages(outbox.read_parts(spark, root, run_date, [report]).where(others)))
        stored = run.store(made, "outbox", report)
        if report in ATTACHED:
            rows, layout = ATTACHED[report]
            own = stored if keys is None else stored.where(~others)
            files = workbooks.burst_workbooks(rows(requests, own), layout, sheet_rows, folder=run.folder("files", report))
            if keys is not None:
                files = files.unionByName(workbooks.read_workbooks(spark, root, run_date, [report]).where(others).select(*files.columns))
            run.store(files, "workbooks", report)
    if publish:
        run.publish()
    return outbox.read_outbox(spark, root, run_date, list(messages))


# Per report with workbooks: the function that gives their rows, and their layout.
ATTACHED = {"area": (reports.area_workbook_rows, AREA_LAYOUT), "division": (reports.division_workbook_rows, DIVISION_LAYOUT)}


def territory_digest(
    spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE, sender: str = params.SENDER, subject_prefix: str = params.SUBJECT_PREFIX
) -> DataFrame:
    """Territory messages of the run date, stored in the outbox."""
    requests = tables.request_lines(spark, tables_dir)
    return _store_reports(spark, run_date, {"territory": _territory(spark, tables_dir, run_date, sender, subject_prefix, requests)}, requests)


def area_report(
    spark: SparkSession,
    tables_dir: str,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    sheet_rows: int = SHEET_MAX_DATA_ROWS,
) -> DataFrame:
    """Area messages, stored in the outbox with their workbooks.

    A group of more than ``sheet_rows`` lines has several workbooks, all named by its message.
    """
    checkpoint_dir(spark)
    requests = tables.request_lines(spark, tables_dir)
    messages = _area(spark, tables_dir, run_date, sender, subject_prefix, requests, sheet_rows).checkpoint()
    _store_reports(spark, run_date, {"area": messages}, requests, sheet_rows=sheet_rows)
    return messages


def division_report(
    spark: SparkSession,
    tables_dir: str,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    bcc_addr: str = params.BCC_ADDR,
    sheet_rows: int = SHEET_MAX_DATA_ROWS,
) -> DataFrame:
    """Division drafts, stored in the outbox with their workbooks."""
    requests = tables.request_lines(spark, tables_dir)
    messages = _division(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, requests, sheet_rows)
    return _store_reports(spark, run_date, {"division": messages}, requests, sheet_rows=sheet_rows)


def _all_messages(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, requests=None) -> dict[str, DataFrame]:
    return {
        "territory": _territory(spark, tables_dir, run_date, sender, subject_prefix, requests),
        "area": _area(spark, tables_dir, run_date, sender, subject_prefix, requests).drop("abm_territory"),
        "division": _division(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, requests),
    }


def _write_cleaned(spark: SparkSession, tables_dir: str, run_date) -> DataFrame:
    """Write the request lines with parsed dates for the run date and read them back.

    Every report of the run then reads typed dates from one columnar
    table instead of parsing the export again, and the reports' plans
    start from a stored table rather than the whole lineage.  Each run has a
    folder of its own, so runs of one date don't disturb one another.
    """
    cleaned = clean.parse_dates(tables.request_lines(spark, tables_dir))
    return _store_table(cleaned, os.path.join(output_root(spark), "clean_requests", f"{run_date}-{uuid.uuid4().hex}"))


def outbox_build(
    spark: SparkSession,
    tables_dir: str,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    bcc_addr: str = params.BCC_ADDR,
    publish: bool = True,
) -> DataFrame:
    """All three reports of the run date, built from one cleaned table and published in one step.

    Until then, and for good if the run stops midway, readers see the
    earlier run.  Without ``publish`` the run is only written, as a
    rehearsal, and what is returned is still the earlier one.
    """
    requests = _write_cleaned(spark, tables_dir, run_date)
    messages = _all_messages(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, requests)
    return _store_reports(spark, run_date, messages, requests, publish=publish)


def write_run(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    """Store a complete run and list its stored groups with their workbook files."""
    stored = outbox_build(spark, tables_dir, run_date)
    return stored.select("report", "run_date", "group_key", F.col("attachment_name").alias("file_name"), "row_count")


def resume_stopped_run(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    """Finish a run that stopped midway: everything of the run date is built again.

    What an earlier attempt left was never published.  It may come from
    other tables or parameters and may lack workbooks, so none of it is
    used.
    """
    return outbox_build(spark, tables_dir, run_date)


def published_contents(spark: SparkSession, run_date=params.RUN_DATE) -> DataFrame:
    """What a reader of the run date finds now: per report its messages, their lines, and the data rows attached."""
    root = output_root(spark)
    attached = workbooks.read_workbooks(spark, root, run_date).groupBy("report").agg(F.sum("row_count").alias("attached"))
    found = outbox.read_outbox(spark, root, run_date).groupBy("report").agg(F.count("*").alias("messages"), F.sum("row_count").alias("lines"))
    return found.join(attached, "report", "left").withColumn("attached", F.coalesce("attached", F.lit(0)))


def messages_to_send(spark: SparkSession, run_date=params.RUN_DATE) -> DataFrame:
    """Hand over the run date's messages that are new or changed since they were last handed over, and list them.

    The list is stored with the messages, as the outbox stores them, before
    the ledger is written: if the job stops in between, the same messages
    are due again.
    """
    root = output_root(spark)
    parts = outbox.read_parts(spark, root, run_date)
    digests = ledger.message_digests(outbox.whole_messages(parts), workbooks.read_workbooks(spark, root, run_date))
    due = ledger.due_messages(digests, ledger.read_ledger(spark, root)).select(*ledger.KEY, "digest", "reason").distinct()
    stored = _store_table(parts.join(due, ledger.KEY), os.path.join(root, "due", f"{run_date}-{uuid.uuid4().hex}"))
    due = outbox.whole_messages(stored, keep=["digest", "reason"])
    ledger.record_handover(due, root)
    return due.select("report", "group_key", "action", "reason", "row_count")


def message_files(
    spark: SparkSession,
    tables_dir: str,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    bcc_addr: str = params.BCC_ADDR,
) -> DataFrame:
    """Build the run and write its messages as mail files with their workbooks; returns the list of files.

    ``run_store.current_folders(spark, root, "mail", run_date)`` names the
    folder that holds the run date's files, and nothing but those of its
    latest run.
    """
    outbox_build(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr)
    root = output_root(spark)
    run = Run(spark, root, run_date)
    files = write_mail_files(outbox.read_parts(spark, root, run_date), workbooks.read_workbooks(spark, root, run_date), run.folder("mail", "messages"))
    listed = run.store(files, "mail_list", "messages")
    run.publish()
    return listed


def pilot_run(
    spark: SparkSession,
    tables_dir: str,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    bcc_addr: str = params.BCC_ADDR,
    tbm_codes: Sequence[str] | None = params.PILOT_CODES,
    abm_codes: Sequence[str] | None = params.PILOT_AREA_CODES,
    division_codes: Sequence[int | str] | None = params.PILOT_DIVISION_CODES,
) -> DataFrame:
    """All three reports for named managers and divisions only, as a trial before the full run.

    An empty list selects nothing, None every group of its report.  The
    messages and workbooks are those of a full run; published ones of other
    groups and dates stay as they are.
    """
    requests = tables.request_lines(spark, tables_dir)
    codes = {"territory": tbm_codes, "area": abm_codes, "division": division_codes}
    codes = {report: None if named is None else [str(c) for c in named] for report, named in codes.items()}

    def chosen(report: str, column: str) -> DataFrame:
        return requests if codes[report] is None else requests.where(F.col(column).cast("string").isin(*codes[report]))

    messages = {
        "territory": _territory(spark, tables_dir, run_date, sender, subject_prefix, chosen("territory", "tbm_code")),
        "area": _area(spark, tables_dir, run_date, sender, subject_prefix, chosen("area", "abm_code")),
        "division": _division(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, chosen("division", "division_code")),
    }
    selected = F.lit(False)
    for report, keys in codes.items():
        selected = selected | ((F.col("report") == report) & (F.lit(True) if keys is None else F.col("group_key").isin(*keys)))
    return _store_reports(spark, run_date, messages, requests, codes).where(selected)


def held_groups(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    territory = outbox.join_parts(_territory(spark, tables_dir, run_date, params.SENDER, params.SUBJECT_PREFIX))
    division = _division(spark, tables_dir, run_date, params.SENDER, params.SUBJECT_PREFIX, params.BCC_ADDR)
    return reports.held_groups(territory, division, tables.request_lines(spark, tables_dir))


def recipient_audit(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    messages = _all_messages(spark, tables_dir, run_date, params.SENDER, params.SUBJECT_PREFIX, params.BCC_ADDR)
    messages["territory"] = outbox.join_parts(messages["territory"]).select(*OUTBOX_COLUMNS)
    return reports.recipient_audit(reduce(DataFrame.unionByName, messages.values()))


def burst_area_workbooks(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    area_report(spark, tables_dir, run_date)
    return workbooks.manifest(spark, output_root(spark), "area", run_date)


def burst_division_workbooks(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    division_report(spark, tables_dir, run_date)
    return workbooks.manifest(spark, output_root(spark), "division", run_date)


def clean_requests(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    """Write the request export with parsed dates once for the run date; reports can read it back."""
    return _write_cleaned(spark, tables_dir, run_date)


# ---------------------------------------------------------------- export files


def _store_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse export lines into request records and a quarantine table, in a folder of this ingest; returns the stored records."""
    records, quarantine = export_csv.ingest_export_lines(tables.export_lines(spark, tables_dir))
    root = os.path.join(output_root(spark), f"ingest-{uuid.uuid4().hex}")
    _store_table(quarantine, os.path.join(root, "quarantine"))
    return _store_table(records, os.path.join(root, "records"))


def export_records_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the export files as request lines, which every report accepts."""
    return export_csv.export_requests(export_csv.classify_lines(tables.export_lines(spark, tables_dir)))


def reports_from_export_files(
    spark: SparkSession,
    tables_dir: str,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    bcc_addr: str = params.BCC_ADDR,
) -> DataFrame:
    """Territory and division messages with their workbooks, straight from the export files.

    These files don't name area managers; ``area_report_from_export_files`` looks them up.
    """
    lines = export_csv.classify_lines(tables.export_lines(spark, tables_dir))
    root = os.path.join(output_root(spark), f"ingest-{uuid.uuid4().hex}")
    _store_table(export_csv.quarantine_of(lines), os.path.join(root, "quarantine"))
    requests = _store_table(export_csv.export_requests(lines), os.path.join(root, "requests"))
    messages = _all_messages(spark, tables_dir, run_date, sender, subject_prefix, bcc_addr, requests)
    return _store_reports(spark, run_date, {report: messages[report] for report in ("territory", "division")}, requests)


def area_report_from_export_files(
    spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE, sender: str = params.SENDER, subject_prefix: str = params.SUBJECT_PREFIX
) -> DataFrame:
    """Area messages with their workbooks from the export files, each line going to the area manager of its day.

    The ingest's folder also holds the rejected lines (``quarantine``) and
    the territory managers whose lines found no area manager
    (``without_area_manager``).
    """
    checkpoint_dir(spark)
    lines = export_csv.classify_lines(tables.export_lines(spark, tables_dir))
    root = os.path.join(output_root(spark), f"ingest-{uuid.uuid4().hex}")
    _store_table(export_csv.quarantine_of(lines), os.path.join(root, "quarantine"))
    managed = hierarchy.with_managers(export_csv.export_requests(lines), tables.sales_hierarchy(spark, tables_dir), run_date)
    requests = _store_table(managed, os.path.join(root, "requests"))
    _store_table(hierarchy.managers_without_area(requests), os.path.join(root, "without_area_manager"))
    messages = _area(spark, tables_dir, run_date, sender, subject_prefix, requests).checkpoint()
    _store_reports(spark, run_date, {"area": messages}, requests)
    return messages


def reports_from_workbooks(
    spark: SparkSession, folder: str, run_date=params.RUN_DATE, sender: str = params.SENDER, subject_prefix: str = params.SUBJECT_PREFIX
) -> DataFrame:
    """Territory and area messages with their workbooks, straight from a folder of request workbooks.

    Header labels that name no column, and columns no label names, are
    listed in the ingest's ``label_faults`` table.
    """
    root = os.path.join(output_root(spark), f"ingest-{uuid.uuid4().hex}")
    _store_table(workbook_label_faults(spark, folder), os.path.join(root, "label_faults"))
    requests = _store_table(workbook_requests(spark, folder), os.path.join(root, "requests"))
    messages = {
        "territory": _territory(spark, folder, run_date, sender, subject_prefix, requests),
        "area": _area(spark, folder, run_date, sender, subject_prefix, requests),
    }
    return _store_reports(spark, run_date, messages, requests)


def _check_division_files(spark: SparkSession, request_files: str, recipients: str) -> None:
    """Stop if a file lacks a label that the division report needs, naming file and label."""
    raw = {day: text for text, day in DATE_COLUMNS.items()}
    needed = sorted({raw.get(source, source) for _, source, _ in DIVISION_LAYOUT} | set(summary_state.COUNTED))
    requests = csv_files.missing_columns(spark, request_files, needed, SOURCE_LABELS)
    directory = workbook_label_faults(spark, recipients, DIRECTORY_SCHEMA, RECIPIENT_LABELS).where("fault = 'missing'").select("file_name", "label")
    faults = []
    for found, labels in ((requests, SOURCE_LABELS), (directory, RECIPIENT_LABELS)):
        faults += [f"{file} lacks {' or '.join(repr(k) for k, c in labels.items() if c == column)}" for file, column in found.limit(10).collect()]
    if faults:
        raise ValueError("; ".join(faults))


def division_report_from_files(
    spark: SparkSession,
    request_files: str,
    recipients: str,
    rules: DataFrame,
    run_date=params.RUN_DATE,
    sender: str = params.SENDER,
    subject_prefix: str = params.SUBJECT_PREFIX,
    bcc_addr: str = params.BCC_ADDR,
) -> DataFrame:
    """Division drafts with their workbooks from a folder of request CSV files and a workbook of division recipients.

    ``rules`` holds the cc list of each affiliate.  Nothing is written if a
    file lacks a label that the report needs.
    """
    _check_division_files(spark, request_files, recipients)
    root = os.path.join(output_root(spark), f"ingest-{uuid.uuid4().hex}")
    requests = _store_table(csv_files.scan_csv(spark, request_files, REQUEST_SCHEMA, SOURCE_LABELS), os.path.join(root, "requests"))
    directory = _store_table(workbook_recipients(spark, recipients), os.path.join(root, "recipients"))
    messages = reports.division_report(requests, directory, rules, run_date, sender, subject_prefix, bcc_addr, params.DIVISION_HEADER)
    return _store_reports(spark, run_date, {"division": messages}, requests)


def update_division_summary(spark: SparkSession, lines: DataFrame, withdrawn: Sequence[str] = (), name: str = "division_summary") -> DataFrame:
    """Take in new and corrected export files, drop withdrawn ones, and return the stored summary over all valid files.

    ``name`` tells summaries apart that are kept over different files.
    """
    root = os.path.join(output_root(spark), "summaries", name)
    summary_state.take_in(lines, root, withdrawn)
    return _store_table(summary_state.current_summary(spark, root), os.path.join(root, "summary", uuid.uuid4().hex))


def update_status_history(spark: SparkSession, export: DataFrame, export_day, name: str = "requests") -> DataFrame:
    """Take in the request lines exported on a day and return the status history over all exports so far."""
    root = os.path.join(output_root(spark), "status_history", name)
    status_history.take_in(export, export_day, root)
    return status_history.status_history(spark, root)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_csv.export_file_audit(tables.export_lines(spark, tables_dir))


def rename_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_csv.rename_export_headers(tables.export_lines(spark, tables_dir))


# ------------------------------------------------------------- approximations


def approx_division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_division_summary(tables.request_lines(spark, tables_dir))


def approx_doctor_reach_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_doctor_reach_by_month(tables.request_lines(spark, tables_dir))


def lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.lead_time_quantiles(tables.request_lines(spark, tables_dir))


# ------------------------------------------------------------------ streaming


def _stream_root(spark: SparkSession, name: str, source: str) -> str:
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "streams", name, digest)


def streaming_division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming summary over the request lines until all have arrived; return the summary table."""
    root = _stream_root(spark, "division_summary", tables_dir)
    source = os.path.join(tables_dir, "request_lines.[p]arquet")
    query = stream_summary.start(spark, source, os.path.join(root, "summary"), os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return stream_summary.read_summary(spark, os.path.join(root, "summary"))


def streaming_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming export ingest until all lines have arrived; return the record table."""
    root = _stream_root(spark, "export_ingest", tables_dir)
    source = os.path.join(tables_dir, "export_lines.[p]arquet")
    query = stream_ingest.start(spark, source, os.path.join(root, "tables"), os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return stream_ingest.read_records(spark, os.path.join(root, "tables"))


def workbook_styling(spark: SparkSession, tables_dir: str, run_date=params.RUN_DATE) -> DataFrame:
    """Burst the area workbooks and report each one's table, style, stripes, alignment and widths."""
    area_report(spark, tables_dir, run_date)
    return workbooks.workbook_styling(workbooks.read_workbooks(spark, output_root(spark), run_date, ["area"]))
