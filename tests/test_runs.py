"""Outbox runs: a run becomes visible in one step, reruns replace one run date, and only due messages are handed over."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from burst.plans import jobs, params, reports
from burst.session import OUTPUT_DIR_CONF
from burst.sinks import outbox, run_store, workbooks
from burst.sinks.run_store import Run
from tests.test_golden import requests_df


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_outbox_rerun_and_resume(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    day1, day2 = dt.date(2025, 9, 12), dt.date(2025, 10, 1)
    first = _rows(jobs.outbox_build(spark, small_tables_dir, run_date=day1))
    second = _rows(jobs.outbox_build(spark, small_tables_dir, run_date=day2))
    keys = [(r[0], r[2]) for r in second]
    assert len(keys) == len(set(keys))
    assert {r[0] for r in second} == {"territory", "area", "division"}

    # A stopped attempt for day2 leaves a few territory rows and no workbooks, unpublished.
    stopped = Run(spark, scratch, day2)
    stopped.store(outbox.stored_messages(outbox.read_outbox(spark, scratch, day2, ["territory"]).limit(3)), "outbox", "territory")
    assert _rows(outbox.read_outbox(spark, scratch, day2)) == second

    resumed = _rows(jobs.resume_stopped_run(spark, small_tables_dir, run_date=day2))
    assert resumed == second
    assert _rows(outbox.read_outbox(spark, scratch, day1)) == first
    books = workbooks.manifest(spark, scratch, "area", day2).collect()
    assert len(books) == len({b.group_key for b in books}) == sum(1 for r in second if r[0] == "area")


def test_write_run_lists_stored_groups(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    listed = jobs.write_run(spark, small_tables_dir).collect()
    by_report = {}
    for r in listed:
        by_report.setdefault(r.report, []).append(r)
    assert all(r.file_name is None for r in by_report["territory"])
    area_files = {b.file_name for b in workbooks.manifest(spark, scratch, "area", dt.date(2025, 10, 1)).collect()}
    assert {r.file_name for r in by_report["area"]} == area_files


def test_territory_digest_rows_and_escaping(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    digest = jobs.territory_digest(spark, small_tables_dir).collect()
    assert digest
    for r in digest:
        assert r.html_body.count("<tr>") == r.row_count + 1 and r.html_body.count("<th>") == 15
        table = r.html_body[r.html_body.index("</th></tr>") + len("</th></tr>") : r.html_body.index("</table>")]
        assert "<" not in table.replace("<tr>", "").replace("</tr>", "").replace("<td>", "").replace("</td>", "")
        assert (r.action == "hold") == (r.to_addr is None or r.to_addr in ("", "0"))


def test_held_and_audit_are_consistent(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    held = jobs.held_groups(spark, small_tables_dir).collect()
    built = jobs.outbox_build(spark, small_tables_dir)
    holds = {(r.report, r.group_key) for r in built.where(F.col("action") == "hold").collect()}
    assert holds <= {(r.report, r.group_key) for r in held}
    audit = jobs.recipient_audit(spark, small_tables_dir).collect()
    live = {(r.report, r.group_key) for r in built.where(F.col("action") != "hold").collect()}
    assert {(r.report, r.group_key) for r in audit} <= live


def _changed_tables(spark, tables_dir, folder, change):
    """The tables with changed request lines, in a folder of their own."""
    for name in ("request_lines", "division_directory", "cc_rules"):
        table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        (change(table) if name == "request_lines" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_readers_see_the_old_run_until_the_new_one_is_complete(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, f"{scratch}/out")
    fewer = _changed_tables(spark, small_tables_dir, f"{scratch}/tables", lambda lines: lines.where("row_id % 2 = 0"))
    old = _rows(jobs.outbox_build(spark, fewer))
    read = outbox.read_outbox(spark, f"{scratch}/out", params.RUN_DATE)  # a reader that has begun before the rerun
    contents = _rows(jobs.published_contents(spark))
    assert all(attached == (0 if report == "territory" else lines) for report, _, lines, attached in contents)
    jobs.outbox_build(spark, small_tables_dir, publish=False)
    assert _rows(jobs.published_contents(spark)) == contents and run_store.superseded_folders(spark, f"{scratch}/out").count() == 0
    new = _rows(jobs.outbox_build(spark, small_tables_dir))
    assert new != old == _rows(read) and _rows(outbox.read_outbox(spark, f"{scratch}/out")) == new
    gone = {r.folder for r in run_store.superseded_folders(spark, f"{scratch}/out").collect()}
    current = {f for table in ("outbox", "workbooks", "files") for f in run_store.current_folders(spark, f"{scratch}/out", table).values()}
    assert len(gone) == len(current) == 7 and not gone & current and all(os.path.isdir(f) for f in gone | current)


def test_workbook_files_lie_in_the_run_folder(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    books = jobs.burst_area_workbooks(spark, small_tables_dir).collect()
    (folder,) = run_store.current_folders(spark, scratch, "files", params.RUN_DATE, ["area"]).values()
    assert {b.file_name: b.byte_size for b in books} == {name: os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)}


def test_only_new_and_changed_messages_are_handed_over(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, f"{scratch}/out")
    day, later = dt.date(2025, 9, 30), dt.date(2025, 10, 1)
    live = {(r.report, r.group_key) for r in jobs.outbox_build(spark, small_tables_dir, day).collect() if r.action != "hold"}
    assert {(r.report, r.group_key, r.reason) for r in jobs.messages_to_send(spark, day).collect()} == {(*k, "new") for k in live}
    jobs.outbox_build(spark, small_tables_dir, later)
    assert jobs.messages_to_send(spark, later).count() == 0
    line = spark.read.parquet(f"{small_tables_dir}/request_lines.parquet").where("tbm_email like '%@%' and abm_email like '%@%' and tbm_code is not null and abm_code is not null").orderBy("row_id").first()
    more = F.when(F.col("row_id") == line.row_id, F.coalesce("requested_quantity", F.lit(0)) + 1).otherwise(F.col("requested_quantity"))
    changed = _changed_tables(spark, small_tables_dir, f"{scratch}/tables", lambda lines: lines.withColumn("requested_quantity", more))
    jobs.outbox_build(spark, changed, later)
    due = {(r.report, r.group_key): r.reason for r in jobs.messages_to_send(spark, later).collect()}
    expected = {("territory", line.tbm_code), ("area", line.abm_code), ("division", str(line.division_code))} & live
    assert due == dict.fromkeys(expected, "changed") and len(due) >= 2
    assert jobs.messages_to_send(spark, later).count() == 0


def test_rerun_without_messages_leaves_none_of_that_date(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, f"{scratch}/out")
    day, other = dt.date(2025, 10, 1), dt.date(2025, 9, 1)
    jobs.area_report(spark, small_tables_dir, run_date=other)
    assert jobs.area_report(spark, small_tables_dir, run_date=day).count()
    unaddressed = _changed_tables(spark, small_tables_dir, f"{scratch}/tables", lambda lines: lines.withColumn("abm_email", F.lit(None).cast("string")))
    resumed = _rows(jobs.resume_stopped_run(spark, unaddressed, run_date=day))
    assert resumed and "area" not in {r[0] for r in resumed}
    assert workbooks.manifest(spark, f"{scratch}/out", "area", day).count() == 0
    assert outbox.read_outbox(spark, f"{scratch}/out", other, ["area"]).count()


def test_messages_name_every_part_of_their_workbooks(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    day = dt.date(2025, 10, 1)
    for report, job in (("area", jobs.area_report), ("division", jobs.division_report)):
        messages = job(spark, small_tables_dir, run_date=day, sheet_rows=50).collect()
        books = workbooks.manifest(spark, scratch, report, day).collect()
        assert max(m.row_count for m in messages) > 50 >= max(b.row_count for b in books)
        assert sorted(name for m in messages for name in m.attachment_name.split(";")) == sorted(b.file_name for b in books)
        assert sum(m.row_count for m in messages) == sum(b.row_count for b in books)


def test_pilot_replaces_only_the_named_groups(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    day = dt.date(2025, 10, 1)
    full = _rows(jobs.outbox_build(spark, small_tables_dir, run_date=day))
    books = _rows(workbooks.manifest(spark, scratch, "area", day))
    named = [r[2] for r in full if r[0] == "area"][:1]
    lists = {"tbm_codes": [], "abm_codes": [*named, *named, "no such code"], "division_codes": [790]}
    pilot = _rows(jobs.pilot_run(spark, small_tables_dir, day, sender="pilot@example.com", **lists))
    chosen = lambda r: (r[0] == "area" and r[2] in named) or (r[0] == "division" and r[2] == "790")
    assert [r[:6] + r[7:] for r in pilot] == [r[:6] + r[7:] for r in full if chosen(r)]
    after = _rows(outbox.read_outbox(spark, scratch, day))
    assert [r for r in after if not chosen(r)] == [r for r in full if not chosen(r)]
    assert [r for r in after if chosen(r)] == pilot and {r[6] for r in pilot} == {"pilot@example.com"}
    assert _rows(workbooks.manifest(spark, scratch, "area", day)) == books


def test_large_digests_come_in_parts_that_join_to_one_message(spark):
    rows = [dict(row_id=k, tbm_code="T1", tbm_email=f"t{k}@example.com", request_id=f"R{k}") for k in (1, 2, 200_000)]
    near = [row | {"row_id": k} for k, row in enumerate(rows)]
    cut, uncut = (reports.territory_digest_parts(requests_df(spark, r), params.RUN_DATE, "", "", "<p>", "</p>") for r in (rows, near))
    assert sorted(r.row_count for r in cut.collect()) == [1, 2] and uncut.count() == 1
    (message,), (same,) = outbox.join_parts(cut).collect(), outbox.join_parts(uncut).collect()
    assert message == same and message.row_count == 3 and message.to_addr == "t1@example.com"


def test_listing_a_run_reads_no_bodies(spark, small_tables_dir, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    listed = jobs.write_run(spark, small_tables_dir)
    assert "html_body" not in listed._jdf.queryExecution().executedPlan().toString()


def test_long_messages_are_joined_last_and_whole(spark):
    # Rows made up for the test, far enough apart to be stored in several parts.
    rows = [dict(row_id=k * 70_000, tbm_code="T2" if k % 4 else "T1", tbm_email="t@example.com", request_id=f"R{k}") for k in range(8)]
    parts = reports.territory_digest_parts(requests_df(spark, rows), dt.date(2025, 10, 1), "s@example.com", "Status")
    messages = outbox.whole_messages(parts, long_rows=5).collect()
    assert [(m.group_key, m.row_count) for m in messages] == [("T1", 2), ("T2", 6)]
    assert [re.findall(r"R\d", m.html_body) for m in messages] == [["R0", "R4"], ["R1", "R2", "R3", "R5", "R6", "R7"]]
    assert sorted(outbox.whole_messages(parts).collect()) == sorted(messages)
