"""The three status reports as outbox messages, and the audits of a run.

* Territory digest: one message per territory manager with all their
  lines in an HTML table, to the address on their first line.
* Area report: one message per area manager with a workbook of their
  addressable lines attached, the zone manager on cc.
* Division report: one draft per division code with its summary rows in
  the body and its detail workbook attached, addressed from the
  directory and the affiliate cc rules.

Every message is a row; a message that cannot be sent is kept with
action 'hold' and a reason instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burst.functions.text import is_usable_address, split_address_list, usable_address
from burst.operators.clean import filter_addressable, project_area_layout, project_division_layout
from burst.operators.render import html_header_row, html_row, territory_table_parts
from burst.operators.route import join_addresses
from burst.operators.summarize import division_head_rows
from burst.schema import AREA_LAYOUT, DIVISION_LAYOUT, OUTBOX_COLUMNS, SHEET_MAX_DATA_ROWS, SUMMARY_KEYS, SUMMARY_MEASURES, TERRITORY_LAYOUT
from burst.sinks.outbox import join_parts
from burst.sinks.workbooks import attachment_names, workbook_name


def _subject(prefix: str, run_date) -> F.Column:
    return F.lit(f"{prefix} as of {run_date.isoformat()}")


def territory_digest(requests: DataFrame, run_date, sender: str, subject_prefix: str, header: str = "", footer: str = "") -> DataFrame:
    """One message per territory manager; held when the first line's address is unusable."""
    return join_parts(territory_digest_parts(requests, run_date, sender, subject_prefix, header, footer)).select(*OUTBOX_COLUMNS)


def territory_digest_parts(requests: DataFrame, run_date, sender: str, subject_prefix: str, header: str = "", footer: str = "") -> DataFrame:
    """The territory messages in parts, as the outbox stores them: a manager with millions of lines has a very large body."""
    managers = territory_table_parts(requests, "tbm_email").withColumnRenamed("tbm_email", "to_addr")
    table_head = "<table>" + html_header_row([label for _, _, label in TERRITORY_LAYOUT])
    ok = is_usable_address(F.col("to_addr"))
    return managers.select(
        F.lit("territory").alias("report"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.col("tbm_code").alias("group_key"),
        "to_addr",
        F.lit(None).cast("string").alias("cc_addr"),
        F.lit(None).cast("string").alias("bcc_addr"),
        F.lit(sender).alias("sender"),
        _subject(subject_prefix, run_date).alias("subject"),
        F.col("table_rows").alias("html_body"),
        F.lit(None).cast("string").alias("attachment_name"),
        F.col("n_rows").alias("row_count"),
        F.when(ok, "send").otherwise("hold").alias("action"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("no_recipient")).alias("hold_reason"),
        "part",
        F.lit(header + table_head).alias("body_start"),
        F.lit("</table>" + footer).alias("body_end"),
        "line_digests",
    )


def area_groups(requests: DataFrame) -> DataFrame:
    """Addressable rows of the area report, one group per non-null area manager code."""
    return filter_addressable(requests.where(F.col("abm_code").isNotNull()))


def area_report(requests: DataFrame, run_date, sender: str, subject_prefix: str, body: str, sheet_rows: int = SHEET_MAX_DATA_ROWS) -> DataFrame:
    """One message per area manager with addressable rows, zone manager on cc."""
    kept = area_groups(requests)
    first = kept.groupBy("abm_code").agg(
        F.min_by(F.struct("abm_email", "zbm_email", "abm_territory"), "row_id").alias("f"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    return first.select(
        F.lit("area").alias("report"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.col("abm_code").alias("group_key"),
        F.col("f.abm_territory").alias("abm_territory"),
        F.col("f.abm_email").alias("to_addr"),
        usable_address(F.col("f.zbm_email")).alias("cc_addr"),
        F.lit(None).cast("string").alias("bcc_addr"),
        F.lit(sender).alias("sender"),
        _subject(subject_prefix, run_date).alias("subject"),
        F.lit(body).alias("html_body"),
        attachment_names(workbook_name(F.col("f.abm_territory"), F.col("abm_code")), F.col("row_count"), sheet_rows).alias("attachment_name"),
        "row_count",
        F.lit("send").alias("action"),
        F.lit(None).cast("string").alias("hold_reason"),
    )


def _with_names(rows: DataFrame, messages: DataFrame, layout: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Layout rows of the groups that have a message, each with the names of its group's workbooks."""
    names = messages.select("group_key", F.split("attachment_name", ";").alias("file_names"), F.col("row_count").alias("group_rows"))
    return rows.join(names, "group_key").select("group_key", "row_id", "file_names", "group_rows", *[o for o, _, _ in layout])


def area_workbook_rows(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of the workbooks that area messages attach."""
    layout = project_area_layout(area_groups(requests), keep=("row_id", "abm_code")).withColumnRenamed("abm_code", "group_key")
    return _with_names(layout, messages, AREA_LAYOUT)


def division_report(
    requests: DataFrame, directory: DataFrame, rules: DataFrame, run_date, sender: str, subject_prefix: str, bcc_addr: str, header: str = "",
    sheet_rows: int = SHEET_MAX_DATA_ROWS,
) -> DataFrame:
    """One draft per head division code; held without a directory entry or any recipient.

    All facts of a division come from one aggregate over its few head rows,
    so the requests are read for the summary only.
    """
    cells = [F.col(c) for c in SUMMARY_KEYS + SUMMARY_MEASURES]
    head = F.struct("affiliate", "division_name", html_row(cells).alias("tr"))
    divisions = division_head_rows(requests, with_lines=True).groupBy("division_code").agg(
        F.array_sort(F.collect_list(head)).alias("heads"), F.max("lines").alias("row_count")
    )
    entries = join_addresses(directory).select("division_code", "directory_name", "to_addr", F.lit(True).alias("in_directory"))
    j = (
        divisions.withColumn("affiliate", F.col("heads")[0]["affiliate"])
        .join(entries, "division_code", "left")
        .join(rules.select("affiliate", "cc_addr"), "affiliate", "left")
        .withColumns(
            {
                "name": F.coalesce("directory_name", F.col("heads")[0]["division_name"]),
                "to_addr": F.coalesce("to_addr", F.lit("")),
                "in_directory": F.coalesce("in_directory", F.lit(False)),
                "rows": F.array_join(F.col("heads.tr"), ""),
            }
        )
    )
    table_head = "<table>" + html_header_row(SUMMARY_KEYS + SUMMARY_MEASURES)
    code_text = F.col("division_code").cast("string")
    action = F.when(~F.col("in_directory"), "hold").when(F.col("to_addr") == "", "hold").otherwise("draft")
    reason = F.when(~F.col("in_directory"), "no_directory_entry").when(F.col("to_addr") == "", "no_recipient")
    return j.select(
        F.lit("division").alias("report"),
        F.lit(run_date).cast("date").alias("run_date"),
        code_text.alias("group_key"),
        "to_addr",
        "cc_addr",
        F.lit(bcc_addr).alias("bcc_addr"),
        F.lit(sender).alias("sender"),
        F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(": "), _subject(subject_prefix, run_date)).alias("subject"),
        F.concat(F.lit(header + table_head), F.col("rows"), F.lit("</table>")).alias("html_body"),
        attachment_names(workbook_name(F.concat(F.lit("division_"), F.coalesce(F.col("name"), F.lit(""))), code_text), F.col("row_count"), sheet_rows).alias("attachment_name"),
        "row_count",
        action.alias("action"),
        reason.cast("string").alias("hold_reason"),
    )


def division_workbook_rows(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of the workbooks that division messages attach: all rows of a message's division."""
    layout = project_division_layout(requests, keep=("row_id",)).withColumn("group_key", F.col("division_code").cast("string"))
    return _with_names(layout, messages, DIVISION_LAYOUT)


def held_groups(territory: DataFrame, division: DataFrame, requests: DataFrame) -> DataFrame:
    """The hold queue: held territory and division messages, and area managers with no addressable row."""
    held = territory.unionByName(division, allowMissingColumns=True).where(F.col("action") == "hold").select(
        "report", "group_key", "hold_reason", F.col("row_count").alias("lines")
    )
    area = (
        requests.where(F.col("abm_code").isNotNull())
        .groupBy("abm_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.max(is_usable_address(F.col("abm_email")).cast("int")).alias("_usable"),
        )
        .where(F.col("_usable") == 0)
        .select(F.lit("area").alias("report"), F.col("abm_code").alias("group_key"), F.lit("no_recipient").alias("hold_reason"), "lines")
    )
    return held.unionByName(area)


def recipient_audit(outbox: DataFrame) -> DataFrame:
    """Every To and cc address of a run's sendable messages with each group it receives."""
    live = outbox.where(F.col("action") != "hold")
    pairs = live.select(
        "report",
        "group_key",
        F.inline(
            F.concat(
                F.transform(split_address_list(F.col("to_addr")), lambda a: F.struct(a.alias("address"), F.lit("to").alias("role"))),
                F.transform(split_address_list(F.col("cc_addr")), lambda a: F.struct(a.alias("address"), F.lit("cc").alias("role"))),
            )
        ),
    ).distinct()
    groups = pairs.groupBy("address", "role").agg(F.count(F.lit(1)).cast("bigint").alias("groups"))
    return pairs.join(groups, ["address", "role"]).select("address", "role", "report", "group_key", "groups")

