"""Mail files open with the addresses, subject, body and workbooks of their outbox rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from email import message_from_bytes
from email.policy import default

import pytest

from burst.plans import jobs
from burst.session import OUTPUT_DIR_CONF
from burst.sinks import outbox
from burst.sinks.run_store import current_folders
from burst.sources import xlsx
from tests.conftest import data_root


def _list(text):
    return [a.strip() for a in re.split("[;,]", text or "") if a.strip()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_files_hold_the_outbox_rows(spark, scratch, tables):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    files = jobs.message_files(spark, os.path.join(data_root(), tables)).collect()
    rows = {(r.report, r.group_key): r for r in outbox.read_outbox(spark, scratch, dt.date(2025, 10, 1)).collect()}
    assert {(f.report, f.group_key) for f in files} == {k for k, r in rows.items() if r.action != "hold"}
    assert len({f.file_name for f in files}) == len(files)
    (folder,) = current_folders(spark, scratch, "mail", dt.date(2025, 10, 1)).values()
    for f in files:
        row = rows[f.report, f.group_key]
        with open(f"{folder}/{f.action}/{f.file_name}", "rb") as file:
            content = file.read()
        mail = message_from_bytes(content, policy=default)
        for header, column in (("From", "sender"), ("To", "to_addr"), ("Cc", "cc_addr"), ("Bcc", "bcc_addr")):
            assert _list(mail[header]) == _list(row[column]), (header, row[column])
        assert mail["Subject"].split() == row.subject.split()
        assert mail.get_body().get_content() == row.html_body
        attached = {a.get_filename(): a.get_content() for a in mail.iter_attachments()}
        assert list(attached) == _list(row.attachment_name)
        assert sum(len(list(xlsx.read_first_sheet(c))) - 1 for c in attached.values()) == f.attached_rows
        assert f.attached_rows == (0 if f.report == "territory" else row.row_count) and f.byte_size == len(content)
        for name, workbook in attached.items():
            assert open(f"{folder}/workbooks/{name}", "rb").read() == workbook
