"""The division report stops before it writes anything if one of its files lacks a label."""

from __future__ import annotations

import os

import pytest

from burst.plans import jobs
from burst.schema import SOURCE_LABELS
from burst.session import OUTPUT_DIR_CONF
from burst.sources import xlsx


def test_missing_labels_are_named(spark, tmp_path):
    out = tmp_path / "out"
    spark.conf.set(OUTPUT_DIR_CONF, str(out))
    rules = spark.createDataFrame([], "affiliate string, cc_addr string")
    (tmp_path / "requests").mkdir()
    (tmp_path / "requests" / "a.csv").write_text(",".join(label for label in SOURCE_LABELS if label != "SKU") + "\n")
    book = tmp_path / "recipients.xlsx"
    book.write_bytes(xlsx.write_workbook(["Division Name", "Email id"], [["Made up", "a@example.com"]], set()))
    with pytest.raises(ValueError) as stopped:
        jobs.division_report_from_files(spark, str(tmp_path / "requests"), str(book), rules)
    assert "a.csv lacks 'SKU'" in str(stopped.value) and "recipients.xlsx lacks 'Division Code'" in str(stopped.value)
    assert not os.path.exists(out)
