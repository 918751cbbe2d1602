"""Small hand-computed tables that pin the summary, routing, date and escaping rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from burst.functions.csv_fields import split_fields
from burst.functions.dates import format_display_date, parse_date_text
from burst.functions.text import html_escape
from burst.operators import summarize
from burst.plans import reports
from burst.schema import REQUEST_COLUMNS, REQUEST_SCHEMA


def requests_df(spark, rows: list[dict]):
    """Request rows with every unspecified column NULL."""
    full = [tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


SUMMARY_ROWS = [
    # row_id, affiliate, code, name, tbm, doctor, request, status, rto
    (1, "AF1", 5, "Cardio", "T1", "D1", "R1", "Delivered", None),
    (2, "AF1", 5, "Cardio", "T1", "D1", "R1", "Delivered", None),
    (3, "AF1", 5, "Cardio", "T1", "D1", "R1", "Out of stock", None),
    (4, "AF1", 5, "Cardio", "T2", "D2", "R2", "Return", " - Incomplete Address"),
    (5, "AF1", 5, "Cardio", "T2", "D2", "R3", "On hold", None),
    (6, "AF1", 5, None, "T2", "D3", "R4", "Delivered", None),
    (7, "AF1", 10, "Neuro", "T3", "D1", "R5", "Action pending / In Process", None),
    (8, "AF1", 10, "Neuro", "T3", "D4", "R6", None, " - Dr. Non contactable"),
    (9, "AF1", 10, "Neuro", "T3", "D4", "R7", "Return", "- Incomplete Address"),
    (10, "AF2", 20, "Gastro", "T4", "D5", "R8", "Dispatched & In Transit", None),
    (11, "AF2", 20, "Gastro", None, "D5", None, "Delivered", None),
    (12, "AF3", 20, "Gastro", "T5", "D6", "R9", "Return", " - Doctor refused to accept"),
    (13, "AF3", 20, "Gastro", "T5", "D6", "R10", "Out of stock", None),
]

EXPECTED_SUMMARY = [
    ("AF1", 5, "Cardio", False, 2, 2, 3, 3, 0, 0, 1, 2, 1, 1, 0, 0, 1),
    ("AF1", 10, "Neuro", False, 1, 2, 3, 1, 1, 0, 0, 0, 1, 0, 1, 0, 2),
    ("AF1 Total", None, None, True, 3, 4, 6, 4, 1, 0, 1, 2, 2, 1, 1, 0, 3),
    ("AF2", 20, "Gastro", False, 1, 1, 1, 3, 0, 1, 1, 0, 1, 0, 0, 1, 4),
    ("AF2 Total", None, None, True, 1, 1, 1, 3, 0, 1, 1, 0, 1, 0, 0, 1, 5),
    ("AF3", 20, "Gastro", False, 1, 1, 2, 3, 0, 1, 1, 0, 1, 0, 0, 1, 6),
    ("AF3 Total", None, None, True, 1, 1, 2, 3, 0, 1, 1, 0, 1, 0, 0, 1, 7),
]


def test_division_summary_golden(spark):
    keys = ["row_id", "affiliate", "division_code", "division_name", "tbm_code", "doctor_code", "request_id", "request_status", "rto_reason"]
    df = requests_df(spark, [dict(zip(keys, r)) for r in SUMMARY_ROWS])
    got = sorted(tuple(r) for r in summarize.division_summary(df).collect())
    assert got == sorted(EXPECTED_SUMMARY, key=lambda r: r)


def test_summary_does_not_depend_on_partitioning(spark):
    keys = ["row_id", "affiliate", "division_code", "division_name", "tbm_code", "doctor_code", "request_id", "request_status", "rto_reason"]
    df = requests_df(spark, [dict(zip(keys, r)) for r in SUMMARY_ROWS])
    a = sorted(tuple(r) for r in summarize.division_summary(df.repartition(1)).collect())
    b = sorted(tuple(r) for r in summarize.division_summary(df.repartition(7, "request_id")).collect())
    assert a == b


def test_area_routing_golden(spark):
    rows = [
        dict(row_id=1, abm_code="A1", abm_territory="AT0", abm_email="0", zbm_email="z0@example.com"),
        dict(row_id=2, abm_code="A1", abm_territory="AT1", abm_email="a1@example.com", zbm_email=None),
        dict(row_id=3, abm_code="A1", abm_territory="AT9", abm_email="other@example.com", zbm_email="z1@example.com"),
        dict(row_id=4, abm_code="A2", abm_territory="AT2", abm_email=None, zbm_email="z2@example.com"),
        dict(row_id=5, abm_code="A3", abm_territory="AT1", abm_email="a3@example.com", zbm_email="0"),
        dict(row_id=6, abm_code=None, abm_territory="AT4", abm_email="a4@example.com", zbm_email="z4@example.com"),
        dict(row_id=7, abm_code="A5", abm_territory="AT5", abm_email="a5@example.com", zbm_email="z5@example.com"),
    ]
    out = reports.area_report(requests_df(spark, rows), dt.date(2025, 9, 12), "s@example.com", "Status", "<p>x</p>")
    got = sorted((r.group_key, r.to_addr, r.cc_addr, r.abm_territory, r.row_count) for r in out.collect())
    assert got == [
        ("A1", "a1@example.com", None, "AT1", 2),
        ("A3", "a3@example.com", None, "AT1", 1),
        ("A5", "a5@example.com", "z5@example.com", "AT5", 1),
    ]
    names = [r.attachment_name for r in out.collect()]
    assert len(set(names)) == 3
    assert all("/" not in n and " " not in n for n in names)


def test_dates_golden(spark):
    cases = [
        ("2025-09-03", "03-Sep-2025"),
        ("2025-09-03 14:05:00", "03-Sep-2025"),
        ("03/09/2025", "09-Mar-2025"),
        ("3-Sep-2025", "03-Sep-2025"),
        ("13/09/2025", None),
        ("2025-02-30", None),
        ("31-Jun-2025", None),
        ("7001", None),
        ("45720", None),
        ("junk", None),
        (" 2025-09-03", None),
        ("", None),
        ("4-MAR-2025", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, display string")
    got = df.select("raw", "display", format_display_date(parse_date_text(F.col("raw"))).alias("got")).collect()
    for r in got:
        assert r.got == r.display, (r.raw, r.got, r.display)


def test_html_escape_order(spark):
    df = spark.createDataFrame([("<A&B> \"q\" 'x' &amp; é",)], "s string")
    assert df.select(html_escape(F.col("s"))).first()[0] == "&lt;A&amp;B&gt; &quot;q&quot; &#39;x&#39; &amp;amp; é"


def test_csv_fields(spark):
    lines = [
        ('a,"b,""c""",, d ,"e"', ["a", 'b,"c"', "", " d ", "e"]),
        ('"x"', ["x"]),
        ("", [""]),
        ('"",NA', ["", "NA"]),
        ("Total records,2500", ["Total records", "2500"]),
    ]
    df = spark.createDataFrame([(s,) for s, _ in lines], "l string")
    got = [r[0] for r in df.select(split_fields(F.col("l"))).collect()]
    assert got == [want for _, want in lines]
