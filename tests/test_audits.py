"""Audits that guard who receives data, on rows made up for the test with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from burst.operators import profile
from burst.plans import reports
from tests.test_golden import requests_df


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_managers_with_several_addresses(spark):
    rows = [
        dict(row_id=3, tbm_code="T1", tbm_email="t1@example.com"),
        dict(row_id=1, tbm_code="T1", tbm_email=None),
        dict(row_id=2, tbm_code="T1", tbm_email="T1@example.com"),  # case counts
        dict(row_id=4, tbm_code="T2", tbm_email="t2@example.com", zbm_code="Z1", zbm_email="z@example.com"),
        dict(row_id=5, tbm_code="T2", tbm_email=None, zbm_code="Z1", zbm_email="z@example.com "),  # so does padding
        dict(row_id=6, tbm_code=None, tbm_email="x@example.com"),
        dict(row_id=7, tbm_code=None, tbm_email="y@example.com"),
    ]
    got = profile.conflicting_manager_addresses(requests_df(spark, rows)).select("level", "code", "first_address", "addresses", "lines")
    assert _rows(got) == [("territory", "T1", None, 2, 3), ("zone", "Z1", "z@example.com", 2, 2)]


def test_managers_under_several_parents(spark):
    rows = [
        dict(row_id=1, tbm_code="T1", abm_code="A1", zbm_code="Z1", division_code=5),
        dict(row_id=2, tbm_code="T1", abm_code="A2", zbm_code="Z1", division_code=5),
        dict(row_id=3, tbm_code="T1", abm_code="A2", zbm_code=None, division_code=5),
        dict(row_id=4, tbm_code="T2", abm_code="A1", zbm_code="Z1", division_code=10),
        dict(row_id=5, tbm_code="T2", abm_code=None, zbm_code="Z2", division_code=20),
    ]
    got = profile.hierarchy_conflicts(requests_df(spark, rows)).select("link", "child", "parent", "lines", "parents")
    assert _rows(got) == [
        ("abm_division", "A1", "10", 1, 2),
        ("abm_division", "A1", "5", 1, 2),
        ("tbm_abm", "T1", "A1", 1, 2),
        ("tbm_abm", "T1", "A2", 2, 2),
    ]


def test_groups_that_get_no_message(spark):
    rows = [
        dict(row_id=1, tbm_code="T1", tbm_email="0", abm_code="A1", abm_email=None),
        dict(row_id=2, tbm_code="T1", tbm_email="t1@example.com", abm_code="A1", abm_email="0"),
        dict(row_id=3, tbm_code="T2", tbm_email="t2@example.com", abm_code="A2", abm_email=""),
        dict(row_id=4, tbm_code="T2", tbm_email=None, abm_code="A2", abm_email="a2@example.com"),
        dict(row_id=5, affiliate="AF", division_code=5, division_name="Cardio", tbm_code="T2", doctor_code="D", request_id="R1"),
        dict(row_id=6, affiliate="AF", division_code=7, division_name="Neuro", tbm_code="T2", doctor_code="D", request_id="R2"),
        dict(row_id=7, affiliate="AF", division_code=9, division_name="Gastro", tbm_code="T2", doctor_code="D", request_id="R3"),
    ]
    requests, day = requests_df(spark, rows), dt.date(2025, 9, 12)
    directory = spark.createDataFrame([(1, 5, "Cardio", "c@example.com"), (2, 7, "Neuro", None)], "row_id long, division_code long, division_name string, email string")
    rules = spark.createDataFrame([("AF", "cc@example.com;")], "affiliate string, cc_addr string")
    territory = reports.territory_digest(requests, day, "s@example.com", "Status")
    division = reports.division_report(requests, directory, rules, day, "s@example.com", "Status", "")
    got = reports.held_groups(territory, division, requests).select("report", "group_key", "hold_reason", "lines")
    assert _rows(got) == [
        ("area", "A1", "no_recipient", 2),
        ("division", "7", "no_recipient", 1),
        ("division", "9", "no_directory_entry", 1),
        ("territory", "T1", "no_recipient", 2),
    ]


def test_who_receives_which_group(spark):
    messages = [
        ("area", "A1", "a@example.com", " z@example.com ;", "send"),
        ("area", "A2", "A@example.com", "z@example.com;z@example.com", "send"),  # case is kept, repeats count once
        ("division", "5", "a@example.com; b@example.com", None, "draft"),
        ("territory", "T1", "a@example.com", None, "hold"),
    ]
    outbox = spark.createDataFrame(messages, "report string, group_key string, to_addr string, cc_addr string, action string")
    assert _rows(reports.recipient_audit(outbox)) == [
        ("A@example.com", "to", "area", "A2", 1),
        ("a@example.com", "to", "area", "A1", 2),
        ("a@example.com", "to", "division", "5", 2),
        ("b@example.com", "to", "division", "5", 1),
        ("z@example.com", "cc", "area", "A1", 2),
        ("z@example.com", "cc", "area", "A2", 2),
    ]


def test_lines_are_dealt_out_before_copies_are_grouped(spark):
    rows = [dict(row_id=k, tbm_code="T1", request_id=request) for k, request in enumerate(["R1", "R2", "R1", None, "R1", None])]
    got = profile.repeated_lines(requests_df(spark, rows))
    assert _rows(got) == [(0, 3, 4), (3, 2, 5)]
    # What comes after the exchange in the plan's text runs before it: no task may hold whole lines there.
    before = got._jdf.queryExecution().sparkPlan().toString().partition("Exchange")[2]
    assert before and "Aggregate" not in before


def test_first_of_each_group_of_copies_is_kept_without_grouping_where_lines_are_read(spark):
    rows = [dict(row_id=k, tbm_code=code, request_id="R1") for k, code in enumerate([None, "T1", "T1", None, "T2"])]
    got = profile.dedup_request_lines(requests_df(spark, rows))
    assert _rows(got.select("row_id", "tbm_code", "copies")) == [(0, None, 2), (1, "T1", 2), (4, "T2", 1)]
    before = got._jdf.queryExecution().sparkPlan().toString().partition("Exchange")[2]
    assert before and "Aggregate" not in before
