"""Long chains of doctor codes become one account; lines go to the manager of their day."""

from __future__ import annotations

import datetime as dt

from burst.operators.accounts import merge_doctor_accounts
from burst.operators.hierarchy import managers_without_area, open_requests_after_moves, with_managers
from burst.schema import HIERARCHY_SCHEMA


def test_chains_and_placeholders(spark):
    # Made-up doctors: d000 to d099 form a chain, each sharing a customer code or a name with the next.
    chain = [(f"d{k:03}", f"s{k // 2}", "HQ", f"Dr.  N{(k + 1) // 2} ", f"r{k}") for k in range(100)]
    alone = [("x1", "0", "HQ", None, "r1"), ("x2", "0", " ", "Dr. A", "r1"), ("x3", "  ", " ", "Dr. A", None), ("x4", None, "H2", "dr. n1", "r2")]
    lines = spark.createDataFrame(chain + alone, "doctor_code string, sap_customer_code string, tbm_hq string, doctor_name string, request_id string")
    rows = {r.doctor_code: tuple(r)[1:] for r in merge_doctor_accounts(lines).collect()}
    assert {rows[d[0]] for d in chain} == {("d000", 100, 100)}
    assert [rows[x] for x in ("x1", "x2", "x3", "x4")] == [("x1", 1, 1), ("x2", 1, 1), ("x3", 1, 0), ("x4", 1, 1)]
    assert merge_doctor_accounts(lines.limit(0)).count() == 0


def test_lines_go_to_the_manager_of_their_day(spark):
    day = dt.date.fromisoformat
    # Made-up hierarchy: t1 moves in March, with a wrong entry corrected the same day, and the post is vacant from June.
    entries = [(1, "t1", "2025-01-10", "a1"), (2, "t1", "2025-03-01", "wrong"), (3, "t1", "2025-03-01", "a2"), (4, "t1", "2025-06-01", None), (5, "t1", None, "a9")]
    hierarchy = spark.createDataFrame([(i, t, d and day(d), a, a, a, a and f"{a}@example.com", "z", None) for i, t, d, a in entries], HIERARCHY_SCHEMA)
    dates = ["2025-01-09", "2025-02-28", "2025-03-01", "2025-06-02", "none"]
    lines = [(k, "t1", f"r{k}", d, None, None, "On hold", "a1") for k, d in enumerate(dates)] + [(9, None, "r9", "2025-02-01", None, None, "On hold", "a1")]
    columns = "row_id int, tbm_code string, request_id string, request_date string, dispatch_date string, delivery_date string, request_status string, abm_code string"
    requests = spark.createDataFrame(lines, columns)
    managed = with_managers(requests, hierarchy, day("2025-04-01"))
    assert {r.row_id: r.abm_code for r in managed.collect()} == {0: None, 1: "a1", 2: "a2", 3: None, 4: "a2", 9: None}
    assert [tuple(r) for r in managers_without_area(managed).collect()] == [("t1", 1, 1, day("2025-01-09"), day("2025-06-02"))]
    after = lambda run_date: {(r.request_id, r.former_abm, r.present_abm) for r in open_requests_after_moves(requests, hierarchy, day(run_date)).collect()}
    assert after("2025-02-01") == set() and after("2025-04-01") == {(f"r{k}", "a1", "a2") for k in range(5)}
    assert after("2025-07-01") == {(f"r{k}", "a1", None) for k in range(5)}
