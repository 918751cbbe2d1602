"""Approximate summaries stay within their stated error of the exact results."""

from __future__ import annotations

import math

from burst.plans import jobs


def _within(est, exact):
    if exact <= 20:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_approx_division_summary(spark, tables_dir):
    exact = {(r.affiliate, r.division_code, r.division_name): r for r in jobs.division_summary(spark, tables_dir).collect()}
    approx = jobs.approx_division_summary(spark, tables_dir).collect()
    assert len(approx) == len(exact)
    measures = ["tbms", "doctors", "raised", "dispatched", "pending", "in_transit", "out_of_stock", "delivered", "returned",
                "incomplete_address", "non_contactable", "refused"]
    totals = {}
    for r in approx:
        e = exact[(r.affiliate, r.division_code, r.division_name)]
        assert r.position == e.position and r.is_total == e.is_total
        for m in measures:
            assert _within(r[m], e[m]), (m, r[m], e[m])
        if not r.is_total:
            for m in measures:
                totals[(r.affiliate + " Total", m)] = totals.get((r.affiliate + " Total", m), 0.0) + r[m]
    for r in approx:
        if r.is_total:
            for m in measures:
                assert math.isclose(r[m], totals[(r.affiliate, m)])


def test_approx_reach(spark, tables_dir):
    exact = {r.month: r for r in jobs.doctor_reach_by_month(spark, tables_dir).collect()}
    for r in jobs.approx_doctor_reach_by_month(spark, tables_dir).collect():
        assert _within(r.active_doctors, exact[r.month].active_doctors)
        assert _within(r.requests, exact[r.month].requests)
    assert len(exact) == jobs.approx_doctor_reach_by_month(spark, tables_dir).count()


def test_lead_time_quantile_ranks(spark, tables_dir):
    import duckdb

    from burst.plans.reference_sql import _DAYS

    values = {}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW request_lines AS SELECT * FROM '{tables_dir}/request_lines.parquet'")
    for code, v in con.execute(f"SELECT division_code, delivery_day - request_day FROM {_DAYS} "
                               "WHERE division_code IS NOT NULL AND delivery_day IS NOT NULL AND request_day IS NOT NULL").fetchall():
        values.setdefault(code, []).append(v)
    got = jobs.lead_time_quantiles(spark, tables_dir).collect()
    assert {r.division_code for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.division_code])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (q, est)
