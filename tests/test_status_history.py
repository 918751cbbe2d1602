"""The status history follows the exports: series go on, end, pause and come back."""

from __future__ import annotations

import datetime as dt

import pytest

from burst.plans import jobs
from burst.session import OUTPUT_DIR_CONF

DAYS = [dt.date(2025, m, 1) for m in range(1, 5)]


def test_history_after_each_export(spark, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    # Made-up exports: r1 changes and changes back, r2 is missing once, r3 has no status.
    exports = [
        [("r1", "Raised"), ("r2", "Raised"), (None, "Raised")],
        [("r1", "Sent"), ("r1", "Raised"), ("r1", "Sent"), ("r3", None)],
        [("r1", "Raised"), ("r2", "Raised"), ("r3", None)],
    ]
    take = lambda day, rows: jobs.update_status_history(spark, spark.createDataFrame(rows, "request_id string, request_status string"), day)
    for day, rows in zip(DAYS, exports):
        history = take(day, rows)
    a, b, c, d = DAYS
    want = {
        ("r1", ("Raised",), a, a, False), ("r1", ("Raised", "Sent"), b, b, False), ("r1", ("Raised",), c, c, True),
        ("r2", ("Raised",), a, a, False), ("r2", ("Raised",), c, c, True), ("r3", (), b, c, True),
    }
    found = lambda df: sorted(((r[0], tuple(r[1]), *r[2:]) for r in df.collect()), key=repr)
    assert found(history) == sorted(want, key=repr)
    assert found(take(b, exports[1])) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="comes after"):
        take(dt.date(2025, 1, 15), exports[0])
    assert [r for r in found(take(d, [])) if r[-1]] == []
