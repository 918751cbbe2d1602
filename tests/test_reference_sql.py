"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

from burst.plans import jobs, reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

CASES = sorted(n[: -len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, getattr(reference_sql, f"{name.upper()}_SQL"), tables_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_on_odd_tables(spark, name):
    """The odd tables carry nulls in every key, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, getattr(reference_sql, f"{name.upper()}_SQL"), odd)
