"""Results stay exact when one key holds most of the rows."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from burst.plans import jobs, reference_sql
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed_dir(small_tables_dir, tmp_path_factory):
    """The small tables plus three more copies of every row under one hot division and manager."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    src = os.path.join(small_tables_dir, "request_lines.parquet")
    duckdb.sql(f"""
        COPY (
          SELECT * FROM '{src}'
          UNION ALL
          SELECT r.* REPLACE (row_id + k * 1000000 AS row_id, 790 AS division_code, '1000007' AS tbm_code, '4000003' AS abm_code,
                            request_id || '-' || k AS request_id)
          FROM '{src}' r, range(1, 4) t(k)
        ) TO '{folder}/request_lines.parquet' (FORMAT PARQUET)""")
    for name in ("division_directory", "cc_rules", "export_lines"):
        shutil.copy(os.path.join(small_tables_dir, f"{name}.parquet"), folder)
    return folder


@pytest.mark.parametrize("name", ["division_summary", "territory_digest", "split_large_groups", "late_arriving_lines", "area_summary"])
def test_hot_key_results_are_exact(spark, skewed_dir, name, scratch):
    from burst.session import OUTPUT_DIR_CONF

    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    assert_same(getattr(jobs, name)(spark, skewed_dir), getattr(reference_sql, f"{name.upper()}_SQL"), skewed_dir)
