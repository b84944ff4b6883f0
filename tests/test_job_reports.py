"""Job reports on the odd sample (NULLs, repeated rows and keys) equal their SQL."""

from __future__ import annotations

import pytest

from marketlake.plans import reference_sql as job_sql
from marketlake.plans import runs
from tests.compare import assert_same_rows, duck

JOBS = {
    "silver_ingest": (runs.run_silver_ingest, job_sql.SILVER_INGEST_SQL),
    "gold_build": (runs.run_gold_build, job_sql.GOLD_BUILD_SQL),
    "serving_refresh_full": (runs.run_serving_refresh_full, job_sql.SERVING_REFRESH_FULL_SQL),
    "serving_refresh_day": (runs.run_serving_refresh_day, job_sql.SERVING_REFRESH_DAY_SQL),
    "serving_key_check": (runs.run_serving_key_check, job_sql.SERVING_KEY_CHECK_SQL),
    "snapshot_refresh": (runs.run_snapshot_refresh, job_sql.SNAPSHOT_REFRESH_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_report_on_odd_rows(spark, odd, name):
    run, sql = JOBS[name]
    assert_same_rows(run(spark, odd), duck(odd), sql)
