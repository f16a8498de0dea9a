"""Staging metrics and the run catalogue against their reference SQL."""

from __future__ import annotations

import pytest

from leadsmith import jobs
from leadsmith.plans import reference_sql as PR
from leadsmith.sources.tables import read_table

from comparison import assert_same_rows

AS_OF = "2027-01-01 00:00:00"
AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"

STAGING_CASES = [
    ("seller_summary", jobs.seller_summary, PR.SELLER_SUMMARY_SQL),
    ("seller_coverage", jobs.seller_coverage, PR.SELLER_COVERAGE_SQL),
    ("match_rate", jobs.match_rate, PR.MATCH_RATE_SQL),
    ("matched_addresses", jobs.matched_addresses, PR.MATCHED_ADDRESSES_SQL),
    ("unmatched_addresses", jobs.unmatched_addresses, PR.UNMATCHED_ADDRESSES_SQL),
    ("quality_gate", jobs.quality_gate, PR.QUALITY_GATE_SQL),
    ("duplicate_stats", jobs.duplicate_stats, PR.DUPLICATE_STATS_SQL),
    ("debug_metrics", jobs.debug_metrics, PR.DEBUG_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", STAGING_CASES, ids=[c[0] for c in STAGING_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staging_metrics(spark, request, name, job, sql, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


CATALOG = ["read_run_records", "run_status", "upsert_runs", "upsert_companies", "upsert_artifacts",
           "recent_runs", "run_status_trend"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tenant_overview(spark, request, which):
    from leadsmith.operators import catalog_sql

    folder = request.getfixturevalue(which)
    assert assert_same_rows(jobs.tenant_overview(spark, folder), catalog_sql.TENANT_OVERVIEW_SQL, folder) > 0
