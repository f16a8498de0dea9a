"""Report and skip-trace queries against their reference SQL."""

from __future__ import annotations

import pytest

from leadsmith import jobs
from leadsmith.operators import reference_sql as R

from comparison import assert_same_rows

CASES = [
    ("address_collisions", jobs.address_collisions, R.ADDRESS_COLLISIONS_SQL, ()),
    ("phone_reuse", jobs.phone_reuse, R.PHONE_REUSE_SQL, ()),
    ("email_reuse", jobs.email_reuse, R.EMAIL_REUSE_SQL, ()),
    ("cleanup_summary", jobs.cleanup_summary, R.CLEANUP_SUMMARY_SQL, ()),
    ("client_rollup", jobs.client_rollup, R.CLIENT_ROLLUP_SQL, ()),
    ("top_offenders", jobs.top_offenders, R.TOP_OFFENDERS_SQL, ()),
    ("owner_counts", jobs.owner_counts, R.OWNER_COUNTS_SQL, ()),
    ("shape_summary", jobs.shape_summary, R.SHAPE_SUMMARY_SQL, ()),
    ("skiptrace_contact_points", jobs.skiptrace_contact_points, R.SKIPTRACE_CONTACT_POINTS_SQL, ()),
    ("skiptrace_first_persons", jobs.skiptrace_first_persons, R.SKIPTRACE_FIRST_PERSONS_SQL, ()),
    ("skiptrace_input_stats", jobs.skiptrace_input_stats, R.SKIPTRACE_INPUT_STATS_SQL, ()),
    ("phone_flag_stats", jobs.phone_flag_stats, R.PHONE_FLAG_STATS_SQL, ()),
    ("phone_type_counts", jobs.phone_type_counts, R.PHONE_TYPE_COUNTS_SQL, ()),
    ("convert_skiptrace", jobs.convert_skiptrace, R.CONVERT_SKIPTRACE_SQL, ("external_id",)),
    ("contact_coverage", jobs.contact_coverage, R.CONTACT_COVERAGE_SQL, ()),
    ("missing_sellers", jobs.missing_sellers, R.MISSING_SELLERS_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, sql, ignore, which):
    folder = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, folder), sql, folder, ignore=ignore)
    assert n > 0


def test_converted_ids_are_distinct_and_seven_digits(spark, sf001):
    rows = jobs.convert_skiptrace(spark, sf001).select("company_id", "external_id").collect()
    assert all(len(r.external_id) == 7 and r.external_id[0] != "0" and r.external_id.isdigit() for r in rows)
    assert len({(r.company_id, r.external_id) for r in rows}) == len(rows)
