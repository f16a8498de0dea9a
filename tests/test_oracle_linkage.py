"""Contact, property and staging queries against their reference SQL."""

from __future__ import annotations

import pytest

from leadsmith import jobs
from leadsmith.operators import reference_sql as R
from leadsmith.plans import reference_sql as PR

from comparison import assert_same_rows

CASES = [
    ("normalize_contacts", jobs.normalize_contacts, R.NORMALIZE_CONTACTS_SQL),
    ("contact_points_long", jobs.contact_points_long, R.CONTACT_POINTS_LONG_SQL),
    ("rank_contacts", jobs.rank_contacts, R.RANK_CONTACTS_SQL),
    ("property_sellers", jobs.property_sellers, R.PROPERTY_SELLERS_SQL),
    ("parse_property_addresses", jobs.parse_property_addresses, R.PARSE_PROPERTY_ADDRESSES_SQL),
    ("properties_from_contacts", jobs.properties_from_contacts, R.PROPERTIES_FROM_CONTACTS_SQL),
    ("import_cleanup", jobs.import_cleanup, R.IMPORT_CLEANUP_SQL),
    ("address_variants", jobs.address_variants, R.ADDRESS_VARIANTS_SQL),
    ("build_staging", jobs.build_staging, PR.BUILD_STAGING_SQL),
    ("build_staging_contacts_only", jobs.build_staging_contacts_only, PR.BUILD_STAGING_CONTACTS_ONLY_SQL),
    ("match_contacts", jobs.match_contacts, PR.MATCH_CONTACTS_SQL),
    ("skiptrace_backfill", jobs.skiptrace_backfill, PR.SKIPTRACE_BACKFILL_SQL),
    ("call_list", jobs.call_list, R.CALL_LIST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, sql, which):
    folder = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0
