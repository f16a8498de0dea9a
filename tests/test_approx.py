"""Approximate queries against exact counts over the same rows."""

from __future__ import annotations

import math

from leadsmith import jobs
from leadsmith.operators import reports
from leadsmith.sources.tables import read_table


def test_phone_reuse_approx_rows_and_error(spark, sf001):
    exact = {(r.company_id, r.phone): (r.address_count, r.occurrences) for r in jobs.phone_reuse(spark, sf001).collect()}
    est = {(r.company_id, r.phone): (r.address_count_est, r.occurrences) for r in jobs.phone_reuse_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = []
    for k, (n, occ) in exact.items():
        e, o = est[k]
        assert o == occ
        if n < 10:
            assert e == n
        err = abs(e - n) / n
        assert err <= 0.15
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))


def test_distinct_addresses_approx_within_two_percent(spark, sf001):
    contacts = read_table(spark, sf001, "lead_contacts")
    props = read_table(spark, sf001, "property_leads")
    est = {r.company_id: r for r in reports.distinct_addresses_approx(contacts, props).collect()}
    exact_rows = jobs.cleanup_summary(spark, sf001).collect()
    assert set(est) == {r.company_id for r in exact_rows}
    for r in exact_rows:
        e = est[r.company_id]
        n = r.contacts_unique_addresses
        assert (e.contact_keys == 0) == (n == 0)
        if n:
            assert abs(e.contact_keys - n) / n <= 0.02
