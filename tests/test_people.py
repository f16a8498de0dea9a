"""People found across exports, and suggested contact addresses."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import Row

from leadsmith import jobs
from leadsmith.operators import people, suggestions
from leadsmith.plans import reference_sql as PR
from leadsmith.sources.tables import read_table

from comparison import assert_same_rows


def _joined(lines, max_places):
    """People by repeated merging of lines, in plain Python."""
    places = defaultdict(set)
    for r in lines:
        at = {p.value for p in r.points if p.kind == "place"}
        for p in r.points:
            places[r.company_id, p.kind, p.value] |= at
    owner, parent = {}, {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in lines:
        me = (r.company_id, r.line)
        parent[me] = me
        for p in r.points:
            if p.kind == "place" or len(places[r.company_id, p.kind, p.value]) <= max_places:
                other = owner.setdefault((r.company_id, r.name, p.kind, p.value), me)
                parent[find(me)] = find(other)
    groups = defaultdict(list)
    for r in lines:
        groups[find((r.company_id, r.line))].append(r)
    return sorted(
        (str(g[0].company_id), g[0].name, *(sorted({p.value for r in g for p in r.points if p.kind == kind}) for kind in ("place", "phone", "email")), len(g))
        for g in groups.values())


@pytest.mark.parametrize("max_places", [2, people.MAX_PLACES])
def test_people_equal_plain_merging(spark, odd, max_places):
    tables = [read_table(spark, odd, t) for t in ("lead_contacts", "property_leads", "skiptrace_rows")]
    expected = _joined(people.person_lines(*tables).collect(), max_places)
    found = people.resolve_people(*tables, max_places).collect()
    assert sorted((str(r.company_id), *r[1:]) for r in found) == expected


def test_suggestions_match_reference_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert assert_same_rows(jobs.suggest_address_matches(spark, folder), PR.SUGGEST_ADDRESS_MATCHES_SQL, folder) > 0


@pytest.mark.parametrize("address,suggested,distance", [
    ("12 Oak Stret Fairview", "12 oak street fairview 43999", 1),
    ("12 Oka Street Fairview 43999", "12 oak street fairview 43999", 2),
    ("21 Oak Street Fairview", None, None),  # another house
    ("12 Oak Street Fairview 43998", None, None),  # another ZIP
    ("7 A", "7 b", 1),
])
def test_suggestion_for_typing_errors(spark, address, suggested, distance):
    # Made-up addresses.
    contacts = spark.createDataFrame([
        Row(company_id="c", file_id=1, line_no=i, associated_property_address_full=a, first_name="Ada", last_name=str(i), contact_id="1",
            contact_flags="", phone_1="", phone_2="", phone_3="", email_address_1="", email_address_2="", email_address_3="")
        for i, a in enumerate(["12 Oak Street, Fairview 43999", "7 B"])])
    matched = spark.createDataFrame([("c", address, address.lower(), "property")], "company_id string, full_address string, addr_key string, source string")
    row = suggestions.suggest_address_matches(matched, contacts).first()
    assert (row.suggested_key, row.distance) == (suggested, distance)
