"""Batch runs, file listing, templates and previews against reference SQL."""

from __future__ import annotations

import pytest

from leadsmith import jobs
from leadsmith.plans import reference_sql as PR
from leadsmith.sources import reference_sql as SR

from comparison import assert_same_rows

CASES = [
    ("run_build", jobs.run_build, PR.RUN_BUILD_SQL, ("external_id",)),
    ("stage_counts", jobs.stage_counts, PR.STAGE_COUNTS_SQL, ()),
    ("export_tenant_files", jobs.export_tenant_files, PR.EXPORT_TENANT_FILES_SQL, ()),
    ("template_columns", jobs.template_columns, SR.TEMPLATE_COLUMNS_SQL, ()),
    ("classify_files", jobs.classify_files, SR.CLASSIFY_FILES_SQL, ()),
    ("source_label", jobs.source_label, SR.SOURCE_LABEL_SQL, ()),
    ("preview_file", jobs.preview_file, SR.PREVIEW_FILE_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, sql, ignore, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder, ignore=ignore) > 0


def test_run_build_ids(spark, sf001):
    rows = jobs.run_build(spark, sf001).select("company_id", "external_id").collect()
    assert all(len(r.external_id) == 10 and r.external_id.isdigit() and r.external_id[0] != "0" for r in rows)
    assert len({(r.company_id, r.external_id) for r in rows}) == len(rows)


def test_mapping_preview(spark, sf001):
    assert assert_same_rows(jobs.mapping_preview(spark, sf001), PR.MAPPING_PREVIEW_SQL, sf001, ignore=("external_id",)) > 0


def test_mapping_manifest_sources_and_examples(spark, sf001):
    from comparison import duck_rows

    got = {(r.company_id, r.position): r for r in jobs.mapping_manifest(spark, sf001).collect()}
    _, built = duck_rows(PR.RUN_BUILD_SQL, sf001)
    cols = ["company_id", "external_id", "full_address", "property_street", "property_city", "property_state",
            "property_zip", "status", "campaign", "phase", "seller", "seller2", "seller3", "tags"]
    names = ["External Id", "Full Address", "Property Street", "Property City", "Property State", "Property ZIP",
             "Status", "Campaign", "Phase", "Seller", "Seller2", "Seller3", "Tags"]
    _, props = duck_rows("SELECT DISTINCT company_id FROM property_leads", sf001)
    with_props = {r[0] for r in props}
    by_company: dict[str, list] = {}
    for r in built:
        by_company.setdefault(r[0], []).append(dict(zip(cols, r)))
    assert {c for c, _ in got} == set(by_company)
    for co, rows in by_company.items():
        order = [c for c in cols[2:] if c != "external_id"]
        rows.sort(key=lambda d: [d[c] for c in order])
        head = rows[:500]
        for pos, name in enumerate(names):
            m = got[(co, pos)]
            assert m.template_column == name
            if name == "External Id":
                assert m.source == "computed" and len(m.example) == 10
                continue
            values = [d[cols[pos + 1]].replace("\n", " ").strip() for d in head]
            first = next((v for v in values if v), "")
            want = first if len(first) <= 80 else first[:79] + "\u2026"
            assert m.example == want, (co, name)
            expected_source = {"Full Address": "desired_outcome" if co in with_props else "contacts-derived",
                               "Status": "constant/default", "Campaign": "constant/default", "Phase": "constant/default",
                               "Seller": "contacts", "Seller2": "contacts", "Seller3": "contacts", "Tags": "computed"}
            assert m.source == expected_source.get(name, "blank"), (co, name)
