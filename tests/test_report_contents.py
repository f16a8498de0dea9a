"""Reports, seller rows and import changes against plain Python on all rows."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from leadsmith import jobs
from leadsmith.operators.reports import EXPORT_TABLES
from leadsmith.plans import changes


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_null_report(spark, odd):
    expected = set()
    for table in EXPORT_TABLES:
        rows = _rows(odd, table)
        for column in rows[0]:
            values = [r[column] for r in rows]
            blank = sum(v is not None and not str(v).strip() for v in values)
            expected.add((table, column, values.count(None), blank, len(rows)))
    found = jobs.null_report(spark, odd).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_seller_rows(spark, odd):
    expected = []
    for r in jobs.convert_skiptrace(spark, odd).collect():
        for role in ("Seller", "Seller2", "Seller3"):
            slot = role.lower()
            if r[slot]:
                phones, emails = ([v for v in (r[f"{slot}_{kind}{i}"] for i in ("", 2, 3, 4, 5)) if v] + [""] * 3 for kind in ("phone", "email"))
                expected.append((r.company_id, r.full_address, r.city, r.state, r.zip_code, role, r[slot], *phones[:3], *emails[:2],
                                 r.campaign, r.status, r.external_id))
    found = [tuple(r) for r in jobs.seller_rows(spark, odd).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_import_changes_lead_from_the_old_build_to_the_new(spark, odd, tmp_path):
    since = "2026-07-01 00:00:00"
    known = {r["file_id"] for r in _rows(odd, "file_listing") if r["listed_at"].strftime("%Y-%m-%d %H:%M:%S") < since}
    props, contacts, template = *jobs._props_contacts(spark, odd), jobs._template(spark, odd)
    earlier = [df.where(df.file_id.isin(*known)) for df in (props, contacts)]
    old, new = ({(r.company_id, r.full_address): r.asDict() for r in changes.build_all(*tables, template).collect()} for tables in (earlier, (props, contacts)))
    expected = defaultdict(set)
    for key in old.keys() | new.keys():
        differ = tuple(c for c in new.get(key, {}) if key in old and old[key][c] != new[key][c])
        if key not in old or key not in new or differ:
            expected[key].add(("removed" if key not in new else "changed" if differ else "new", differ, (new.get(key) or old[key])["seller"]))
    found = jobs.import_changes(spark, odd, output=str(tmp_path)).collect()
    assert len(found) == len(expected) > 0
    assert {(r.company_id, r.full_address): {(r.change, tuple(r.changed_columns), r.seller)} for r in found} == expected
    assert spark.read.json(str(tmp_path)).count() == len(found)


def test_seller_summary_has_the_ids_of_its_import_table(spark, odd, tmp_path):
    summary = jobs.run_seller_summary(spark, odd, str(tmp_path)).collect()
    table = jobs.batch.read_import_csv(spark, jobs._template(spark, odd), str(tmp_path / "import_csv")).collect()
    assert sorted((str(r.company_id), r.external_id) for r in summary) == sorted((str(r.company_id), r.external_id) for r in table)
    assert all(len(r.external_id) == 10 for r in summary)
