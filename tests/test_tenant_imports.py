"""Import tables in companies' own templates, and workbooks written row by row."""

from __future__ import annotations

import csv
import io
from pathlib import Path

from pyspark.sql import functions as F

from leadsmith.plans import tenant_imports
from leadsmith.sources import xlsx
from leadsmith.sources.tables import read_table
from leadsmith.sources.text_tables import write_csv_cells

OWN = ["Full Address", "Seller2", "Seller2 Phone2", "Seller", "Seller Email", "Notes, free", "Tags", "External Id", "Seller4 Phone"]


def test_each_company_gets_its_own_template(spark, sf001, tmp_path):
    folder = str(Path(sf001).parent / "sf0.001")
    props, contacts = (read_table(spark, folder, t) for t in ("property_leads", "lead_contacts"))
    company = props.select("company_id").first()[0]
    # Made-up templates: a company's own one, an unusable one before it, and the standard one.
    headers = [("own", company, i, c) for i, c in enumerate(OWN)]
    headers += [("an unusable one", company, i, c) for i, c in enumerate(["Tags", "tags "])]
    headers += [("standard", None, i, c) for i, c in enumerate(["External Id", "Full Address", "Seller"])]
    headers = spark.createDataFrame(headers, "template_id string, company_id string, position int, column_name string")
    built = tenant_imports.build_tenant_imports(props, contacts, headers, str(tmp_path), seed=3).collect()
    matched = {(r.company_id, r.full_address): r.sellers for r in tenant_imports.match_all(props, contacts).collect()}
    assert {(r.company_id, r.full_address) for r in built} == set(matched) and len(built) == len(matched)
    item = lambda values, i: values[i] if len(values) > i else ""
    plain = lambda text: " ".join(text.replace(",", " ").split())
    for r in built:
        sellers = matched[r.company_id, r.full_address]
        if r.company_id != company:
            assert r.template_id == "standard" and r["values"][1] == plain(sellers[0].name)
            continue
        second = sellers[1] if len(sellers) > 1 else None
        tags = "extra_sellers:" + " ".join(s.name for s in sellers[2:]) if len(sellers) > 2 else ""
        assert r.template_id == "own" and r["values"][1:] == [
            plain(second.name) if second else "", item(second.phones, 1) if second else "", plain(sellers[0].name),
            item(sellers[0].emails, 0), "", plain(tags), ""]
    files = list((tmp_path / "csv" / f"company_id={company}").rglob("*.txt"))
    table = [row for f in files for row in csv.reader(io.StringIO(f.read_text()))]
    book = [[c or "" for c in cells] + [""] * (len(OWN) - len(cells))
            for _, cells in xlsx.first_sheet_rows((tmp_path / "workbooks" / f"{company}_1.xlsx").read_bytes())]
    assert table[0] == OWN and table == book
    assert len(table) - 1 == sum(r.company_id == company for r in built)
    assert [r.template_id for r in spark.read.json(str(tmp_path / "unusable_templates")).collect()] == ["an unusable one"]


def test_csv_parts_of_one_task_stay_apart_and_are_replaced(spark, tmp_path):
    def write(count, size):
        rows = spark.range(count).selectExpr("'a' AS owner", f"id div {size} AS part", "id + 1 AS n", "array(string(id), 'x,\"y\"') AS cells")
        heads = rows.selectExpr("owner", "part", "0L AS n", "array('Id', 'Text') AS cells").distinct()
        # One task gets all parts.
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        write_csv_cells(rows.union(heads), "owner", "part", "n", size + 1, str(tmp_path / "csv"))
        return sorted([list(csv.reader(io.StringIO(f.read_text()))) for f in (tmp_path / "csv").rglob("*.txt")], key=lambda t: int(t[1][0]))

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for count, size in ((25, 10), (12, 10)):
            parts = write(count, size)
            assert parts == [[["Id", "Text"], *([str(i), 'x,"y"'] for i in range(at, min(at + size, count)))] for at in range(0, count, size)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_workbooks_are_complete_when_groups_share_a_task(spark, tmp_path):
    rows = spark.range(9_000).selectExpr("id % 3 AS g", "id AS n", "concat('row ', id) AS text").repartition(5)
    written = xlsx.write_workbooks(rows, ["g"], "n", ["text"], str(tmp_path / "books"), ["Text"]).collect()
    assert sorted((r.g, r.rows) for r in written) == [(0, 3_000), (1, 3_000), (2, 3_000)]
    for r in written:
        cells = [c[0] for _, c in xlsx.first_sheet_rows(Path(r.path).read_bytes())]
        assert cells == ["Text", *(f"row {i}" for i in range(r.g, 9_000, 3))]
    assert len(list((tmp_path / "books").iterdir())) == 3


def test_wide_sheets_do_not_clean_every_cell(spark):
    """A template's columns look up values that are clean already."""
    cell = tenant_imports._cell(*[F.col(c) for c in ("cell", "fields", "sellers")])
    assert "regexp" not in str(cell)
