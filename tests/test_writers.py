"""Writers: run outputs, tenant files, catalogue snapshots and run JSON files."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from leadsmith.plans import batch
from leadsmith.sources import xlsx
from leadsmith.sources.tables import read_table
from leadsmith.sources.templates import load_template


def _tables(spark, folder):
    return (read_table(spark, folder, "property_leads"), read_table(spark, folder, "lead_contacts"),
            load_template(read_table(spark, folder, "template_headers"), "minimal"))


def _rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_run_outputs_are_replaced_not_appended(spark, request):
    folder = str(Path(request.getfixturevalue("sf001")).parent / "sf0.001")
    props, contacts, template = _tables(spark, folder)
    run = batch.build_run(props, contacts, template, seed=5)
    out = tempfile.mkdtemp(prefix="leadsmith-run-")
    batch.write_run(run, template, out, "2027-01-01_00-00-00")
    batch.write_run(run, template, out, "2027-01-01_00-00-00")
    back = spark.read.option("header", True).csv(f"{out}/import_csv")
    want = run.import_table.select("company_id", *[F.col(c) for c in run.import_table.columns if c != "company_id"])
    assert back.count() == want.count()
    names = {n: n for n in template}
    got = back.select("company_id", *[F.col(f"`{n}`") for n in names])
    assert _rows(got) == _rows(want)
    records = spark.read.json(f"{out}/runs")
    assert records.select("company_id").distinct().count() == records.count()


def test_tenant_files_round_trip(spark, request):
    folder = str(Path(request.getfixturevalue("sf001")).parent / "sf0.001")
    props, contacts, template = _tables(spark, folder)
    table = batch.run_build(props, contacts, template, seed=9)
    out = tempfile.mkdtemp(prefix="leadsmith-export-")
    manifest = batch.write_tenant_files(table, template, out, rows_per_workbook=40)
    per_company = {r.company_id: r["count"] for r in table.groupBy("company_id").count().collect()}
    m = manifest.collect()
    assert {r.company_id for r in m} == set(per_company)
    for co, n in per_company.items():
        seqs = sorted((r.seq, r.rows) for r in m if r.company_id == co)
        assert [s for s, _ in seqs] == list(range(1, len(seqs) + 1))
        assert sum(k for _, k in seqs) == n and all(k == 40 for _, k in seqs[:-1])
    books = xlsx.read_xlsx(spark, f"{out}/workbooks")
    data = books.where("row_no > 1").count()
    assert data == table.count()
    header = books.where("row_no = 1").select("cells").first().cells
    assert header[:2] == ["External Id", "Full Address"]


def test_seller_summary_covers_companies_without_property_rows(spark, sf001):
    props, contacts = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("property_leads", "lead_contacts"))
    run = batch.build_run(props, contacts, ["External Id", "Full Address", "Seller", "Seller2"], seed=7)
    companies = lambda df: {r[0] for r in df.select("company_id").distinct().collect()}
    assert companies(run.seller_summary) == companies(run.staged)
