"""Stored uploads with any header, read as CSV lines and as workbooks."""

from __future__ import annotations

import base64
import csv
import io
import zipfile
from xml.etree import ElementTree as ET

import pytest

from leadsmith import jobs
from leadsmith.plans import batch
from leadsmith.plans.uploads import convert_uploads
from leadsmith.sources.stored_uploads import (
    CONTACT_ADDRESS_NAMES,
    CONTACT_EXPORT_COLUMNS,
    PROPERTY_COLUMNS,
    read_stored_uploads,
    upload_report,
)
from leadsmith.sources.tables import read_table
from leadsmith.sources.templates import load_template
from leadsmith.sources.xlsx import first_sheet_rows, workbook_bytes
from leadsmith.storage import shared_path

UPLOADS = "file_id long, company_id string, file_name string, content string"
LINES = "file_id long, line_no long, text string"


def _csv_rows(lines):
    """Line number and fields of each non-blank line, by Python's reader."""
    text = {n: t.removesuffix("\r").removeprefix("﻿") for n, t in lines}
    head = next(csv.reader([text[1]]))
    if len(head) == 1 and "," in head[0]:
        text = {n: next(csv.reader([t]))[0] if t else "" for n, t in text.items()}
    return [(n, next(csv.reader([t], skipinitialspace=True))) for n, t in sorted(text.items()) if t]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_build_equals_that_of_the_same_records_as_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    company = {r["file_id"]: r["company_id"] for r in read_table(spark, folder, "uploads").collect()}
    files = {}
    for r in read_table(spark, folder, "upload_lines").collect():
        files.setdefault(r["file_id"], []).append((r["line_no"], r["text"]))
    contacts, props = [], []
    for file_id, lines in files.items():
        (_, head), *rows = _csv_rows(lines)
        if "input_address" in map(str.lower, head):
            continue
        is_props = {"Full Address", "Seller"} <= set(head)
        address = next((a for a in CONTACT_ADDRESS_NAMES if a in head), None)
        for n, fields in rows:
            r = dict(zip(head, fields))
            if is_props:
                r = {k.lower().replace(" ", "_"): v for k, v in r.items()}
                props.append((file_id, n, company[file_id], *map(r.get, PROPERTY_COLUMNS)))
            elif address:
                r[CONTACT_ADDRESS_NAMES[0]] = r.get(address)
                contacts.append((file_id, n, company[file_id], *map(r.get, CONTACT_EXPORT_COLUMNS)))
    table = lambda rows, names: spark.createDataFrame(rows, "file_id long, line_no long, company_id string, " + ", ".join(f"{c} string" for c in names))
    template = load_template(read_table(spark, folder, "template_headers"), "minimal")
    expected = batch.build_all(table(props, PROPERTY_COLUMNS), table(contacts, CONTACT_EXPORT_COLUMNS), template)
    found = jobs.build_from_uploads(spark, folder)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []


# Made-up skip-trace records.
HEAD = ["Input_Address", "input_city", "INPUT_STATE", " input_zip", "first_name", "last_name", "Phone", "all_emails"]
PEOPLE = [["1 Oak St", "Town", "IL", "60601", "Ann", "Lee", "3125550147", "a@x.example;b@x.example"],
          ["1 Oak St", "Town", "IL", "60601", "Bo", "Lee", "13125550148", None], [None, None, "IL", None, "Cy", "Ray", None, None],
          ["2 Elm, Rd", "Town", "IL", "60601", 'Di "D"', None, "0.5", None]]


def _text(rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue().splitlines()


@pytest.fixture()
def uploads(spark):
    book = workbook_bytes(HEAD, PEOPLE)
    swapped = [[*reversed(r)] for r in [HEAD, *PEOPLE]]
    files = [(1, "a.XLSX", book), (2, "a.csv", None), (3, "cut.xlsx", book[:300]), (4, "b.csv", None), (5, "none.xlsx", workbook_bytes(HEAD, [])),
             (6, "other.xlsx", workbook_bytes(["name"], [["x"]])), (7, "gone.csv", None)]
    lines = [(file_id, n, t) for file_id, rows in ((2, [HEAD, *PEOPLE]), (4, swapped), (99, [HEAD, *PEOPLE])) for n, t in enumerate(_text(rows), 1)]
    return read_stored_uploads(
        spark.createDataFrame([(i, "c", name, data and base64.b64encode(data).decode()) for i, name, data in files], UPLOADS),
        spark.createDataFrame(lines, LINES))


def test_workbooks_and_csv_files_convert_alike(spark, uploads):
    output = shared_path(spark, "converted-uploads")
    rows = {}
    for r in convert_uploads(uploads, ["Full Address", "Seller"], output, as_of="2027-01-01", seed=1).drop("external_id").collect():
        rows.setdefault(r["file_id"], []).append(tuple(r)[1:])
    assert set(rows) == {1, 2, 4} and len(rows[1]) == 2
    assert sorted(rows[1]) == sorted(rows[2]) == sorted(rows[4])
    runs = {r["file_id"]: (r["status"], r["output_rows"]) for r in spark.read.parquet(f"{output}/runs").collect()}
    assert runs == {1: ("ok", 2), 2: ("ok", 2), 3: ("fail", 0), 4: ("ok", 2), 5: ("fail", 0), 6: ("fail", 0)}
    assert {r["file_id"] for r in spark.read.parquet(f"{output}/import").collect()} == {1, 2, 4}


def test_records_of_other_roles_can_be_left_out(spark):
    files = {1: [HEAD, *PEOPLE], 2: [["contact_id", "address"], ["7", "1 Oak St"]], 3: [["name"], ["x"]]}
    lines = [(file_id, n, t) for file_id, rows in files.items() for n, t in enumerate(_text(rows), 1)]
    tables = spark.createDataFrame([(i, "c", f"{i}.csv", None) for i in files], UPLOADS), spark.createDataFrame(lines, LINES)
    every, some = read_stored_uploads(*tables), read_stored_uploads(*tables, roles=["skiptrace"])
    assert some.files.count() == every.files.count() == 3
    assert {r["role"] for r in some.records.select("role").distinct().collect()} == {"skiptrace"}
    assert some.records.exceptAll(every.records).isEmpty()
    assert every.records.where("role = 'skiptrace'").exceptAll(some.records).isEmpty()


def test_report_tells_what_can_be_loaded(uploads):
    found = {r["file_id"]: tuple(r)[2:] for r in upload_report(uploads).collect()}
    whole = ("skiptrace", "Input_Address", 4, 0, 3, "ok")
    nothing = ("unknown", None, 0, 0, 0, "reject")
    assert found == {
        1: ("xlsx", *whole), 2: ("csv", *whole), 3: ("xlsx", *nothing), 4: ("csv", *whole), 5: ("xlsx", "skiptrace", "Input_Address", 0, 0, 0, "empty"),
        6: ("xlsx", "unknown", None, 1, 0, 0, "reject"), 7: ("csv", *nothing)}


def test_first_rows_are_read_without_the_rest():
    """A made-up workbook whose sheet breaks off after many rows."""
    whole = workbook_bytes(["Name", "Tags"], [[f"name {i}", "x"] for i in range(20_000)])
    damaged = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as z, zipfile.ZipFile(damaged, "w") as out:
        for name in z.namelist():
            text = z.read(name)
            out.writestr(name, text[:len(text) // 2] if "sheet1" in name else text)
    assert next(first_sheet_rows(damaged.getvalue())) == (1, ["Name", "Tags"])
    with pytest.raises(ET.ParseError):
        list(first_sheet_rows(damaged.getvalue()))
    assert len(list(first_sheet_rows(whole))) == 20_001
