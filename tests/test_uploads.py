"""Upload parsing against Python's csv module as a brute-force reference."""

from __future__ import annotations

import csv

import pytest
from leadsmith.sources.tables import read_table


def test_template_headers_from_workbooks(spark, tmp_path):
    from leadsmith.sources import xlsx
    from leadsmith.sources.templates import template_headers_from_workbooks

    (tmp_path / "standard.xlsx").write_bytes(xlsx.workbook_bytes(["External Id", "Full Address", "Seller"], [["1", "x", "y"]]))
    got = sorted(tuple(r) for r in template_headers_from_workbooks(spark, str(tmp_path)).collect())
    assert got == [("standard", 0, "External Id"), ("standard", 1, "Full Address"), ("standard", 2, "Seller")]
