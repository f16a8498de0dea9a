"""Jobs that write: their tables are found again, and run records reach the catalogue."""

from __future__ import annotations
from leadsmith.sources import xlsx


def test_workbooks_hold_text_with_control_characters(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(xlsx.workbook_bytes(["Name"], [["A\x01da <b>"]]))
    assert [r.cells for r in xlsx.read_xlsx(spark, str(tmp_path)).orderBy("row_no").collect()] == [["Name"], ["Ada <b>"]]
