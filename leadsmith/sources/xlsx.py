"""Excel workbooks (.xlsx): read the first sheet, write one-sheet workbooks.

Spark has no built-in Excel source, so workbooks are decoded inside tasks,
one at a time and row by row, and many workbooks in parallel.  The codec
handles what lead exports use: shared and inline strings, numbers, booleans
and sparse cells.  Legacy binary ``.xls`` files are not supported.
"""

from __future__ import annotations

import base64
import io
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, InvalidOperation
from functools import cache
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import IO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

MAX_SHEET_ROWS = 1_048_576  # rows of one Excel sheet, header included
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_ROW_CELL, _VALUE, _INLINE, _RUN = (f"{{{NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))

PORTION = 2_000  # rows of a workbook that leave a task at once


@cache
def _letters_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_index(ref: str) -> int:
    return _letters_index(re.match(r"[A-Z]+", ref).group(0))


@cache
def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(el: ET.Element | None) -> str:
    if el is None:
        return ""
    return "".join(t.text or "" for t in el.iter(_RUN))


def _number_text(v: str) -> str:
    """A number as plain decimal text: no exponent and no trailing zeros."""
    try:
        n = Decimal(v)
    except InvalidOperation:
        return v
    return format(n.normalize(), "f") if n.is_finite() else v


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _elements(z: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one kind in a part of the workbook, one at a time: each
    is dropped before the next is read."""
    open_elements: list[ET.Element] = []
    wanted = f"{{{NS['m']}}}{tag}"
    with z.open(name) as part:
        for event, element in ET.iterparse(part, ("start", "end")):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if element.tag == wanted:
                yield element
                open_elements[-1].remove(element)


class _SharedStrings:
    """A workbook's shared strings, read only as far as cells refer to them."""

    def __init__(self, z: zipfile.ZipFile):
        name = "xl/sharedStrings.xml"
        self.known: list[str] = []
        self.rest = map(_text, _elements(z, name, "si")) if name in z.namelist() else iter(())

    def __getitem__(self, i: int) -> str:
        self.known.extend(islice(self.rest, max(i + 1 - len(self.known), 0)))
        return self.known[i]


def _cell_text(cell: ET.Element, shared: _SharedStrings) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find(_INLINE))
    value = cell.findtext(_VALUE)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value if kind in ("str", "e") else _number_text(value)


def first_sheet_rows(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Row numbers and cells (text, None where empty) of the first sheet, in
    sheet order.  Rows are read as they are asked for, so the first rows of a
    large workbook cost no more than those of a small one."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared, number = _SharedStrings(z), 0
        for row in _elements(z, _first_sheet_path(z), "row"):
            number = int(row.get("r", number + 1))
            cells = {_column_index(c.get("r")) if c.get("r") else at: _cell_text(c, shared) for at, c in enumerate(row.findall(_ROW_CELL))}
            yield number, [cells.get(i) for i in range(max(cells, default=-1) + 1)]


# Characters that XML 1.0 can't hold, not even escaped.
_NOT_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")


def _row_xml(number: int, cells: Sequence[str | None]) -> str:
    """A sheet row of text cells (inline strings); blank cells are left out."""
    texts = "".join(
        f'<c r="{_column_letters(i)}{number}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'
        for i, v in enumerate(cells) if v not in (None, "")
    )
    return _NOT_XML.sub("", f'<row r="{number}">{texts}</row>')


def write_workbook(out: IO[bytes], rows: Iterable[Sequence[str | None]], sheet: str = "Sheet1") -> int:
    """Write a one-sheet workbook of text cells to a stream, row by row, and
    return its number of rows."""
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{PKG_REL_NS}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>"
        ),
        "xl/workbook.xml": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{NS["m"]}" xmlns:r="{REL_NS}">'
            f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{PKG_REL_NS}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>"
        ),
    }
    number = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as part:
            part.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{NS["m"]}"><sheetData>'.encode())
            for number, cells in enumerate(rows, 1):
                if number > MAX_SHEET_ROWS:
                    raise ValueError("too many rows for one sheet")
                part.write(_row_xml(number, cells).encode())
            part.write(b"</sheetData></worksheet>")
    return number


def workbook_bytes(header: Sequence[str], rows: Iterable[Sequence[str | None]], sheet: str = "Sheet1") -> bytes:
    """A one-sheet workbook: header row then text cells."""
    buf = io.BytesIO()
    write_workbook(buf, chain([header], rows), sheet)
    return buf.getvalue()


# What a damaged workbook can raise while it is unpacked and parsed.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, LookupError, ValueError, AttributeError, NotImplementedError, RuntimeError)


def workbook_rows(files: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """First-sheet rows of workbooks given as rows (``key``, ``content`` as
    binary or as base64 text): ``key``, ``row_no``, ``cells`` and ``error``.

    One workbook is in memory at a time, and its rows leave in portions.  A
    workbook that can't be read adds one row with an ``error`` and no cells,
    maybe after some of its rows; others aren't touched.  With ``max_rows``
    reading stops after as many rows of each workbook."""
    kind = files.schema[key].dataType
    schema = to_arrow_schema(StructType().add(key, kind).add("row_no", "long").add("cells", ArrayType(StringType())).add("error", "string"))

    def decode(keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column("content"):
                    try:
                        data = content.as_py() or b""
                        data = base64.b64decode(data) if isinstance(data, str) else data
                        yield from ((number, cells, None) for number, cells in islice(first_sheet_rows(data), max_rows))
                    except _DAMAGE as e:
                        yield None, None, f"{type(e).__name__}: {e}"

        for part in batched(rows(), PORTION):
            columns = zip(schema.names[1:], zip(*part))
            yield pa.RecordBatch.from_pydict({key: [keys[0].as_py()] * len(part)} | {name: list(c) for name, c in columns}, schema)

    return files.select(key, "content").groupBy(key).applyInArrow(decode, f"`{key}` {kind.simpleString()}, row_no long, cells array<string>, error string")


def read_xlsx(spark: SparkSession, paths: str | Sequence[str], max_rows: int | None = None) -> DataFrame:
    """First-sheet rows of every workbook under ``paths`` (files or folders,
    globs allowed): ``path``, ``row_no`` (1 = header) and the row's ``cells``.
    Workbooks spread over tasks; one that can't be read fails the job."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true"
    ).load(
        list(paths) if not isinstance(paths, str) else paths
    )
    broken = F.raise_error(F.concat_ws(": ", "path", "error"))
    rows = workbook_rows(files, "path", max_rows)
    return rows.select("path", F.when(F.col("error").isNull(), F.col("row_no")).otherwise(broken.cast("bigint")).alias("row_no"), "cells")


def write_sheets(rows: DataFrame, group_cols: Sequence[str], order_col: str, folder: str) -> DataFrame:
    """One workbook per group (``<folder>/<g1>_<g2>.xlsx``) of the ``cells`` of its
    rows in ``order_col`` order, the first being the header: a lazy frame of
    (group columns, path, rows) that writes the workbooks when it is evaluated.

    A group must fit one sheet.  Its rows are sorted by Spark and pass through
    to the file one by one.  ``folder`` is a path that all executors share or an
    address that Arrow can open (s3, gs, hdfs).  A workbook gets its name when it
    is complete, so a lost task leaves no half of one."""
    group_cols = list(group_cols)
    address = re.sub(r"\Afile:/+", "/", folder.rstrip("/"))
    out = StructType([rows.schema[c] for c in group_cols]).add("path", "string").add("rows", "long")
    schema = to_arrow_schema(out)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(address)
        files.create_dir(base, recursive=True)

        def keyed() -> Iterator[tuple]:
            for batch in batches:
                for part in (batch.slice(at, PORTION) for at in range(0, batch.num_rows, PORTION)):
                    cells = part.column("cells")
                    # Sheets are wide and mostly blank: one conversion for all cells is far faster than one for each.
                    texts = iter(cells.flatten().to_numpy(zero_copy_only=False))
                    rows = (list(islice(texts, width)) for width in pc.list_value_length(cells).to_pylist())
                    yield from zip(zip(*(part.column(c).to_pylist() for c in group_cols)), rows)

        for key, book in groupby(keyed(), itemgetter(0)):
            path = f"{base}/{'_'.join(map(str, key))}.xlsx"
            unfinished = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as stream:
                count = write_workbook(stream, (cells for _, cells in book))
            files.move(unfinished, path)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, path, count - 1)))], schema)

    ordered = rows.select(*group_cols, order_col, "cells").repartition(*group_cols).sortWithinPartitions(*group_cols, order_col)
    return ordered.drop(order_col).mapInArrow(write, out)


def write_workbooks(
    df: DataFrame, group_cols: Sequence[str], order_col: str, columns: Sequence[str], folder: str,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """``write_sheets`` for a table: ``columns`` under the names ``header``, by default their own."""
    cells = F.array(*[F.col(f"`{c}`").cast("string") for c in columns])
    head = df.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast(df.schema[order_col].dataType).alias(order_col), F.array(*map(F.lit, header or columns)).alias("cells"))
    return write_sheets(df.select(*group_cols, order_col, cells.alias("cells")).unionByName(head), group_cols, order_col, folder)
