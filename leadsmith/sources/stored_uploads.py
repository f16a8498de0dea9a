"""Stored uploads of any kind: contacts, properties or skip-trace results, as
CSV lines or as workbooks, whatever their headers.

Each file's own first line decides its role and where its columns are, so
columns may come in any order, be missing, or carry another of the names an
address column is known by.  ``read_stored_uploads`` reads all files in one plan;
the ``*_records`` functions give the records of one role under the column names
that the builds and conversions use.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.contacts import ADDRESS_COLUMN
from leadsmith.operators.properties import PROPERTY_COLUMNS
from leadsmith.sources.uploads import CONTACT_EXPORT_COLUMNS, QUOTED, physical_lines, split_fields, unwrap
from leadsmith.sources.xlsx import workbook_rows
from leadsmith.storage import stored

# Names that the address column of a contact upload goes by, the first present one counts.
CONTACT_ADDRESS_NAMES = (ADDRESS_COLUMN, "Full Address", "property_address_full", "property_address", "address_full", "address")
PROPERTY_ADDRESS_NAME = "Full Address"
SKIPTRACE_ADDRESS_NAME = "input_address"
SKIPTRACE_COLUMNS = (
    "input_address", "input_city", "input_state", "input_zip", "first_name", "last_name", "full_name",
    "phone", "all_phones", "email", "all_emails",
)


class StoredUploads(NamedTuple):
    """``files``: file_id, company_id, file_name, format ('csv' or 'xlsx'), role
    ('contacts', 'properties', 'skiptrace' or 'unknown'), address_column, names
    and error.  ``records``: file_id, line_no, role, names, address_column, fields
    and short (fewer fields than the header)."""

    files: DataFrame
    records: DataFrame


def _layout(header: Column, contacts_too: bool = True) -> list[Column]:
    """Role, address column and comparable column names of a header row."""
    written = F.transform(header, lambda c: F.coalesce(T.clean(c), F.lit("")))
    lower = F.transform(written, lambda c: F.lower(c))
    place = F.array_position(lower, SKIPTRACE_ADDRESS_NAME).cast("int")
    contact_address = F.get(F.filter(F.array(*map(F.lit, CONTACT_ADDRESS_NAMES)), lambda name: F.array_contains(written, name)), 0)
    properties = F.array_contains(written, PROPERTY_ADDRESS_NAME) & F.array_contains(written, "Seller")
    role, address = F.when(place > 0, "skiptrace"), F.when(place > 0, F.get(written, place - 1))
    names = F.when(place > 0, lower)
    if contacts_too:
        role = role.when(properties, "properties").when(contact_address.isNotNull(), "contacts")
        address = address.when(properties, PROPERTY_ADDRESS_NAME).otherwise(contact_address)
        names = names.when(properties, F.transform(lower, lambda c: F.regexp_replace(c, "[^a-z0-9]+", "_")))
    return [role.otherwise("unknown").alias("role"), address.alias("address_column"), names.otherwise(written).alias("names")]


def _csv(upload_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Layouts and records of CSV uploads; a file may hold each line as one quoted cell."""
    text = physical_lines(upload_lines)
    wrapped = F.col("text").rlike(f"^{QUOTED}$") & F.col("text").contains(",")
    heads = text.where("line_no = 1").select("file_id", wrapped.alias("wrapped"), F.when(wrapped, unwrap(F.col("text"))).otherwise(F.col("text")).alias("head"))
    heads = heads.select("file_id", "wrapped", *_layout(split_fields(F.col("head"))))
    body = text.where("line_no > 1 and text <> ''").join(heads, "file_id")
    fields = split_fields(F.when(F.col("wrapped"), unwrap(F.col("text"))).otherwise(F.col("text")))
    return heads.drop("wrapped"), body.select("file_id", "line_no", "role", "names", "address_column", fields.alias("fields"))


def _workbooks(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Layouts and records of workbooks, and why some can't be read; those have neither."""
    rows = stored(workbook_rows(uploads, "file_id"), "workbook-rows")
    broken = rows.where("error is not null").select("file_id", "error")
    rows = rows.join(broken, "file_id", "left_anti")
    heads = rows.where("row_no = 1").select("file_id", *_layout(F.col("cells"), contacts_too=False))
    filled = F.exists("cells", lambda c: c.isNotNull())
    body = rows.where((F.col("row_no") > 1) & filled).join(heads, "file_id")
    return heads, body.select("file_id", F.col("row_no").alias("line_no"), "role", "names", "address_column", F.col("cells").alias("fields")), broken


def read_stored_uploads(uploads: DataFrame, upload_lines: DataFrame, roles: Sequence[str] | None = None) -> StoredUploads:
    """All files of ``uploads`` (file_id, company_id, file_name, content: a
    workbook as base64 text) with the lines of the CSV files among them.  Lines
    of files that ``uploads`` lacks are left out; a CSV file without a first line
    or a workbook that can't be read has the role 'unknown' and no records.

    ``files`` tells of all files; with ``roles`` only the lines of files with one of
    these roles are split into fields and kept as ``records``."""
    workbook = F.lower("file_name").endswith(".xlsx")
    files = uploads.select("file_id", "company_id", "file_name", F.when(workbook, "xlsx").otherwise("csv").alias("format"))
    csv_heads, csv_records = _csv(upload_lines.join(files.where("format = 'csv'"), "file_id", "left_semi"))
    book_heads, book_records, broken = _workbooks(uploads.where(workbook))
    short = F.size("fields") < F.size("names")
    records = csv_records.withColumn("short", short).union(book_records.withColumn("short", F.lit(False)))
    if roles is not None:
        records = records.where(F.col("role").isin(*roles))
    heads = csv_heads.union(book_heads)
    files = files.join(heads, "file_id", "left").join(broken, "file_id", "left").withColumn("role", F.coalesce("role", F.lit("unknown")))
    return StoredUploads(stored(files, "upload-files"), stored(records, "upload-records"))


def _field(name: str | Column) -> Column:
    """The field of a record under a column name; null when the file or the line lacks it."""
    place = F.array_position(F.col("names"), name).cast("int")
    return F.when(place > 0, F.get("fields", place - 1))


def _records(found: StoredUploads, role: str, columns: Sequence[str], address: str | None = None) -> DataFrame:
    """Records of a role under the names ``columns``; ``address`` is the one that
    goes by the file's own address column.  Fields are looked up once per file."""
    places = [F.array_position(F.col("names"), F.col("address_column") if name == address else name).cast("int") - 1 for name in columns]
    files = found.files.where(F.col("role") == role).select(
        "file_id", "company_id", F.array(*[F.when(place >= 0, place) for place in places]).alias("places"))
    fields = [F.get("fields", F.get("places", F.lit(i))).alias(name) for i, name in enumerate(columns)]
    return found.records.where(F.col("role") == role).join(files, "file_id").select("file_id", "line_no", "company_id", *fields)


def contact_records(found: StoredUploads) -> DataFrame:
    """Records of contact uploads with the columns of a contact export."""
    return _records(found, "contacts", CONTACT_EXPORT_COLUMNS, ADDRESS_COLUMN)


def property_records(found: StoredUploads) -> DataFrame:
    """Records of property uploads with the columns of a property export."""
    return _records(found, "properties", PROPERTY_COLUMNS)


def skiptrace_records(found: StoredUploads) -> DataFrame:
    """Records of skip-trace uploads, workbooks and CSV files alike."""
    return _records(found, "skiptrace", SKIPTRACE_COLUMNS)


def upload_report(found: StoredUploads) -> DataFrame:
    """Per stored file: format, role, address column, records, short records,
    records with an address, and whether it can be loaded: 'ok', 'empty' (no
    record has an address) or 'reject' (no role)."""
    address = T.clean(_field(F.when(F.col("role") == "properties", "full_address").when(
        F.col("role") == "skiptrace", SKIPTRACE_ADDRESS_NAME).otherwise(F.col("address_column")))) != ""
    usable = address | ((F.col("role") == "skiptrace") & (T.clean_cell(_field("input_city")) != ""))
    counts = found.records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("short").alias("short_records"),
        F.count_if((F.col("role") != "unknown") & usable).alias("usable_records"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "short_records", "usable_records")]
    status = F.when(F.col("role") == "unknown", "reject").when(F.col("usable_records") == 0, "empty").otherwise("ok")
    return found.files.join(counts, "file_id", "left").select(
        "file_id", "company_id", "format", "role", "address_column", *numbers).withColumn("status", status)
