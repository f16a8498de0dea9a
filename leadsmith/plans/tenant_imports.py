"""Import tables in each company's own template, with the phones and e-mails of
every seller.

Templates differ in their columns, so a row's cells are one array in the order
of its template.  How a column is filled is worked out once per template; the
rows of all companies are then filled in the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.ids import draw_seed
from leadsmith.operators.properties import DEFAULT_PHASE, DEFAULT_STATUS, DEFAULT_VENDOR_LABEL, sanitize_for_import
from leadsmith.plans.batch import WORKBOOK_DATA_ROWS, match_all, number_workbook_rows, with_import_ids
from leadsmith.plans.staging import EXTRA_SELLERS_PREFIX
from leadsmith.sources.templates import template_columns
from leadsmith.sources.text_tables import write_csv_cells
from leadsmith.sources.xlsx import write_sheets
from leadsmith.storage import stored

STANDARD_TEMPLATE = "standard"
ID_COLUMN = "External Id"
# 'Seller2' is a person's name, 'Seller2 Phone3' that person's third phone.
SELLER_COLUMN = r"\A(Seller[2-5]?)(?: (Email|Phone)([2-5]?))?\z"


def template_cells(headers: DataFrame) -> DataFrame:
    """Usable templates with ``cells``, how each column is filled: its name, or
    the number of the seller (from 1), ``kind`` and ``item`` it shows."""
    part = lambda c, group: F.regexp_extract(c, SELLER_COLUMN, group)
    cells = F.transform("columns", lambda c: F.struct(
        c.alias("name"), F.array_position("seller_slots", part(c, 1)).cast("int").alias("seller"), part(c, 2).alias("kind"),
        F.coalesce(F.nullif(part(c, 3), F.lit("")).cast("int"), F.lit(1)).alias("item")))
    return template_columns(headers).where("valid").select(
        "template_id", "company_id", "columns", F.size("seller_slots").alias("slots"), cells.alias("cells"))


def _cell(cell: Column, fields: Column, sellers: Column) -> Column:
    seller = F.get(sellers, cell["seller"] - 1)
    text = (F.when(cell["seller"] == 0, F.element_at(fields, cell["name"]))
            .when(cell["kind"] == "Email", F.get(seller["emails"], cell["item"] - 1))
            .when(cell["kind"] == "Phone", F.get(seller["phones"], cell["item"] - 1))
            .otherwise(seller["name"]))
    return F.coalesce(text, F.lit(""))


def tenant_imports(
    props: DataFrame, contacts: DataFrame, headers: DataFrame, max_sellers: int = 5, seed: int | None = None,
    vendor_label: str = DEFAULT_VENDOR_LABEL,
) -> DataFrame:
    """One row per company and address with its ``cells``, made safe for import,
    in the order of ``columns``.

    A company uses its own template, the first usable one by id, else the
    standard one; the job fails if that is needed and can't be used."""
    matched = with_import_ids(match_all(props, contacts, max_sellers, vendor_label), draw_seed() if seed is None else seed)
    templates = template_cells(headers)
    own = templates.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.min("template_id").alias("template_id"))
    rows = matched.join(own, "company_id", "left").withColumn("template_id", F.coalesce("template_id", F.lit(STANDARD_TEMPLATE))).join(
        templates.drop("company_id"), "template_id", "left")

    extra = F.transform(F.slice("sellers", F.col("slots") + 1, F.lit(max_sellers)), lambda s: s["name"])
    or_default = lambda c, default: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(default))
    fields = {
        ID_COLUMN: F.col("external_id"), "Full Address": F.col("full_address"), "Street": F.col("property_street"),
        "City": F.col("property_city"), "State": F.col("property_state"),
        "Zip Code": F.coalesce(F.nullif("property_zip", F.lit("")), T.extract_zip("full_address")),
        "Status": or_default("status", DEFAULT_STATUS), "Campaign": or_default("campaign", vendor_label), "Phase": or_default("phase", DEFAULT_PHASE),
        "Tags": F.when(F.size(extra) > 0, F.concat(F.lit(EXTRA_SELLERS_PREFIX), F.array_join(extra, ", "))),
    }
    # Values are cleaned once each, not once per column: most columns are blank.
    fields = {name: sanitize_for_import(value) for name, value in fields.items()}
    fields["Full Address"] = T.strip_zip_from_address(fields["Full Address"])
    by_name = F.create_map(*[c for name, value in fields.items() for c in (F.lit(name), value)])
    people = F.transform("sellers", lambda s: F.struct(
        sanitize_for_import(s["name"]).alias("name"), *[F.transform(s[k], sanitize_for_import).alias(k) for k in ("emails", "phones")]))
    unusable = F.raise_error(F.concat(F.lit("no usable template for company "), F.coalesce("company_id", F.lit("(none)"))))
    filled = T.let(by_name, lambda fields: T.let(people, lambda sellers: F.transform("cells", lambda c: _cell(c, fields, sellers))))
    cells = F.when(F.col("cells").isNull(), unusable.cast("array<string>")).otherwise(filled)
    return rows.select("company_id", "template_id", "full_address", "external_id", "columns", cells.alias("cells"))


def build_tenant_imports(
    props: DataFrame, contacts: DataFrame, headers: DataFrame, out_dir: str, max_sellers: int = 5, seed: int | None = None,
    rows_per_file: int = WORKBOOK_DATA_ROWS,
) -> DataFrame:
    """Build and write every company's import table (see ``tenant_imports``) as
    CSV (``csv``) and workbooks (``workbooks``) under ``out_dir``, and list the
    companies' own templates that can't be used (``unusable_templates``).

    Files hold at most ``rows_per_file`` rows and a header.  CSV files of the
    companies built are replaced.  Returns the rows, ``values``
    being the cells without the id."""
    base = out_dir.rstrip("/")
    built = stored(tenant_imports(props, contacts, headers, max_sellers, seed), "tenant-imports")
    template_columns(headers).where("company_id is not null and not valid").select("company_id", "template_id", "problems").write.mode(
        "overwrite").json(f"{base}/unusable_templates")
    rows = stored(number_workbook_rows(built, rows_per_file).select("company_id", "seq", "_n", "columns", "cells"), "tenant-sheets")
    heads = rows.groupBy("company_id", "seq").agg(F.lit(0).cast("bigint").alias("_n"), F.first("columns").alias("cells"))
    sheets = rows.drop("columns").unionByName(heads)
    write_csv_cells(sheets, "company_id", "seq", "_n", rows_per_file + 1, f"{base}/csv")
    write_sheets(sheets, ["company_id", "seq"], "_n", f"{base}/workbooks").write.mode("overwrite").parquet(f"{base}/written")
    values = F.filter("cells", lambda v, i: F.get("columns", i) != ID_COLUMN)
    return built.select("company_id", "template_id", "full_address", "external_id", values.alias("values"))
