"""Builds and conversions straight from stored uploads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.operators.properties import DEFAULT_VENDOR_LABEL
from leadsmith.plans.batch import build_all
from leadsmith.plans.skiptrace import convert_skiptrace, to_template
from leadsmith.sources.stored_uploads import StoredUploads, contact_records, property_records, skiptrace_records
from leadsmith.storage import gathered, stored

PER_FILE = ("company_id", "file_id")


def _written(table: DataFrame, path: str, by: str) -> DataFrame:
    """The table as read back from ``path``, which holds one part per value of ``by``."""
    gathered(table, by).write.mode("overwrite").partitionBy(by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(table.columns)


def build_from_uploads(
    found: StoredUploads, template: Sequence[str], output: str, max_sellers: int = 5, vendor_label: str = DEFAULT_VENDOR_LABEL
) -> DataFrame:
    """The import table of every company that uploaded contacts or properties:
    from its property records when it has some, else from its contacts alone.

    Written under ``output`` and replaced by a rerun: ``import`` with one part
    per company, ``quarantine`` with the lines that have too few fields (they are
    loaded all the same), and ``rejected`` with the files that can't be used."""
    base = output.rstrip("/")
    loaded = F.col("role").isin("contacts", "properties")
    found.records.where(loaded & F.col("short")).select("file_id", "line_no", "fields").write.mode("overwrite").parquet(f"{base}/quarantine")
    reason = F.coalesce("error", F.lit("no address column in the first line"))
    found.files.where("role = 'unknown'").select("file_id", "company_id", "file_name", reason.alias("reason")).write.mode(
        "overwrite").parquet(f"{base}/rejected")
    built = build_all(property_records(found), contact_records(found), template, max_sellers, vendor_label)
    return _written(built, f"{base}/import", "company_id")


def convert_uploads(
    found: StoredUploads, template: Sequence[str], output: str, as_of: dt.date | str | None = None, seed: int | None = None
) -> DataFrame:
    """Import rows of every skip-trace upload, each file converted alone.

    Written under ``output`` and replaced by a rerun: ``import`` with one part per
    file in the shape of ``template``, and ``runs`` with the outcome of every
    skip-trace file and workbook: 'ok', or 'fail' with the reason when it can't
    be read or gives no rows."""
    base = output.rstrip("/")
    converted = stored(convert_skiptrace(skiptrace_records(found), as_of, PER_FILE, seed), "converted")
    gathered(to_template(converted, template, PER_FILE), "file_id").write.mode("overwrite").partitionBy("file_id").parquet(f"{base}/import")
    rows = converted.groupBy("file_id").agg(F.count(F.lit(1)).alias("output_rows"))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("role") != "skiptrace", "no skip-trace columns").when(
        F.col("output_rows").isNull(), "no row has a street or city")
    runs = found.files.where("role = 'skiptrace' or format = 'xlsx'").join(rows, "file_id", "left")
    runs.select("file_id", "company_id", "file_name", F.coalesce("output_rows", F.lit(0)).alias("output_rows"), reason.alias("reason")).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("fail")).write.mode("overwrite").parquet(f"{base}/runs")
    return converted.select("file_id", "company_id", *[c for c in converted.columns if c not in PER_FILE])
