"""The listing of stored files: roles of uploads and lineage labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.sequence import top_rows

CONTACTS_HEADER_COLUMN = "associated_property_address_full"
CONTACTS_NAME_MARK = "contacts"
PROPERTIES_NAME_MARK = "desired-outcome"
RUN_FOLDER_PART = "/runs/"


def classify_files(listing: DataFrame) -> DataFrame:
    """Role of each uploaded file (contacts, properties or unknown) and the
    file each company's build picks per role (smallest path, then file id).

    A file qualifying for both roles, or not a CSV, is 'unknown'.
    """
    files = listing.where(~F.col("path").contains(RUN_FOLDER_PART))
    header = F.regexp_replace(F.coalesce(F.col("header_line"), F.lit("")), "^\ufeff", "")
    header = F.when(
        (F.length(header) >= 2) & header.startswith('"') & header.endswith('"'),
        F.regexp_replace(F.regexp_replace(header, '^"', ""), '"$', ""),
    ).otherwise(header)
    columns = F.transform(F.split(header, ","), lambda c: T.clean(c))
    name = F.lower(F.col("file_name"))
    contacts = F.array_contains(columns, CONTACTS_HEADER_COLUMN) | name.contains(CONTACTS_NAME_MARK)
    props = name.contains(PROPERTIES_NAME_MARK)
    csv = name.endswith(".csv")
    role = (
        F.when(csv & contacts & ~props, F.lit("contacts"))
        .when(csv & props & ~contacts, F.lit("properties"))
        .otherwise(F.lit("unknown"))
    )
    roles = files.select("file_id", "company_id", "path", role.alias("role"))
    picked = top_rows(
        roles.where(F.col("role") != "unknown"), ["company_id", "role"],
        [F.col("path").asc(), F.col("file_id").asc()], 1, out="_pick",
    ).select("file_id", F.lit(True).alias("chosen"))
    return roles.join(picked, "file_id", "left").select(
        "file_id", "company_id", "path", "role", F.coalesce("chosen", F.lit(False)).alias("chosen")
    )


def source_labels(listing: DataFrame, suffix: str = "") -> DataFrame:
    """A short lineage label per file, derived from its name."""
    return listing.select("file_id", T.source_label("file_name", suffix).alias("label"))
