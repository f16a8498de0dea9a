"""Import templates: ordered column lists that shape the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.text import snake_name

# Seller person slots an import template may carry, in fill order.
SELLER_SLOTS = ("Seller", "Seller2", "Seller3", "Seller4", "Seller5")

# A template header is schema, not data; refuse anything absurdly wide.
MAX_TEMPLATE_COLUMNS = 10_000


def template_columns(headers: DataFrame) -> DataFrame:
    """One row per template: ordered columns, seller slots, Tags, validity.

    A template is invalid when two column names are equal after trimming and
    lower-casing: Spark resolves names case-insensitively, so such columns
    would collide.
    """
    rows = headers.select("template_id", "company_id", "position", "column_name").distinct()
    per = rows.groupBy("template_id").agg(
        F.first("company_id", ignorenulls=True).alias("company_id"),
        F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("_cols"),
    )
    cols = F.transform("_cols", lambda s: s["column_name"])
    norm = F.transform(cols, lambda c: F.lower(F.trim(c)))
    slots = F.filter(F.array(*[F.lit(s) for s in SELLER_SLOTS]), lambda s: F.array_contains(cols, s))
    problems = F.array_sort(
        F.array_distinct(F.filter(norm, lambda n: F.size(F.filter(norm, lambda m: m == n)) > 1))
    )
    return per.select(
        "template_id",
        "company_id",
        F.size(cols).cast("int").alias("n_columns"),
        cols.alias("columns"),
        slots.alias("seller_slots"),
        F.array_contains(cols, "Tags").alias("has_tags"),
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
    )


def load_template(headers: DataFrame, template_id: str) -> list[str]:
    """Column names of one template in position order.

    The names define the output schema, so they are needed on the driver;
    the size check keeps that bounded.
    """
    rows = (
        headers.where(F.col("template_id") == template_id)
        .select("position", "column_name")
        .distinct()
        .orderBy("position")
        .limit(MAX_TEMPLATE_COLUMNS + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"unknown template {template_id!r}")
    if len(rows) > MAX_TEMPLATE_COLUMNS:
        raise ValueError(f"template {template_id!r} has more than {MAX_TEMPLATE_COLUMNS} columns")
    names = [r["column_name"] for r in rows]
    check_template(names)
    return names


def check_template(names: list[str]) -> None:
    """Raise when two names collide as output columns."""
    seen: dict[str, str] = {}
    for n in names:
        k = snake_name(n)
        if k in seen:
            raise ValueError(f"template columns {seen[k]!r} and {n!r} collide")
        seen[k] = n


def template_headers_from_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Template headers read from workbooks (the first row of the first
    sheet), one row per column: ``template_id`` (the file stem),
    ``position`` (0-based) and ``column_name``; empty header cells are skipped."""
    from leadsmith.sources.xlsx import read_xlsx

    first = read_xlsx(spark, paths, max_rows=1).where(F.col("row_no") == 1)
    stem = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.xlsx$", "")
    return first.select(stem.alias("template_id"), F.posexplode("cells").alias("position", "column_name")).where(
        F.col("column_name").isNotNull() & (F.col("column_name") != "")
    ).select("template_id", F.col("position").cast("int"), "column_name")
