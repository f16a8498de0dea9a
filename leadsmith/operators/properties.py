"""Property rows: address parsing, own sellers, derived properties, import cleanup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.sequence import number_rows, top_rows
from leadsmith.sources.tables import lines

def file_order() -> list[Column]:
    """File order of export lines."""
    return [F.col("file_id").asc(), F.col("line_no").asc()]

# Business columns of a property export, in export order.
PROPERTY_COLUMNS = (
    "external_id", "full_address", "property_street", "property_city", "property_state",
    "property_zip", "status", "campaign", "phase", "seller", "seller_email", "seller_email2",
    "seller_email3", "seller_phone", "seller_phone2", "seller_phone3", "tags",
)
SELLER_EMAILS = ("seller_email", "seller_email2", "seller_email3")
SELLER_PHONES = ("seller_phone", "seller_phone2", "seller_phone3")

# Defaults of the import's status, campaign and phase when a row leaves them blank.
DEFAULT_STATUS = "New"
DEFAULT_VENDOR_LABEL = "Vendor"
DEFAULT_PHASE = "Lead"


def _present(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def parse_property_addresses(props: DataFrame) -> DataFrame:
    """Street, city, state and ZIP of each distinct property line's full address,
    and ``zip_code``: the row's own ZIP when given, else the parsed one."""
    df = lines(props)
    parts = T.parse_address(_present(df, "full_address"))
    return df.select(
        "file_id", "line_no", "company_id",
        parts["street"].alias("street"), parts["city"].alias("city"),
        parts["state"].alias("state"), parts["zip"].alias("zip"),
        F.coalesce(T.blank_to_null(_present(df, "property_zip")), parts["zip"]).alias("zip_code"),
    )


def _seller_lines(props: DataFrame, scope: Sequence[str] = ("company_id",)) -> DataFrame:
    """Property lines with a non-blank cleaned address, as sellers."""
    df = props
    extra = [c for c in scope if c not in ("file_id", "line_no", "company_id")]
    return df.select(
        "file_id", "line_no", "company_id", *extra,
        T.clean(_present(df, "full_address")).alias("full_address"),
        F.coalesce(T.blank_to_null(_present(df, "seller")), F.lit("Unknown")).alias("name"),
        T.unique_non_blank(*[_present(df, c) for c in SELLER_EMAILS]).alias("emails"),
        T.unique_phones(*[_present(df, c) for c in SELLER_PHONES]).alias("phones"),
        T.clean(_present(df, "external_id")).alias("external_id"),
        T.clean(_present(df, "property_street")).alias("property_street"),
        T.clean(_present(df, "property_city")).alias("property_city"),
        T.clean(_present(df, "property_state")).alias("property_state"),
        T.clean(_present(df, "property_zip")).alias("property_zip"),
        T.clean(_present(df, "status")).alias("status"),
        T.clean(_present(df, "campaign")).alias("campaign"),
        T.clean(_present(df, "phase")).alias("phase"),
    ).where(F.col("full_address") != "").withColumn("name_key", F.lower("name"))


def _first_line_per_name(props: DataFrame, scope: Sequence[str] = ("company_id",)) -> DataFrame:
    # Copies of a line share the group, so this also removes repeated lines.
    return top_rows(
        _seller_lines(props, scope), [*scope, "full_address", "name_key"], file_order(), 1, out="_first"
    )


def property_sellers(props: DataFrame) -> DataFrame:
    """Sellers named on each property address's own rows, in file order.

    Grouped on the cleaned raw address (spellings are kept apart); one seller
    per lower-cased name, the first one; a blank name is 'Unknown'.
    """
    first = _first_line_per_name(props)
    ranked = number_rows(first, ["company_id", "full_address"], file_order(), out="rank")
    return ranked.select(
        "company_id", "full_address", F.col("rank").cast("int").alias("rank"), "name", "emails", "phones"
    )


def build_addresses(props: DataFrame) -> DataFrame:
    """The addresses that get an import row: each company's distinct non-blank
    cleaned full addresses."""
    address = T.clean(_present(props, "full_address"))
    return props.select("company_id", address.alias("full_address")).where(F.col("full_address") != "").distinct()


def property_groups(props: DataFrame, max_sellers: int = 5, scope: Sequence[str] = ("company_id",)) -> DataFrame:
    """One row per (company, cleaned full address): the fields of its first line
    and its first ``max_sellers`` own sellers (``own_sellers``, rank order).

    The address's first line is its first seller's line, so both come out of
    one window; the partial limit bounds what a busy address shuffles.
    """
    first = _first_line_per_name(props, scope)
    top = top_rows(first, [*scope, "full_address"], file_order(), max(max_sellers, 1), out="rank")
    grouped = top.groupBy(*scope, "full_address").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank", "name", "emails", "phones", F.lit(False).alias("likely_owner"),
                    "external_id", "property_street", "property_city", "property_state",
                    "property_zip", "status", "campaign", "phase",
                )
            )
        ).alias("_own")
    )
    head = F.get(F.col("_own"), 0)
    return grouped.select(
        *scope,
        "full_address",
        *[head[c].alias(c) for c in (
            "external_id", "property_street", "property_city", "property_state",
            "property_zip", "status", "campaign", "phase")],
        F.slice(
            F.transform("_own", lambda s: F.struct(
                s["rank"].alias("rank"), s["name"].alias("name"), s["emails"].alias("emails"),
                s["phones"].alias("phones"), s["likely_owner"].alias("likely_owner"))),
            1, max_sellers,
        ).alias("own_sellers"),
    )


def properties_from_contacts(
    contacts: DataFrame, vendor_label: str = DEFAULT_VENDOR_LABEL, scope: Sequence[str] = ("company_id",)
) -> DataFrame:
    """A property table derived from contact addresses, for builds without a
    property export: one row per company and distinct cleaned address."""
    addr = T.clean(_present(contacts, "associated_property_address_full"))
    df = contacts.select(*scope, addr.alias("full_address")).where(
        F.col("full_address") != ""
    ).distinct()
    parts = T.parse_address(F.col("full_address"))
    return df.select(
        *scope,
        F.lit("").alias("external_id"),
        "full_address",
        parts["street"].alias("property_street"),
        parts["city"].alias("property_city"),
        parts["state"].alias("property_state"),
        parts["zip"].alias("property_zip"),
        F.lit(DEFAULT_STATUS).alias("status"),
        F.lit(vendor_label).alias("campaign"),
        F.lit(DEFAULT_PHASE).alias("phase"),
    )


def derived_property_groups(
    contacts: DataFrame, vendor_label: str = DEFAULT_VENDOR_LABEL, scope: Sequence[str] = ("company_id",)
) -> DataFrame:
    """``property_groups`` of the derived property table: no own seller, so the
    fallback seller is 'Unknown'."""
    derived = properties_from_contacts(contacts, vendor_label, scope)
    unknown = F.array(F.struct(
        F.lit(1).alias("rank"), F.lit("Unknown").alias("name"),
        F.array().cast("array<string>").alias("emails"),
        F.array().cast("array<string>").alias("phones"),
        F.lit(False).alias("likely_owner"),
    ))
    return derived.select(
        *scope, "full_address", "external_id", "property_street", "property_city",
        "property_state", "property_zip", "status", "campaign", "phase",
        unknown.alias("own_sellers"),
    )


def sanitize_for_import(c: Column | str) -> Column:
    """Null gives ''; each run of commas and whitespace becomes one space; trimmed."""
    s = F.regexp_replace(F.coalesce(T.col(c).cast("string"), F.lit("")), f"(,|{T.WHITESPACE})+", " ")
    return F.regexp_replace(s, r"\A +| +\z", "")


def import_cleanup(props: DataFrame) -> DataFrame:
    """Property lines made safe for a CRM import.

    Phone columns are normalized, every business column loses commas and
    line breaks, and the full address loses a final ZIP.
    """
    df = lines(props)
    out = []
    for c in PROPERTY_COLUMNS:
        v = _present(df, c)
        if "phone" in c:
            v = T.normalize_phone(v)
        v = sanitize_for_import(v)
        if c == "full_address":
            v = T.strip_zip_from_address(v)
        out.append(v.alias(c))
    return df.select("file_id", "line_no", "company_id", *out)


def address_variants(props: DataFrame) -> DataFrame:
    """Address keys written with at least two different raw spellings.

    ``spellings_list`` holds every distinct cleaned spelling of the key, so
    the build's separate rows for one place can be reviewed side by side.
    """
    df = lines(props).select(
        "company_id",
        T.clean(_present(props, "full_address")).alias("spelling"),
        T.address_key(_present(props, "full_address")).alias("addr_key"),
    ).where(F.col("addr_key") != "")
    per_spelling = df.groupBy("company_id", "addr_key", "spelling").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("company_id", "addr_key")
        .agg(
            F.count(F.when(F.col("spelling") != "", 1)).alias("spellings"),
            F.sum("n").alias("rows"),
            F.array_sort(F.collect_list(F.when(F.col("spelling") != "", F.col("spelling")))).alias(
                "spellings_list"
            ),
        )
        .where(F.col("spellings") >= 2)
        .select("company_id", "addr_key", F.col("spellings").cast("bigint"),
                F.col("rows").cast("bigint"), "spellings_list")
    )
