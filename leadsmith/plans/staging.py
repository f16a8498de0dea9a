"""The staging build: property rows + contacts -> one import row per address.

The build groups property lines on their cleaned full address, ranks the
contacts at the same normalized address, and writes the best ones into the
template's numbered seller slots; sellers beyond the slots go to ``Tags``.
The whole build is one Spark plan: no step collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.linkage import match_properties
from leadsmith.operators.properties import (
    DEFAULT_PHASE,
    DEFAULT_STATUS,
    DEFAULT_VENDOR_LABEL,
    derived_property_groups,
    property_groups,
)
from leadsmith.sources.templates import SELLER_SLOTS, check_template

EXTRA_SELLERS_PREFIX = "extra_sellers:"


def seller_slots(template: Sequence[str]) -> list[str]:
    """The seller person slots the template has, in fill order."""
    return [s for s in SELLER_SLOTS if s in template]


def _slot_columns(slot: str) -> tuple[list[str], list[str]]:
    """E-mail and phone column names of a seller slot ('Seller Email2', 'Seller2 Phone' ...)."""
    email = "Seller Email" if slot == "Seller" else f"{slot} Email"
    phone = "Seller Phone" if slot == "Seller" else f"{slot} Phone"
    suffixes = ["", "2", "3", "4", "5"]
    return [email + s for s in suffixes], [phone + s for s in suffixes]


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def fill_template(
    matched: DataFrame,
    template: Sequence[str],
    max_sellers: int = 5,
    vendor_label: str = DEFAULT_VENDOR_LABEL,
    scope: Sequence[str] = ("company_id",),
) -> DataFrame:
    """Shape matched address rows as the template: one column per template
    name (snake_case), filled where the build knows a value, '' elsewhere."""
    names = list(template)
    check_template(names)
    slots = seller_slots(names)
    sellers = F.slice(F.col("sellers"), 1, max_sellers)
    values: dict[str, Column] = {
        "External Id": F.col("external_id"),
        "Full Address": F.col("full_address"),
        "Street": F.col("property_street"),
        "City": F.col("property_city"),
        "State": F.col("property_state"),
        "Zip Code": F.coalesce(F.nullif(F.col("property_zip"), F.lit("")), T.extract_zip("full_address")),
        "Status": F.coalesce(F.nullif(F.col("status"), F.lit("")), F.lit(DEFAULT_STATUS)),
        "Campaign": F.coalesce(F.nullif(F.col("campaign"), F.lit("")), F.lit(vendor_label)),
        "Phase": F.coalesce(F.nullif(F.col("phase"), F.lit("")), F.lit(DEFAULT_PHASE)),
    }
    for k, slot in enumerate(slots):
        person = F.get(sellers, k)
        values[slot] = _text(person["name"])
        email_cols, phone_cols = _slot_columns(slot)
        for j, name in enumerate(email_cols):
            values[name] = _text(F.get(person["emails"], j))
        for j, name in enumerate(phone_cols):
            values[name] = _text(F.get(person["phones"], j))
    n_extra = max_sellers - len(slots)
    if n_extra > 0:
        extra = F.transform(F.slice(sellers, len(slots) + 1, n_extra), lambda s: s["name"])
    else:
        extra = F.array().cast("array<string>")
    values["Tags"] = F.when(
        F.size(extra) > 0, F.concat(F.lit(EXTRA_SELLERS_PREFIX), F.array_join(extra, ", "))
    ).otherwise(F.lit(""))
    return matched.select(
        *scope,
        *[values.get(n, F.lit("")).cast("string").alias(T.snake_name(n)) for n in names],
    )


def matched_properties(props: DataFrame, contacts: DataFrame, max_sellers: int = 5) -> DataFrame:
    """Property address groups with their selected sellers (see ``match_properties``)."""
    return match_properties(property_groups(props, max_sellers), contacts, max_sellers)


def matched_from_contacts(
    contacts: DataFrame, max_sellers: int = 5, vendor_label: str = DEFAULT_VENDOR_LABEL,
    scope: Sequence[str] = ("company_id",),
) -> DataFrame:
    """Derived address groups (no property export) with their selected sellers."""
    return match_properties(derived_property_groups(contacts, vendor_label, scope), contacts, max_sellers, scope)


def build_staging(
    props: DataFrame,
    contacts: DataFrame,
    template: Sequence[str],
    max_sellers: int = 5,
    vendor_label: str = DEFAULT_VENDOR_LABEL,
) -> DataFrame:
    """One template-shaped import row per company and cleaned property address."""
    if max_sellers < 1:
        raise ValueError("max_sellers must be at least 1")
    return fill_template(matched_properties(props, contacts, max_sellers), template, max_sellers, vendor_label)


def build_staging_contacts_only(
    contacts: DataFrame,
    template: Sequence[str],
    max_sellers: int = 5,
    vendor_label: str = DEFAULT_VENDOR_LABEL,
    scope: Sequence[str] = ("company_id",),
) -> DataFrame:
    """The build for companies without a property export: the address list is
    derived from the contacts themselves.  ``scope`` names the columns that
    keep builds apart (the company, or company and file for per-upload runs)."""
    if max_sellers < 1:
        raise ValueError("max_sellers must be at least 1")
    return fill_template(
        matched_from_contacts(contacts, max_sellers, vendor_label, scope), template, max_sellers, vendor_label, scope
    )
