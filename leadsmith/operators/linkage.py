"""Linking property addresses to the contacts at the same address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.contacts import selected_sellers
from leadsmith.operators.skiptrace import named_persons


def match_properties(
    groups: DataFrame, contacts: DataFrame, max_sellers: int = 5, scope: Sequence[str] = ("company_id",)
) -> DataFrame:
    """Attach the selected sellers to each property address group.

    ``groups`` has one row per (company_id, full_address) with
    ``own_sellers`` (see ``property_groups``).  The address key of the full
    address is matched with the same company's contact keys; a blank key
    matches nothing.  Addresses with contacts take their ranked contacts
    (``source`` 'contacts'), the others their own sellers ('property'); the
    two lists are never mixed.

    The contact side is reduced to one row per address key (at most
    ``max_sellers`` sellers) before the join, so the join moves one row per
    address on each side.
    """
    sellers = selected_sellers(contacts, max_sellers, scope)
    keyed = groups.withColumn("addr_key", T.address_key("full_address"))
    joined = keyed.join(sellers, [*scope, "addr_key"], "left")
    return joined.select(
        *[c for c in keyed.columns if c != "own_sellers"],
        F.when(F.col("sellers").isNotNull(), F.lit("contacts")).otherwise(F.lit("property")).alias("source"),
        F.coalesce("sellers", "own_sellers").alias("sellers"),
    )


def match_contacts(matched: DataFrame) -> DataFrame:
    """Per property address: its key, where its sellers came from, and their names."""
    return matched.select(
        "company_id",
        "full_address",
        "addr_key",
        "source",
        F.size("sellers").cast("int").alias("seller_count"),
        F.transform("sellers", lambda s: s["name"]).alias("seller_names"),
    )


def _distinct_points(sellers: Column, field: str, ignore_case: bool = False) -> Column:
    """All non-blank values of a field over the sellers, in order, the first spelling of each."""
    values = F.filter(F.flatten(F.transform(sellers, lambda s: s[field])), lambda v: v != "")
    compared = F.transform(values, F.lower) if ignore_case else values
    return F.filter(values, lambda v, i: F.array_position(compared, F.lower(v) if ignore_case else v) == i + 1)


def skiptrace_backfill(matched: DataFrame, skiptrace: DataFrame, max_sellers: int = 5) -> DataFrame:
    """Sellers of every property address from the best source that has any: its
    contacts, else the persons that skip tracing found there, else the sellers
    on its own rows.  Sources are never mixed.

    ``matched`` has one row per address (see ``match_properties``).  Skip-trace
    addresses carry no ZIP, so it is left out of the comparison."""
    key = T.address_key(T.strip_zip_loose("full_address"))
    wanted = F.when(F.col("source") == "property", F.nullif(key, F.lit("")))
    persons = named_persons(skiptrace, max_sellers).withColumnRenamed("addr_key", "_key")
    joined = matched.drop("addr_key").withColumn("_key", wanted).join(persons, ["company_id", "_key"], "left")
    found = F.col("persons").isNotNull()
    names, phones, emails = (
        F.when(found, of(F.col("persons"))).otherwise(of(F.col("sellers")))
        for of in (lambda s: F.transform(s, lambda x: x["name"]), lambda s: _distinct_points(s, "phones"), lambda s: _distinct_points(s, "emails", True)))
    return joined.select(
        "company_id", "full_address", F.when(found, "skiptrace").otherwise(F.col("source")).alias("source"),
        names.alias("seller_names"), phones.alias("seller_phones"), emails.alias("seller_emails"))


def match_outcome(matched: DataFrame) -> DataFrame:
    """Per property address (see ``match_properties``) what the import row shows:
    ``matched``, whether the address has contacts, and the names of its first
    three sellers, '' where there are fewer."""
    names = [F.coalesce(F.get("sellers", F.lit(i))["name"], F.lit("")).alias(c) for i, c in enumerate(("seller", "seller2", "seller3"))]
    return matched.select("company_id", "full_address", "addr_key", (F.col("source") == "contacts").alias("matched"), *names)


def matched_addresses(matched: DataFrame) -> DataFrame:
    """Property addresses at which the company has contacts."""
    return match_outcome(matched).where("matched").select("company_id", "full_address", "addr_key")


def unmatched_addresses(matched: DataFrame) -> DataFrame:
    """Property addresses without contacts (blank keys included), with the
    seller that the import row falls back to."""
    return match_outcome(matched).where("not matched").select("company_id", "full_address", "addr_key", "seller")
