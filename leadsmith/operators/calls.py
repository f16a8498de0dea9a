"""Phones to call, with whom to ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.contacts import ADDRESS_COLUMN, normalized_fields


def do_not_call(skiptrace: DataFrame) -> DataFrame:
    """Distinct (company_id, phone) that skip tracing flags as do-not-call."""
    flagged = skiptrace.where(T.truthy_flag("phone_do_not_call"))
    return flagged.select("company_id", T.normalize_phone("phone").alias("phone")).where("phone <> ''").distinct()


def call_list(contacts: DataFrame, skiptrace: DataFrame) -> DataFrame:
    """One row per company and callable phone of its contact lines: the person
    to ask for, likely owners first, then the lower contact id, then file order;
    that person's address; and at how many addresses the phone appears.

    Phones need ten digits that aren't all the same.  Those that the company's
    own skip-trace lines flag as do-not-call are left out."""
    lines = contacts.select("company_id", "file_id", "line_no", T.clean(ADDRESS_COLUMN).alias("full_address"), *normalized_fields(contacts))
    person = F.struct((~F.col("likely_owner")).alias("unlikely"), "sort_id", "file_id", "line_no", "name", "full_address")
    points = lines.select("company_id", "addr_key", person.alias("person"), F.explode("phones").alias("phone"))
    points = points.where(F.col("phone").rlike("^[0-9]{10}$") & ~F.col("phone").rlike(r"^([0-9])\1{9}$"))
    # By address first: a phone on a third of all lines folds in every task and leaves one row per address.
    placed = points.groupBy("company_id", "phone", "addr_key").agg(F.min("person").alias("person"))
    phones = placed.groupBy("company_id", "phone").agg(F.min("person").alias("person"), F.count_if(F.col("addr_key") != "").alias("addresses"))
    return phones.join(do_not_call(skiptrace), ["company_id", "phone"], "left_anti").select(
        "company_id", "phone", "person.name", (~F.col("person.unlikely")).alias("likely_owner"), "person.full_address", "addresses")
