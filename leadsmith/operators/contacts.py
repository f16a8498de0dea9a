"""Contact lines: normalization, contact points and survivorship ranking.

A contact line links one person to one property address.  These operators
turn raw export lines into comparable values (address key, phones,
e-mails), unpivot the phone and e-mail columns, and rank the people at
each address so that the best contacts fill the import's seller slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.sequence import number_rows, top_rows
from leadsmith.sources.tables import lines

EMAIL_COLUMNS = ("email_address_1", "email_address_2", "email_address_3")
PHONE_COLUMNS = ("phone_1", "phone_2", "phone_3")
ADDRESS_COLUMN = "associated_property_address_full"

# Survivorship order at one address: likely owners first, then people with a
# phone or e-mail, then the lower numeric contact id, then file order.
def rank_order() -> list[Column]:
    return [
        F.col("likely_owner").desc(),
        F.col("reachable").desc(),
        F.col("sort_id").asc(),
        F.col("file_id").asc(),
        F.col("line_no").asc(),
    ]


def _present(df: DataFrame, name: str) -> Column:
    """The column when the table has it, else a null string (absent optional column)."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def normalized_fields(df: DataFrame) -> list[Column]:
    """The normalized columns of a contact line, as expressions over ``df``."""
    emails = T.unique_non_blank(*[_present(df, c) for c in EMAIL_COLUMNS])
    phones = T.unique_phones(*[_present(df, c) for c in PHONE_COLUMNS])
    return [
        T.address_key(_present(df, ADDRESS_COLUMN)).alias("addr_key"),
        T.extract_zip(_present(df, ADDRESS_COLUMN)).alias("zip"),
        T.contact_name(
            _present(df, "first_name"), _present(df, "last_name"), _present(df, "contact_id")
        ).alias("name"),
        T.contact_sort_id(_present(df, "contact_id")).alias("sort_id"),
        T.is_likely_owner(_present(df, "contact_flags")).alias("likely_owner"),
        emails.alias("emails"),
        phones.alias("phones"),
        ((F.size(phones) > 0) | (F.size(emails) > 0)).alias("reachable"),
    ]


def normalize_contacts(contacts: DataFrame) -> DataFrame:
    """One row per distinct contact line with its normalized fields."""
    df = lines(contacts)
    return df.select("file_id", "line_no", "company_id", *normalized_fields(df))


def contact_points_long(contacts: DataFrame, kinds: Sequence[str] = ("phone", "email")) -> DataFrame:
    """One row per non-blank phone or e-mail cell of each distinct contact line;
    ``kinds`` leaves out the others before they are normalized.

    Phones are normalized digits, e-mails cleaned and lower-cased.  Repeats
    are kept, so a line listing one number twice gives two rows.
    """
    df = lines(contacts)
    cells = {"phone": [
        F.struct(F.lit("phone").alias("kind"), F.lit(i + 1).alias("position"),
                 T.normalize_phone(_present(df, c)).alias("value"))
        for i, c in enumerate(PHONE_COLUMNS)
    ], "email": [
        F.struct(F.lit("email").alias("kind"), F.lit(i + 1).alias("position"),
                 T.normalize_email(_present(df, c)).alias("value"))
        for i, c in enumerate(EMAIL_COLUMNS)
    ]}
    return (
        df.select(
            "file_id",
            "line_no",
            "company_id",
            F.array(*[cell for kind in kinds for cell in cells[kind]]).alias("cells"),
            T.address_key(_present(df, ADDRESS_COLUMN)).alias("addr_key"),
            T.joined_name(_present(df, "first_name"), _present(df, "last_name")).alias("name"),
        )
        # Unpivoted last: key and name are worked out once a line, not once a cell.
        .select("file_id", "line_no", "company_id", "addr_key", "name", F.inline("cells"))
        .where(F.col("value") != "")
        .select("file_id", "line_no", "company_id", "kind",
                F.col("position").cast("int").alias("position"), "value", "addr_key", "name")
    )


def best_line_per_name(contacts: DataFrame, scope: Sequence[str] = ("company_id",)) -> DataFrame:
    """The best-ranked line of each (company, address key, lower-cased name).

    Lines with a blank key are dropped: they match no property.  Copies of a
    line fall into the same group, so no separate de-duplication pass is
    needed; the window's partial limit keeps one row per group and map task
    before the shuffle.
    """
    extra = [c for c in scope if c not in ("file_id", "line_no", "company_id")]
    df = contacts.select("file_id", "line_no", "company_id", *extra, *normalized_fields(contacts))
    df = df.where(F.col("addr_key") != "").withColumn("name_key", F.lower("name"))
    return top_rows(df, [*scope, "addr_key", "name_key"], rank_order(), 1, out="_best")


def rank_contacts(contacts: DataFrame) -> DataFrame:
    """Every surviving contact at each address with its rank (1 = best).

    One line per lower-cased name survives (the best-ranked); the others
    are dropped together with their phones and e-mails.  The ranking is
    exact and does not put a large address into a single task.
    """
    best = best_line_per_name(contacts)
    ranked = number_rows(best, ["company_id", "addr_key"], rank_order(), out="rank")
    return ranked.select(
        "company_id", "addr_key", F.col("rank").cast("int").alias("rank"), "name", "emails", "phones", "likely_owner",
        "file_id", "line_no",
    )


def selected_sellers(
    contacts: DataFrame, max_sellers: int = 5, scope: Sequence[str] = ("company_id",)
) -> DataFrame:
    """The first ``max_sellers`` survivors per address, as one row per address:
    ``sellers`` is an array of struct(rank, name, emails, phones, likely_owner)
    in rank order."""
    best = best_line_per_name(contacts, scope)
    top = top_rows(best, [*scope, "addr_key"], rank_order(), max_sellers, out="rank")
    return top.groupBy(*scope, "addr_key").agg(
        F.array_sort(
            F.collect_list(F.struct("rank", "name", "emails", "phones", "likely_owner"))
        ).alias("sellers")
    )
