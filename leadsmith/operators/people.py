"""The same person across contact, property and skip-trace lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.clusters import connected_groups
from leadsmith.operators.contacts import ADDRESS_COLUMN, EMAIL_COLUMNS, PHONE_COLUMNS
from leadsmith.operators.properties import SELLER_EMAILS, SELLER_PHONES
from leadsmith.operators.skiptrace import normalize_headers
from leadsmith.storage import stored

# A phone or e-mail found at more places than this is a placeholder or an agency's.
MAX_PLACES = 50


def _person_lines(df: DataFrame, table: str, name: Column, place: Column, phones: Column, emails: Column) -> DataFrame:
    """Lines that name a person, with what can link them to other lines."""
    def tagged(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    points = [tagged("place", F.array(place)), tagged("phone", phones), tagged("email", F.transform(emails, F.lower))]
    name = T.clean(F.regexp_replace(F.lower(name), f"{T.WHITESPACE}+", " "))
    return df.select(
        "company_id", name.alias("name"), F.concat_ws(":", F.lit(table), "file_id", "line_no").alias("line"),
        F.array_distinct(F.filter(F.concat(*points), lambda p: p["value"] != "")).alias("points"),
    ).where(F.col("name") != "")


def _named_lines(contacts: DataFrame, props: DataFrame, skiptrace: DataFrame) -> DataFrame:
    """The lines of ``person_lines`` with all their copies."""
    sk = normalize_headers(skiptrace)
    no_limit = 2**31 - 1
    ten_digits = lambda p: F.when(F.length(p) == 11, F.regexp_replace(p, r"\A1", "")).otherwise(p)
    where = F.concat_ws(" ", *[F.nullif(T.clean_cell(c), F.lit("")) for c in ("input_address", "input_city", "input_state")])
    return _person_lines(
        contacts, "contact", T.joined_name("first_name", "last_name"), T.address_key(T.strip_zip_loose(ADDRESS_COLUMN)),
        T.unique_phones(*PHONE_COLUMNS), T.unique_non_blank(*EMAIL_COLUMNS),
    ).unionByName(_person_lines(
        props, "property", T.clean("seller"), T.address_key(T.strip_zip_loose("full_address")),
        T.unique_phones(*SELLER_PHONES), T.unique_non_blank(*SELLER_EMAILS),
    )).unionByName(_person_lines(
        sk, "skiptrace", T.person_name("first_name", "last_name", "full_name"), T.address_key(where),
        F.transform(T.merge_phones("phone", "all_phones", no_limit), ten_digits), T.merge_emails("email", "all_emails", no_limit),
    ))


def person_lines(contacts: DataFrame, props: DataFrame, skiptrace: DataFrame) -> DataFrame:
    """Every line of the three exports that names a person: ``company_id``,
    ``name`` (lower case, single spaces), ``line`` and ``points``, its place,
    phones and e-mails.  A place is an address without its ZIP."""
    return _named_lines(contacts, props, skiptrace).dropDuplicates(["company_id", "line"])


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """``lines`` without copies, each with a number ``id``.

    Only the keys of the lines are shuffled to find copies, not their text."""
    key = ["company_id", "line"]
    numbered = stored(lines.withColumn("id", F.monotonically_increasing_id()), "person-lines")
    copied = stored(numbered.groupBy(*key).agg(F.min("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copied-lines")
    return numbered.join(copied, _same(numbered, copied, key), "left").where("kept is null or id = kept").select(
        numbered["company_id"], "name", "id", "points")


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all ``columns``, where a missing value equals another."""
    same = F.lit(True)
    for c in columns:
        same = same & left[c].eqNullSafe(right[c])
    return same


def _common_values(lines: DataFrame, max_places: int) -> DataFrame:
    """Phones and e-mails of a company found at more than ``max_places`` places.

    A value on no more lines than that can't be, so only the others' places are
    counted.  Lines are counted by the value's hash: two values with equal hashes
    only give a place count too many."""
    value = ["company_id", "kind", "value"]
    place = F.get(F.filter("points", lambda p: p["kind"] == "place"), F.lit(0))["value"]
    points = lines.select("company_id", place.alias("place"), F.inline("points")).where(
        "kind <> 'place' and place is not null").withColumn("hash", F.xxhash64(*value))
    frequent = stored(points.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_places).select("hash"), "frequent-values")
    places = points.join(frequent, "hash", "left_semi").select(*value, "place").distinct().groupBy(*value).agg(F.count(F.lit(1)).alias("n"))
    return stored(places.where(F.col("n") > max_places).select(*value, F.lit(True).alias("common")), "common-values")


def resolve_people(contacts: DataFrame, props: DataFrame, skiptrace: DataFrame, max_places: int = MAX_PLACES) -> DataFrame:
    """One row per person of a company: all places, phones and e-mails, and the
    number of lines that name the person.

    Lines with equal names belong together when they share a place, a phone or
    an e-mail, also through other lines.  Phones and e-mails found at more than
    ``max_places`` places of the company link nothing.

    Every value leads to the first line with the same name and value, and every line
    goes under the first line that its values lead to.  What is left to connect are
    the lines that one line's values lead to, far fewer than all lines.  Equal names
    and values are told by two 64-bit hashes, so no text is moved to find links."""
    found = _numbered_lines(_named_lines(contacts, props, skiptrace))
    points = found.select("company_id", "name", "id", F.inline("points")).join(
        _common_values(found, max_places), ["company_id", "kind", "value"], "left_anti")
    hashes = [F.xxhash64(F.lit(seed), "company_id", "name", "kind", "value").alias(f"h{seed}") for seed in (1, 2)]
    same_value = Window.partitionBy("h1", "h2").orderBy("id")
    firsts = points.select("id", *hashes).select(F.lit(0).alias("company_id"), F.col("id").alias("u"), F.min("id").over(same_value).alias("v"))
    persons = connected_groups(firsts).select(F.col("u").alias("id"), F.col("root").alias("person"))

    kinds = {"place": "places", "phone": "phones", "email": "emails"}
    of_kind = lambda kind: F.transform(F.filter("points", lambda p: p["kind"] == kind), lambda p: p["value"])
    texts = found.select("id", "company_id", "name", *[of_kind(kind).alias(out) for kind, out in kinds.items()])
    members = texts.join(persons, "id", "left").withColumn("person", F.coalesce("person", "id"))
    # One value a row, so that repeated ones fold on their way to the person.
    longest = F.greatest(F.lit(1), *[F.size(c) for c in kinds.values()])
    cells = members.withColumn("i", F.explode(F.sequence(F.lit(0), longest - 1)))
    return cells.groupBy("person").agg(
        F.first("company_id").alias("company_id"), F.first("name").alias("name"),
        *[F.array_sort(F.collect_set(F.get(c, F.col("i")))).alias(c) for c in kinds.values()],
        F.count(F.when(F.col("i") == 0, 1)).alias("lines"),
    ).drop("person")
