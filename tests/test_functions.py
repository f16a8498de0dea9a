"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators import shaping


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("out")).first().out


@pytest.mark.parametrize("raw,want", [
    ("5551112222.0", "5551112222"), ("1 (555) 111-2222", "5551112222"), ("+1 555 111 2222", "5551112222"),
    ("  (312) 555-0147 ", "3125550147"), ("none", ""), (None, ""), ("0000000000", "0000000000"),
    ("15551112222.5", "155511122225"), ("\uff12\uff15\uff15", ""),
])
def test_normalize_phone(spark, raw, want):
    assert one(spark, T.normalize_phone, raw) == want


def test_normalize_phone_from_double(spark):
    assert one(spark, lambda c: T.normalize_phone(F.col(c).cast("decimal(38,0)")), 5551112222.0, "v double") == "5551112222"


@pytest.mark.parametrize("raw,want", [
    ("  a b  ", "a b"), ("\u00a0\tx\r\n", "x"), (None, ""), ("\u3000y ", "y"), ("\u200bz", "\u200bz"),
])
def test_clean_strips_unicode_whitespace(spark, raw, want):
    assert one(spark, T.clean, raw) == want
    assert want == ("" if raw is None else raw.strip())


@pytest.mark.parametrize("raw,want", [
    ("12 Oak St., Fairview,  MO 64127", "12 oak st fairview mo 64127"),
    ("--", ""), ("\u00a012  OAK st\t", "12 oak st"), (None, ""),
])
def test_address_key(spark, raw, want):
    assert one(spark, T.address_key, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("12 Oak St, Fairview, MO 64127-0001", ("12 Oak St", "Fairview", "MO", "64127")),
    ("12 Oak St Fairview MO 64127", ("", "", "MO", "64127")),
    ("12 Oak", ("", "", "", "")),
    ("A,,B, , C D", ("A", "B", "C", "")),
    ("x 1234567", ("", "", "", "34567")),
])
def test_parse_address(spark, raw, want):
    got = one(spark, T.parse_address, raw)
    assert (got.street, got.city, got.state, got.zip) == want


def test_unique_non_blank_keeps_first_spelling(spark):
    df = spark.createDataFrame([("A@x.org", " ", "a@X.org", "b@x.org")], "a string, b string, c string, d string")
    assert df.select(T.unique_non_blank("a", "b", "c", "d").alias("o")).first().o == ["A@x.org", "b@x.org"]


@pytest.mark.parametrize("raw,want", [("64127.0", "64127"), ("v1.0", "v1.0"), ("1-2.0", "1-2"), (" 7.0 ", "7")])
def test_clean_cell(spark, raw, want):
    assert one(spark, T.clean_cell, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("1 Oak St", "1 oak st town"),
    ("1  Oak   St", "1 oak st town"),
    ("1\tOak\u00a0\u2003St", "1 oak st town"),
    ("1 Öak St", "1 öak st town"),
    ("12.0", "12 town"),
])
def test_composite_address_key_has_single_spaces(spark, raw, want):
    assert one(spark, lambda c: T.composite_address_key(c, F.lit("Town")), raw) == want


def test_merge_phones_of_untidy_lists(spark):
    df = spark.createDataFrame([("555-1", " ; (555) 2;n/a;;5551; 555.3 ")], "p string, a string")
    assert df.select(T.merge_phones("p", "a").alias("o")).first().o == ["5551", "5552", "5553"]


def test_merge_phones_primary_without_digits_keeps_its_slot(spark):
    df = spark.createDataFrame([("none", "555-1; ;5551;+1 2")], "p string, a string")
    assert df.select(T.merge_phones("p", "a").alias("o")).first().o == ["", "5551", "12"]


def test_merge_emails_is_case_sensitive(spark):
    df = spark.createDataFrame([("a@x.org", "a@x.org;A@X.ORG; ;b@y.org")], "p string, a string")
    assert df.select(T.merge_emails("p", "a").alias("o")).first().o == ["a@x.org", "A@X.ORG", "b@y.org"]


@pytest.mark.parametrize("raw,want", [
    ("True", True), ("true", True), ("1.0", True), ("1", True), ("False", False), ("0.0", False),
    (None, False), ("", False), (" TRUE ", True), ("yes", False),
])
def test_truthy_flag(spark, raw, want):
    assert one(spark, T.truthy_flag, raw) is want


@pytest.mark.parametrize("raw,want", [
    ("Lake City FL - Leads (1).csv", "lake-city-fl-leads"), ("Some Weird__Name 2026.csv", "some-weird-name"),
    ("2026 01.csv", "export"), ("a b c d e f g h.xlsx", "a-b-c-d-e-f"), ("", "export"),
])
def test_source_label(spark, raw, want):
    assert one(spark, T.source_label, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("7 Made Up Rd Sampleton OH 43999", "7 Made Up Rd Sampleton OH"),
    ("7 Made Up Rd, Sampleton, OH 43999-0001", "7 Made Up Rd, Sampleton, OH"),
    ("12345", "12345"),
])
def test_strip_zip_from_address(spark, raw, want):
    assert one(spark, T.strip_zip_from_address, raw) == want


@pytest.mark.parametrize("raw,want", [("  7754884.0", 7754884), ("x", 0), (None, 0), ("-3.9", -3), ("12.7", 12)])
def test_contact_sort_id(spark, raw, want):
    assert one(spark, T.contact_sort_id, raw) == want


def test_likely_owner_matches_unlikely_owner(spark):
    assert one(spark, T.is_likely_owner, "Unlikely Owner") is True
    assert one(spark, T.is_likely_owner, None) is False


def test_conform_to_template(spark):
    df = spark.createDataFrame([("b1", "a1")], "B string, A string")
    assert [tuple(r) for r in shaping.conform_to_template(df, ["A", "B", "C"]).collect()] == [("a1", "b1", "")]
    df = spark.createDataFrame([("a", "x")], "A string, EXTRA string")
    assert shaping.conform_to_template(df, ["A"]).columns == ["A"]
    assert shaping.conform_to_template(df, ["A"], drop_extra=False).columns == ["A", "EXTRA"]


def test_normalize_phone_columns(spark):
    df = spark.createDataFrame([("5551112222.0", "1-555-111-2222", "x.0")], "`Seller Phone` string, `Seller2 Phone3` string, Notes string")
    assert tuple(shaping.normalize_phone_columns(df).first()) == ("5551112222", "5551112222", "x.0")


def test_template_generator_conforms_result(spark):
    @shaping.template_generator("first_two", ["Full Address", "Seller", "Tags"])
    def first_two(df, template_columns):
        return df.select(F.col("a").alias("Full Address"), F.col("b").alias("Seller"), F.lit(1).alias("junk"))

    out = spark.createDataFrame([("x", "y")], "a string, b string").transform(first_two)
    assert out.columns == ["Full Address", "Seller", "Tags"]
    assert tuple(out.first()) == ("x", "y", "")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_timestamp_reads_utc_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        vals = ["2025-01-12T04:10:00Z", "2025-01-12 04:10:00", "2025-01-12T04:10:00+00:00", "2025-01-12",
                "2025-01-12T06:10:00+02:00", "not-a-date", "", None]
        df = spark.createDataFrame([(v,) for v in vals], "v string")
        as_of = F.lit("2027-01-01 00:00:00Z").cast("timestamp")
        got = [r.e for r in df.select(F.unix_timestamp(T.parse_timestamp("v", as_of)).alias("e")).collect()]
        assert got == [1736655000, 1736655000, 1736655000, 1736640000, 1736655000, 1798761600, 1798761600, 1798761600]
        day = df.select(T.utc_date(T.parse_timestamp("v", as_of)).alias("d")).first().d
        assert str(day) == "2025-01-12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
