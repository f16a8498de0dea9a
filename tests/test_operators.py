"""Ranking, slot filling, numbering and ids on small hand-built tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadsmith.operators import contacts as C
from leadsmith.operators.sequence import number_rows, top_rows
from leadsmith.plans import staging

CONTACT_SCHEMA = (
    "file_id long, line_no long, company_id string, contact_id string, associated_property_address_full string, "
    "first_name string, last_name string, contact_flags string, email_address_1 string, phone_1 string"
)
PROPERTY_SCHEMA = "file_id long, line_no long, company_id string, external_id string, full_address string, seller string"
MINIMAL = ["External Id", "Full Address", "Property Street", "Property City", "Property State", "Property ZIP",
           "Status", "Campaign", "Phase", "Seller", "Seller2", "Seller3", "Tags"]


def test_rank_keeps_best_line_per_name_without_merging(spark):
    # Made-up people at one address: (id 1, Al, no phone), (id 9, Bo, owner), (id 5, Cy, phone), (id 3, BO, phone).
    rows = [
        (1, 2, "co", "1", "12 Oak St", "Al", None, None, None, None),
        (1, 3, "co", "9", "12 Oak St", "Bo", None, "Likely Owner", None, None),
        (1, 4, "co", "5", "12 oak st.", "Cy", None, None, None, "5550001111"),
        (1, 5, "co", "3", "12 OAK ST", "BO", None, None, None, "5550002222"),
        (1, 5, "co", "3", "12 OAK ST", "BO", None, None, None, "5550002222"),
    ]
    df = spark.createDataFrame(rows, CONTACT_SCHEMA)
    got = [(r.rank, r.name, r.phones) for r in C.rank_contacts(df).orderBy("rank").collect()]
    assert got == [(1, "Bo", []), (2, "Cy", ["5550001111"]), (3, "Al", [])]


def test_build_fills_slots_and_overflow_tags(spark):
    # Made-up contacts A..F at one address, a second spelling of it, and an address with no contact.
    people = "ABCDEF"
    contacts = spark.createDataFrame(
        [(1, i + 2, "co", str(i), "5 Elm Ave, Town, MO 12345", n, "Smith", None, f"{n}@x.org", None)
         for i, n in enumerate(people)], CONTACT_SCHEMA)
    props = spark.createDataFrame([
        (2, 2, "co", "E1", "5 Elm Ave, Town, MO 12345", "Owner One"),
        (2, 3, "co", "E2", " 5 ELM AVE Town MO 12345 ", "Owner Two"),
        (2, 4, "co", None, "9 Pine Rd", None),
        (2, 5, "co", None, "9 Pine Rd", " "),
        (2, 6, "co", None, ",,,", "Pat"),
    ], PROPERTY_SCHEMA)
    out = {r.full_address: r for r in staging.build_staging(props, contacts, MINIMAL, 5).collect()}
    assert set(out) == {"5 Elm Ave, Town, MO 12345", "5 ELM AVE Town MO 12345", "9 Pine Rd", ",,,"}
    a = out["5 Elm Ave, Town, MO 12345"]
    assert (a.seller, a.seller2, a.seller3, a.tags) == ("A Smith", "B Smith", "C Smith", "extra_sellers:D Smith, E Smith")
    assert out["5 ELM AVE Town MO 12345"].seller == "A Smith"
    assert (out["9 Pine Rd"].seller, out["9 Pine Rd"].seller2, out["9 Pine Rd"].status) == ("Unknown", "", "New")
    assert out[",,,"].seller == "Pat"


def _brute_ranks(rows):
    by_group = {}
    for g, o, i in rows:
        by_group.setdefault(g, []).append((o, i))
    return {(g, i): k + 1 for g, v in by_group.items() for k, (o, i) in enumerate(sorted(v))}


def test_number_rows_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(f"g{rnd.randint(0, 40)}", rnd.randint(0, 9), 3000 + i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, o int, i long").repartition(7)
    got = {(r.g, r.i): r.rank for r in number_rows(df, ["g"], ["o", "i"]).collect()}
    assert got == _brute_ranks(rows)


def test_top_rows_keeps_first_n(spark):
    df = spark.createDataFrame([("a", i) for i in range(20)] + [("b", 1)], "g string, v int")
    got = sorted((r.g, r.v, r.rn) for r in top_rows(df, ["g"], [F.col("v").desc()], 3).collect())
    assert got == [("a", 17, 3), ("a", 18, 2), ("a", 19, 1), ("b", 1, 1)]
