"""Contact addresses that a property address without contacts probably means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.contacts import ADDRESS_COLUMN, selected_sellers
from leadsmith.sources.tables import lines

FINAL_ZIP = r" ([0-9]{5})( [0-9]{4})?\z"


def _parts(keys: DataFrame) -> DataFrame:
    """An address key's ``place`` (without ZIP), ``zip`` and ``numbers``, the
    words of the place that hold a digit."""
    place = F.regexp_replace("addr_key", FINAL_ZIP, "")
    numbers = F.filter(F.split(place, " "), lambda w: w.rlike("[0-9]"))
    return keys.select("*", place.alias("place"), F.regexp_extract("addr_key", FINAL_ZIP, 1).alias("zip"),
                       F.array_join(numbers, " ").alias("numbers"))


def _piece(length: Column, i: Column, pieces: int) -> tuple[Column, Column]:
    """Start and width of piece ``i`` of a text of ``length`` cut into ``pieces``."""
    start = F.floor(i * length / pieces).cast("int")
    return start, F.floor((i + 1) * length / pieces).cast("int") - start


def suggest_address_matches(matched: DataFrame, contacts: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each property address without contacts (see ``match_properties``) the
    company's most similar contact address: ZIP equal or missing on one side,
    the same numbers, and a place at most ``max_distance`` typing errors away.

    A text with at most d errors keeps one of d + 1 pieces unchanged, moved by at
    most d characters.  Contact places are cut into such pieces and property
    places look them up, so only addresses that share a piece are compared."""
    pieces = max_distance + 1
    wanted = matched.where((F.col("source") == "property") & (F.col("addr_key") != "")).select("company_id", "full_address", "addr_key")
    known = lines(contacts).select("company_id", T.address_key(ADDRESS_COLUMN).alias("addr_key")).where("addr_key <> ''").groupBy(
        "company_id", "addr_key").agg(F.count(F.lit(1)).alias("contact_lines"))
    every_piece = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("i")
    around = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    start, width = _piece(F.col("length"), F.col("i"), pieces)
    offered = _parts(known).select(
        "company_id", "numbers", F.length("place").alias("length"), every_piece, F.col("addr_key").alias("suggested_key"),
        F.col("place").alias("_place"), F.col("zip").alias("_zip"), "contact_lines",
    ).withColumn("piece", F.substring("_place", start + 1, width))

    lengths = F.explode(F.filter(F.transform(around, lambda d: F.length("place") + d), lambda n: n >= 0)).alias("length")
    probes = _parts(wanted.select("company_id", "addr_key").distinct()).select("*", lengths).select("*", every_piece).select(
        "*", F.explode(around).alias("shift"))
    at = start + F.col("shift")
    probes = probes.where((at >= 0) & (at + width <= F.length("place"))).withColumn(
        "piece", F.substring("place", at + 1, width)).drop("shift").distinct()

    distance = F.levenshtein("place", "_place", max_distance)
    same_zip = (F.col("zip") == F.col("_zip")) | (F.col("zip") == "") | (F.col("_zip") == "")
    pairs = probes.join(offered, ["company_id", "numbers", "length", "i", "piece"]).withColumn("distance", distance).where(
        same_zip & (F.col("distance") >= 0)).select("company_id", "addr_key", "suggested_key", "distance", "contact_lines").distinct()
    best = F.min(F.struct("distance", (-F.col("contact_lines")).alias("less"), "suggested_key")).alias("best")
    found = pairs.groupBy("company_id", "addr_key").agg(F.count(F.lit(1)).alias("candidates"), best).select(
        "company_id", "addr_key", "candidates", F.col("best.suggested_key"), F.col("best.distance"), (-F.col("best.less")).alias("contact_lines"))
    sellers = selected_sellers(contacts, 1).select(
        "company_id", F.col("addr_key").alias("suggested_key"), F.get("sellers", F.lit(0))["name"].alias("seller"))
    return wanted.join(found.join(sellers, ["company_id", "suggested_key"], "left"), ["company_id", "addr_key"], "left").select(
        "company_id", "full_address", "addr_key", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        "suggested_key", "distance", "contact_lines", "seller")
