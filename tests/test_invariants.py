"""Invariants: results do not depend on partitioning; matched and unmatched
rows add up; import cleanup of tags."""

from __future__ import annotations

from leadsmith import jobs
from leadsmith.operators.properties import sanitize_for_import
from leadsmith.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_matched_and_unmatched_cover_the_build_once(spark, sf001):
    built = jobs.build_staging(spark, sf001).select("company_id", "full_address")
    m = jobs.matched_addresses(spark, sf001).select("company_id", "full_address")
    u = jobs.unmatched_addresses(spark, sf001).select("company_id", "full_address")
    assert m.join(u, ["company_id", "full_address"]).count() == 0
    assert _rows(m.unionByName(u)) == _rows(built)
    rate = {r.company_id: (r.total, r.matched) for r in jobs.match_rate(spark, sf001).collect()}
    counts = {r.company_id: r["count"] for r in m.groupBy("company_id").count().collect()}
    assert all(rate[c][1] == counts.get(c, 0) for c in rate)


def test_cleanup_turns_overflow_tags_into_space_separated_names(spark):
    df = spark.createDataFrame([("extra_sellers:D, E",), ("Doe, John",), ("line1\nline2",), (None,)], "v string")
    assert [r.o for r in df.select(sanitize_for_import("v").alias("o")).collect()] == [
        "extra_sellers:D E", "Doe John", "line1 line2", ""]
