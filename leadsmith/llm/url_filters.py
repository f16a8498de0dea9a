"""Judge web pages by rules, and hosts without a rule by their links.

A rule names a host and the start of a path; it fits the host, its subdomains
and all paths that begin so, and the longest fitting rule decides.  Pages that
rules decide are seeds: trust flows from hosts with allowed pages along links,
and distrust flows from hosts with blocked pages back to the hosts that link
to them, both by personalised PageRank.  A page without a rule is blocked when
its host has gathered more distrust than trust.

Defined results: an address without ``://`` has an empty host and path and fits
no rule; hosts that neither flow reaches are allowed; links inside a host don't
count; repeated pages count as often as they occur.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.storage import stored

DAMPING = 0.85
MAX_STEPS = 100
TOLERANCE = 1e-4
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` ('allow' or 'block') for pages of ``host`` under ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """The index in ``rules`` of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: len(rules[i].host + rules[i].path)):
        r = rules[i]
        fits = (F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, i).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): how many links go from one host to another."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (
        links.where("link like '//%' or link rlike '^(?i)https?://'").select(F.col("host").alias("source"), host_of(link).alias("target"))
        .where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    )


def _flow(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank per kind: edges (kind, source, target, weight),
    seeds (kind, host, seed) -> (kind, host, score).  Each step moves at most
    ``DAMPING`` times as much score as the last, so 61 steps meet the tolerance."""
    score = stored(seeds.select("kind", "host", "seed", F.col("seed").alias("score")), "ranks")
    for _ in range(MAX_STEPS):
        moved = (
            edges.join(score.select("kind", F.col("host").alias("source"), "score"), ["kind", "source"])
            .select("kind", F.col("target").alias("host"), F.lit(0.0).alias("seed"),
                    (F.lit(DAMPING) * F.col("score") * F.col("weight")).alias("score"), F.lit(0.0).alias("last"))
        )
        start = score.select("kind", "host", "seed", (F.lit(1 - DAMPING) * F.col("seed")).alias("score"), F.col("score").alias("last"))
        summed = start.unionByName(moved).groupBy("kind", "host").agg(*(F.sum(c).alias(c) for c in ("seed", "score", "last")))
        summed = stored(summed, "ranks")
        change = summed.agg(F.sum(F.abs(F.col("score") - F.col("last")))).first()[0] or 0.0
        score = summed.drop("last")
        if change < TOLERANCE:
            return score
    raise RuntimeError(f"scores still move by {change} after {MAX_STEPS} steps")


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, host, path, rule (as
    host and path), verdict, and its host's trust and distrust."""
    placed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    placed = placed.withColumn("fit", longest_rule(rules))
    verdicts, names = F.array(*(F.lit(r.verdict) for r in rules)), F.array(*(F.lit(r.host + r.path) for r in rules))
    placed = placed.withColumn("ruled", F.get(verdicts, F.col("fit")))

    links = stored(host_links(placed), "links")
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    back = links.groupBy("target").agg(F.sum("n").alias("all"))
    edges = links.join(out, "source").select(
        F.lit("allow").alias("kind"), "source", "target", (F.col("n") / F.col("all")).alias("weight")
    ).union(links.join(back, "target").select(
        F.lit("block"), F.col("target").alias("source"), F.col("source").alias("target"), F.col("n") / F.col("all")))
    counts = placed.where("ruled is not null").groupBy("host", F.col("ruled").alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = counts.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("seed"))

    hosts = _flow(stored(edges, "edges"), seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0.0)).alias("distrust"))
    by_links = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return placed.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.get(names, F.col("fit")).alias("rule"), F.coalesce("ruled", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
