"""A bounded, repeatable sample of labelled documents to fit models on."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Sample(NamedTuple):
    """``rows`` (doc_id, text, label), and how many labelled documents each
    label has in all: {0: n, 1: n}."""

    rows: DataFrame
    totals: dict[int, int]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> Sample:
    """At most ``per_label`` documents of each label, picked by a hash of their
    ids.  Documents with contradicting or missing labels are left out."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    )
    totals = {0: 0, 1: 0} | {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    some = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_label) for k in (0, 1)]
    picked = F.broadcast(some[0].union(some[1]))  # at most 2 * per_label rows
    return Sample(docs.select("doc_id", "text").where("text is not null").join(picked, "doc_id"), totals)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; null ids are fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))
