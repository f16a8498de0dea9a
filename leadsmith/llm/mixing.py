"""Mix documents of several sources to target weights, in column expressions only.

Sources share a budget of words by weight; none gives more than ``max_epochs``
times its own words, and what it can't give is shared again by weight.  Each
document gets a random key from a hash.  A source's documents are taken in key
order until its budget is spent, over and over if the budget exceeds one pass.

Keys are even, so their upper bits cut every source into equal ranges.  Sums
per range locate the range where a source's budget ends; only documents of
that range need an order of their own.  No source is sorted in one task,
whatever share of the rows it holds.

Defined results: a missing text has no words and is taken 0 times; documents
without a source form a source of their own, the last; rows equal in id and
text share a key, and where the budget ends at such a key its rows share what
is left in equal parts, rounded down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from leadsmith.llm.columns import apart
from leadsmith.llm.fingerprints import WORD
from leadsmith.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE, MAX_EPOCHS = 1.5, 2
_RANGE_BITS = 12


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that the mix is made from."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "mix_source": F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name")),
        "mix_key": F.xxhash64("doc_id", "text"),
    }).withColumn("mix_range", F.shiftrightunsigned("mix_key", 64 - _RANGE_BITS))


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_epochs: float) -> DataFrame:
    """``sources`` (mix_source, source_size) with ``target``.  Sources that reach
    their limit do so in ascending order of limit over weight; the highest level
    (words per unit of weight) over all prefixes of that order is the final one."""
    by_name = W.orderBy("mix_source")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    limits = sources.withColumns({"weight": weight, "most": F.col("source_size") * float(max_epochs)})
    by_limit = W.orderBy(F.col("most") / F.col("weight"), "mix_source")
    everything = by_limit.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    given = F.coalesce(F.sum("most").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - given) / open_weight
    return limits.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "mix_source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def mix(
    rows: DataFrame, counted: DataFrame | None = None,
    weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """``rows`` of ``sized`` with source_size, target (of its source) and taken
    (words of the row in the mix, repeats counted).  ``counted``: the same rows
    without further columns, if stored apart."""
    counted = rows if counted is None else counted
    ranges = counted.groupBy("mix_source", "mix_range").agg(F.sum("size").alias("words"))
    targets = source_targets(
        ranges.groupBy("mix_source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size"))

    before = F.coalesce(F.sum("words").over(
        W.partitionBy("mix_source").orderBy("mix_range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    last = (
        ranges.withColumn("before", before).join(targets.select("mix_source", "rest"), "mix_source")
        .where("before < rest and rest <= before + words")
        .select("mix_source", F.col("mix_range").alias("last_range"), (F.col("rest") - F.col("before")).alias("left"))
    )
    keys = counted.join(last, "mix_source").where("mix_range = last_range").groupBy("mix_source", "mix_key", "left").agg(
        F.sum("size").alias("key_words"))
    spent = F.coalesce(F.sum("key_words").over(
        W.partitionBy("mix_source").orderBy("mix_key").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    keys = keys.select(
        "mix_source", "mix_key", "key_words",
        F.greatest(F.lit(0), F.least("key_words", F.col("left") - spent)).alias("key_taken"))

    extra = (
        F.when(F.col("mix_range") < F.col("last_range"), F.col("size"))
        .when((F.col("mix_range") > F.col("last_range")) | F.col("last_range").isNull() | F.col("key_taken").isNull(), 0)
        .when(F.col("key_words") == F.col("size"), F.col("key_taken"))
        .otherwise(F.floor(F.col("key_taken") * (F.col("size") / F.col("key_words"))))
    )
    plan = targets.join(last.drop("left"), "mix_source", "left").select(
        "mix_source", "source_size", "target", "passes", "last_range")
    return (
        rows.join(plan, "mix_source").join(keys, ["mix_source", "mix_key"], "left")
        .withColumn("taken", (F.col("passes") * F.col("size") + extra).cast("bigint"))
        .drop("mix_source", "mix_key", "mix_range", "passes", "last_range", "key_words", "key_taken")
    )


def repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the default mix takes it.  Documents
    stay whole: one that the budget's end cuts counts as taken once more."""
    return apart(docs, _repeated)


def _repeated(docs: DataFrame) -> DataFrame:
    taken = mix(sized(docs), stored(sized(docs).select("size", "mix_source", "mix_key", "mix_range"), "sizes"))
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return taken.withColumn("copies", copies).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
