"""Connected components by alternating large-star and small-star.

Each step re-hangs the neighbours of every node on the smallest node among
them, with one aggregation and one join, so no task ever holds a node's whole
neighbourhood.  The edge list shrinks to one star per component in a number of
rounds that grows with the logarithm of the component's size (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.storage import stored

MAX_ROUNDS = 100


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of u on the smallest of u and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang u and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v; 64-bit ids) that is not
    the smallest of its component; root is that smallest node."""
    current = stored(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    seen = _digest(current)
    for _ in range(MAX_ROUNDS):
        current = stored(_small_star(_large_star(current)), "edges")
        now = _digest(current)
        if now == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
