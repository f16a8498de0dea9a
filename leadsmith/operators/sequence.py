"""Row numbering within groups that stays balanced when one group is huge.

A plain ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task.  When one address, company or phone holds a large share
of all rows that task holds it too.  Two tools avoid it:

* ``top_rows`` keeps only the first ``n`` rows of each group.  Spark plans the
  ``row_number() <= n`` filter as a partial window-group limit that runs
  before the shuffle, so at most ``n`` rows per group and map task move.
* ``number_rows`` gives every row its exact 1-based position in its group.
  Rows are range-partitioned on (group, order), so a big group spans many
  tasks; each task numbers its slice locally and adds the rows of the same
  group that sit in earlier tasks.  The rows are stored with the number of
  their range, so positions never depend on where or how often they are read.
  Only the first group of a range
  partition can continue from earlier partitions, so the carry table has at
  most one row per partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.storage import stored

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnLike],
    n: int,
    out: str = "rn",
) -> DataFrame:
    """First ``n`` rows of each group in ``order_cols`` order, numbered 1..n in ``out``."""
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnLike],
    out: str = "rank",
) -> DataFrame:
    """Add ``out`` (bigint): the exact 1-based position of each row within its group.

    ``order_cols`` must order the rows of a group totally (end with a unique
    tie-breaker), otherwise positions of tied rows are arbitrary.
    """
    order = _cols(order_cols)
    ranged = df.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group_cols], *order)
    tagged = stored(ranged.withColumn("_part", F.spark_partition_id()), "ranges")

    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order)
    local = tagged.withColumn("_local", F.row_number().over(local_w))

    sizes = tagged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # At most one row per range partition: only a partition's first group can
    # have rows in earlier partitions.
    carry = (
        sizes.withColumn("_offset", F.sum("_n").over(before))
        .where(F.col("_offset") > 0)
        .select("_part", *group_cols, "_offset")
    )
    cond = [local["_part"] == carry["_part"]] + [
        local[g].eqNullSafe(carry[g]) for g in group_cols
    ]
    joined = local.join(F.broadcast(carry), cond, "left")
    return joined.select(
        *[local[c] for c in df.columns],
        (local["_local"] + F.coalesce(carry["_offset"], F.lit(0))).cast("long").alias(out),
    )
