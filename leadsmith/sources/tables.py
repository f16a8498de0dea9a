"""Reading the lead tables of a data folder.

Each export table (contacts, property rows, skip-trace rows) has one row per
exported line, identified by ``(file_id, line_no)``; a line that was
ingested twice appears as an exact copy.  ``lines`` removes such copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ("file_id", "line_no")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines(df: DataFrame) -> DataFrame:
    """One row per exported line: copies of a line (equal in every column,
    hence in ``(file_id, line_no)``) are folded.

    Keyed on the line key with a limit-1 window: Spark keeps one row per
    line in each task before the shuffle (so a line copied many times costs
    no more than one), and inputs already hash-partitioned on the line key
    need no shuffle at all.  Tables without a line key fall
    back to a whole-row ``distinct``.
    """
    if not all(c in df.columns for c in LINE_KEY):
        return df.distinct()
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col(LINE_KEY[0]))
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
