"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadsmith.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.  A single-machine session
    without that setting gets a temporary folder; a cluster must name one."""
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="leadsmith-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once and read back: later steps reuse its rows, and a
    lost executor costs none of the work before it."""
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the rows of each value of ``columns`` in one task, in several
    only when they are many.  A table written in parts by these columns then has few
    files a part; without it, every task opens a file for every part."""
    return df.hint("rebalance", *columns)


def replace_parts(df: DataFrame, path: str, column: str, few_rows: bool = False) -> None:
    """Write ``df`` under ``path`` with one part per value of ``column``; parts of
    other values stay as they are.

    ``few_rows``: each value has few rows.  Their files take more time than their
    bytes, so they are dealt out to all tasks however small the table is."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, column) if few_rows else gathered(df, column)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
