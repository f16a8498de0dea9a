"""Spark session settings the library relies on, and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: timestamps are UTC, AQE re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(app_name: str = "leadsmith", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and trial runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder: the context's, else the
    session's ``spark.checkpoint.dir`` (then registered with the context);
    None when neither is set."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no context; DataFrame.checkpoint uses
        # the server's setting.
        return spark.conf.get("spark.checkpoint.dir", None) or None
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d or None
