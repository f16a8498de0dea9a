"""Run record files (JSON) as rows of the run catalogue's input.

A build writes one JSON object per run: ``run_id``, ``created_at``,
``app_version``, ``inputs`` and ``outputs`` (maps of names to paths),
``summary`` and ``steps``.  ``read_run_json`` reads a whole folder of them
in one scan with a fixed schema and returns the shape the catalogue
operators take (maps as key/value lists, plus ``run_json_path`` and an
ingest ``batch``).  Mapping sidecars (``*.mapping.json``, whose content is a
list) are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_JSON_SCHEMA = (
    "run_id string, created_at string, app_version string, "
    "inputs map<string,string>, outputs map<string,string>, "
    "summary struct<overall_status: string, overall_reasons: array<string>>, "
    "steps array<struct<name: string, status: string, started_at: string, ended_at: string, "
    "duration_ms: bigint, metrics: map<string,string>, error: string>>"
)


def _pairs(m: str):
    return F.transform(F.map_entries(F.col(m)), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def read_run_json(spark: SparkSession, paths: str | list[str], batch: int) -> DataFrame:
    """Run records under ``paths`` (files, folders or globs) as catalogue input
    rows of ingest ``batch``; a file that is not a JSON object gives a row
    with only its path, which the catalogue skips."""
    raw = (
        spark.read.schema(RUN_JSON_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .json(paths)
        .withColumn("run_json_path", F.regexp_replace(F.col("_metadata.file_path"), "^file:", ""))
        .where(~F.col("run_json_path").endswith(".mapping.json"))
    )
    steps = F.transform("steps", lambda s: F.struct(
        s["name"].alias("name"), s["status"].alias("status"), s["started_at"].alias("started_at"),
        s["ended_at"].alias("ended_at"), s["duration_ms"].alias("duration_ms"),
        F.transform(F.map_entries(s["metrics"]), lambda e: F.struct(
            e["key"].alias("key"), e["value"].alias("value"))).alias("metrics"),
        s["error"].alias("error"),
    ))
    return raw.select(
        "run_json_path",
        F.lit(batch).cast("bigint").alias("batch"),
        "run_id", "created_at", "app_version",
        _pairs("inputs").alias("inputs"),
        _pairs("outputs").alias("outputs"),
        "summary",
        steps.alias("steps"),
    )
