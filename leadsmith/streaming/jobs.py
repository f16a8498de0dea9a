"""Streaming jobs over a landing folder of uploads and run records.

Each job is a Structured Streaming file source with a checkpoint, run with
``trigger(availableNow=True)`` (process what has arrived, then stop) or a
processing-time trigger.  Work happens in ``foreachBatch``:

* uploads are built per file (the build's scope includes ``file_id``), and
  each file's output replaces its own partition, so re-running a batch
  after a failure rewrites the same partitions instead of adding rows;
* the run catalogue is a versioned snapshot: batch ``n`` reads snapshot
  ``n - 1``, merges the new reads with order-based max/min aggregations and
  writes snapshot ``n``.  A replayed batch rewrites the same snapshot.

The file source normally ignores files more than seven days older than the
newest one it has seen; uploads listed late would be skipped, so the jobs
raise that limit far beyond any retention period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from leadsmith.operators import catalog
from leadsmith.plans import catalogue
from leadsmith.plans import skiptrace as skip_plan
from leadsmith.plans import staging
from leadsmith.storage import replace_parts

# Files are never too old to process: late uploads still count.
MAX_FILE_AGE = "36500d"
PER_FILE = ("company_id", "file_id")


def _file_stream(
    spark: SparkSession, landing: str, schema: StructType | str, archive_dir: str | None, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(landing)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _whole_files(spark: SparkSession, batch: DataFrame, epoch_id: int, folder: str) -> DataFrame | None:
    """All lines so far of the files in ``batch``; None when it has no lines.

    An upload may arrive in parts over several batches.  Under ``folder``,
    ``lines/batch=<n>`` keeps all lines so far of the files that batch ``n`` touched,
    and ``files/<n>`` the latest such batch of every file.  So a batch reads only
    earlier batches that its files are in, lines lie in few files however many uploads
    they come from, and a replay replaces its own part.  They are read by ``spark``: a
    stream's own session doesn't adapt plans to the size of their data."""
    n, lines = int(epoch_id), f"{folder}/lines"

    def kept(batches: Sequence[int]) -> DataFrame:
        reader = spark.read.schema(StructType([*batch.schema.fields, StructField("batch", LongType())])).option("basePath", lines)
        return reader.parquet(*[f"{lines}/batch={b}" for b in batches])

    batch.write.mode("overwrite").parquet(f"{lines}/batch={n}")
    places = kept([n]).select("file_id", "batch").distinct()
    if n > 0:
        known = spark.read.parquet(f"{folder}/files/{n - 1}")
        begun = known.join(places, "file_id", "left_semi")
        earlier = [r["batch"] for r in begun.select("batch").distinct().collect()]
        if earlier:
            kept(earlier).join(begun, ["file_id", "batch"], "left_semi").select(batch.columns).write.mode("append").parquet(f"{lines}/batch={n}")
        places = known.unionByName(places).groupBy("file_id").agg(F.max("batch").alias("batch"))
    places.write.mode("overwrite").parquet(f"{folder}/files/{n}")
    whole = kept([n]).select(batch.columns)
    return None if whole.isEmpty() else whole


def process_new_files(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    template: Sequence[str],
    schema: StructType | str,
    max_sellers: int = 5,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Build each newly arrived contacts file once, contacts only.

    ``landing`` holds one Parquet file (or folder) of contact lines per
    upload; the output gets one partition per ``file_id``, rebuilt from all its
    lines (kept beside the output) when more of them arrive.  With
    ``archive_dir`` processed files are moved there."""

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        whole = _whole_files(spark, batch, epoch_id, f"{output.rstrip('/')}-lines")
        if whole is None:
            return
        built = staging.build_staging_contacts_only(whole, template, max_sellers, scope=PER_FILE)
        replace_parts(built, output, "file_id")

    stream = _file_stream(spark, landing, schema, archive_dir, max_files_per_trigger)
    return _start(stream, per_batch, checkpoint, available_now, interval)


def process_and_archive(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    template: Sequence[str],
    schema: StructType | str,
    archive_dir: str,
    max_sellers: int = 5,
    max_files_per_trigger: int | None = None,
) -> None:
    """``process_new_files`` over all that has arrived, until every processed
    upload is in ``archive_dir``.

    Spark archives the files of a batch when the next one starts.  A file without
    rows makes a last batch that does so for the others; it stays in ``landing``
    until the next run.  A run that was cut off is made up for by the next."""
    def run() -> None:
        process_new_files(
            spark, landing, output, checkpoint, template, schema, max_sellers, archive_dir, max_files_per_trigger).awaitTermination()

    run()
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(landing)
    run()


def stream_skiptrace_convert(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    template: Sequence[str],
    as_of: dt.date | str,
    seed: int,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Convert each newly arrived skip-trace file once: per file an import
    table (the full template), its seller rows and its conversion report,
    under ``output``/import, /seller_rows and /report."""
    base = output.rstrip("/")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        whole = _whole_files(spark, batch, epoch_id, f"{base}/lines")
        if whole is None:
            return
        converted = skip_plan.convert_skiptrace(whole, as_of, scope=PER_FILE, seed=seed).persist()
        try:
            replace_parts(skip_plan.to_template(converted, template, PER_FILE), f"{base}/import", "file_id")
            replace_parts(skip_plan.seller_rows(converted, PER_FILE), f"{base}/seller_rows", "file_id")
            replace_parts(skip_plan.conversion_report(whole, converted), f"{base}/report", "file_id", few_rows=True)
        finally:
            converted.unpersist()

    stream = _file_stream(spark, landing, schema, archive_dir, max_files_per_trigger)
    return _start(stream, per_batch, checkpoint, available_now, interval)


def stream_run_catalogue(
    spark: SparkSession,
    landing: str,
    listing: DataFrame,
    folder: str,
    checkpoint: str,
    schema: StructType | str,
    as_of: dt.datetime | str,
    root: str = catalog.UPLOADS_ROOT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the run catalogue current as run-record files arrive.

    Batch ``n`` of the stream writes catalogue snapshot ``n``; the newest
    snapshot is the current catalogue (see ``latest_catalogue``)."""

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        catalogue.ingest_batch(spark, batch, listing, folder, int(epoch_id), as_of, root)

    stream = _file_stream(spark, landing, schema, None, max_files_per_trigger)
    return _start(stream, per_batch, checkpoint, available_now, interval)


def latest_catalogue(spark: SparkSession, folder: str, version: int, root: str = catalog.UPLOADS_ROOT) -> dict[str, DataFrame]:
    """Published tables of catalogue version ``version`` (the stream's last batch id)."""
    return catalogue.published(spark, folder, version, root)
