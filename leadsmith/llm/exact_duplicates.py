"""Exact duplicates over a stream of texts that never forgets.

``remember_texts`` reads texts as they arrive.  Its state, on disk and without
expiry, holds one entry per distinct text: the digest of the text without white
space, how many rows had it, and of the row that stays its length, id and the
file that holds it.  Stopped and started again with the same folder, it goes on
with what is new.  ``label_duplicates`` then tells for every row which one
stays; texts that share a digest are compared byte for byte, and should they
differ, they are grouped by their bytes instead.

Texts are equal when they are the same without spaces and the control
characters tab to carriage return.  Of equal texts the one with the most
characters stays, then the one with the smallest id.

Defined results: a missing text counts as an empty one; a missing id comes
before all others; rows with the same id and text count each, and all of them
stay if that row does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.storage import stored

_SPACE = " \t\n\v\f\r"
_GROUP = "digest string, best struct<shorter:bigint,id:bigint,file:string>, rows bigint"
_STORE = "spark.sql.streaming.stateStore."
# State on disk; only changes are saved with each batch, and files take no more room than they fill.
_ON_DISK = {
    f"{_STORE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def without_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _SPACE, "")


def _entry(text: Column, doc_id: Column, file: Column) -> Column:
    """The smallest entry is that of the row that stays."""
    return F.struct((-F.char_length(F.coalesce(text, F.lit("")))).cast("bigint").alias("shorter"), doc_id.cast("bigint").alias("id"), file.alias("file"))


def remember_texts(texts: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take in all new rows of the stream ``texts`` (doc_id, text, file).
    ``folder`` holds the stream's progress, its state and the groups found."""
    spark = texts.sparkSession
    spark.createDataFrame([], _GROUP).write.mode("ignore").parquet(f"{folder}/groups/batch=-1")

    def write(groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    groups = texts.groupBy(digest(without_space(F.col("text"))).alias("digest")).agg(
        F.min(_entry(F.col("text"), F.col("doc_id"), F.col("file"))).alias("best"), F.count(F.lit(1)).alias("rows"))
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():  # a query keeps the settings it starts with
        spark.conf.set(key, value)
    try:
        query = groups.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True).option(
            "checkpointLocation", f"{folder}/progress").start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def _labelled(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(groups, keys).select(
        "doc_id", F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("best.id")) & (F.col("shorter") == F.col("best.shorter"))).alias("kept"),
        "digest", F.col("best.file").alias("kept_file"))


def label_duplicates(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), all of which ``remember_texts`` took
    into ``folder``: doc_id, keep_id (the row that stays), group_size, kept,
    digest and kept_file."""
    spark = docs.sparkSession
    groups = spark.read.schema(f"{_GROUP}, batch int").parquet(f"{folder}/groups")
    groups = groups.groupBy("digest").agg(F.max_by(F.struct("best", "rows"), "batch").alias("last")).select("digest", "last.*")
    text = without_space(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("bigint"), digest(text).alias("digest"), _entry(F.col("text"), F.col("doc_id"), F.lit(None))["shorter"].alias("shorter"))
    labelled = stored(_labelled(rows, groups, ["digest"]), "duplicates")

    # Texts are found again by id and digest, which no large group shares; copies fold before they are shuffled.
    row = F.xxhash64("doc_id", "digest")
    hits = labelled.where("group_size > 1").select(row.alias("row")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("plain"), digest(text).alias("digest"))
    compared = texts.withColumn("row", row).join(hits, "row", "left_semi").groupBy("digest").agg(F.min("plain").alias("first"), F.max("plain").alias("last"))
    mixed = stored(compared.where("first <> last").select("digest"), "mixed")
    if mixed.isEmpty():
        return labelled
    own = docs.select("doc_id", "text", text.alias("plain"), digest(text).alias("digest")).join(mixed, "digest", "left_semi")
    own = own.select(F.col("doc_id").cast("bigint"), "plain", "digest", _entry(F.col("text"), F.col("doc_id"), F.lit(None).cast("string")).alias("entry"))
    by_text = own.groupBy("digest", "plain").agg(F.min("entry").alias("best"), F.count(F.lit(1)).alias("rows"))
    return labelled.join(mixed, "digest", "left_anti").select(labelled.columns).union(
        _labelled(own.withColumn("shorter", F.col("entry.shorter")), by_text, ["digest", "plain"]))
