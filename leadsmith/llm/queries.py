"""The corpus operators over the Parquet tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm import quality, toxicity
from leadsmith.llm.decontamination import benchmark_overlaps
from leadsmith.llm.exact_duplicates import label_duplicates, remember_texts
from leadsmith.llm.fingerprints import edit_likeness
from leadsmith.llm.labelled import fold, labelled_sample
from leadsmith.llm.lexical_search import search
from leadsmith.llm.mixing import mix, sized
from leadsmith.llm.near_duplicates import near_duplicates
from leadsmith.llm.storage import shared_path, stored
from leadsmith.llm.token_alignment import align_tokens, default_tokenizers
from leadsmith.llm.token_files import default_tokenizer, read_checksums, write_tokens
from leadsmith.llm.url_filters import Rule, judge_pages
from leadsmith.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by shared runs of four words, one kept per group."""
    return near_duplicates(_table(spark, folder, "documents"), size=4)


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, with their likeness."""
    return edit_likeness(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    counted = stored(sized(_table(spark, folder, "documents")).drop("text", "lang", "source", "n_chars"), "sizes")
    return mix(counted).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place and extent of the overlap."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("digest")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as Huffman-coded token files and read back."""
    path = shared_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), path, default_tokenizer())
    return read_checksums(spark, path)


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages allowed or blocked by rules, or by the links of their hosts."""
    return judge_pages(_table(spark, folder, "pages"), RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives without repeated payloads, and read back."""
    path = shared_path(spark, "archives")
    pages = _table(spark, folder, "pages").select(F.col("page_id").alias("capture_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    write_archives(pages, path, date="2025-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels stays unseen."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 5) == 0
    sample = labelled_sample(docs, _table(spark, folder, "labels").where(~held_out), "quality", quality.PER_LABEL)
    scored = quality.with_quality(docs.select("doc_id", "text"), quality.fit_quality(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels stays unseen."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 3) == 1
    sample = labelled_sample(docs, _table(spark, folder, "labels").where(~held_out), "toxic", toxicity.PER_LABEL)
    return toxicity.toxicity(docs, sample).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "evidence")


def lexical_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item by shared words."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, found over a stream of the documents' files."""
    docs, state = _table(spark, folder, "documents"), shared_path(spark, "texts")
    # A pattern, since a stream takes no path of a single file.
    stream = spark.readStream.schema(docs.schema).parquet(f"{folder}/documents.parque[t]")
    remember_texts(stream.select("doc_id", "text", F.col("_metadata.file_path").alias("file")), state)
    return label_duplicates(docs, state).withColumnRenamed("digest", "text_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document."""
    return align_tokens(_table(spark, folder, "documents"), *default_tokenizers())
