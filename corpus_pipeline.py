"""From raw documents to token files for training, in five stages.

Documents of poor quality go; one document of each group of near duplicates
stays; documents that hold benchmark items go; sources are mixed to target
weights, which repeats or drops documents; the rest is written as token files.

Each stage takes (spark, docs, folder), with the tables ``labels`` and
``benchmark`` in the folder, and returns the columns of ``docs``; the last one
returns what its token files hold per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.llm import quality
from leadsmith.llm.decontamination import without_overlaps
from leadsmith.llm.labelled import labelled_sample
from leadsmith.llm.mixing import repeated
from leadsmith.llm.near_duplicates import without_near_duplicates
from leadsmith.llm.storage import shared_path, stored
from leadsmith.llm.token_files import default_tokenizer, read_checksums, write_tokens


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.good_documents(docs, quality.fit_quality(labelled_sample(docs, labels, "quality", quality.PER_LABEL)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return without_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeated(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, read back and summed up per document."""
    path = shared_path(spark, "tokens")
    write_tokens(docs, path, default_tokenizer())
    return read_checksums(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder, each stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
