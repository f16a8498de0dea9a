"""Token ids of a corpus in compact files, in ascending document order.

``write_tokens`` makes a folder of two Parquet tables:

* ``blocks``: runs of whole documents of about ``BLOCK`` ids.  ``start`` is the
  number of ids in all blocks before, so any range of ids is found without
  reading others; ``doc_ids`` and ``lengths`` describe the documents; ``bits``
  holds the ids in canonical Huffman code, ``offsets`` the bit offset of every
  128th id.  Blocks decode on their own, in any order.
* ``codes``: the code length of every id, which defines the code.

Each text is encoded once: its ids are kept until the counts of all ids are
known and the code can be made from them.

Defined results: a missing text is encoded as an empty one; every document
ends with the end id; equal document ids keep a fixed order by text; documents
without an id come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from leadsmith.llm.huffman import Code, code_lengths
from leadsmith.llm.storage import stored
from leadsmith.llm.tokens import word_ids
from leadsmith.llm.words import in_portions

BLOCK = 1 << 16
_DOCS = "doc_ids array<bigint>, lengths array<bigint>"


def _arrow_lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)))


def _encode_texts(definition, end_id: int):
    """Blocks of raw ids; ``before`` counts the ids ahead in the same partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(definition.value)
        end = np.array([end_id], f"<u{4 if encoder.code == 'I' else 2}").tobytes()
        part, before, docs, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = pa.array([[len(i) // len(end) for i in ids]], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([before], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                 lengths, pa.array([b"".join(ids)], pa.binary())],
                ["part", "before", "doc_ids", "lengths", "ids"],
            )

        for batch in batches:
            numbers, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in in_portions(texts):
                for number, found in zip(numbers[first:last], encoder.encode(texts[first:last])):
                    docs.append(number)
                    ids.append(found + end)
                    held += len(found) // len(end) + 1
                    if held >= BLOCK:
                        yield block()
                        before, docs, ids, held = before + held, [], [], 0
        if docs:
            yield block()
    return run


def _count_ids(size: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])
    return run


def _pack(lengths, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths.value)
        for batch in batches:
            packed = [code.pack(np.frombuffer(ids.as_buffer(), dtype)) for ids in batch.column("ids")]
            if packed:
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["start", "doc_ids", "lengths"]).columns,
                     pa.array([p[0] for p in packed], pa.binary()), _arrow_lists([p[1] for p in packed])],
                    ["start", "doc_ids", "lengths", "bits", "offsets"],
                )
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode the texts of ``docs`` (doc_id, text) into token files at ``path``.
    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    encoder = word_ids(definition)
    size, dtype = max(encoder.tokenizer.get_vocab_size(), end_id + 1), f"<u{4 if encoder.code == 'I' else 2}"

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    raw = stored(ordered.mapInArrow(
        _encode_texts(spark.sparkContext.broadcast(definition), end_id),
        f"part bigint, before bigint, {_DOCS}, ids binary"), "token-ids")

    counts = np.zeros(size, np.int64)
    for r in raw.select("ids").mapInArrow(_count_ids(size, dtype), "id bigint, n bigint").groupBy("id").agg(
            F.sum("n").alias("n")).collect():  # at most one row per id of the vocabulary
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame(
        [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id bigint, length int"
    ).coalesce(1).write.parquet(f"{path}/codes")

    parts = raw.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    earlier = F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    blocks = raw.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))  # a row per task
    blocks.select("start", "doc_ids", "lengths", "ids").mapInArrow(
        _pack(spark.sparkContext.broadcast(lengths), dtype),
        f"start bigint, {_DOCS}, bits binary, offsets array<bigint>",
    ).write.option("compression", "zstd").parquet(f"{path}/blocks")


def _read(spark: SparkSession, path: str, shape: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """``shape(doc_ids, starts, ids, ends)`` of every block, where document i has ids[ends[i]:ends[i + 1]]."""
    codes = spark.read.parquet(f"{path}/codes").collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(max((r["id"] for r in codes), default=0) + 1, np.uint8)
    for r in codes:
        lengths[r["id"]] = r["length"]
    shared = spark.sparkContext.broadcast(lengths)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for start, docs, sizes, bits, offsets in zip(*batch.columns):
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                yield shape(docs.values, pa.array(start.as_py() + ends[:-1]), code.unpack(bits.as_py(), offsets.values.to_numpy(), int(ends[-1])), ends)

    return spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "lengths", "bits", "offsets").mapInArrow(unpack, schema)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``: doc_id, start (ids
    of all documents before it), ids."""
    def shape(docs: pa.Array, starts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
        return pa.RecordBatch.from_arrays([docs, starts, lists], ["doc_id", "start", "ids"])

    return _read(spark, path, shape, "doc_id bigint, start bigint, ids array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files at ``path``: doc_id, start, n_tokens and
    the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def shape(docs: pa.Array, starts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        data = memoryview(ids.astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * i:4 * j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return pa.RecordBatch.from_arrays(
            [docs, starts, pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _read(spark, path, shape, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
