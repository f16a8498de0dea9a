"""Find benchmark items inside training documents, despite changed words.

Spaced seeds (Ma et al., "PatternHunter", 2002): a mask picks six positions of
a stretch of eleven words, and the words there are hashed, so words at the
positions it ignores may differ.  The four masks together hit every 14-word
overlap with up to two replaced words, and every 16-word one with three.

1. The seeds of all items fill a filter of fixed size.  Documents hash their
   seeds too; those that pass it are joined with the items' seeds.
2. Each hit names an item and an offset between item and document.  Along that
   offset the words are compared, and the best-scoring stretch is taken: a
   word that agrees counts 1, one that differs -2.
3. An item is found when the stretch has ``MIN_WORDS`` agreeing words, or all
   but a tenth of the words of a shorter item.

Items of six to ten words are too short for the masks; they are found where all
their words stand in a row.

Defined results: items of fewer than six words are never found, as such runs are
common in any text; missing and blank texts contain nothing; documents are judged row by
row, so repeated or missing ids don't mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.columns import apart
from leadsmith.llm.fingerprints import WORD
from leadsmith.llm.key_filter import key_filter
from leadsmith.llm.storage import stored
from leadsmith.llm.words import in_portions, mix, word_hashes

MASKS = ((0, 2, 3, 8, 9, 10), (0, 2, 4, 5, 6, 10), (0, 1, 2, 3, 4, 6), (0, 1, 6, 7, 9, 10))
SPAN, SHORTEST = 11, 6
MIN_WORDS = 13
DIFFERS = -2


def _shapes(items: DataFrame) -> list[tuple[int, ...]]:
    """The masks, and a run of words for every length of short items."""
    lengths = items.select(F.regexp_count("text", F.lit(WORD)).alias("n")).where(F.col("n").between(SHORTEST, SPAN - 1)).distinct()
    return [*MASKS, *(tuple(range(r["n"])) for r in lengths.orderBy("n").collect())]


def _seeds(words: np.ndarray, shapes: list[tuple[int, ...]]) -> np.ndarray:
    """Per shape a row of seed hashes, one for every word that it fits at."""
    found = np.zeros((len(shapes), len(words)), np.uint64)
    for number, (row, shape) in enumerate(zip(found, shapes), 1):
        n = max(0, len(words) - shape[-1])
        for p in shape:
            row[:n] *= np.uint64(0xD6E8FEB86659FD93)
            row[:n] += words[p:p + n]
        row[:n] = mix(row[:n] + np.uint64(number))
    return found


def _item_seeds(shapes: list[tuple[int, ...]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1)):
                words = word_hashes([text.as_py()])[0]
                own = slice(0, len(MASKS)) if len(words) >= SPAN else [k for k, s in enumerate(shapes) if s == tuple(range(len(words)))]
                found = _seeds(words, shapes)[own, :max(len(words) - SPAN, 0) + 1]
                at = np.broadcast_to(np.arange(found.shape[1]), found.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(found.size, row.as_py(), np.int64)), pa.array(found.ravel().view(np.int64)), pa.array(at.ravel())],
                    ["item", "seed", "item_at"],
                )
    return run


def _document_seeds(wanted, shapes: list[tuple[int, ...]]):
    """Keeps the texts with seeds that pass the filter, and these seeds."""
    spans = np.array([shape[-1] + 1 for shape in shapes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in in_portions(texts):
                words, ends = word_hashes(texts[start:end])
                found = _seeds(words, shapes)
                mask, at = np.nonzero(wanted.value.might_hold(found))
                owner = np.searchsorted(ends, at, "right") - 1
                inside = at + spans[mask] <= ends[owner + 1]
                mask, at, owner = mask[inside], at[inside], owner[inside]
                order = np.argsort(owner, kind="stable")
                mask, at, owner = mask[order], at[order], owner[order]
                docs, counts = np.unique(owner, return_counts=True)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                kept = batch.take(pa.array(docs + start))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.ListArray.from_arrays(offsets, found[mask, at].view(np.int64)),
                     pa.ListArray.from_arrays(offsets, at - ends[owner])],
                    [*kept.schema.names, "seeds", "seeds_at"],
                )
    return run


def _stretch(agree: np.ndarray) -> tuple[int, int, int]:
    """Start, end and agreeing words of the best-scoring stretch."""
    score = np.concatenate([[0], np.cumsum(np.where(agree, 1, DIFFERS))])
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    start = int(np.argmin(score[:end + 1]))
    return start, end, int(agree[start:end].sum())


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, r in enumerate(zip(*(batch.column(c) for c in ("text", "item_text", "shift")))):
            doc, item = (word_hashes([x.as_py()])[0] for x in r[:2])
            shift = r[2].as_py()
            first, last = max(0, -shift), min(len(item), len(doc) - shift)
            start, end, same = _stretch(doc[first + shift:last + shift] == item[first:last])
            if same >= min(MIN_WORDS, 0.9 * len(item)):
                rows.append((i, same, len(item), first + shift + start, first + shift + end))
        kept = batch.select(["row", "doc_id", "digest", "item_id"]).take(pa.array([r[0] for r in rows], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2, 3, 4))],
            [*kept.schema.names, "same_words", "item_words", "start_word", "end_word"],
        )


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) and item (item_id, text) found
    in it: doc_id, item_id, same_words, item_words, the words start_word to
    end_word of the document that hold the longest overlap, and the text's digest."""
    spark = docs.sparkSession
    items = stored(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    shapes = _shapes(items)
    seeds = stored(items.select("item", "text").mapInArrow(_item_seeds(shapes), "item bigint, seed bigint, item_at bigint"), "seeds")
    wanted = spark.sparkContext.broadcast(key_filter(seeds, F.col("seed")))
    near = docs.select("doc_id", "text").mapInArrow(
        _document_seeds(wanted, shapes), "doc_id bigint, text string, seeds array<bigint>, seeds_at array<bigint>")
    near = stored(near.withColumn("row", F.monotonically_increasing_id()), "candidates")
    shifts = (
        near.select("row", F.explode(F.arrays_zip("seeds", "seeds_at")).alias("hit"))
        .select("row", F.col("hit.seeds").alias("seed"), F.col("hit.seeds_at").alias("at"))
        .join(seeds, "seed").select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    )
    pairs = shifts.join(items.select("item", "item_id", F.col("text").alias("item_text")), "item").join(
        near.select("row", "doc_id", "text", F.md5("text").alias("digest")), "row")
    best = F.max(F.struct("same_words", "item_words", "start_word", "end_word")).alias("best")
    return (
        pairs.mapInArrow(_overlaps, "row bigint, doc_id bigint, digest string, item_id bigint, "
                                    "same_words bigint, item_words bigint, start_word bigint, end_word bigint")
        .groupBy("row", "doc_id", "digest", "item_id").agg(best)
        .select("doc_id", "item_id", "best.*", "digest")
    )


def without_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    return apart(docs, lambda own: _without_overlaps(own, items))


def _without_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    found = stored(benchmark_overlaps(docs, items).select("digest").distinct(), "overlapping")
    listed = docs.sparkSession.sparkContext.broadcast(key_filter(found, F.xxhash64("digest")))

    @F.pandas_udf("boolean")
    def might_be_listed(keys):
        return type(keys)(listed.value.might_hold(keys.to_numpy().view(np.uint64)))

    marked = docs.withColumn("digest", F.md5("text")).withColumn("listed", might_be_listed(F.xxhash64("digest")))
    clear = marked.where("not listed")
    unsure = marked.where("listed").join(found, "digest", "left_anti").select(*clear.columns)
    return clear.union(unsure).select(*docs.columns)
