"""The best documents for each item of a query set, by the words they share.

A term is a run of letters, digits and signs beyond ASCII; only A-Z are folded.
A document scores the sum over an item's distinct terms of the term's weight,
which falls with the number of documents that hold it, times its impact, which
rises with its occurrences and falls with the document's length (BM25 in whole
numbers).  The corpus statistics cover every document.

Scoring is matrix multiplication.  Items go in tiles with a vocabulary of their
own, documents in tiles of impacts over the same terms, and both are multiplied
as dense float64 blocks.  A block has at most ``WIDTH`` terms: a product of
weight and impact stays below 2^36, so sums stay below 2^53 and are exact.
Each task keeps the best of its documents per item; ties go to the smaller id.

Items are taken in blocks of bounded size, each with a pass over the corpus, so
the query set may be of any length.

Defined results: missing and blank texts have no terms and are never found;
items without terms find nothing; each row of the items is ranked on its own,
also when its id is missing or repeats; a missing document id comes first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from leadsmith.llm.storage import stored

BEST = 50
BLOCK_ITEMS, BLOCK_TERMS = 4096, 1 << 16
TILE_ITEMS, TILE_DOCUMENTS, WIDTH = 64, 256, 4096
_PIECE = 1 << 20
_NO_ID = np.iinfo(np.int64).min
_FOLDED = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x100))


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in the whole text, given as UTF-8."""
    plain, at, counts = (text or b"").translate(_FOLDED), 0, Counter()
    while at < len(plain):
        cut = plain.find(b" ", at + _PIECE)
        end = cut if cut >= 0 else len(plain)
        counts.update(plain[at:end].split())
        at = end
    return counts


class Item(NamedTuple):
    row: int
    item_id: object
    terms: list[bytes]


def _blocks(items: DataFrame) -> Iterator[list[Item]]:
    """The items in blocks that fit into memory, whatever their number."""
    block, terms = [], set()
    for row, r in enumerate(items.select("item_id", F.col("text").cast("binary")).toLocalIterator()):
        own = Item(row, r[0], sorted(term_counts(r[1])))
        if block and (len(block) == BLOCK_ITEMS or len(terms.union(own.terms)) > BLOCK_TERMS):
            yield block
            block, terms = [], set()
        block.append(own)
        terms.update(own.terms)
    if block:
        yield block


def _vectors(vocabulary):
    """Per document its number of terms, and counts of the vocabulary's terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                known = counts.keys() & number.keys()
                lengths.append(counts.total())
                terms.append([number[t] for t in known])
                times.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "times"])
    return run


class Tile(NamedTuple):
    """Weights (terms x items) of some items for a part of their vocabulary;
    ``column`` places a term of the block's vocabulary in it, or is -1."""

    first: int
    column: np.ndarray
    weights: np.ndarray


def item_tiles(items: list[list[int]], weights: np.ndarray) -> list[Tile]:
    """The items, given by the numbers of their terms, as tiles of weights."""
    tiles = []
    for first in range(0, len(items), TILE_ITEMS):
        own = items[first:first + TILE_ITEMS]
        terms = np.unique(np.concatenate([np.array(t, np.int64) for t in own]))
        for start in range(0, len(terms), WIDTH):
            part = terms[start:start + WIDTH]
            column = np.full(len(weights), -1, np.int32)
            column[part] = np.arange(len(part))
            matrix = np.zeros((len(part), len(own)))
            for i, t in enumerate(own):
                at = column[t] if len(t) else np.zeros(0, int)
                matrix[at[at >= 0], i] = weights[part[at[at >= 0]]]
            tiles.append(Tile(first, column, matrix))
    return tiles


def _best_rows(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best rows of each item, ordered by item, score and document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return [item[kept], doc[order][kept], score[order][kept]]


def _scored(tiles, n_items: int, documents: int, all_terms: int, k: int):
    """The best documents of a task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, floor, held = [np.zeros(0, np.int64)] * 3, np.ones(n_items, np.int64), 0
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                terms, times = (part.column(c).flatten().to_numpy() for c in ("terms", "times"))
                owner = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                # Whole numbers of any size, as lengths times documents may pass 64 bits.
                length = np.array([50 + 50 * n * documents // all_terms for n in part.column("n").to_pylist()], np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
                scores = np.zeros((part.num_rows, n_items), np.int64)
                for first, column, weights in tiles.value:
                    at = column[terms]
                    inside = at >= 0
                    block = np.zeros((part.num_rows, len(weights)))
                    block[owner[inside], at[inside]] = impact[inside]
                    scores[:, first:first + weights.shape[1]] += (block @ weights).astype(np.int64)
                doc, item = np.nonzero(scores >= floor)
                best = [np.concatenate(x) for x in zip(best, (item, ids[doc], scores[doc, item]))]
                if len(best[0]) > held + 20 * n_items:
                    best = _best_rows(*best, k)
                    held = len(best[0])
                    counts = np.bincount(best[0], minlength=n_items)
                    full = counts == k
                    floor[full] = best[2][(np.cumsum(counts) - 1)[full]]
        item, doc, score = _best_rows(*best, k)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["at", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, block: list[Item], k: int) -> DataFrame:
    """(row, doc_id, score): each task's best documents for the items of a block."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for item in block for t in item.terms}))}
    vectors = stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        _vectors(spark.sparkContext.broadcast(vocabulary)), "doc_id bigint, n bigint, terms array<int>, times array<bigint>").where("n > 0"), "terms")
    documents, all_terms = vectors.agg(F.count("n"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the block
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], float)
    tiles = spark.sparkContext.broadcast(item_tiles([[vocabulary[t] for t in item.terms] for item in block], weights))
    found = vectors.mapInArrow(_scored(tiles, len(block), documents, all_terms or 1, k), "at bigint, doc_id bigint, score bigint")
    return found.select((F.col("at") + block[0].row).alias("row"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each row of ``items``
    (item_id, text): item_id, rank from 1, doc_id and score, which is above 0."""
    spark = docs.sparkSession
    schema = f"row bigint, item_id {items.schema['item_id'].dataType.simpleString()}"
    found, names = [spark.createDataFrame([], "row bigint, doc_id bigint, score bigint")], [spark.createDataFrame([], schema)]
    for block in _blocks(items):
        found.append(_search_block(docs, block, k))
        names.append(spark.createDataFrame([(i.row, i.item_id) for i in block], schema))
    order = [F.desc("score"), F.asc("doc_id")]
    # Two steps, so that no task gets the rows of all others for an item.
    share = W.partitionBy("row", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("row").orderBy(*order))).where(F.col("rank") <= k)
    return best.join(reduce(DataFrame.union, names), "row").select("item_id", "rank", "doc_id", "score")
