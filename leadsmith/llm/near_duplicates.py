"""Near-duplicate documents by MinHash.

A document's set holds the distinct runs of ``size`` words of its whole text.
Documents are linked when the intersection of their sets is at least
``percent`` hundredths of the union, and duplicates are the connected
components of these links.

1. One pass hashes every text: a digest of the whole set, and the minima of
   universal hash functions over the set, combined by bands of rows.
   Documents with equal sets fold into their smallest id at once.
2. Sets that share a band meet in a bucket.  Each is compared with a few pivots
   of its bucket only, so pairs grow with a bucket's size, not with its square.
3. Pairs are confirmed on the full sets, made anew from the texts; components
   follow by alternating large-star and small-star.
4. While pivots find links often, buckets that still hold several components
   are compared with new pivots from other components.
5. What pivots can't settle is settled exactly.  The members of buckets that
   still hold several components are joined by their rarest runs: put in one
   common order, rare ones first, two sets that are alike enough share a run
   near the start of both (Xiao et al., "Efficient similarity joins for near
   duplicate detection", WWW 2008).  Passages that thousands of members share
   come last in that order, so they make no pairs by themselves.

With 40 bands of 6 rows, two sets that share 80 % miss every common bucket
with a probability of 5 in a million, and sets that share 90 % practically
never.

Defined results: a document without words has an empty set and no links; one
with fewer words than a run has a single run of all its words; rows that
repeat an id count as one document, linked through any of their texts; rows
without an id keep a null component and are never linked.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from leadsmith.llm.components import components
from leadsmith.llm.key_filter import key_filter
from leadsmith.llm.storage import stored
from leadsmith.llm.words import in_portions, mix, shingles, word_hashes

BANDS, ROWS = 40, 6
_CELLS = 1 << 20
_SELDOM = 1000
_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and shifts of ``n`` universal hash functions modulo 2^64."""
    numbers = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return numbers[:n] | np.uint64(1), numbers[n:]


def _band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Per non-empty set one key per band, made of the minima of its rows."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    scale, shift = _functions(bands * rows)
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for j in range(band * rows, (band + 1) * rows):
            hashed = values * scale[j]
            hashed += shift[j]
            key = mix(key ^ np.minimum.reduceat(hashed, starts))
        keys[:, band] = key
    return keys


def _sketch(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in in_portions(texts, 1 << 18):
                words, at = word_hashes(texts[start:end])
                sets = [shingles(words[a:b], size) for a, b in zip(at[:-1], at[1:])]
                counts = np.array([len(s) for s in sets], np.int64)
                filled = counts > 0
                digests = np.zeros((2, len(sets)), np.uint64)
                keys = np.zeros((0, bands), np.uint64)
                if filled.any():
                    full = [s for s in sets if len(s)]
                    keys = _band_keys(full, bands, rows)
                    values, starts = np.concatenate(full), np.cumsum([0] + [len(s) for s in full[:-1]])
                    for k in (0, 1):
                        digests[k, filled] = np.add.reduceat(mix(values ^ np.uint64(0xA5A5 + k)), starts)
                offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, end - start), pa.array(counts), *(pa.array(d.view(np.int64)) for d in digests),
                     pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )
    return run


def sketched(docs: DataFrame, size: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its id, the size and digests of its set, and its bands."""
    return docs.select("doc_id", "text").mapInArrow(_sketch(size, bands, rows), _SKETCH)


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids``; few others reach the join."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(ids, F.xxhash64("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = wanted.value.might_hold(batch.column(2).to_numpy().view(np.uint64))
            yield batch.select([0, 1]).filter(pa.array(keep))

    near = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).where("doc_id is not null")
    return near.mapInArrow(run, "doc_id bigint, text string").join(ids, "doc_id", "left_semi")


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            left, right = batch.column("left_text"), batch.column("right_text")
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                text = left[i].as_py()
                if text != last:
                    last, one = text, shingles(word_hashes([text])[0], size)
                other = shingles(word_hashes([right[i].as_py()])[0], size)
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep[i] = common > 0 and 100 * common >= percent * (len(one) + len(other) - common)
            yield batch.select(["u", "v"]).filter(pa.array(keep))
    return run


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are alike enough."""
    left = texts.select(F.col("doc_id").alias("v"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("u"), F.col("text").alias("right_text"))
    return pairs.join(right, "u").join(left, "v").select("u", "v", "left_text", "right_text").mapInArrow(
        _confirm(size, percent), "u bigint, v bigint"
    )


def _placed(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of all buckets with the roots of their components."""
    return shared.join(roots, F.col("rep") == F.col("node"), "left").select(
        "bucket", "rep", "n_shingles", F.coalesce("root", "rep").alias("root"))


def _pairs(shared: DataFrame, roots: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """Each member of a bucket with its two pivots, if in other components: the
    bucket's ends by id, in later turns by an order that changes every turn."""
    placed = shared.withColumn("root", F.col("rep")) if roots is None else _placed(shared, roots)
    member = F.struct("rep", "n_shingles", "root")
    order = F.xxhash64("bucket", "rep", F.lit(turn)) if turn else F.col("rep")
    pivots = placed.groupBy("bucket").agg(
        F.array(F.min_by(member, order), F.max_by(member, order)).alias("pivots"),
        F.min("root").alias("low"), F.max("root").alias("high"),
    ).where("low < high").select("bucket", F.explode(F.array_distinct("pivots")).alias("pivot"))
    return (
        placed.join(pivots, "bucket").where("root <> pivot.root")
        .where(f"100 * least(n_shingles, pivot.n_shingles) >= {percent} * greatest(n_shingles, pivot.n_shingles)")
        .select(F.greatest("rep", "pivot.rep").alias("u"), F.least("rep", "pivot.rep").alias("v")).distinct()
    )


def _cell_counts(size: int):
    """How many sets have a run in each of a fixed number of cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, _cells(shingles(word_hashes([text.as_py()])[0], size)), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])
    return run


def _cells(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(_CELLS - 1)).astype(np.int64)


def _rarest(size: int, percent: int, counts):
    """The first runs of each set, rare ones first, with how many runs are left
    from there on: as many as a set needs to meet any smaller one like it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in in_portions(texts):
                sets = [shingles(word_hashes([t])[0], size) for t in texts[start:end]]
                n = np.array([len(s) for s in sets])
                wanted = n - -(-percent * n // 100) + 1
                first = [s[np.argsort(counts.value[_cells(s)], kind="stable")][:k] for s, k in zip(sets, wanted)]
                rep, root = (np.repeat(batch.column(c).to_numpy()[start:end], wanted) for c in ("rep", "root"))
                left = np.concatenate([k - np.arange(m) for k, m in zip(n, wanted)])
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (np.concatenate(first).view(np.int64), rep, root, np.repeat(n, wanted), left))],
                    ["run", "rep", "root", "n", "left"])
    return run


def _unsettled_pairs(shared: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs from different components that may be alike enough, among the
    members of buckets that hold several components."""
    placed = _placed(shared, roots)
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = placed.join(mixed, "bucket", "left_semi").select("rep", "root").distinct()
    open_sets = stored(members.join(texts.withColumnRenamed("doc_id", "rep"), "rep"), "unsettled")
    counts = np.zeros(_CELLS, np.int64)
    found = open_sets.select("text").mapInArrow(_cell_counts(size), "cell bigint, n bigint").groupBy("cell").agg(
        F.sum("n").alias("n")).toArrow()  # at most _CELLS rows
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    first = stored(open_sets.mapInArrow(
        _rarest(size, percent, shared.sparkSession.sparkContext.broadcast(counts)),
        "run bigint, rep bigint, root bigint, n bigint, left bigint"), "runs")
    # The smaller set of a pair needs fewer of its runs to meet the larger one.
    small = first.where(f"{100 + percent} * left >= {2 * percent} * n").select("run", *(F.col(c).alias(f"small_{c}") for c in first.columns[1:]))
    return first.join(small, "run").where("root <> small_root and (small_n < n or small_n = n and small_rep < rep)").where(
        f"{100 + percent} * least(left, small_left) >= {percent} * (n + small_n)"
    ).select(F.greatest("rep", "small_rep").alias("u"), F.least("rep", "small_rep").alias("v")).distinct()


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles (size of
    its set), component_id (smallest id of its component), kept."""
    sketches = stored(sketched(docs, size, bands, rows), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "sets",
    )
    # One document has several sets only if its id repeats; they count as one.
    copies = sketches.where("n_shingles > 0").join(sets.drop("bands"), ["set_a", "set_b", "n_shingles"]).where(
        "doc_id > rep").select(F.col("doc_id").alias("u"), F.col("rep").alias("v"))

    members = sets.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b").select("bucket")
    shared = stored(members.join(crowded, "bucket"), "buckets")
    texts = stored(_with_ids(docs, shared.select(F.col("rep").alias("doc_id")).distinct()), "texts")

    links = copies
    compared = roots = None
    for turn in itertools.count():
        pairs = _pairs(shared, roots, turn, percent)
        if compared is not None:
            pairs = pairs.join(compared, ["u", "v"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = stored(_links(pairs, texts, size, percent), "links")
        few = roots is not None and _SELDOM * found.count() <= pairs.count()
        compared = pairs if compared is None else compared.union(pairs)
        links = links.union(found)
        roots = components(links)
        if few:
            break
    pairs = stored(_unsettled_pairs(shared, roots, texts, size, percent).join(compared, ["u", "v"], "left_anti"), "pairs")
    found = stored(_links(pairs, texts, size, percent), "links")
    if not found.isEmpty():
        roots = components(links.union(found))
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce(F.col("root").isNull() | (F.col("root") == F.col("doc_id")), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component.  Of rows that repeat a kept id
    one stays; rows without an id can't be told apart and all stay."""
    gone = stored(near_duplicates(docs, size, percent).where("not kept").select("doc_id").distinct(), "duplicates")
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    once = kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    repeats = stored(once, "repeats")
    first = F.row_number().over(W.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    single = kept.join(repeats, "doc_id", "left_anti").select(*docs.columns)
    chosen = kept.join(repeats, "doc_id", "left_semi").withColumn("_first", first).where("_first = 1").select(*docs.columns)
    return single.union(chosen)
