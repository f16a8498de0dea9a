"""Document fingerprints by winnowing, in column expressions only.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` consecutive
hashes the smallest is selected, the rightmost of equal ones.  Two texts that
share ``GRAM + WINDOW - 1`` words in a row therefore always share a selected
hash (Schleimer et al., "Winnowing", SIGMOD 2003).  Selected hashes keep their
word positions, so a match can be located.

A selection is an array of longs: the hash in the upper 32 bits (31 bits are
used), and 2^32 - 1 minus the position in the lower, which makes the smaller
value the rightmost of equal hashes.  A text of fewer than ``GRAM`` words has
one hash of all its words; a missing or blank text has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 4
WORD = r"([^\x20\x09-\x0D]+)"
_LAST = (1 << 32) - 1
_SLICES = 4096
_ROWS_PER_RANGE = 1000


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the selected hashes of column ``text`` as array ``name``."""
    words = F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(1)), lambda w: F.xxhash64(w))
    hashed = df.withColumn("_words", words)
    # Without words the sequence is 1 to 1; its only hash is dropped again.
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (GRAM - 1), F.lit(1)))
    # Places beyond the end are null, which neither the hash nor the minimum counts.
    gram = F.transform(starts, lambda i: F.shiftleft(F.shiftrightunsigned(
        F.xxhash64(*(F.get("_words", i + (k - 1)) for k in range(GRAM))), 33), 32) + (F.lit(_LAST) - i))
    grams = hashed.withColumn("_grams", F.when(F.size("_words") > 0, gram).otherwise(F.array().cast("array<bigint>")))
    windows = F.sequence(F.lit(1), F.greatest(F.size("_grams") - (WINDOW - 1), F.lit(1)))
    picked = F.array_distinct(F.transform(windows, lambda i: F.least(
        *(F.get("_grams", i + (k - 1)) for k in range(WINDOW)))))
    return grams.withColumn(name, F.when(F.size("_grams") > 0, picked).otherwise(F.col("_grams"))).drop("_words", "_grams")


def hashes(selected: Column) -> Column:
    """The distinct selected hashes without positions."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, 32)))


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes in all hashes of two hash sets; 1 for two empty ones."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)


def as_text(selected: Column) -> Column:
    """``position:hash`` items, positions counted from 0."""
    return F.array_join(F.transform(selected, lambda x: F.concat_ws(
        ":", F.lit(_LAST - 1) - x.bitwiseAND(F.lit(_LAST)), F.lower(F.hex(F.shiftright(x, 32))))), " ")


def _ranges(df: DataFrame, key: str) -> Column:
    """An integer that grows with ``key`` and is shared by about a thousand
    rows: a histogram of equal slices decides how finely each slice is cut."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(-1)
    width = (high - low) / _SLICES + 1
    place = (F.col(key).cast("double") - F.lit(float(low))) / F.lit(width)
    part = F.floor(place).cast("int")
    counts = dict(df.where(F.col(key).isNotNull()).groupBy(part.alias("part")).count().collect())  # _SLICES + 1 rows
    cuts, first, total = [], [], 0
    for i in range(_SLICES + 1):
        cuts.append(-(-counts.get(i, 0) // _ROWS_PER_RANGE))
        first.append(total)
        total += cuts[-1]
    at = lambda values: F.get(F.lit(values), part)
    return F.coalesce(at(first) + F.floor((place - F.floor(place)) * at(cuts)), F.lit(-1)).cast("int")


def _with_next(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) with ``selected``, its fingerprint, and
    ``next``: text and fingerprint of the row that follows in ascending doc_id
    order (missing ids first), and of the first row after the last.  Rows are
    sorted within many small ranges; a range's last row takes the first row of
    the range that follows."""
    texts = texts.withColumn("_range", _ranges(texts, "doc_id"))
    value, order = F.struct("text", "selected"), F.struct("doc_id", F.xxhash64("text"))
    firsts = with_fingerprint(
        texts.groupBy("_range").agg(F.min_by("text", order).alias("text")), "text", "selected"
    ).select("_range", value.alias("_first"))
    numbers = texts.select("_range").distinct()
    around = W.orderBy("_range")
    follows = numbers.select(
        F.col("_range").alias("_before"),
        F.coalesce(F.lead("_range").over(around), F.min("_range").over(around)).alias("_range"),
    )
    heads = firsts.join(follows, "_range").select(F.col("_before").alias("_range"), "_first")
    # Texts move before they are fingerprinted, which keeps the hashes out of the shuffle.
    led = with_fingerprint(texts.repartition("_range"), "text", "selected").withColumn("next", F.lead(value).over(W.partitionBy("_range").orderBy(order)))
    return led.join(heads, "_range").withColumn("next", F.coalesce("next", "_first")).drop("_range", "_first")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter
    is replaced by the start of the next document, with the likeness of the
    document to the copy and to the next document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = _with_next(texts)
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = own.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - quarter), F.substring("next.text", F.lit(1), quarter)))
    both = with_fingerprint(edited, "edited", "edited_selected").withColumn("hashes", hashes(F.col("selected")))
    return both.select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("selected")).alias("fingerprint"), as_text(F.col("edited_selected")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), hashes(F.col("edited_selected"))).alias("near_edited"),
        likeness(F.col("hashes"), hashes(F.col("next.selected"))).alias("near_next"),
    )
