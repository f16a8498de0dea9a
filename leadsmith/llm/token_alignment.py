"""How the tokens of two tokenizers cover the same text.

Both tokenizers cut a text into pieces.  Where both have a piece that ends at
the same byte, the text falls into groups: the shortest stretches that both
cover with whole tokens.  The ends of each tokenizer's tokens are keys of a
dictionary that gives the token's place; the keys that both dictionaries hold,
in order, slice the two id lists into groups.  Every pair of ids in a group is
linked, and links that many documents agree on show which ids correspond.

Neither tokenizer has a token that goes on after a character and a space, so a
single space between characters always starts a group.  Long texts are cut at
such places and worked through piece by piece.

Defined results: missing and empty texts, and texts whose tokens don't give
back their own bytes, have no tokens, groups or links; rows are judged one by
one, so repeated or missing ids don't mix.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.storage import stored
from leadsmith.llm.words import in_portions

BLOCK = 2_000_000
PIECE = 1 << 19
_AT_ONCE = 2000
_MANY = 4096
_SHIFT = 40
_CUT = re.compile(r"(?<=\S) (?=\S)")
# How byte-level vocabularies of this kind cut text before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def byte_level_vocabulary(definition: str) -> dict[int, bytes]:
    """The bytes of each id of a byte-level BPE tokenizer, given as JSON text,
    without its special tokens.  Bytes that print stand for themselves in its
    entries, the others for the characters from 256 on."""
    model = json.loads(definition)
    special = {t["id"] for t in model["added_tokens"]}
    prints = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in prints]
    byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    return {i: bytes(byte[c] for c in entry) for entry, i in model["model"]["vocab"].items() if i not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a piece model."""
    return [bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both id lists are cut into groups, given the byte each token ends at."""
    place_a, place_b = (dict(zip(ends.tolist(), count(1))) for ends in (ends_a, ends_b))
    common = sorted(place_a.keys() & place_b.keys())
    return tuple(np.array([0, *map(place.__getitem__, common)]) for place in (place_a, place_b))


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their times."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, times, len(distinct)).astype(np.int64)


class Piece(NamedTuple):
    """Numbers of tokens and groups, the groups as text, and the distinct links
    with how often each occurs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns many pieces of text at once, laid end to end."""

    def __init__(self, definition: str, model: bytes):
        vocabulary = byte_level_vocabulary(definition)
        self.a = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks={b: i for i, b in vocabulary.items()}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)], piece_bytes(self.b)
        self.size_a, self.size_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Each id as text with the sign that follows it inside a group and at its end.
        signs = np.array([f"{i}{sign}".encode() for ids, end in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(ids)) for sign in ("," + end)])
        self.signs, self.sign_sizes = signs.view(np.uint8).reshape(len(signs), -1), np.char.str_len(signs)

    def _ids(self, text: str, b: list[int]) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers; none when they don't give back the text."""
        a, own = self.a.encode_ordinary(" " + text), (" " + text).encode()
        same = b"".join(map(self.bytes_a.__getitem__, a)) == own == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])

    def _text(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, and where the text of each group starts."""
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[cut_a[1:] - 1], last_b[cut_b[1:] - 1] = 1, 1
        order = np.zeros(len(a) + len(b), int)
        order[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = 2 * (len(self.bytes_a) + b) + last_b
        text = self.signs[order].ravel()
        return text[text != 0], np.concatenate([[0], np.cumsum(self.sign_sizes[order])])[cut_a + cut_b]

    def _links(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of each piece, the piece in the upper bits, and their times."""
        n_a, n_b = np.diff(cut_a), np.diff(cut_b)
        pairs = np.where(n_a * n_b <= _MANY, n_a * n_b, 0)
        group = np.repeat(np.arange(len(pairs)), pairs)
        k = np.arange(len(group)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        keys = [(owner[group] << _SHIFT) + a[cut_a[group] + k // n_b[group]] * len(self.bytes_b) + b[cut_b[group] + k % n_b[group]]]
        times = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(pairs == 0):  # a large group by its distinct ids
            (own_a, times_a), (own_b, times_b) = (np.unique(x[c[g]:c[g + 1]], return_counts=True) for x, c in ((a, cut_a), (b, cut_b)))
            keys.append((owner[g] << _SHIFT) + np.add.outer(own_a * len(self.bytes_b), own_b).ravel())
            times.append(np.multiply.outer(times_a, times_b).ravel())
        return _summed(np.concatenate(keys), np.concatenate(times))

    def align(self, pieces: list[str]) -> Iterator[Piece]:
        ids = [self._ids(*x) for x in zip(pieces, self.b.encode(pieces, num_threads=1))]
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in zip(*ids))
        cut_a, cut_b = groups_of(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        ends = np.searchsorted(cut_a, np.cumsum([0, *(len(x[0]) for x in ids)]))  # pieces end with a group
        text, starts = self._text(a, b, cut_a, cut_b)
        keys, times = self._links(a, b, cut_a, cut_b, np.repeat(np.arange(len(pieces)), np.diff(ends)))
        parts = np.searchsorted(keys, np.arange(len(pieces) + 1) << _SHIFT)
        for i, (own_a, own_b) in enumerate(ids):
            links = slice(parts[i], parts[i + 1])
            yield Piece(len(own_a), len(own_b), int(ends[i + 1] - ends[i]), text[starts[ends[i]]:starts[ends[i + 1]]].tobytes(),
                        keys[links] & ((1 << _SHIFT) - 1), times[links])


def pieces_of(text: str) -> Iterator[str]:
    """A text in pieces of at least ``PIECE`` characters; the space between two is left out."""
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end + 1


def _row(pieces: list[Piece]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
    """The columns of ``_COUNTS``, the distinct links and their times of a whole text."""
    if not pieces or not all(p.n_a for p in pieces):
        return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    links, times = pieces[0][-2:] if len(pieces) == 1 else _summed(*(np.concatenate(x) for x in list(zip(*pieces))[-2:]))
    n_a, n_b, n_groups = (sum(x) for x in list(zip(*pieces))[:3])
    return n_a, n_b, n_groups, int(times.sum()), hashlib.sha256(b"".join(p.groups for p in pieces)[:-1]).hexdigest(), links, times


_LOADED: dict[tuple[str, bytes], Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """A worker process keeps its last aligner for its next tasks."""
    if (definition, model) not in _LOADED:
        _LOADED.clear()
        _LOADED[definition, model] = Aligner(definition, model)
    return _LOADED[definition, model]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)))


def _align_texts(tokenizers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in in_portions(texts, PIECE):
                cut = [list(pieces_of(t or "")) for t in texts[first:last]]
                found = chain.from_iterable(aligner.align(list(part)) for part in batched(chain.from_iterable(cut), _AT_ONCE))
                *counts, links, times = zip(*(_row(list(islice(found, len(c)))) for c in cut))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *map(pa.array, counts), _lists(links), _lists(times)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])
    return run


def _lookup(table):
    """Sums over the links of a document that a block of the link counts holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = table.value
        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
            at = np.minimum(np.searchsorted(known, links), len(known) - 1)
            times = np.where(known[at] == links, times, 0)
            ends = np.concatenate([[0], np.cumsum(batch.column("links").value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * best[at], times * documents[at])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)], ["row", "n_best", "count_sum"])
    return run


def _blocks(counts: DataFrame, size_b: int, most: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, end) of ids of the first tokenizer with about ``most`` links each."""
    first, held, last = 0, 0, -1
    for a, n in counts.groupBy(F.expr(f"link div {size_b}").alias("a")).count().orderBy("a").collect():  # a row per id of the vocabulary
        if held and held + n > most:
            yield first, a
            first, held = a, 0
        held, last = held + n, a
    if held:
        yield first, last + 1


def align_tokens(docs: DataFrame, definition: str, model: bytes, block: int = BLOCK) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_a, n_b, n_groups, n_links, n_best
    (links that no other link of their first id exceeds in documents), count_sum
    (over all links, the documents that have them) and groups_sha256.

    ``definition`` is a byte-level BPE tokenizer's JSON text, ``model`` a piece
    model's content.  Link counts are looked up in blocks of about ``block``."""
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _align_texts(share((definition, model))), f"doc_id bigint, {_COUNTS}, links array<bigint>, times array<bigint>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents")), "links")

    sums = [rows.where("n_links = 0").select("row", F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"))]
    for first, end in _blocks(counts, size_b, block):
        part = counts.where(F.col("link").between(first * size_b, end * size_b - 1)).toArrow().sort_by("link")
        links, documents = (part.column(c).to_numpy() for c in ("link", "documents"))
        own = links // size_b
        most = np.zeros(end - first, np.int64)
        np.maximum.at(most, own - first, documents)
        table = share((links, documents, documents == most[own - first]))
        sums.append(rows.select("row", "links", "times").where("n_links > 0").mapInArrow(_lookup(table), "row bigint, n_best bigint, count_sum bigint"))
    summed = reduce(DataFrame.union, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(summed, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def default_tokenizers() -> tuple[str, bytes]:
    """A byte-level BPE definition and a piece model from the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()
