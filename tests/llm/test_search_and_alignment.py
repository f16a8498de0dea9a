"""Lexical search, exact duplicates and token alignment against plain computations."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadsmith.llm import lexical_search
from leadsmith.llm.exact_duplicates import label_duplicates, remember_texts, sha256
from leadsmith.llm.lexical_search import search
from leadsmith.llm.storage import shared_path
from leadsmith.llm.token_alignment import align_tokens, byte_level_vocabulary, default_tokenizers, piece_bytes, pieces_of
from leadsmith.llm.token_files import default_tokenizer

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))


def _ranking(docs, items, k):
    """Every item against every document, one by one."""
    counts = [(i, _terms(t)) for i, t in docs if _terms(t)]
    n, all_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            length = 50 + 50 * c.total() * n // all_terms
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, -1 if doc_id is None else doc_id))
        found += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_search_ranks_like_a_full_scan(spark, documents, nothing, prose, monkeypatch):
    items = [(1, prose(1, 30)), (2, "BON bon, bon-Dur_dan É9 é9"), (3, None), (4, "?!"), (4, prose(8, 300)), (None, "words two")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    extra = spark.createDataFrame([(20 + i, f"bon É9 {prose(i % 3, 4)}", "a", "en") for i in range(60)], documents.schema)
    docs = documents.union(extra)
    plain = _ranking([(r["doc_id"], r["text"]) for r in docs.collect()], items, 7)
    rows = lambda: sorted(((r["item_id"], r["rank"], -1 if r["doc_id"] is None else r["doc_id"], r["score"]) for r in search(docs, table, 7).collect()), key=str)
    assert rows() == plain
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 2)  # several blocks of items
    assert rows() == plain
    assert search(nothing, table).count() == 0 and search(docs, table.where("false")).count() == 0


def test_tiles_add_up_to_the_whole_product():
    items, weights = [[0, 5, 9_000], [], list(range(9_001))], lexical_search.np.arange(1.0, 9_002)
    total = lexical_search.np.zeros((9_001, 3))
    for first, column, part in lexical_search.item_tiles(items, weights):
        held = column >= 0
        total[held, first:first + part.shape[1]] += part[column[held]]
    assert total.sum(axis=0).tolist() == [1 + 6 + 9_001, 0, weights.sum()]


def _groups(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "")].append((-len(r["text"] or ""), -1 if r["doc_id"] is None else r["doc_id"]))
    return {(i, -n): (min(own)[1], len(own), (n, i) == min(own)) for own in groups.values() for n, i in own}


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)], ids=["sha-256", "with collisions"])
def test_duplicates_are_found_across_arrivals(spark, documents, digest):
    """The stream stops between two arrivals and goes on with what it remembers."""
    source, state = shared_path(spark, "arrivals"), shared_path(spark, "texts")
    late = spark.createDataFrame([(30, "two  words ", "a", "en"), (31, " ", "b", "en"), (32, "two words", "b", "en")], documents.schema)
    for arrived in (documents, late, documents.where("false")):
        arrived.write.mode("append").parquet(source)
        stream = spark.readStream.schema(documents.schema).parquet(source)
        remember_texts(stream.select("doc_id", "text", F.col("_metadata.file_path").alias("file")), state, digest)
    docs = spark.read.parquet(source)
    expected = _groups(docs)
    lengths = {r["doc_id"]: len(r["text"] or "") for r in docs.collect()}
    rows = label_duplicates(docs, state, digest).collect()
    assert len(rows) == docs.count()
    for r in rows:
        own = -1 if r["doc_id"] is None else r["doc_id"]
        assert (-1 if r["keep_id"] is None else r["keep_id"], r["group_size"], r["kept"]) == expected[own, lengths[r["doc_id"]]]


def test_alignment_matches_a_byte_by_byte_comparison(spark, documents, nothing):
    odd = ["a  b", " x", "it's don't é.  z\n\n", "<|endoftext|> <s> a", "日本。 x", "end ", "▁ sign", "ﬁ ½ x"]
    docs = documents.select("doc_id", "text").where("doc_id <> 3").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id bigint, text string"))
    definition, model = default_tokenizers()
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_a, bytes_b = byte_level_vocabulary(definition), piece_bytes(second)
    plain, counts = {}, Counter()
    for r in docs.collect():
        text = " " + (r["text"] or "")
        a, b = first.encode(text, add_special_tokens=False).ids, second.encode(text[1:])
        groups, own, ends = [], ([], []), [0, 0]
        if text != " " and b"".join(bytes_a[i] for i in a) == b"".join(bytes_b[i] for i in b) == text.encode():
            a, b = a[::-1], b[::-1]
            while a or b:
                side = int(ends[0] > ends[1] or not a)
                own[side].append((a, b)[side].pop())
                ends[side] += len((bytes_a, bytes_b)[side][own[side][-1]])
                if ends[0] == ends[1]:
                    groups.append(own)
                    own = ([], [])
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        plain[r["doc_id"]] = groups, links
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    found = align_tokens(docs, definition, model, block=300).collect()
    assert len(found) == docs.count()
    for r in found:
        groups, links = plain[r["doc_id"]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(r)[1:] == (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else "")
    assert align_tokens(nothing, definition, model).count() == 0


def test_long_texts_are_cut_between_words(prose):
    text = prose(6, 300_000)
    pieces = list(pieces_of(text))
    assert len(pieces) > 1 and " ".join(pieces) == text and list(pieces_of("")) == []
