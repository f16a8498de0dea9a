"""Round trips of WARC archives and token files, page verdicts and models."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadsmith.llm import quality, toxicity
from leadsmith.llm.huffman import STEP, Code, code_lengths
from leadsmith.llm.labelled import labelled_sample
from leadsmith.llm.storage import shared_path
from leadsmith.llm.token_files import default_tokenizer, read_checksums, read_tokens, write_tokens
from leadsmith.llm.transcripts import fit_turns, parse_transcripts
from leadsmith.llm.url_filters import Rule, judge_pages
from leadsmith.llm.warc import read_archives, with_payloads, write_archives


def test_archives_keep_every_capture_and_one_payload(spark):
    long = "WARC/1.1\r\n\r\n\0é" + "ab" * 9_000_000  # over 16 MiB, with the format's own signs
    pages = [(1, "http://a/é b", "same"), (2, "http://b", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c", ""),
             (None, "http://d", "other"), (5, "http://e", long)]
    path = shared_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "capture_id bigint, uri string, payload string"), path, "2025-01-01T00:00:00Z")
    records = with_payloads(read_archives(spark, path)).collect()
    expected = sorted((str(i), (p or "").encode()) for i, _, p in pages)
    assert sorted((str(r["capture_id"]), bytes(r["payload"])) for r in records) == expected
    for r in records:
        payload = bytes(r["payload"])
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert sorted((str(r["capture_id"]), r["refers_to"]) for r in records if r["record_type"] == "revisit") == [("1", 2), ("2", 2), ("3", 4)]
    assert len({r["record_id"] for r in records}) == len(pages)


@pytest.mark.parametrize("n", [0, 1, 2, STEP - 1, STEP, STEP + 1, 50_000])
def test_codes_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint16)
    code = Code(code_lengths(np.bincount(ids, minlength=50_000)))
    packed, offsets = code.pack(ids)
    assert (code.unpack(packed, offsets, n) == ids).all()


def test_codes_are_as_short_as_huffman_codes():
    counts = np.random.default_rng(2).integers(1, 1000, 300)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, pair)
        total += pair
    assert (code_lengths(counts) * counts).sum() == total


def test_token_files_hold_the_tokenizers_ids(spark, documents, nothing):
    odd = ["a  b", " x", "it's don't é.  z\n\n", "1,2. ½ x_. y", "<|endoftext|> a", "tab\t x", "日本。 x", "end "]
    docs = documents.select("doc_id", "text").where("doc_id <> 3").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id bigint, text string"))
    path = shared_path(spark, "tokens")
    write_tokens(docs, path, default_tokenizer())
    found = {r["doc_id"]: r for r in read_checksums(spark, path).collect()}
    decoded = {r["doc_id"]: r["ids"] for r in read_tokens(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert decoded[r["doc_id"]] == ids
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found[r["doc_id"]]) == (r["doc_id"], start, len(ids), crc)
        start += len(ids)
    empty = shared_path(spark, "tokens")
    write_tokens(nothing, empty, default_tokenizer())
    assert read_tokens(spark, empty).count() == 0


def test_pages_are_judged_by_rules_then_links(spark):
    pages = spark.createDataFrame([
        (1, "http://Good.org/a?x", '<a href="http://friend.net/x">'), (2, "https://bad.com/de/1#y", ""),
        (3, "http://friend.net/", '<a href="/own">'), (4, "http://farm.net", "<a href='//bad.com/de/1'>"), (5, None, None), (6, "no address", ""),
        (7, "http://notorg/", ""),
    ], "page_id bigint, url string, html string")
    rules = [Rule("org", "/", "allow"), Rule("com", "/de/", "block"), Rule("com", "/de/1/free", "allow")]
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_pages(pages, rules).collect()}
    assert found == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/1", "com/de/", "block"), 3: ("friend.net", "/", None, "allow"),
        4: ("farm.net", "", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("notorg", "/", None, "allow")}
    assert judge_pages(pages.where("false"), rules).count() == 0


def test_trust_flows_as_far_as_links_go(spark):
    """A made-up chain of hosts from one that a rule allows, and a loop at its end."""
    n = 42
    links = {i: [i + 1] for i in range(n)} | {n: [n - 1]}
    pages = spark.createDataFrame(
        [(i, f"http://h{i}.net/", "".join(f'<a href="http://h{j}.net/">' for j in to)) for i, to in links.items()], "page_id bigint, url string, html string")
    found = {r["page_id"]: r["trust"] for r in judge_pages(pages, [Rule("h0.net", "/", "allow")]).collect()}
    scores = [1.0] + [0.0] * n
    for _ in range(200):
        moved = [0.15] + [0.0] * n
        for i, to in links.items():
            moved[to[0]] += 0.85 * scores[i]
        scores = moved
    assert all(found[i] == pytest.approx(scores[i], abs=1e-3) for i in found) and found[40] > 1e-4


def test_nearest_examples_are_exact():
    random = np.random.default_rng(3)
    vectors = [(np.sort(random.choice(40, 5, replace=False)), random.integers(1, 5, 5)) for _ in range(500)]
    index = toxicity.BlockMaxIndex(np.arange(500), np.ones(500), np.zeros(500, int), vectors, random.random(40) + 0.1)
    dense = np.zeros((500, 40))
    for row, i in zip(dense, index.ids):
        row[vectors[i][0]] = index.weigh(*vectors[i])
    for terms, times in vectors[:50]:
        query = np.zeros(40)
        query[terms] = index.weigh(terms, times)
        assert index.nearest(terms, times, 10)[1] == pytest.approx(np.sort(dense @ query)[::-1][:10])


@pytest.fixture(scope="module")
def marked(spark, prose):
    """Made-up documents; every third has a made-up slur, every fifth shouts."""
    text = lambda i: prose(1000 + i, 60 + i % 90) + (f" slurword {prose(i, 5)}" if i % 3 == 0 else "")
    docs = spark.createDataFrame([(i, text(i).upper() if i % 5 == 0 else text(i)) for i in range(600)], "doc_id bigint, text string")
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))


def test_toxicity_of_unseen_documents(marked, documents):
    docs, labels = marked
    sample = labelled_sample(docs, labels.where("doc_id < 400"), "toxic", 100)
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs, sample).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(400, 600))
    odd = toxicity.toxicity(documents, sample).collect()
    assert len(odd) == documents.count() and all(0 <= r["score"] < toxicity.THRESHOLD for r in odd)
    assert toxicity.toxicity(docs, labelled_sample(docs, labels.where("false"), "toxic", 9)).where("score > 0").count() == 0


def test_insults_count_after_whatever_word(spark, prose):
    """Made-up documents; every third has a made-up slur, always after the same word."""
    docs = spark.createDataFrame(
        [(i, prose(5000 + i, 60) + (" you slurword" if i % 3 == 0 else " you")) for i in range(300)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    assert "slurword" in toxicity.marking_terms(labelled_sample(docs, labels, "toxic", 100))


def test_quality_of_unseen_documents(marked, documents):
    docs, labels = marked
    model = quality.fit_quality(labelled_sample(docs, labels.where("doc_id < 400"), "quality", 300))
    scores = {r["doc_id"]: r["score"] for r in quality.with_quality(docs, model).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == (i % 5 != 0) for i in range(400, 600))
    assert quality.with_quality(documents, model).where("score between 0 and 1").count() == documents.count()
    assert quality.fit_quality(labelled_sample(docs, labels.where("false"), "quality", 9)) is None


def test_turns_are_found_without_some_markers(spark, prose):
    """Made-up chats; every seventh lacks its second marker."""
    chats = []
    for i in range(140):
        second = "" if i % 7 == 0 else "Bot: "
        chats.append((i, f"User: {prose(i, 8)}?\n\n{second}{prose(i + 500, 70)}\nmore {prose(i, 9)}\n\nUser: thanks", [2, 4, 5, 2]))
    labelled = spark.createDataFrame(chats, "conv_id bigint, text string, states array<bigint>")
    model = fit_turns(labelled.where("conv_id < 70"))
    found = parse_transcripts(labelled.where("conv_id >= 70"), model).collect()
    assert all(r["roles"] == ["user", "assistant", "user"] and r["turns"][2] == "thanks" for r in found)
    blank = spark.createDataFrame([(1, None), (2, " \n"), (None, "hello")], "conv_id bigint, text string")
    assert [len(r["turns"]) for r in parse_transcripts(blank, model).collect()] == [0, 0, 1]


def test_tokenizer_folder_is_a_setting():
    assert default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
