"""Fingerprints, near duplicates, benchmark overlaps and mixing against plain computations."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from leadsmith.llm import fingerprints, mixing, quality
from leadsmith.llm.decontamination import benchmark_overlaps, without_overlaps
from leadsmith.llm.near_duplicates import near_duplicates, without_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sets(rows, size):
    found = []
    for r in rows:
        words = WORD.findall((r["text"] or "").lower())
        runs = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
        found.append((r["doc_id"], runs))
    return found


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(documents, size):
    sets = _sets(documents.collect(), size)
    root = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates(documents, size=size).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"]) for r in found) == sorted((i or -1, len(s)) for i, s in sets)
    assert all(r["component_id"] == root.get(r["doc_id"]) for r in found)
    assert all(r["kept"] == (r["doc_id"] is None or root[r["doc_id"]] == r["doc_id"]) for r in found)


def test_partners_are_found_among_many_texts_with_one_passage(spark, prose):
    """Made-up texts share a passage just too short to link them; every two share eight more words, which do."""
    passage, n = prose(1, 160), 1000
    rows = [(i, f"{passage} own{i} {prose(10 + i // 2, 8)} {prose(10_000 + i, 11)}") for i in range(n)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - i % 2 for i in range(n)}


def test_one_document_of_each_group_stays(documents):
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, -1, 3, 4, 5, 6, 7, 8, 11]


def _winnow(text):
    """Positions that winnowing selects, given the hash of each run of words."""
    picked = set()
    for i in range(max(len(text) - fingerprints.WINDOW + 1, min(len(text), 1))):
        window = text[i:i + fingerprints.WINDOW]
        picked.add(i + max(k for k, h in enumerate(window) if h == min(window)))
    return picked


def test_fingerprints_select_the_rightmost_minima(spark, documents, prose):
    text = "one two three four " * 10 + prose(5, 60)
    selected = fingerprints.with_fingerprint(spark.createDataFrame([(text,)], "text string"), "text", "s").select(
        fingerprints.as_text(F.col("s"))).first()[0]
    words = WORD.findall(text)
    n = len(words) - fingerprints.GRAM + 1
    hashes = spark.createDataFrame([(i, *words[i:i + fingerprints.GRAM]) for i in range(n)], "i int, a string, b string, c string").select(
        "i", F.shiftrightunsigned(F.xxhash64(F.xxhash64("a"), F.xxhash64("b"), F.xxhash64("c")), 33)).orderBy("i").collect()
    assert {int(x.split(":")[0]) for x in selected.split(" ")} == _winnow([h[1] for h in hashes])


def test_edited_texts_take_the_next_document(documents, nothing):
    rows = {r["doc_id"]: r for r in fingerprints.edit_likeness(documents.where("doc_id <> 3")).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in documents.where("doc_id <> 3").collect()}
    order = sorted(texts)
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id], texts[order[(i + 1) % len(order)]]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id]["n_chars"] == len(text) and 0 <= rows[doc_id]["near_edited"] <= 1
    assert rows[0]["fingerprint"] == rows[2]["fingerprint"] and rows[0]["near_next"] > 0.9
    assert fingerprints.edit_likeness(nothing).count() == 0


def test_benchmark_items_are_found_despite_changed_words(spark, documents, prose):
    item = prose(77, 30).split(" ")
    changed = [w if i not in (7, 19) else "other" for i, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, prose(78, 40))], "item_id bigint, text string")
    docs = documents.union(spark.createDataFrame(
        [(50, prose(50, 90) + " " + " ".join(changed) + " " + prose(51, 9), "a", "en"), (None, " ".join(item), "a", "en")], documents.schema))
    found = benchmark_overlaps(docs, items).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["same_words"]) for r in found] == [(None, 1, 30), (50, 1, 28)]
    assert (found[1]["start_word"], found[1]["end_word"]) == (90, 120)
    clear = without_overlaps(docs, items)
    assert clear.columns == docs.columns
    assert sorted(map(str, clear.collect())) == sorted(map(str, documents.collect()))
    assert benchmark_overlaps(documents, items.where("false")).count() == 0


def test_short_items_are_found_word_for_word(spark, prose):
    short = prose(60, 6)
    items = spark.createDataFrame([(1, short), (2, prose(61, 10)), (3, "only five words in here")], "item_id bigint, text string")
    docs = [(1, f"{prose(1, 40)} {short.upper()} {prose(2, 9)}"), (2, short), (3, " ".join(short.split(" ")[:5])), (4, prose(61, 10)),
            (5, "only five words in here"), (6, short.replace(" ", " x ", 1))]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["same_words"]) for r in found) == [(1, 1, 6), (2, 1, 6), (4, 2, 10)]


def test_stages_keep_columns_of_any_name(spark, documents, prose):
    names = ["target", "size", "copies", "copy", "score", "digest", "listed", "row", "mix_key"]
    docs = documents.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    items = spark.createDataFrame([(1, prose(3, 80))], "item_id bigint, text string")
    stages = [mixing.repeated, quality_stage, lambda d: without_overlaps(d, items)]
    for stage in stages:
        rows = stage(docs).collect()
        assert rows and list(rows[0].asDict()) == docs.columns
        assert all(r[n] == (None if r["doc_id"] is None else f"{n}{r['doc_id']}") for r in rows for n in names)


def quality_stage(docs):
    return quality.good_documents(docs, None)


def _targets(sizes, share=1.5, most=2):
    """Share by weight, cut at the limits, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, free, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while free and left > 1e-9:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * unit >= most * sizes[s]}
        for s in over or free:
            targets[s] = min(most * sizes[s], weight[s] * unit)
            left -= targets[s]
        free = free - over if over else set()
    return targets


def test_mix_meets_the_targets_of_all_sources(documents, nothing):
    rows = mixing.mix(mixing.sized(documents)).collect()
    sizes = {}
    for r in documents.collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(WORD.findall(r["text"] or ""))
    targets = _targets(sizes)
    assert len(rows) == documents.count()
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert all(r["source_size"] == sizes[source] and r["target"] == pytest.approx(target) for r in own)
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=len(own))
    again = mixing.mix(mixing.sized(documents.repartition(5))).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.repeated(nothing).count() == 0 and mixing.repeated(documents).columns == documents.columns
