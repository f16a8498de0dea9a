"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over terms that mark toxic examples: words, and word
beginnings of four and five letters, which also catch inflected forms.  The
nearest examples by cosine come from an inverted index whose posting lists are
cut into blocks with the greatest weight of each; blocks that can't reach the
best ones found so far are skipped, so the result is exact (Ding and Suel,
"Faster top-k document retrieval using block-max indexes", SIGIR 2011).

Neighbours vote with their cosine, each standing for as many labelled documents
as its label was sampled from, which keeps the score a probability.  The
examples are a bounded sample; document frequencies count the whole corpus.

Defined results: a text without marking terms, a blank or a missing one has no
neighbours and gets the share of toxic documents among such examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.labelled import Sample
from leadsmith.llm.near_duplicates import BANDS, sketched
from leadsmith.llm.storage import stored

PER_LABEL = 2000
NEIGHBOURS = 25
THRESHOLD = 0.7
MIN_CHI2 = 16.0
_BLOCK = 64
_WORD = re.compile(r"\w+")
_STEMS = (4, 5)


def _terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


def _terms_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct term of a text."""
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label")):
            terms = {t for w in set(_WORD.findall(text.as_py().lower())) for t in _terms_of(w)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(terms), pa.string()), pa.array([label.as_py()] * len(terms), pa.int32())], ["term", "label"])


def _without_copies(rows: DataFrame) -> list[int]:
    """Ids of the examples (doc_id, text, label) without near copies of one with
    the same label: texts that share 80 % agree in about a quarter of their bands."""
    label = dict(rows.select("doc_id", "label").collect())
    found = sorted((r["doc_id"], r["bands"]) for r in sketched(rows).where("n_shingles > 0").collect())  # a bounded sample
    kept: dict[int, list[int]] = {0: [], 1: []}
    bands = {k: np.zeros((len(found), BANDS), np.int64) for k in kept}
    for i, own in found:
        k = label[i]
        n = len(kept[k])
        if not ((bands[k][:n] == own).sum(axis=1) >= BANDS // 4).any():
            bands[k][n] = own
            kept[k].append(i)
    return kept[0] + kept[1]


def marking_terms(sample: Sample) -> list[str]:
    """All terms that more toxic than clean examples have, by a chi-squared
    test.  Near copies with the same label count once, so that the words of a
    text with many copies don't pass for marks."""
    rows = stored(sample.rows.select("doc_id", "text", F.col("label").cast("int")).dropDuplicates(["doc_id"]), "examples")
    single = rows.sparkSession.createDataFrame([(i,) for i in _without_copies(rows)], "doc_id bigint")
    rows = rows.join(F.broadcast(single), "doc_id")
    sizes = {0: 0, 1: 0} | {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = float(sizes[0]), float(sizes[1])
    if not clean or not toxic:
        return []
    counts = rows.mapInArrow(_terms_in, "term string, label int").groupBy("term").agg(
        F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
    a, b = F.col("toxic"), F.col("clean")
    rest = F.lit(toxic + clean) - a - b
    chi2 = (toxic + clean) * F.pow(a * (clean - b) - b * (toxic - a), 2) / ((a + b) * F.greatest(rest, F.lit(1.0)) * toxic * clean)
    found = counts.where((chi2 >= MIN_CHI2) & (a / toxic > b / clean))
    return [r["term"] for r in found.orderBy("term").collect()]  # terms of a bounded sample


class Vocabulary:
    def __init__(self, terms: list[str]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.words = {t for t in terms if not t.endswith("*")}
        self.stems = {n: {t[:-1] for t in terms if t.endswith("*") and len(t) == n + 1} for n in _STEMS}

    def counts(self, text: str | None) -> dict[int, int]:
        """How often each term of the vocabulary occurs in the whole text."""
        words = _WORD.findall((text or "").lower())
        short, long = (self.stems[n] for n in _STEMS)
        near = [w for w in set(words) if w in self.words or w[:_STEMS[0]] in short or w[:_STEMS[1]] in long]
        found: Counter = Counter()
        if near:
            times = Counter(words)
            for w in near:
                for t in _terms_of(w):
                    if t in self.number:
                        found[self.number[t]] += times[w]
        return dict(sorted(found.items()))


def _vectors(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.value.counts(t.as_py()) for t in batch.column("text")]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *(pa.array([list(f) if k else list(f.values()) for f in found], pa.list_(pa.int64())) for k in (1, 0))],
                [*rest.schema.names, "terms", "times"],
            )
    return run


class BlockMaxIndex:
    """Examples as unit vectors; ``nearest`` gives the exact best by cosine."""

    def __init__(self, ids: np.ndarray, votes: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray):
        self.idf = idf
        unit = [self.weigh(*v) for v in vectors]
        # Examples with the same heaviest term share blocks, so that few blocks matter to a query.
        order = sorted((i for i in range(len(ids)) if len(vectors[i][0])), key=lambda i: (vectors[i][0][np.argmax(unit[i])], ids[i]))
        self.ids, self.votes, self.toxic = ids[order], votes[order], toxic[order]
        postings: dict[int, dict[int, list]] = {}
        for at, i in enumerate(order):
            for term, weight in zip(vectors[i][0], unit[i]):
                postings.setdefault(int(term), {}).setdefault(at // _BLOCK, []).append((at % _BLOCK, weight))
        self.blocks = -(-len(order) // _BLOCK)
        self.postings = {t: {b: tuple(map(np.array, zip(*p))) for b, p in blocks.items()} for t, blocks in postings.items()}
        self.most = {t: (np.array(list(blocks)), np.array([w.max() for _, w in blocks.values()])) for t, blocks in self.postings.items()}

    def weigh(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(times)) * self.idf[terms]
        return weights / max(np.sqrt((weights ** 2).sum()), 1e-12)

    def nearest(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples, best first."""
        query = [(self.postings[t], self.most[t], w) for t, w in zip(terms.tolist(), self.weigh(terms, times)) if t in self.postings]
        bound = np.zeros(self.blocks)
        for _, (blocks, most), weight in query:
            bound[blocks] += weight * most
        at, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= (cosines[-1] if len(at) == k else 0):
                break
            found = np.zeros(_BLOCK)
            for postings, _, weight in query:
                if block in postings:
                    places, weights = postings[block]
                    found[places] += weight * weights
            some = np.flatnonzero(found)
            at, cosines = np.concatenate([at, block * _BLOCK + some]), np.concatenate([cosines, found[some]])
            best = np.lexsort((at, -cosines))[:k]
            at, cosines = at[best], cosines[best]
        return at, cosines


def _scores(index, base: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        for batch in batches:
            scores, evidence = [], []
            for terms, times in zip(batch.column("terms"), batch.column("times")):
                at, cosines = examples.nearest(terms.values.to_numpy(), times.values.to_numpy(), NEIGHBOURS) if len(terms) else ((), 0)
                votes = cosines * examples.votes[at] if len(at) else np.zeros(0)
                scores.append(float((votes @ examples.toxic[at] + base if len(at) else base) / (votes.sum() + 1)))
                evidence.append(examples.ids[at].tolist() if len(at) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])
    return run


def toxicity(docs: DataFrame, sample: Sample) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score (how likely the text is
    toxic) and evidence (ids of the nearest examples, best first)."""
    share = docs.sparkSession.sparkContext.broadcast
    terms = marking_terms(sample)
    vocabulary = share(Vocabulary(terms))
    vectors = stored(docs.select("doc_id", "text").mapInArrow(
        _vectors(vocabulary), "doc_id bigint, terms array<bigint>, times array<bigint>"), "vectors")
    documents = vectors.count()
    idf = np.full(max(len(terms), 1), np.log(documents + 1) + 1)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term
        idf[r["term"]] = np.log((documents + 1) / (r["count"] + 1)) + 1

    examples = sample.rows.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(
        _vectors(vocabulary), "doc_id bigint, label int, terms array<bigint>, times array<bigint>"
    ).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()  # a bounded sample
    toxic = np.array([r["label"] for r in examples], int)
    sizes = np.bincount(toxic, minlength=2)
    votes = np.array([sample.totals[k] / sizes[k] for k in toxic])
    plain = np.array([not r["terms"] for r in examples], bool)
    base = float((votes * toxic)[plain].sum() / max(votes[plain].sum(), 1)) if len(examples) else 0.0
    index = BlockMaxIndex(np.array([r["doc_id"] for r in examples], np.int64), votes, toxic,
                          [(np.array(r["terms"], int), np.array(r["times"], int)) for r in examples], idf)
    return vectors.mapInArrow(_scores(share(index), base), "doc_id bigint, score double, evidence array<bigint>")
