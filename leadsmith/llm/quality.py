"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words; only the document has a
label.  A small encoder turns measures of each passage into a vector, gated
attention weighs the passages, and the weighted mean decides (Ilse et al.,
"Attention-based Deep Multiple Instance Learning", ICML 2018).  Encoder,
attention and classifier are trained together on a bounded sample of labelled
documents; every passage of every text is scored.

Defined results: a document without words is one empty passage, scored by the
model like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.columns import apart
from leadsmith.llm.labelled import Sample

PASSAGE = 50
PER_LABEL = 1500
THRESHOLD = 0.3
_HIDDEN, _GATE = 16, 8
_STEPS, _RATE, _DECAY = 150, 0.02, 1e-4

_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"|/\\<>{}[]=_~^`", b"#$%&*@+", b"\n", b" \t",
    bytes(range(128, 256)),
)
_KIND = np.full(256, len(_CLASSES))
for _k, _members in enumerate(_CLASSES):
    _KIND[list(_members)] = _k


def _measures(words: list[str], text: str) -> list[float]:
    raw = text.encode("utf-8", "replace")
    size, n = max(len(raw), 1), max(len(words), 1)
    lengths = list(map(len, words)) or [0]
    kinds = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=len(_CLASSES))
    return [
        *(kinds[:len(_CLASSES)] / size),
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(lengths) / n / 10,
        np.log1p(max(lengths)), sum(x <= 2 for x in lengths) / n, np.log1p(n),
    ]


def passages(text: str | None) -> np.ndarray:
    """One row of measures per passage of the whole text."""
    parts = (text or "").split(" ")
    chunks = [parts[i:i + PASSAGE] for i in range(0, len(parts), PASSAGE)]
    return np.array([_measures(" ".join(c).split(), " ".join(c)) for c in chunks], np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Scores bags of passages given as stacked rows and the bags' first rows."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, totals: dict[int, int]):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        random = np.random.default_rng(7)
        shape = {"encode": (rows.shape[1], _HIDDEN), "encode_0": (_HIDDEN,), "look": (_HIDDEN, _GATE), "gate": (_HIDDEN, _GATE),
                 "attend": (_GATE,), "decide": (_HIDDEN,), "decide_0": (1,)}
        self.w = {k: (random.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("_0"))).astype(np.float32) for k, s in shape.items()}
        self._train(rows, starts, labels)
        # Back from the sample's balance of labels to that of all labelled rows.
        seen = np.bincount(labels.astype(int), minlength=2)
        self.shift = float(np.log((totals[1] + 1) / (totals[0] + 1)) - np.log((seen[1] + 1) / (seen[0] + 1)))

    def _forward(self, rows, starts):
        w, x = self.w, (rows - self.mean) / self.scale
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        energy = (look * gate) @ w["attend"]
        part = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        part /= np.add.reduceat(part, starts)[bag]
        z = np.add.reduceat(part[:, None] * h, starts)
        return x, bag, h, look, gate, part, z, z @ w["decide"] + w["decide_0"][0]

    def _gradients(self, rows, starts, labels):
        w = self.w
        x, bag, h, look, gate, part, z, logit = self._forward(rows, starts)
        error = (_sigmoid(logit) - labels) / len(labels)
        back_z = (error[:, None] * w["decide"])[bag]
        back_part = (back_z * h).sum(axis=1)
        back_energy = part * (back_part - np.add.reduceat(part * back_part, starts)[bag])
        back_mixed = back_energy[:, None] * w["attend"]
        back_look = back_mixed * gate * (1 - look ** 2)
        back_gate = back_mixed * look * gate * (1 - gate)
        back_h = part[:, None] * back_z + back_look @ w["look"].T + back_gate @ w["gate"].T
        back_x = back_h * (1 - h ** 2)
        return {"encode": x.T @ back_x, "encode_0": back_x.sum(axis=0), "look": h.T @ back_look, "gate": h.T @ back_gate,
                "attend": (look * gate).T @ back_energy, "decide": z.T @ error, "decide_0": np.array([error.sum()])}

    def _train(self, rows, starts, labels):
        """Adam over the whole sample at every step."""
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, _STEPS + 1):
            for k, g in self._gradients(rows, starts, labels).items():
                g = g + _DECAY * self.w[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.w[k] -= _RATE * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(rows, starts)[-1] + self.shift)


def _stack(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags[:-1]])


def _measure_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, label in zip(*batch.columns):
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()], pa.int64()), pa.array([label.as_py()], pa.int32()), pa.array([passages(text.as_py()).tobytes()])],
                ["doc_id", "label", "rows"],
            )


def fit_quality(sample: Sample) -> AttentionModel | None:
    """The model of a labelled sample; None if it lacks one of the labels."""
    rows = sample.rows.select("doc_id", "text", F.col("label").cast("int")).mapInArrow(
        _measure_sample, "doc_id bigint, label int, rows binary").collect()  # measures of a bounded sample
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["rows"])))
    labels = np.array([r["label"] for r in rows], np.float32)
    if len(set(labels)) < 2:
        return None
    bags = [np.frombuffer(bytes(r["rows"]), np.float32).reshape(-1, len(_CLASSES) + 6) for r in rows]
    return AttentionModel(*_stack(bags), labels, sample.totals)


def with_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score``: how likely the whole text is of good quality
    (0.5 for all without a model)."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        found = []
        for i in range(0, len(texts), 200):
            found.append(shared.value.scores(*_stack([passages(t) for t in texts.iloc[i:i + 200]])))
        return type(texts)(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn("score", score("text"))


def good_documents(docs: DataFrame, model: AttentionModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold."""
    return apart(docs, lambda own: with_quality(own, model).where(F.col("score") >= threshold))
