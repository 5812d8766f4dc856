"""Quality grades by ordinal regression.

All grades share one set of weights over hashed text features, so a text has one position on a scale;
ordered thresholds cut the scale into grades.  The chance of at least grade k is the logistic function of
the position less threshold k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as digest

from nightaudit.llm.labelled import labelled_sample

BUCKETS = 1 << 17
# Classes of bytes: capitals, other letters, digits; marks stand for themselves.
_CLASSES = bytes(0x41 if 0x41 <= b <= 0x5A else 0x61 if b >= 0x80 or 0x61 <= b <= 0x7A else 0x30 if 0x30 <= b <= 0x39 else b for b in range(256))


def word_buckets(word: bytes) -> tuple[int, int]:
    """A word without case, and its shape: the classes of its first two and last four characters."""
    shape = word.translate(_CLASSES)
    return digest(word.lower()) % BUCKETS, digest(shape[:2] + b" " + shape[-4:]) % BUCKETS


def text_buckets(words: list[bytes]) -> list[int]:
    """Features of the text as a whole: its length, and how many of its words are distinct."""
    distinct = 10 * len(set(words)) // len(words) if words else "none"
    return [digest(f"length {len(words).bit_length()}".encode()) % BUCKETS, digest(f"distinct {distinct}".encode()) % BUCKETS]


def fit_quality(docs: DataFrame, labels: DataFrame, per_value: int = 2000, passes: int = 12, rate: float = 0.3) -> dict:
    """Fit weights and thresholds to ``labels`` (doc_id, grade), grades being integers from 0.

    At most ``per_value`` documents of each grade are used.  A word's weight counts by its share in the
    text.  The steps between thresholds are kept positive, so the grades stay in order.
    """
    sample = labelled_sample(docs, labels, "grade", per_value)
    grades = np.array([grade for *_, grade in sample], np.int64)
    levels = int(grades.max()) if len(grades) else 1
    known: dict[bytes, tuple[int, int]] = {}
    features = []
    for _, text, _ in sample:
        words = text.encode().split()
        own = np.array([known.get(w) or known.setdefault(w, word_buckets(w)) for w in words], np.int64).ravel()
        buckets, counts = np.unique(own, return_counts=True)
        features.append((np.append(buckets, text_buckets(words)), np.append(10 * counts / max(len(words), 1), [1.0, 1.0])))
    weights, weight_history = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    steps, step_history = np.append(-1.0, np.zeros(levels - 1)), np.full(levels, 1e-2)  # the first threshold, then logs of the gaps
    random, above = np.random.default_rng(3), np.arange(1, levels + 1)
    for _ in range(passes):
        for k in random.permutation(len(features)):
            buckets, values = features[k]
            gaps = np.exp(steps[1:])
            chance = 1 / (1 + np.exp(-(weights[buckets] @ values - np.cumsum(np.append(steps[0], gaps)))))
            error = chance - (grades[k] >= above)
            gradient = error.sum() * values
            weight_history[buckets] += gradient ** 2
            weights[buckets] -= rate * gradient / np.sqrt(weight_history[buckets])
            behind = -np.cumsum(error[::-1])[::-1]
            gradient = np.append(behind[0], behind[1:] * gaps)
            step_history += gradient ** 2
            steps -= 0.1 * gradient / np.sqrt(step_history)
    return {"weights": weights, "thresholds": np.cumsum(np.append(steps[0], np.exp(steps[1:])))}


class _Contributions(dict):
    """What each word adds to a text's position, kept for the frequent ones."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.tolist()

    def __missing__(self, word: bytes) -> float:
        if len(self) >= 400_000:
            self.clear()
        own, shape = word_buckets(word)
        value = self[word] = self.weights[own] + self.weights[shape]
        return value


def grade_documents(docs: DataFrame, model: dict, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """Grade every document: ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep``.

    ``tail_probability`` is the chance of at least ``least_grade``; documents where it reaches
    ``least_chance`` are kept.  Null and empty texts are graded as texts without words.  Every row gives one
    row, repeated rows and null ids included; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        weights, thresholds = shared.value["weights"], shared.value["thresholds"]
        adds = _Contributions(weights)
        for batch in batches:
            places = []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().split()
                places.append(10 * sum(map(adds.__getitem__, words)) / max(len(words), 1) + weights[text_buckets(words)].sum())
            chance = 1 / (1 + np.exp(thresholds - np.array(places).reshape(-1, 1)))
            tail = chance[:, least_grade - 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance.sum(1)), pa.array(tail), pa.array(tail >= least_chance)],
                                             ["doc_id", "expected_grade", "tail_probability", "keep"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, expected_grade double, tail_probability double, keep boolean")
