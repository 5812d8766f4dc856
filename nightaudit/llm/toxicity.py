"""Toxicity scores from a small convolutional text classifier.

Words are embedded by hashing: a word's vector is the sum of those of its whole form and of its first
letters, so that unseen forms of a known word are close to it.  Filters over one, two and three words
slide along the text, and the strongest response of each decides.  The model is trained with numpy on a
bounded sample; the decision threshold of each language is then set from all other labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest as digest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.labelled import labelled_sample
from nightaudit.llm.memory import tidy

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
PREFIXES = (4, 5)  # bytes
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
DEFAULT_THRESHOLD = 0.3
EDGES = np.arange(1, 1000) / 1000  # between the score bins that thresholds are set from


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters in lower case."""
    return text.lower().encode().translate(_LETTERS).split() if text else []


def buckets_of(word: bytes) -> list[int]:
    """Embedding rows of a word: its own and those of its beginnings; row 0 stands for none."""
    return [1 + digest(word) % (BUCKETS - 1), *[1 + digest(b"^" + word[:n]) % (BUCKETS - 1) if len(word) >= n else 0 for n in PREFIXES]]


class TextFilters:
    """Hashed embeddings, convolution filters, max pooling and a logistic output."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.1, (BUCKETS, SIZE))
        self.embedding[0] = 0
        self.filters = [random.normal(0, 0.5, (width, SIZE, FILTERS)) for width in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS))
        self.output = np.full(len(WIDTHS) * FILTERS, 0.3)
        self.offset = np.array([-2.0])

    def train(self, texts: list[str], labels: np.ndarray, passes: int = 6, batch: int = 32, rate: float = 0.1) -> None:
        """Minimise the logistic loss by Adagrad; only the winning window of a filter gets a gradient."""
        known: dict[bytes, list[int]] = {}
        rows = [np.array([known.get(w) or known.setdefault(w, buckets_of(w)) for w in words_of(text)], np.int32).reshape(-1, 1 + len(PREFIXES))
                for text in texts]
        known.clear()
        params = [self.embedding, *self.filters, self.bias, self.output, self.offset]
        history = [np.full(p.shape, 1e-3) for p in params]
        random, gap = np.random.default_rng(2), np.zeros((max(WIDTHS) - 1, 1 + len(PREFIXES)), np.int64)

        def step(k, gradient, at=slice(None)):
            history[k][at] += gradient ** 2
            params[k][at] -= rate * gradient / np.sqrt(history[k][at])

        for _ in range(passes):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                parts = [part for k in chosen for part in (rows[k], gap)]  # the gap keeps windows within a text
                buckets = np.concatenate([gap, *parts])
                starts = np.cumsum([0] + [len(rows[k]) + len(gap) for k in chosen[:-1]])
                vectors = self.embedding[buckets].sum(1)
                pooled, winners = [], []
                for width, filters, bias in zip(WIDTHS, self.filters, self.bias):
                    count = len(vectors) - width + 1
                    response = sum(vectors[j:j + count] @ filters[j] for j in range(width)) + bias
                    best = np.maximum.reduceat(response, starts, axis=0)
                    sizes = np.diff(starts, append=count)
                    place, column = np.nonzero(response == np.repeat(best, sizes, axis=0))
                    text = np.searchsorted(starts, place, side="right") - 1
                    first = np.unique(text * FILTERS + column, return_index=True)[1]
                    winners.append(place[first].reshape(len(chosen), FILTERS))
                    pooled.append(best)
                active = np.maximum(np.concatenate(pooled, axis=1), 0)
                score = 1 / (1 + np.exp(-(active @ self.output + self.offset[0])))
                error = (score - labels[chosen]) / len(chosen)
                back = error[:, None] * self.output * (active > 0)
                vector_gradient = np.zeros_like(vectors)
                for n, (width, filters, won) in enumerate(zip(WIDTHS, self.filters, winners)):
                    own = back[:, n * FILTERS:(n + 1) * FILTERS]
                    gradient = np.zeros_like(filters)
                    for j in range(width):
                        gradient[j] = np.einsum("tfs,tf->sf", vectors[won + j], own)
                        np.add.at(vector_gradient, won + j, own[:, :, None] * filters[j].T)
                    step(1 + n, gradient)
                step(1 + len(WIDTHS), np.stack([back[:, n * FILTERS:(n + 1) * FILTERS].sum(0) for n in range(len(WIDTHS))]))
                step(2 + len(WIDTHS), active.T @ error)
                step(3 + len(WIDTHS), np.array([error.sum()]))
                touched = np.flatnonzero(vector_gradient.any(1))
                used, which = np.unique(buckets[touched], return_inverse=True)
                total = np.zeros((len(used), SIZE))
                np.add.at(total, which.reshape(len(touched), -1), vector_gradient[touched][:, None, :])
                total[used == 0] = 0
                step(0, total, used)


class Scorer:
    """Scores texts from each distinct word's filter responses, which are computed once and kept."""

    remembered = 1 << 16

    def __init__(self, model: dict):
        self.model = model
        self.joined = np.concatenate([f for filters in model["filters"] for f in filters], axis=1)  # SIZE x all filter rows
        self._forget()

    def _forget(self):
        self.places: dict[bytes, int] = {}
        self.responses = np.zeros((1024, self.joined.shape[1]), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if len(self.places) + len(new) > self.remembered and self.places:
            self._forget()
            new = list(dict.fromkeys(words))
        if new:
            first = len(self.places) + 1
            while first + len(new) > len(self.responses):
                self.responses = np.concatenate([self.responses, np.zeros_like(self.responses)])
            self.responses[first:first + len(new)] = self.model["embedding"][np.array([buckets_of(w) for w in new])].sum(1) @ self.joined
            self.places.update(zip(new, range(first, first + len(new))))

    def score(self, text: str | None) -> float:
        words = words_of(text)
        self._learn(words)
        edge = max(WIDTHS) - 1
        places = np.zeros(len(words) + 2 * edge, np.int64)
        places[edge:edge + len(words)] = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        responses, pooled, column = self.responses[places], [], 0
        for width, bias in zip(WIDTHS, self.model["bias"]):
            count = len(places) - width + 1
            total = sum(responses[j:j + count, column + j * FILTERS:column + (j + 1) * FILTERS] for j in range(width))
            pooled.append(total.max(0) + bias)
            column += width * FILTERS
        return float(1 / (1 + np.exp(-(np.maximum(np.concatenate(pooled), 0) @ self.model["output"] + self.model["offset"][0]))))


def _best_threshold(toxic: np.ndarray, other: np.ndarray) -> float:
    """The threshold that tells most documents apart, from how many of each kind have a score in each bin.

    Where the kinds part it lies midway; of several such places the one nearest the common threshold counts.
    """
    right = toxic[::-1].cumsum()[::-1][1:] + other.cumsum()[:-1]
    best = np.flatnonzero(right == right.max())
    middles = np.array([EDGES[run].mean() for run in np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)])
    return float(np.clip(middles[np.argmin(np.abs(middles - DEFAULT_THRESHOLD))], 0.05, 0.95))


def language_thresholds(docs: DataFrame, labels: DataFrame, model: dict, trained: set[int]) -> dict[str, float]:
    """A threshold for every language with labelled documents of both kinds, from all but those ``trained`` on.

    All documents are scored where they lie; only their ids, languages and score bins are joined to the labels.
    """
    if "lang" not in docs.columns:
        return {}
    shared = docs.sparkSession.sparkContext.broadcast((model, trained))

    def run(batches):
        model, trained = shared.value
        scorer = Scorer(model)
        for batch in batches:
            rows = [(i, lang, int(np.searchsorted(EDGES, scorer.score(text), side="right")))
                    for i, lang, text in zip(*(batch.column(c).to_pylist() for c in ("id", "lang", "text"))) if i not in trained]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32()))], ["id", "lang", "bin"])

    known = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").cast("long").alias("id"), (F.col("toxic").cast("int") > 0).alias("toxic")).distinct()
    scored = docs.where("doc_id is not null and lang is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.col("lang").cast("string").alias("lang"), "text").mapInArrow(tidy(run), "id long, lang string, bin int")
    counts: dict[str, np.ndarray] = {}
    for row in scored.join(known, "id").groupBy("lang", "toxic", "bin").count().collect():
        counts.setdefault(row["lang"], np.zeros((2, len(EDGES) + 1), np.int64))[int(row["toxic"]), row["bin"]] = row["count"]
    return {lang: _best_threshold(toxic, other) for lang, (other, toxic) in counts.items() if toxic.any() and other.any()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_value: int = 2500) -> dict:
    """Train on ``labels`` (doc_id, toxic) and set a threshold for every language.

    The model learns from at most ``per_value`` toxic and as many other documents, less every fifth.
    All other labelled documents set the thresholds, midway between the two kinds where they part, else
    where most are told apart.  Without labelled documents the model scores every text alike, and low.
    """
    sample = labelled_sample(docs, labels, "toxic", per_value)
    toxic = np.array([label > 0 for *_, label in sample], float)
    model, held = TextFilters(), np.arange(len(sample)) % 5 == 4
    if len(sample) < 5:
        model.output[:] = 0
        return {**vars(model), "thresholds": {}}
    model.train([text for (_, text, _), out in zip(sample, held) if not out], toxic[~held])
    trained = {doc_id for (doc_id, *_), out in zip(sample, held) if not out}
    return {**vars(model), "thresholds": language_thresholds(docs, labels, vars(model), trained)}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic``, whether it reaches the threshold of the document's language.

    The score depends on the whole text alone; null and empty texts are scored as texts without
    words.  A null or unknown language, or a missing ``lang`` column, takes the common threshold.
    All rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name not in ("toxicity", "toxic")]
    names = [f.name for f in kept]

    def run(batches):
        scorer, thresholds = Scorer(shared.value), shared.value["thresholds"]
        for batch in batches:
            scores = [scorer.score(text) for text in batch.column("text").to_pylist()]
            langs = batch.column("lang").to_pylist() if "lang" in names else [None] * len(scores)
            toxic = [score >= thresholds.get(lang, DEFAULT_THRESHOLD) for score, lang in zip(scores, langs)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores, pa.float64()), pa.array(toxic, pa.bool_())],
                                             [*names, "toxicity", "toxic"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["toxicity double", "toxic boolean"])
    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(tidy(run), schema)
