"""Language-model scores of documents from n-gram counts over the whole collection.

Documents are dealt into chunks.  Each chunk's distinct n-grams, with their counts, go to the part of
the count tables that their hash belongs to; the totals come back to the chunk and are joined to the
n-grams of its documents, whose scores are summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.words import WordHashes, windows

_TABLE = "size int, part int, chunk int, hashes binary, counts binary"


def _bits(parts: int) -> int:
    """Bits kept of a hash: forty within each part, so false matches stay as rare however large the input."""
    return min(64, 40 + (parts - 1).bit_length())


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with all first bytes first, then all second ones; shuffles compress that well."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _grams(texts: pa.ChunkedArray, order: int, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words in each text, and the hashes of all n-grams of each size, text by text."""
    hashes, lengths, grams = WordHashes(), [], [[np.zeros(0, np.uint64)] for _ in range(order)]
    for text in texts.to_pylist():
        own = hashes.of(text.lower().split() if text else [])
        lengths.append(len(own))
        for size in range(1, order + 1):
            grams[size - 1].append(windows(own, size) >> np.uint64(64 - bits))
    return np.array(lengths, np.int64), [np.concatenate(g) for g in grams]


def _count(order: int, parts: int):
    bits = _bits(parts)

    def run(table: pa.Table) -> pa.Table:
        rows = []
        chunk = table.column("chunk")[0].as_py()
        for size, grams in enumerate(_grams(table.column("text"), order, bits)[1], 1):
            hashes, counts = np.unique(grams, return_counts=True)
            # Sorted hashes are cut into parts by their leading bits.
            bounds = np.searchsorted(hashes, np.array([(k << bits) // parts for k in range(1, parts)], np.uint64))
            for part, (own, n) in enumerate(zip(np.split(hashes, bounds), np.split(counts, bounds))):
                if len(own):
                    rows.append((size, part, chunk, _packed(np.diff(own, prepend=np.uint64(0))), _packed(n)))
        return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int32()] * 3 + [pa.binary()] * 2)],
                                    ["size", "part", "chunk", "hashes", "counts"])
    return run


def _total(table: pa.Table) -> pa.Table:
    """Counts over all chunks, in the order in which each chunk listed its n-grams."""
    hashes = [np.cumsum(_unpacked(b), dtype=np.uint64) for b in table.column("hashes").to_pylist()]
    counts = np.concatenate([_unpacked(b) for b in table.column("counts").to_pylist()])
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(which, weights=counts)[which].astype(np.int64)
    split = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"chunk": table.column("chunk"), "size": table.column("size"), "part": table.column("part"),
                     "totals": pa.array([_packed(t) for t in split], pa.binary())})


def _score(order: int, bits: int, discount: float, min_count: int):
    """Scores without the collection's number of words, which each word scored by itself is yet to be divided by."""
    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        lengths, grams = _grams(texts.column("text"), order, bits)
        listed = sorted(zip(*(totals.column(c).to_pylist() for c in ("size", "part", "totals"))), key=lambda row: row[:2])
        counts = []
        for size, own in enumerate(grams, 1):
            known = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(t) for s, _, t in listed if s == size)])
            counts.append(known[np.unique(own, return_inverse=True)[1]].astype(np.float64) if len(own) else np.zeros(0))
        ends = np.cumsum(lengths)
        place = np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths)
        score = np.log10(counts[0])
        alone = np.ones(len(score), bool)
        for size in range(2, order + 1):
            # The n-grams of this size end at the words that have enough words before them.
            at = np.flatnonzero(place >= size - 1)
            gram = counts[size - 1]
            before = place[at] - (size - 1)  # its first words, as an n-gram one shorter
            shorter = counts[size - 2][_starts(lengths, size - 1, at, before)]
            score[at] = np.where(gram >= min_count, np.log10(gram / shorter), score[at] + np.log10(discount))
            alone[at] &= gram < min_count
        sums, alones = np.append(0, np.cumsum(score)), np.append(0, np.cumsum(alone))
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": lengths, "sum": sums[ends] - sums[ends - lengths],
                         "alone": alones[ends] - alones[ends - lengths]})
    return run


def _starts(lengths: np.ndarray, size: int, at: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where n-grams of ``size`` words stand that begin at place ``before`` of the text holding word ``at``."""
    owned = np.maximum(lengths - size + 1, 0)
    text = np.searchsorted(np.cumsum(lengths), at, side="right")
    return (np.cumsum(owned) - owned)[text] + before


def score_documents(docs: DataFrame, order: int = 3, discount: float = 0.4, min_count: int = 2, chunk_bytes: int = 12_000_000,
                    part_bytes: int = 20_000_000) -> DataFrame:
    """Stupid-backoff score of every document under the n-gram counts of all of them.

    A word counts with the share of its n-gram among those of the same preceding words.  An n-gram
    seen fewer than ``min_count`` times (once is in the document itself) backs off to the next
    shorter one, times ``discount``.  Words are separated by white space, A-Z read as a-z.

    Returns ``doc_id``, ``n_words``, ``log10_score`` (their sum) and ``mean_log10`` (per word).  Null and
    empty texts have no words, score 0 and a null mean.  Every row gives one row and counts as one
    text, repeated rows included; extra columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, parts = max(40, size // chunk_bytes), max(32, size // part_bytes)
    dealt = texts.withColumn("chunk", F.expr(f"cast(pmod(xxhash64(doc_id, text), {chunks}) as int)"))
    totals = (dealt.groupBy("chunk").applyInArrow(_count(order, parts), _TABLE)
              .groupBy("size", "part").applyInArrow(_total, "chunk int, size int, part int, totals binary"))
    scored = (dealt.groupBy("chunk").cogroup(totals.groupBy("chunk"))
              .applyInArrow(_score(order, _bits(parts), discount, min_count), "doc_id long, n_words long, sum double, alone long").checkpoint())
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    score = F.col("sum") - F.col("alone") * F.log10(F.lit(max(words, 1)))
    return scored.select("doc_id", "n_words", score.alias("log10_score"), F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("mean_log10"))
