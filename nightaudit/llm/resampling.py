"""Draw documents that resemble a target collection, by importance weights of hashed word features."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.checksums import crc32_of
from nightaudit.llm.memory import tidy
from nightaudit.llm.spans import Words, find_words, text_slices
from nightaudit.operators.ranking import number_rows

#: Digits, lower- and upper-case letters and everything beyond ASCII.
LETTERS = np.zeros(256, bool)
for _first, _last in ((48, 58), (65, 91), (97, 123), (128, 256)):
    LETTERS[_first:_last] = True
_SLICE = 1 << 20


def _one_space(words: Words) -> Words:
    """The same words with one space after each, so that a run of words is one range of bytes."""
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    place = np.arange(int(sizes.sum()))
    word = np.repeat(np.arange(len(sizes)), sizes)
    data[place + word] = words.data[place + np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes)]
    return Words(data, starts, starts + sizes, words.text, words.count)


def _features(words: Words, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``width`` words."""
    words = _one_space(words)
    found, texts = [], []
    for more in range(min(width, len(words.starts))):
        last = len(words.starts) - more
        whole = np.flatnonzero(words.text[:last] == words.text[more:])
        found.append(crc32_of(words.data, words.starts[whole], words.ends[whole + more]) % np.uint32(buckets))
        texts.append(words.text[whole])
    return (np.concatenate(found), np.concatenate(texts)) if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))


def count_features(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket.  Tasks add up their own; ``buckets`` rows reach the driver."""
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), _SLICE):
                counts += np.bincount(_features(find_words(data, offsets, LETTERS), width, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(tidy(run), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the collection, rounded down."""
    n_target, n_own, buckets = float(target.sum()), float(own.sum()), len(own)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (n_own + buckets) / ((s + 1.0) * (n_target + buckets))))
                     for t, s in zip(target.tolist(), own.tolist())], np.int64)


def sum_gains(docs: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """Per document the number of words and features, and the sum of its features' gains."""
    def run(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text"), _SLICE):
                words = find_words(data, offsets, LETTERS)
                bucket, text = _features(words, width, len(gains))
                counts = [np.bincount(x, minlength=words.count) for x in (words.text, text)]
                total = np.bincount(text, gains[bucket], words.count).astype(np.int64)  # exact: far below 2 ** 53
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, words.count), *[pa.array(c.astype(np.int64)) for c in (*counts, total)]],
                    ["doc_id", "n_words", "n_features", "total"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tidy(run), "doc_id long, n_words long, n_features long, total long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, width: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more their words resemble the target's texts.

    Features are all runs of 1 to ``width`` words, hashed into ``buckets``.  A document's ``weight`` is the mean
    gain of its features; fixed noise is added for its ``score``, and the highest scores are drawn, which samples
    without replacement in proportion to the weights' exponentials.  Returns ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``, which is null for documents not drawn.

    Only ``doc_id`` and ``text`` are read.  Null and empty texts have no features and weight 0; documents below
    ``min_words`` and rows without a doc_id are never drawn.  Repeated rows count and are drawn each.  An empty
    target or collection has only zero counts.
    """
    gains = bucket_gains(count_features(target, width, buckets), count_features(docs, width, buckets))
    scored = (sum_gains(docs, gains, width)
              .withColumn("weight", F.when(F.col("n_features") > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(F.lit(0)).cast("long"))
              .withColumn("score", F.col("weight") + _noise(seed)).drop("total").checkpoint())
    able = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), F.lit(False))
    ranked = number_rows(scored.where(able), [F.desc("score"), F.asc("doc_id")], name="rank")
    drawn = percent * scored.where(able).count() // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
