"""Exact copies, resampling and centroid clusters against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from nightaudit.llm.checksums import BLOCK, crc32_of
from nightaudit.llm.clusters import Centroids, centroid_clusters
from nightaudit.llm.copies import exact_copies
from nightaudit.llm.resampling import resample

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Null, empty, blank, short and very long texts, and letters that only some rules lower-case.
ODD = [None, "", "  \n", "one", "Éa I İ K", "éA i i̇ k", "字" * 300, "x1" * 200_000, "A b-c\x00d", "a B-C\x00D"]


def documents(spark, texts, extra=False):
    rows = [(i, t, "made up", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ("digest string, run int" if extra else "rank string, total int"))


@pytest.mark.parametrize("fan_in,partitions", [(2, 7), (8, 3), (3, 1)])
def test_copies_match_grouping_by_text(spark, fan_in, partitions):
    rng = random.Random(5)
    texts = ODD + ["Common text"] * 60 + [f"Text {rng.randrange(40)}".upper() if k % 2 else f"Text {rng.randrange(40)}" for k in range(120)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = exact_copies(documents(spark, texts, extra=True).repartition(partitions), fan_in).collect()
    assert {(*r[:4], bytes(r.digest).hex()) for r in got} == want and len(got) == len(texts)


def test_copies_without_ids_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (4, "b"), (5, "c"), (5, "c")], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(rows).collect())
    assert got == Counter({(None, None, 2, True): 2, (None, 4, 2, False): 1, (4, 4, 2, True): 1, (5, 5, 2, True): 2})
    assert exact_copies(rows.limit(0)).count() == 0


def test_checksums_of_short_long_and_overlapping_ranges():
    data = np.random.default_rng(2).integers(0, 256, 5000).astype(np.uint8)
    starts = np.array([0, 0, 3, 10, 10, 10, 4999, 0, 700])
    ends = starts + np.array([1, BLOCK, BLOCK + 1, 2 * BLOCK, 2 * BLOCK - 1, 1000, 1, 5000, 4])
    assert crc32_of(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert not len(crc32_of(data, starts[:0], ends[:0]))


def features(text, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_resampling_matches_a_plain_version(spark):
    rng, buckets = random.Random(8), 500
    texts = ODD + [" ".join(rng.choices([f"w{k}" for k in range(60)], k=rng.randrange(1, 40))) for _ in range(150)]
    target = ["w1 w2 w3 W4, w5", None, ""]
    own = {i: features(t, buckets) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for x in target for b in features(x, buckets)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)]
    want = {}
    for i, (n_words, found) in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    rank = {i: k for k, i in enumerate(able[:30 * len(able) // 100], start=1)}
    got = resample(documents(spark, texts), documents(spark, target), percent=30, buckets=buckets).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (*want[i], rank.get(i)) for i in want} and len(got) == len(texts)


def test_resampling_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (2, "a")], "doc_id long, text string")
    got = {r.doc_id: r["rank"] for r in resample(docs, docs.limit(0), percent=100).collect()}
    assert got == {None: None, 1: 1, 2: None}
    assert resample(docs.limit(0), docs).count() == 0


def test_nearest_centroids_match_all_distances():
    rng = np.random.default_rng(4)
    for many, dims in ((1, 3), (5, 2), (30, 8), (200, 3)):
        centroids, vectors = rng.integers(-20, 20, (many, dims)), rng.integers(-25, 25, (400, dims))  # many ties
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = Centroids(centroids).nearest(vectors)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_match_a_plain_version(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.normal(size=(90, 4))]
    vectors += [vectors[0]] * 30 + [None, [], [1.0] * 3, [1.0, None, 0.0, 0.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [1e300] * 4]
    table = spark.createDataFrame([(i, v, "made up") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, cluster string")
    whole = {i: [math.floor(16 * x) for x in v] for i, v in enumerate(vectors[:120])}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    centroids, matrix = [whole[i] for i in first], np.array(list(whole.values()))
    for step in range(5):
        apart = ((matrix[:, None] - np.array(centroids)) ** 2).sum(axis=2)
        own, distance = apart.argmin(axis=1), apart.min(axis=1)
        if step < 4:
            centroids = [(matrix[own == c].sum(axis=0) // (own == c).sum()).tolist() if (own == c).any() else centroids[c] for c in range(5)]
    got = centroid_clusters(table, clusters=5, dims=4, rounds=4, scale=16).collect()
    want = {i: (own[i], distance[i], distance[own == own[i]].sum(), distance.sum(),
                hashlib.sha256(",".join(map(str, centroids[own[i]])).encode()).hexdigest()) for i in whole}
    assert {r.vec_id: tuple(r)[1:] for r in got} == want
    assert centroid_clusters(table.limit(0), dims=4).count() == 0
    few = centroid_clusters(table.where("vec_id < 2 or vec_id is null"), dims=4).collect()
    assert sorted(r.distance for r in few) == [0, 0]
