"""Group vectors around centroids, in whole numbers and therefore exactly alike on every run."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components up to this size have squared distances that fit 64 bits.
LARGEST = 1 << 27
_ROWS = 4096


class Centroids:
    """Centroids with a list for every dimension, in which they are sorted by their value there."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.sorted = np.argsort(values, axis=0, kind="stable")
        self.lists = np.take_along_axis(values, self.sorted, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equally near ones the smaller number.

        In every dimension the list is walked outward from the vector's value, one centroid a step.  Centroids that
        turn up are measured.  One that has not yet turned up anywhere is at least as far in each dimension as the
        walk has come, so a vector is done once the sum of those squares exceeds its best distance.
        """
        many, dims = self.values.shape
        above = np.stack([np.searchsorted(self.lists[:, d], vectors[:, d]) for d in range(dims)], axis=1)
        below = above - 1
        number, distance = np.full(len(vectors), many), np.full(len(vectors), np.iinfo(np.int64).max)
        met = np.zeros((len(vectors), many), bool)
        open_, each = np.arange(len(vectors)), np.arange(dims)
        for _ in range(many):
            x = vectors[open_]
            down = np.where(below >= 0, x - self.lists[np.maximum(below, 0), each], 4 * LARGEST)
            up = np.where(above < many, self.lists[np.minimum(above, many - 1), each] - x, 4 * LARGEST)
            lower = down <= up
            turned_up = self.sorted[np.where(lower, below, above), each]
            new = np.zeros((len(open_), many), bool)
            new[np.arange(len(open_))[:, None], turned_up] = True
            new &= ~met[open_]
            met[open_] |= new
            for c in np.flatnonzero(new.any(axis=0)):
                own = np.flatnonzero(new[:, c])
                far = ((x[own] - self.values[c]) ** 2).sum(axis=1)
                own = open_[own]
                better = (far < distance[own]) | ((far == distance[own]) & (c < number[own]))
                number[own[better]], distance[own[better]] = c, far[better]
            frontier = (np.where(lower, down, up) ** 2).sum(axis=1)
            more = (frontier <= distance[open_]) & ~met[open_].all(axis=1)
            below, above, open_ = (below - lower)[more], (above + ~lower)[more], open_[more]
            if not len(open_):
                break
        return number, distance


def _batches(batches, dims: int):
    """Vectors as matrices of at most ``_ROWS`` rows, with the part of the batch that they come from."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            part = batch.slice(first, _ROWS)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the middle of the vectors nearest to them; those without vectors stay.

    Tasks add up their own vectors, so one sum for each centroid and dimension reaches the driver.
    """
    many, dims = centroids.shape

    def run(batches):
        found, sums, counts = Centroids(centroids), np.zeros((many, dims), np.int64), np.zeros(many, np.int64)
        for _, matrix in _batches(batches, dims):
            number, _ = found.nearest(matrix)
            order = np.argsort(number, kind="stable")
            first = np.flatnonzero(np.diff(number[order], prepend=-1))
            sums[number[order][first]] += np.add.reduceat(matrix[order], first, axis=0)
            counts += np.bincount(number, minlength=many)
        at = np.flatnonzero(np.repeat(counts, dims))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at]), pa.array(np.repeat(counts, dims)[at])], ["at", "total", "n"])

    moved = centroids.copy()
    sums = vectors.mapInArrow(run, "at long, total long, n long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
    for at, total, n in sums.collect():
        moved[at // dims, at % dims] = int(total) // n
    return moved


def centroid_clusters(vectors: DataFrame, clusters: int = 8, dims: int = 64, rounds: int = 10, scale: int = 1024,
                      seed: int = 3) -> DataFrame:
    """The cluster of every vector after ``rounds`` of moving ``clusters`` centroids to the middle of their vectors.

    Components become whole numbers, ``floor(scale * x)``, and centroids are rounded down.  The first centroids are
    the vectors whose ids have the smallest SHA-256 with the seed.  Returns ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``, a digest of the cluster's centroid.

    Only vectors of exactly ``dims`` finite components have a cluster; others, nulls included, are left out, as are
    those with components above 2 ** 27 after scaling, whose distances 64 bits cannot hold.  Fewer vectors than
    ``clusters`` make as many clusters; repeated rows count each; an empty table gives an empty result.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    fit = (F.size("embedding") == dims) & F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = vectors.where(F.col("embedding").isNotNull() & fit).select("vec_id", x.alias("vector")).checkpoint()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).select("vector").collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return kept.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    centroids = np.array([row.vector for row in first], np.int64)
    for _ in range(rounds):
        centroids = _means(kept.select("vector"), centroids)

    def run(batches):
        found = Centroids(centroids)
        for part, matrix in _batches(batches, dims):
            number, distance = found.nearest(matrix)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = kept.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(run, schema).checkpoint()
    inertia = {c: int(total) for c, total in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
