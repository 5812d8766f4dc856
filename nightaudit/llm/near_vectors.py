"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and hashed to the axis it then
lies closest to.  Near duplicates mostly share that axis; each vector also visits the buckets
of its next-best axes.  Within a bucket all vectors are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.components import connected_components


def _hadamard(x: np.ndarray) -> np.ndarray:
    width = x.shape[1]
    step = 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def bucket_codes(vectors: np.ndarray, tables: int, axes: int, probes: int, seed: int = 7) -> np.ndarray:
    """Buckets of every vector in every table, its own first: an array of vectors x tables x (1 + probes).

    A bucket is named by the closest axes, with their signs, of ``axes`` independent rotations.
    Probes replace the axis that was won by the least margin with the runner-up.
    """
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random, rows = np.random.default_rng(seed), np.arange(len(vectors))
    out = np.empty((len(vectors), tables, 1 + probes), np.int64)
    for table in range(tables):
        ranked = []
        for _ in range(axes):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], size))
            both = np.concatenate([turned, -turned], axis=1)
            best = np.argsort(-both, axis=1)[:, :probes + 1]
            ranked.append((best, both[rows[:, None], best]))
        own = sum(best[:, 0] * (2 * size) ** k for k, (best, _) in enumerate(ranked))
        out[:, table, 0] = own
        losses = np.concatenate([value[:, :1] - value[:, 1:] for _, value in ranked], axis=1)
        shifts = np.concatenate([(best[:, 1:] - best[:, :1]) * (2 * size) ** k for k, (best, _) in enumerate(ranked)], axis=1)
        if probes:
            nearest = np.argsort(losses, axis=1)[:, :probes]
            out[:, table, 1:] = own[:, None] + shifts[rows[:, None], nearest]
    return out


def _hash(tables: int, axes: int, probes: int):
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("embedding").to_pylist()
            sizes = np.array([len(v) for v in column])
            codes = np.empty((len(column), tables * (1 + probes)), np.int64)
            for size in np.unique(sizes):
                which = np.flatnonzero(sizes == size)
                vectors = np.array([column[k] for k in which], np.float64)
                codes[which] = bucket_codes(vectors / np.abs(vectors).max(1, keepdims=True), tables, axes, probes).reshape(len(which), -1)
            offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "copies", "label", "embedding")),
                                              pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel()))],
                                             ["id", "copies", "label", "embedding", "codes"])
    return run


def _met_before(a: np.ndarray, b: np.ndarray, table: int, bucket: int) -> np.ndarray:
    """Which pairs already meet in an earlier table, or in a smaller bucket of this one."""
    met = np.zeros(len(a), bool)
    for k in range(table + 1):
        rest = np.flatnonzero(~met)
        same = a[rest, k, :, None] == b[rest, k, None, :]
        if k == table:
            same &= (a[rest, k] < bucket)[:, :, None]
        met[rest] = same.any((1, 2))
    return met


def _compare(least: float, tables: int):
    """Links within the buckets of one task: per vector their number, and a smaller vector it is connected to."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        codes = np.array(table.column("codes").to_pylist(), np.int64).reshape(len(ids), tables, -1)
        vectors = table.column("embedding").to_pylist()
        keys = np.stack([table.column(c).to_numpy() for c in ("label", "dims", "table", "bucket", "left", "right")], axis=1)
        order = np.lexsort(keys.T)
        bounds = np.flatnonzero(np.append(True, (keys[order][1:] != keys[order][:-1]).any(1)))
        chunk = table.column("piece").to_numpy()
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        for run_ in np.split(order, bounds[1:]):
            if len(run_) < 2:
                continue
            unit = np.array([vectors[k] for k in run_], np.float64)
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
            (_, _, number, bucket, left, right), pairs = keys[run_[0]], []
            for start in range(0, len(run_), 1024):
                a, b = np.nonzero(unit[start:start + 1024] @ unit.T >= least)
                a, b = run_[a[a + start < b] + start], run_[b[a + start < b]]
                if left != right:
                    a, b = a[chunk[a] != chunk[b]], b[chunk[a] != chunk[b]]
                new = ~_met_before(codes[a], codes[b], number, bucket)
                pairs.append((a[new], b[new]))
            a, b = (np.concatenate(side) for side in zip(*pairs))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            before = None
            while before is None or (before != roots[run_]).any():  # the smallest id spreads along the links
                before = roots[run_].copy()
                low = np.minimum(roots[a], roots[b])
                np.minimum.at(roots, a, low)
                np.minimum.at(roots, b, low)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": roots[found]})
    return run


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, tables: int = 10, axes: int = 1, probes: int = 1,
                 bucket_rows: int = 4096, task_rows: int = 20_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id that links lead to, its own included) and ``kept`` (whether that is itself).

    Vectors that are null, empty or zero, or hold a null or non-finite number, and rows without a
    label or vec_id link with nothing.  Equal vectors are compared as one and count as many.  A bucket of more than
    ``bucket_rows`` vectors is cut into pieces, and every two pieces are compared by a task of their
    own, so no pair is lost to its size.  ``axes`` sets how finely a table divides the vectors: 1
    suits up to some millions for each label, 2 billions.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = (rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    hashed = distinct.select("id", "copies", "label", "embedding").mapInArrow(
        _hash(tables, axes, probes), "id long, copies long, label long, embedding array<double>, codes array<bigint>").checkpoint()
    placed = hashed.select("*", F.size("embedding").alias("dims"), F.posexplode("codes").alias("place", "bucket")).withColumn(
        "table", F.expr(f"place div {1 + probes}")).drop("place")
    bucket = ["label", "dims", "table", "bucket"]
    sizes = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    placed = (placed.join(sizes, bucket).withColumn("pieces", F.ceil(F.col("n") / bucket_rows).cast("int"))
              .withColumn("piece", F.expr("cast(pmod(xxhash64(id), pieces) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
              .withColumn("left", F.least("piece", "other")).withColumn("right", F.greatest("piece", "other")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    tasks = max(64, total // task_rows)
    found = (placed.withColumn("task", F.expr(f"pmod(xxhash64(label, dims, table, bucket, left, right), {tasks})"))
             .select("task", "id", "copies", "embedding", "codes", *bucket, "left", "right", "piece")
             .groupBy("task").applyInArrow(_compare(least_cosine, tables), "id long, links long, root long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("id", "root").distinct())
    classes = (distinct.select("label", "embedding", "id", "copies").join(links, "id", "left")
               .join(parts.withColumnRenamed("node", "id"), "id", "left"))
    classes = classes.select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    same = usable & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return (rows.join(classes, same, "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
