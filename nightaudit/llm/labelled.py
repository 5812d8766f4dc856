"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> list[tuple]:
    """(doc_id, text, label) of at most ``per_value`` documents for each value of the label, in a fixed order.

    Which documents are taken depends on a hash of their doc_id alone.  Only labels and ids are ranked;
    the texts are then looked up for the chosen ids.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")).distinct()
    chosen = None
    for value in sorted(row[0] for row in known.select("label").distinct().collect()):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_value)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return []
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("place"), "id", "text", "label").collect()
    return [(r.id, r.text, r.label) for r in sorted(rows, key=lambda r: (r.place, r.id))]
