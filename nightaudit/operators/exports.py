"""Booking export files: merging overlapping exports so each booking line is held once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.sources.tables import BOOKING_COLUMNS

LINE_KEYS = ["property_id", *BOOKING_COLUMNS]
MERGED_COLUMNS = ["row_id", *LINE_KEYS, "first_exported_at", "last_exported_at", "copies"]
MERGED_SCHEMA = ("row_id bigint, property_id bigint, " + ", ".join(f"{c} string" for c in BOOKING_COLUMNS)
                 + ", first_exported_at timestamp_ntz, last_exported_at timestamp_ntz, copies bigint")


def as_merged(rows: DataFrame) -> DataFrame:
    """Export rows in the merged table's shape: each row is one copy of its line."""
    return rows.select("row_id", *LINE_KEYS, F.col("exported_at").alias("first_exported_at"),
                       F.col("exported_at").alias("last_exported_at"), F.lit(1).cast("bigint").alias("copies"))


def find_changes(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """What a booking table holds per property, and how much of it is merged already.

    ``merged`` holds, per property, the export time up to which its rows were merged, ``through``, and their
    number and digest.  The result has the same columns for the rows as they now are, and ``since``, the time after which rows are
    new; it is null where rows up to that time were changed, added or removed, so that the property is merged afresh.
    ``changed`` tells whether there is anything to merge.
    """
    before = merged.select(F.col("property_id").alias("_property"), F.col("through").alias("_through"), F.col("n").alias("_n"),
                           F.col("digest").alias("_digest"))
    held = F.col("_n").isNotNull() & (F.col("exported_at").isNull() | F.coalesce(F.col("exported_at") <= F.col("_through"), F.lit(False)))
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in ["row_id", *LINE_KEYS, "exported_at"]]).cast("decimal(38,0)")
    found = (rows.join(before, F.col("property_id").eqNullSafe(F.col("_property")), "left").groupBy("property_id").agg(
        F.max("exported_at").alias("through"), F.count(F.lit(1)).alias("n"), F.sum(digest).alias("digest"),
        F.count_if(held).alias("_held"), F.sum(F.when(held, digest)).alias("_held_digest"),
        *[F.first(c).alias(c) for c in ("_through", "_n", "_digest")]))
    stands = F.coalesce((F.col("_held") == F.col("_n")) & (F.col("_held_digest") == F.col("_digest")), F.lit(False))
    return found.select("property_id", "through", "n", "digest", F.when(stands, F.col("_through")).alias("since"),
                        (~stands | (F.col("n") > F.col("_n"))).alias("changed"))


def merge_lines(merged: DataFrame) -> DataFrame:
    """Combine rows in the merged shape by line (text equality, null equal to null).

    Every part is commutative and associative (min, max, sum and a max over
    (last export, row_id)), so merging in any batches and any order gives the same table.
    """
    latest = F.max(F.struct("last_exported_at", "row_id")).alias("_latest")
    out = merged.groupBy(*LINE_KEYS).agg(
        latest, F.min("first_exported_at").alias("first_exported_at"),
        F.max("last_exported_at").alias("last_exported_at"), F.sum("copies").cast("bigint").alias("copies"))
    return out.select(F.col("_latest.row_id").alias("row_id"), *LINE_KEYS, "first_exported_at", "last_exported_at",
                      "copies")
