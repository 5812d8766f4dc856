"""Approximate distinct counts with mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: about 0.8% relative error once a sketch holds
# more than ~12k distinct values; below that the sketch keeps hashed values and is
# practically exact.
SKETCH_LG_K = 14


# Groups estimated below this are counted exactly; two values can share a place in a sketch.
EXACT_BELOW = 150


def approx_distinct(df: DataFrame, keys: list[str], value: Column, alias: str) -> DataFrame:
    """Distinct values per group: estimated for large groups, exact for small ones.

    Partial sketches are merged across tasks; only the rows of small groups are read again.
    """
    estimates = (df.groupBy(*keys).agg(F.hll_sketch_agg(value, SKETCH_LG_K).alias("_sketch"))
                 .select(*keys, F.hll_sketch_estimate("_sketch").cast("double").alias("_estimate")))
    small = estimates.filter(F.col("_estimate") < EXACT_BELOW).select(*keys)
    exact = (df.select(*keys, value.alias("_value")).join(small, keys, "left_semi").distinct()
             .groupBy(*keys).agg(F.count("_value").cast("double").alias("_exact")))
    return estimates.join(exact, keys, "left").select(*keys, F.coalesce("_exact", "_estimate").alias(alias))
