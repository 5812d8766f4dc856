"""Numbering rows in order, however many there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightaudit.session import shared_dir


def number_rows(rows: DataFrame, order: list[str | Column], within: tuple[str, ...] = (), name: str = "position") -> DataFrame:
    """Add each row's place (1, 2, 3...) in ``order`` among the rows equal in the columns ``within``.

    ``order`` must tell all rows of a group apart.  Rows are dealt by ranges of their order, each range is
    numbered by itself and starts after the rows of the ranges before it.  So a group of any size, or the
    whole table, is spread over tasks; a window over it would put it into one.
    """
    shared_dir(rows.sparkSession)
    # Ranges come from a sample, so they are fixed here before rows and counts both read them.
    dealt = rows.repartitionByRange(*within, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*within, "_range").agg(F.count(F.lit(1)).alias("_count"))
    counts = counts.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(within)], F.col("_range").alias("_of"),
                           F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*within, "_range").orderBy(*order))
    same = F.col("_range") == F.col("_of")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_{i}"))
    return dealt.withColumn("_place", place).join(counts, same).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("_before") + F.col("_place")).cast("long").alias(name))
