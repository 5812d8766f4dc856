"""Guest counts from the hotel's order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import compact_date, trim_ws
from nightaudit.operators.sketches import approx_distinct
from nightaudit.sources.tables import read_table


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trimmed guest names per property and arrival month."""
    pms = read_table(spark, data_dir, "pms_orders")
    rows = pms.select("property_id", F.trunc(compact_date("arrival"), "month").alias("month"),
                      trim_ws("guest_name").alias("name"))
    rows = rows.filter(F.col("month").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))
    return approx_distinct(rows, ["property_id", "month"], F.col("name"), "distinct_guests")
