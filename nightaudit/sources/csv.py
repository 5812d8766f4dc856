"""Headered CSV uploads (guest lists, exports saved as text) read as all-text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV files without type inference.

    With ``schema`` the columns are bound by position to those names and types (ids stay
    text when declared as text); without it every column is read as text under its
    header.  Typing happens later with the lenient column functions, so a stray value
    never fails the read.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)
