"""Lookup tables joined to large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; above it the join shuffles instead.
MAX_BROADCAST_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it (at most max_rows + 1 rows are read).

    Larger tables are returned unmarked, so the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def room_dimension(catalog: DataFrame, list_name: str) -> DataFrame:
    """(room_type, building) of one room list of the catalog (one row per code in a list)."""
    return catalog.filter(F.col("list_name") == list_name).select("room_type", "building")
