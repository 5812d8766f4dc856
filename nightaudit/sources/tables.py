"""Declared schemas of the back-office tables and a reader that enforces them.

Each table is read with its declared schema rather than an inferred one, after a
footer-only check that every declared column exists; a missing column fails the
run instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _DEC = T.TimestampNTZType(), T.DateType(), T.DecimalType(9, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BOOKING_COLUMNS = ("status", "room_type", "rooms", "arrival", "departure", "rate", "market")

SCHEMAS: dict[str, T.StructType] = {
    "properties": _schema(("property_id", _L), ("property_code", _S), ("property_name", _S),
                          ("rooms_a", _I), ("rooms_b", _I)),
    "room_catalog": _schema(("list_name", _S), ("room_type", _S), ("building", _S)),
    "room_synonyms": _schema(("row_id", _L), ("canonical", _S), ("alias", _S)),
    "reservation_export": _schema(("row_id", _L), ("property_id", _L),
                                  *[(c, _S) for c in BOOKING_COLUMNS], ("exported_at", _TS)),
    "pms_orders": _schema(("row_id", _L), ("property_id", _L), ("booking_id", _S), ("third_party_id", _S),
                          ("channel", _S), ("guest_name", _S), ("arrival", _S), ("departure", _S),
                          ("room_no", _S), ("status", _S), ("updated_at", _TS)),
    "channel_orders": _schema(("row_id", _L), ("property_id", _L), ("order_id", _S), ("confirmation_no", _S),
                              ("booking_ref", _S), ("guest_name", _S), ("arrival", _S), ("departure", _S),
                              ("room_no", _S), ("status", _S), ("exported_at", _TS)),
    "roster_lines": _schema(("row_id", _L), ("roster_id", _L), ("property_id", _L), ("side", _I), ("name", _S),
                            ("start_date", _S), ("end_date", _S), ("room_type", _S), ("price", _S)),
    "report_cells": _schema(("file_id", _S), ("file_stem", _S), ("property_id", _L), ("row_no", _L),
                            ("cells", T.ArrayType(_S, True))),
    "ocr_texts": _schema(("doc_id", _L), ("property_id", _L), ("captured_at", _TS), ("text", _S), ("payload", _S)),
    "occupancy_figures": _schema(("entry_id", _L), ("property_id", _L), ("building", _S), ("day", _DATE),
                                 ("forecast_pct", _DEC), ("actual_pct", _DEC), ("monday_forecast_pct", _DEC),
                                 ("avg_rate", _DEC), ("entered_at", _TS)),
    "briefing_figures": _schema(("entry_id", _L), ("property_id", _L), ("day", _DATE),
                                *[(f"{b}_{m}", t) for b in ("a", "b") for m, t in (
                                    ("occupancy_pct", _D), ("revenue", _D), ("avg_rate", _D), ("guests", _I),
                                    ("restaurant_guests", _I), ("on_book_pct", _D))],
                                ("app_nights_yesterday", _I), ("app_nights_today", _I), ("entered_at", _TS)),
}


class MissingColumnsError(ValueError):
    """An input lacks columns a job needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail with the full list of missing columns; checks the schema only, reads no rows."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail on an input with no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema, failing first if the files lack a declared column."""
    require_columns(spark.read.parquet(path), schema.fieldNames(), what or path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the back-office tables of ``data_dir``, with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name], name)
