"""Rows that a job cannot use, with the columns at fault, so that staff can correct the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import channel_date, compact_date, plain_number, trim_ws, truncate_int, yy_slash_date
from nightaudit.operators.lookup import sized_broadcast


def with_bad_columns(rows: DataFrame, faults: dict[str, Column]) -> DataFrame:
    """Add ``bad_columns``: the names in ``faults`` whose condition holds for the row, in their order.

    The names come out of one generator step, so filters on them do not repeat the parsing.
    """
    bad = F.filter(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]), lambda name: name.isNotNull())
    return rows.select(*rows.columns, F.inline(F.array(F.struct(bad.alias("bad_columns")))))


def check_reservations(export: DataFrame, rooms_dim: DataFrame) -> DataFrame:
    """Booking export rows as the dashboard reads them: known room type, numbers, and yy/mm/dd dates."""
    known = sized_broadcast(rooms_dim.select("room_type").distinct().withColumn("_known", F.lit(True)))
    checked = with_bad_columns(export.join(known, "room_type", "left").select(*export.columns, "_known"), {
        "room_type": F.col("_known").isNull(), "rooms": truncate_int(plain_number("rooms")).isNull(),
        "arrival": yy_slash_date("arrival").isNull(), "departure": yy_slash_date("departure").isNull(),
        "rate": plain_number("rate").isNull()})
    return checked.drop("_known")


def _no_key(column: str) -> Column:
    return F.coalesce(trim_ws(column) == "", F.lit(True))


def check_hotel_orders(pms: DataFrame, channel: str = "OTA") -> DataFrame:
    """Hotel orders of one channel as the date check reads them."""
    return with_bad_columns(pms.filter(F.col("channel") == channel), {
        "booking_id": _no_key("booking_id"), "arrival": compact_date("arrival").isNull(), "departure": compact_date("departure").isNull()})


def check_channel_orders(orders: DataFrame) -> DataFrame:
    """Channel orders as the date check reads them."""
    return with_bad_columns(orders, {
        "booking_ref": _no_key("booking_ref"), "arrival": channel_date("arrival").isNull(), "departure": channel_date("departure").isNull()})
