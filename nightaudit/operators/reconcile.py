"""Date check between the hotel's and the channel's order exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import channel_date, compact_date, trim_ws


def _readable(rows: DataFrame, parsed: Column, arrival: str, departure: str) -> DataFrame:
    """Keep rows whose key and both dates read.  The parsing sits in one generator step, so
    the filters read its output instead of being pushed down into repeated parsing."""
    out = rows.select("property_id", F.inline(F.array(parsed)))
    return out.filter(F.col("booking_id").isNotNull() & (F.col("booking_id") != "")
                      & F.col(arrival).isNotNull() & F.col(departure).isNotNull())


def hotel_dates(pms: DataFrame, channel: str = "OTA") -> DataFrame:
    """Hotel rows of one sales channel with a readable key and yymmdd dates."""
    parsed = F.struct(F.upper(trim_ws("booking_id")).alias("booking_id"), compact_date("arrival").alias("arrival_pms"),
                      compact_date("departure").alias("departure_pms"))
    return _readable(pms.filter(F.col("channel") == channel), parsed, "arrival_pms", "departure_pms")


def channel_dates(orders: DataFrame) -> DataFrame:
    """Channel rows with a readable key and yyyy/mm/dd or yyyy-mm-dd dates."""
    parsed = F.struct(F.upper(trim_ws("booking_ref")).alias("booking_id"),
                      channel_date("arrival").alias("arrival_channel"),
                      channel_date("departure").alias("departure_channel"))
    return _readable(orders, parsed, "arrival_channel", "departure_channel")


def orders_not_found(hotel: DataFrame, chan: DataFrame) -> DataFrame:
    return hotel.join(chan.select("property_id", "booking_id"), ["property_id", "booking_id"], "left_anti")


def date_mismatches(hotel: DataFrame, chan: DataFrame) -> DataFrame:
    differs = ((F.col("arrival_pms") != F.col("arrival_channel"))
               | (F.col("departure_pms") != F.col("departure_channel")))
    return hotel.join(chan, ["property_id", "booking_id"], "inner").filter(differs)
