"""Records of two exports that belong to one booking, linked by the numbers they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import digits_only, strip_id_suffix, trim_ws
from nightaudit.operators.components import connected_components


def _records(rows: DataFrame, source: str, side: int, order_numbers: list[Column], booking_numbers: list[Column]) -> DataFrame:
    numbers = [F.struct(F.lit(kind).alias("kind"), F.upper(trim_ws(value)).alias("number"))
               for kind, values in (("order", order_numbers), ("booking", booking_numbers)) for value in values]
    # Row ids of the two exports overlap, so even nodes stand for one and odd nodes for the other.
    return rows.select((F.col("row_id") * 2 + side).alias("node"), F.lit(source).alias("source"), "row_id", "property_id", F.array(*numbers).alias("numbers"))


def link_records(pms: DataFrame, orders: DataFrame) -> DataFrame:
    """Every record with the first record of its booking and how many hotel and channel rows that has.

    Records of a property are linked if they share an order number or a booking number, directly or through
    others; blank numbers link nothing.  Each record is linked to the least one with the same number only, so a
    number on very many records gives as many links and no more.
    """
    records = _records(pms, "pms_orders", 0, [strip_id_suffix("third_party_id")], [F.col("booking_id")]).unionByName(
        _records(orders, "channel_orders", 1, [F.col("order_id")], [F.col("booking_ref"), digits_only("confirmation_no")]))
    number = ["property_id", "kind", "number"]
    numbered = records.select("node", "property_id", F.inline("numbers")).filter(F.col("number") != "")
    least = numbered.groupBy(*number).agg(F.min("node").alias("least"))
    links = numbered.join(least, number).select("node", "least").union(records.select("node", F.col("node").alias("least")))
    grouped = records.drop("numbers").join(connected_components(links), "node")
    hotel = F.col("source") == "pms_orders"
    bookings = grouped.groupBy("component").agg(
        F.min(F.struct((~hotel).alias("later"), "row_id", "source")).alias("first"), F.count_if(hotel).alias("hotel_rows"), F.count_if(~hotel).alias("channel_rows"))
    return grouped.join(bookings, "component").select(
        "source", "row_id", "property_id", F.col("first.source").alias("group_source"), F.col("first.row_id").alias("group_row_id"), "hotel_rows", "channel_rows")
