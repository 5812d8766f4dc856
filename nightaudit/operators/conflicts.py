"""Rooms given to several bookings for the same night."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightaudit.functions import compact_date, trim_ws
from nightaudit.operators.stays import DEPARTURE_STATUSES

ROOM_STATUSES = tuple(s for s in DEPARTURE_STATUSES if s != "S")


def room_stays(pms: DataFrame, statuses=ROOM_STATUSES) -> DataFrame:
    """Hotel rows of ``statuses`` with a room and readable dates at least a night apart."""
    parsed = F.struct(trim_ws("room_no").alias("room_no"), compact_date("arrival").alias("arrival"), compact_date("departure").alias("departure"))
    return (pms.filter(F.col("status").isin(*statuses)).select("row_id", "property_id", F.inline(F.array(parsed)))
            .filter((F.col("room_no") != "") & (F.col("departure") > F.col("arrival"))))


def double_booked_rooms(stays: DataFrame) -> DataFrame:
    """Longest runs of nights for which the same two or more bookings hold a room.

    The bookings of a room change only on days of arrival or departure, so a run reaches from one such
    day to the next.  Other nights are dropped before the days of a room are put in order, which leaves
    at most one row per room and calendar day, however many bookings share it.
    """
    room = ["property_id", "room_no"]
    days = stays.select(*room, "row_id", "arrival", "departure", F.explode(F.sequence("arrival", "departure")).alias("first_night"))
    held, changes = F.col("first_night") < F.col("departure"), F.col("first_night").isin(F.col("arrival"), F.col("departure"))
    changed = (days.groupBy(*room, "first_night")
               .agg(F.sort_array(F.collect_list(F.when(held, F.col("row_id")))).alias("row_ids"), F.max(changes).alias("changes"))
               .filter("changes"))
    following = F.lead("first_night").over(Window.partitionBy(*room).orderBy("first_night"))
    return (changed.withColumn("nights", F.datediff(following, "first_night")).filter(F.size("row_ids") > 1)
            .select(*room, "first_night", "nights", "row_ids"))
