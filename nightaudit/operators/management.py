"""Figures for managers: sums to date beside last year's, and occupancy forecast from how bookings build up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightaudit.operators.lookup import sized_broadcast

# Weeks before a night whose late bookings tell how many are still to come.
PICKUP_WEEKS = 8

_BUILDING = ["property_id", "building"]


def _with_capacity(figures: DataFrame, properties: DataFrame) -> DataFrame:
    """Add ``capacity``, the building's room count; null where it is 0 or the property unknown."""
    count = F.when(F.col("building") == "A", F.col("rooms_a")).when(F.col("building") == "B", F.col("rooms_b"))
    known = sized_broadcast(properties.select("property_id", "rooms_a", "rooms_b"))
    return figures.join(known, "property_id", "left").withColumn("capacity", F.nullif(count, F.lit(0)))


def report_to_date(nights: DataFrame, properties: DataFrame) -> DataFrame:
    """Rooms and revenue of every day, its month and its year so far, beside the same sums a year earlier.

    Nights are summed by day first.  Every day then also places an empty row on its date a year earlier (28
    February for the 29th), so the same running sums give both years, even where nothing was booked on that date.
    """
    days = nights.groupBy(*_BUILDING, F.col("stay_date").alias("day")).agg(
        F.sum("rooms").cast("bigint").alias("rooms"), F.sum(F.col("rooms") * F.col("rate")).alias("revenue"))
    both_years = F.array(
        F.struct(F.lit(False).alias("earlier"), F.col("day").alias("date"), "rooms", "revenue"),
        F.struct(F.lit(True).alias("earlier"), F.add_months("day", -12).alias("date"), F.lit(0).cast("bigint").alias("rooms"),
                 F.lit(0.0).alias("revenue")))
    dated = days.select(*_BUILDING, "day", F.inline(both_years)).withColumn("year", F.year("date"))
    periods = {"day": (F.col("date"), F.lit(1)), "month": (F.trunc("date", "month"), F.dayofmonth("day")),
               "year": (F.col("year"), F.dayofyear("day"))}
    sums = []
    for period, (part, _) in periods.items():
        # Ordered windows reach to the last row of the same date, so all rows of a date get the same sums.
        so_far = Window.partitionBy(*_BUILDING, "year", part).orderBy("date")
        sums.append(F.struct(F.sum("rooms").over(so_far).alias("rooms"), F.sum("revenue").over(so_far).alias("revenue")).alias(f"to_{period}"))
    summed = dated.select(*_BUILDING, "day", "earlier", *sums).groupBy(*_BUILDING, "day").agg(
        *[F.max(F.when(F.col("earlier") == earlier, F.col(f"to_{period}"))).alias(f"{period}_{int(earlier)}")
          for period in periods for earlier in (False, True)])
    rows = F.array(*[F.struct(F.lit(period).alias("period"), length.alias("length"), F.col(f"{period}_0").alias("now"), F.col(f"{period}_1").alias("before"))
                     for period, (_, length) in periods.items()])
    report = _with_capacity(summed.select(*_BUILDING, "day", F.inline(rows)), properties)
    return report.select(
        *_BUILDING, "day", "period", "now.rooms", "now.revenue", (F.col("now.revenue") / F.nullif("now.rooms", F.lit(0))).alias("avg_rate"),
        (F.lit(100.0) * F.col("now.rooms") / (F.col("capacity") * F.col("length"))).alias("occupancy_pct"),
        F.col("before.rooms").alias("rooms_last_year"), F.col("before.revenue").alias("revenue_last_year"))


def forecast_occupancy(nights: DataFrame, properties: DataFrame, weeks: int = PICKUP_WEEKS) -> DataFrame:
    """Forecast of every night's rooms as made at the start of that day and at the start of its week's Monday.

    A forecast is what was on the books by then, plus what nights 1 to ``weeks`` weeks earlier gained on average from the
    same time before them until it was made.  ``nights`` carry ``first_exported_at``.  What each night had on the books
    at all the times needed is counted in one aggregation, and then handed on to the nights that it helps to forecast.
    """
    made = {"forecast_rooms": F.col("stay_date"), "monday_forecast_rooms": F.trunc("stay_date", "week")}

    def on_books(start, week: int):
        by = F.date_add(start, 7 * week).cast("timestamp_ntz")
        return F.sum(F.when(F.col("first_exported_at") <= by, F.col("rooms")).otherwise(F.lit(0)))

    counted = nights.groupBy(*_BUILDING, "stay_date").agg(
        F.sum("rooms").cast("bigint").alias("rooms"),
        *[on_books(start, week).alias(f"{name}_{week}") for name, start in made.items() for week in range(weeks + 1)])
    shares = F.array(*[F.struct(
        F.date_add("stay_date", 7 * week).alias("day"), (F.lit(None) if week else F.col("rooms")).cast("bigint").alias("rooms"),
        *[((F.col(f"{name}_{week}") - F.col(f"{name}_0")) / F.lit(float(weeks)) if week else F.col(f"{name}_0")).cast("double").alias(name) for name in made])
        for week in range(weeks + 1)])
    forecast = (counted.select(*_BUILDING, F.inline(shares)).groupBy(*_BUILDING, "day")
                .agg(*[F.sum(c).alias(c) for c in ("rooms", *made)]).filter(F.col("rooms").isNotNull()))
    percent = [(F.lit(100.0) * F.col(name) / F.col("capacity")).alias(name.replace("rooms", "pct")) for name in made]
    return _with_capacity(forecast, properties).select(*_BUILDING, "day", "rooms", *made, *percent)
