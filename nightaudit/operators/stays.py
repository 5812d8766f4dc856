"""Bookings and stay nights: typing the raw export, night expansion, rate bands, day reports.

Everything is long form.  Group keys always start with ``property_id`` so that the
work spreads over properties, and aggregates are computed partially before each
shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import plain_number, truncate_int, yy_slash_date
from nightaudit.operators.lookup import sized_broadcast
from nightaudit.sources.tables import BOOKING_COLUMNS, require_columns

# Default rate bands per building, cheapest first.  A band runs from just above the
# previous band's bound up to and including its own bound, which is the number that
# starts the next label ('401-480' ends at 481); the last band is open above.
DEFAULT_BANDS: dict[str, list[str]] = {
    "A": ["< 401", "401-480", "481-500", "501-550", "551-599", "> 599"],
    "B": ["< 501", "501-600", "601-699", "700-749", "750-799", "> 799"],
}

BUILDINGS = ("A", "B")
ARRIVAL_STATUSES = ("R",)
DEPARTURE_STATUSES = ("R", "S", "I", "O")
IN_HOUSE_STATUSES = ("R", "I")

# Days before a night at which its bookings are counted.
PACE_DAYS = (90, 60, 30, 14, 7, 0)

NIGHT_COLUMNS = ["row_id", "property_id", "building", "room_type", "status", "market", "rooms", "rate",
                 "stay_date"]


def band_bounds(labels: list[str]) -> list[float]:
    """Upper bounds of all but the last band, from labels of the form '< a', 'a-b', '> b'."""
    def lower(label: str) -> float:
        text = label.replace(" ", "")
        if text.startswith(">"):
            return float(text[1:])
        if text.startswith("<"):
            raise ValueError(f"only the first band may be open below: {label!r}")
        return float(text.split("-")[0])

    bounds = [lower(label) for label in labels[1:]]
    if any(b >= a for a, b in zip(bounds[1:], bounds)) or len(set(bounds)) != len(bounds):
        raise ValueError(f"band bounds must increase: {labels}")
    return bounds


def parse_bands(text: str) -> list[str]:
    """Band labels as typed, separated by commas, in order of their lower bounds: '<501, 501-600, >600'."""
    bands = []
    for part in text.split(","):
        found = re.fullmatch(r"\s*(?:([<>])\s*(\d+(?:\.\d+)?)|(\d+(?:\.\d+)?)\s*-\s*(\d+(?:\.\d+)?))\s*", part)
        if not found:
            raise ValueError(f"not a rate band: {part!r}")
        sign, bound, low, high = found.groups()
        if low and float(low) >= float(high):
            raise ValueError(f"a band's lower bound must lie below its upper one: {part!r}")
        bands.append((float("-inf") if sign == "<" else float(bound or low), f"{sign} {bound}" if sign else f"{low}-{high}"))
    return [label for _, label in sorted(bands)]


def within_bands(rate: Column, building: Column, bands: dict[str, list[str]]) -> Column:
    """Whether the rate lies in some band of its building; a closed first or last band ends there."""
    inside = F.lit(False)
    for name, labels in bands.items():
        one = (building == name) & rate.isNotNull()
        first, last = (labels[0].replace(" ", ""), labels[-1].replace(" ", "")) if labels else ("", "")
        if not labels:
            continue
        if "-" in first:
            one = one & (rate >= float(first.split("-")[0]))
        if "-" in last:
            one = one & (rate <= float(last.split("-")[1]))
        elif last.startswith("<"):
            one = one & (rate <= float(last[1:]))
        inside = inside | one
    return inside


def band_number(rate: Column, building: Column, bands: dict[str, list[str]] = DEFAULT_BANDS) -> Column:
    """1-based, right-closed band of ``rate`` within its building's bands; null if none."""
    per_building = None
    for name, labels in bands.items():
        expr = F.lit(len(labels))
        for i, bound in reversed(list(enumerate(band_bounds(labels)))):
            expr = F.when(rate <= bound, F.lit(i + 1)).otherwise(expr)
        expr = F.when(within_bands(rate, building, {name: labels}), expr)
        per_building = (F.when(building == name, expr) if per_building is None
                        else per_building.when(building == name, expr))
    return per_building


def band_label(band_no: Column, building: Column, bands: dict[str, list[str]] = DEFAULT_BANDS) -> Column:
    out = None
    for name, labels in bands.items():
        label = F.element_at(F.array(*[F.lit(x) for x in labels]), band_no)
        out = F.when(building == name, label) if out is None else out.when(building == name, label)
    return out


def filter_bookings(bookings: DataFrame, statuses=None, days=None, day_column: str = "arrival", markets=None,
                    min_nights: int | None = None) -> DataFrame:
    """Keep bookings matching every given selection: statuses, days of ``day_column``, market
    codes and a minimum length of stay.  A selection left as None keeps everything; an empty
    selection keeps nothing, as an empty pick list shows no report."""
    cond = F.lit(True)
    if statuses is not None:
        cond = cond & F.col("status").isin(*statuses) if statuses else F.lit(False)
    if days is not None:
        cond = cond & F.col(day_column).isin(*[F.lit(d).cast("date") for d in days]) if days else F.lit(False)
    if markets is not None:
        cond = cond & F.col("market").isin(*markets) if markets else F.lit(False)
    if min_nights is not None:
        cond = cond & (F.col("nights") >= min_nights)
    return bookings.filter(cond)


def typed_bookings(export: DataFrame, rooms_dim: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw export rows -> typed bookings of known room types, with building and nights.

    Keeps rows whose room_type is exactly in ``rooms_dim``, whose trimmed rooms and rate
    are plain decimal numbers and whose dates read as yy/mm/dd; drops the rest.  The parsed
    values come out of one generator step, so each text is parsed once: the null filters
    and the night count read its output instead of repeating the parsing.  Columns in ``keep``
    come along.
    """
    require_columns(export, ["row_id", "property_id", *BOOKING_COLUMNS], "booking export")
    parsed = F.struct(truncate_int(plain_number("rooms")).alias("rooms"), plain_number("rate").alias("rate"),
                      yy_slash_date("arrival").alias("arrival"), yy_slash_date("departure").alias("departure"))
    known = export.join(sized_broadcast(rooms_dim.select("room_type", "building")), "room_type", "inner")
    typed = (known.select("row_id", "property_id", "status", "room_type", "building", "market",
                          *keep, F.inline(F.array(parsed)))
             .filter(F.col("rooms").isNotNull() & F.col("rate").isNotNull()
                     & F.col("arrival").isNotNull() & F.col("departure").isNotNull()))
    return typed.select("row_id", "property_id", "status", "room_type", "building", "rooms", "arrival", "departure",
                        F.datediff("departure", "arrival").alias("nights"), "rate", "market", *keep)


def expand_stay_nights(bookings: DataFrame, statuses=IN_HOUSE_STATUSES,
                       first_night=None, last_night=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per booking and occupied night, for bookings of ``statuses`` with nights > 0.

    An optional night window is applied before the expansion, so bookings outside it
    generate no rows at all.  Columns in ``keep`` come along.
    """
    kept = bookings.filter(F.col("status").isin(*statuses) & (F.col("nights") > 0))
    start, end = F.col("arrival"), F.date_sub(F.col("departure"), 1)
    if first_night is not None:
        kept = kept.filter(F.col("departure") > F.lit(first_night).cast("date"))
        start = F.greatest(start, F.lit(first_night).cast("date"))
    if last_night is not None:
        kept = kept.filter(F.col("arrival") <= F.lit(last_night).cast("date"))
        end = F.least(end, F.lit(last_night).cast("date"))
    return kept.select(*NIGHT_COLUMNS[:-1], *keep, F.explode(F.sequence(start, end)).alias("stay_date"))


def with_rate_band(df: DataFrame, bands: dict[str, list[str]] = DEFAULT_BANDS) -> DataFrame:
    """Add band_no and band from each row's building and rate."""
    no = band_number(F.col("rate"), F.col("building"), bands)
    return df.withColumn("band_no", no).withColumn("band", band_label(F.col("band_no"), F.col("building"), bands))


def rooms_by_day_and_building(bookings: DataFrame, day: str, statuses, out_day: str,
                              buildings=BUILDINGS) -> DataFrame:
    """Rooms per (property, day, building) over ``statuses``, every building zero-filled.

    A day appears when at least one kept booking falls on it; one aggregation with a
    conditional sum per building, then unpivoted back to long form.
    """
    kept = filter_bookings(bookings, statuses=statuses)
    sums = [F.sum(F.when(F.col("building") == b, F.col("rooms")).otherwise(F.lit(0))).cast("bigint").alias(f"_r{i}")
            for i, b in enumerate(buildings)]
    per_day = kept.groupBy("property_id", F.col(day).alias(out_day)).agg(*sums)
    cells = F.array(*[F.struct(F.lit(b).alias("building"), F.col(f"_r{i}").alias("rooms"))
                      for i, b in enumerate(buildings)])
    return per_day.select("property_id", out_day, F.inline(cells))


def daily_arrivals(bookings: DataFrame, statuses=ARRIVAL_STATUSES) -> DataFrame:
    return rooms_by_day_and_building(bookings, "arrival", statuses, "arrival_date")


def daily_departures(bookings: DataFrame, statuses=DEPARTURE_STATUSES) -> DataFrame:
    return rooms_by_day_and_building(bookings, "departure", statuses, "departure_date")


def rate_band_matrix(nights: DataFrame, bands: dict[str, list[str]] = DEFAULT_BANDS, markets=None) -> DataFrame:
    """Rooms per (property, building, night, band); rates in no band are left out."""
    nights = filter_bookings(nights, markets=markets)
    no = band_number(F.col("rate"), F.col("building"), bands)
    # A night has a band exactly when its building has bands and its rate is known.  The
    # filter is stated on those columns rather than on band_no: a filter on the derived band
    # would be pushed down into the scan and re-evaluate the rate parsing there.
    counted = (nights.filter(within_bands(F.col("rate"), F.col("building"), bands))
               .select("property_id", "building", "stay_date", no.alias("band_no"), "rooms")
               .groupBy("property_id", "building", "stay_date", "band_no")
               .agg(F.sum("rooms").cast("bigint").alias("rooms")))
    return counted.select("property_id", "building", "stay_date", "band_no",
                          band_label(F.col("band_no"), F.col("building"), bands).alias("band"), "rooms")


def matrix_daily_totals(matrix: DataFrame) -> DataFrame:
    """Row totals of the band matrix: banded rooms per (property, building, night)."""
    return (matrix.groupBy("property_id", "building", "stay_date")
            .agg(F.sum("rooms").cast("bigint").alias("daily_total")))


def booking_value_lists(bookings: DataFrame) -> DataFrame:
    """Distinct non-null status, market and room_type texts per property."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                      for c in ("status", "market", "room_type")])
    return (bookings.select("property_id", F.inline(cells)).filter(F.col("value").isNotNull())
            .distinct())


def earliest_report_dates(bookings: DataFrame) -> DataFrame:
    """Least arrival and departure, and least arrival of a booking with nights, per property."""
    stays = F.col("status").isin(*IN_HOUSE_STATUSES) & (F.col("departure") > F.col("arrival"))
    return bookings.groupBy("property_id").agg(
        F.min("arrival").alias("first_arrival"), F.min("departure").alias("first_departure"),
        F.min(F.when(stays, F.col("arrival"))).alias("first_stay_date"))


def length_of_stay_distribution(bookings: DataFrame) -> DataFrame:
    return (bookings.groupBy("property_id", "building", "nights")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("rooms").cast("bigint").alias("rooms")))


def monthly_room_nights(bookings: DataFrame, statuses=IN_HOUSE_STATUSES) -> DataFrame:
    """Room nights per (property, building, month, market) without expanding every night.

    Each booking is cut only at month boundaries (usually one or two pieces), and a
    piece contributes rooms x nights in that month.
    """
    kept = bookings.filter(F.col("status").isin(*statuses) & (F.col("nights") > 0))
    last_night = F.date_sub(F.col("departure"), 1)
    months = F.sequence(F.trunc("arrival", "month"), F.trunc(last_night, "month"), F.expr("interval 1 month"))
    pieces = kept.select("property_id", "building", "market", "rooms", "arrival", "departure",
                         F.explode(months).alias("month"))
    in_month = F.datediff(F.least(F.col("departure"), F.add_months("month", 1)),
                          F.greatest(F.col("arrival"), F.col("month")))
    return (pieces.groupBy("property_id", "building", "month", "market")
            .agg(F.sum(F.col("rooms").cast("bigint") * in_month).cast("bigint").alias("room_nights")))


def nightly_room_revenue(nights: DataFrame) -> DataFrame:
    rooms = F.sum("rooms").cast("bigint")
    revenue = F.sum(F.col("rooms") * F.col("rate"))
    return (nights.groupBy("property_id", "building", "stay_date")
            .agg(rooms.alias("rooms"), revenue.alias("revenue"))
            .withColumn("avg_rate", F.when(F.col("rooms") != 0, F.col("revenue") / F.col("rooms"))))


def booking_pace(nights: DataFrame, days_before: tuple[int, ...] = PACE_DAYS) -> DataFrame:
    """Rooms on the books for each night at the start of the day, so many days before it, and in the end.

    ``nights`` carry ``first_exported_at``, when a booking line first appeared.  All days are summed in one
    aggregation and then listed as rows.
    """
    def known(days: int) -> Column:
        return F.col("first_exported_at") <= F.date_sub("stay_date", days).cast("timestamp_ntz")

    sums = [F.sum(F.when(known(days), F.col("rooms")).otherwise(F.lit(0))).cast("bigint").alias(f"_{days}") for days in days_before]
    per_night = nights.groupBy("property_id", "building", "stay_date").agg(*sums, F.sum("rooms").cast("bigint").alias("final_rooms"))
    rows = F.array(*[F.struct(F.lit(days).alias("days_before"), F.col(f"_{days}").alias("rooms")) for days in days_before])
    return per_night.select("property_id", "building", "stay_date", F.inline(rows), "final_rooms")


def occupancy_against_capacity(nights: DataFrame, properties: DataFrame) -> DataFrame:
    """Occupied rooms per night against the building's room count."""
    per_night = (nights.groupBy("property_id", "building", "stay_date")
                 .agg(F.sum("rooms").cast("bigint").alias("rooms")))
    capacity = sized_broadcast(properties.select("property_id", "rooms_a", "rooms_b"))
    cap = (F.when(F.col("building") == "A", F.col("rooms_a"))
           .when(F.col("building") == "B", F.col("rooms_b")))
    return (per_night.join(capacity, "property_id", "left")
            .select("property_id", "building", "stay_date", "rooms", cap.cast("int").alias("capacity"))
            .withColumn("occupancy_pct", F.when(F.col("capacity") != 0,
                                                F.lit(100.0) * F.col("rooms") / F.col("capacity"))))


def rate_quantiles(nights: DataFrame, probabilities=(0.5, 0.9)) -> DataFrame:
    """Room-night weighted rate quantiles per (property, building, month); negative rooms weigh nothing.

    Nights are first summed per distinct rate (a partial aggregate, so a busy property
    is no bottleneck); a running sum over the rates of a group then finds the least
    rate whose cumulative room nights reach each position.  The window only ever holds
    one row per distinct rate of a group.
    """
    from pyspark.sql.window import Window

    per_rate = (nights.withColumn("month", F.trunc("stay_date", "month"))
                .groupBy("property_id", "building", "month", "rate")
                .agg(F.sum("rooms").cast("bigint").alias("n"), F.sum(F.greatest("rooms", F.lit(0))).cast("bigint").alias("weight")))
    w = Window.partitionBy("property_id", "building", "month")
    running = per_rate.withColumn("cum", F.sum("weight").over(w.orderBy("rate").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).withColumn("total", F.sum("weight").over(w))
    picks = [F.min(F.when(F.col("cum") >= F.col("total") * p, F.col("rate"))).alias(f"_q{i}")
             for i, p in enumerate(probabilities)]
    return running.groupBy("property_id", "building", "month").agg(
        F.sum("n").cast("bigint").alias("room_nights"), *picks)
