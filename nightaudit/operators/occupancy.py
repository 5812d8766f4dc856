"""Typed-in daily figures: the figures in force, weekly variance tables and morning briefings.

Re-entries are resolved with one aggregation per key taking the greatest
(entered_at, entry_id) - a commutative pick, computed partially before the shuffle, so
a key entered many times costs no more than a key entered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import fixed2, one_decimal, percent_text, signed_percent_text, signed_text, trim_ws
from nightaudit.operators.lookup import sized_broadcast

FIGURES = ("forecast_pct", "actual_pct", "monday_forecast_pct", "avg_rate")
FIGURE_KEYS = ["property_id", "building", "day"]
BUILDINGS = ("A", "B")
# Weekday names, Monday first.
WEEKDAYS = ("周一", "周二", "周三", "周四", "周五", "周六", "周日")


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` tuple (a max over structs)."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *values)])


def figures_in_force(figures: DataFrame) -> DataFrame:
    """Newest entry per (property, building, day); building trimmed and upper-cased, A and B only."""
    rows = figures.withColumn("building", F.upper(trim_ws("building"))).filter(F.col("building").isin(*BUILDINGS))
    best = latest_by(rows, FIGURE_KEYS, ["entered_at", "entry_id"], list(FIGURES))
    return best.select(*FIGURE_KEYS, "entry_id", *FIGURES)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(9,2)"))


def weekly_table(in_force: DataFrame) -> DataFrame:
    """Seven rows per (property, building, week with a figure): missing days and null figures are 0."""
    week = F.date_trunc("week", F.col("day")).cast("date")
    per_week = in_force.groupBy("property_id", "building", week.alias("week_start")).agg(
        F.collect_list(F.struct("day", *FIGURES)).alias("_days"))
    days = per_week.select("property_id", "building", "week_start", "_days",
                           F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_offset"))
    days = days.withColumn("day", F.date_add("week_start", F.col("_offset")))
    found = F.get(F.filter("_days", lambda x: x["day"] == F.col("day")), 0)
    cols = {c: F.coalesce(found[c], F.lit(0).cast("decimal(9,2)")).cast("decimal(9,2)") for c in FIGURES}
    names = F.array(*[F.lit(w) for w in WEEKDAYS])
    return days.select(
        "property_id", "building", "week_start", "day", F.date_format("day", "MM/dd").alias("day_label"),
        F.element_at(names, F.weekday("day") + 1).alias("weekday"),
        cols["forecast_pct"].alias("forecast_pct"), cols["actual_pct"].alias("actual_pct"),
        (cols["actual_pct"] - cols["forecast_pct"]).alias("same_day_variance"),
        cols["monday_forecast_pct"].alias("monday_forecast_pct"),
        (cols["actual_pct"] - cols["monday_forecast_pct"]).alias("monday_variance"),
        cols["avg_rate"].alias("avg_rate"))


def weekly_totals(in_force: DataFrame) -> DataFrame:
    """Per (property, building, week): summed actual and forecast points and their difference."""
    week = F.date_trunc("week", F.col("day")).cast("date")
    sums = in_force.groupBy("property_id", "building", week.alias("week_start")).agg(
        F.sum(_zero("actual_pct")).alias("total_actual"), F.sum(_zero("forecast_pct")).alias("total_forecast"))
    return sums.withColumn("difference", F.col("total_actual") - F.col("total_forecast"))


def weekly_total_texts(totals: DataFrame) -> DataFrame:
    """The weekly totals as managers read them: percentages, and their difference in points."""
    return totals.select("property_id", "building", "week_start", percent_text("total_actual").alias("actual_text"),
                         percent_text("total_forecast").alias("forecast_text"), signed_text("difference").alias("difference_text"))


def compare_with_bookings(in_force: DataFrame, nights: DataFrame, properties: DataFrame) -> DataFrame:
    """The occupancy typed in for each day beside the one that the booked nights give, in percent of the building's rooms.

    Both sides are put under each other and summed once, so a day known to either side gives one row.
    """
    typed = in_force.select(*FIGURE_KEYS, F.col("actual_pct").alias("typed_pct"), F.lit(0).alias("rooms"))
    booked = nights.select("property_id", "building", F.col("stay_date").alias("day"), F.lit(None).cast("decimal(9,2)").alias("typed_pct"), "rooms")
    days = typed.unionByName(booked).groupBy(*FIGURE_KEYS).agg(F.max("typed_pct").alias("typed_pct"), F.sum("rooms").cast("bigint").alias("rooms"))
    known = sized_broadcast(properties.select("property_id", F.map_from_arrays(
        F.array(*[F.lit(b) for b in BUILDINGS]), F.array("rooms_a", "rooms_b")).alias("_rooms_in")))
    days = days.join(known, "property_id", "left").withColumn("_of", F.nullif(F.element_at("_rooms_in", F.col("building")), F.lit(0)).cast("bigint"))
    # Hundredths of a percent in whole numbers, so that exact halves round away from zero.
    hundredths = F.expr("sign(rooms) * ((abs(rooms) * 20000 + _of) div (2 * _of))").cast("decimal(20,0)")
    booked_pct = (hundredths * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(20,2)")
    return (days.withColumn("booked_pct", booked_pct)
            .select(*FIGURE_KEYS, "typed_pct", "rooms", "booked_pct", (F.col("typed_pct") - F.col("booked_pct")).cast("decimal(21,2)").alias("difference")))


def variance_texts(in_force: DataFrame) -> DataFrame:
    f, a, m, r = (_zero(c) for c in FIGURES)
    return in_force.select(
        *FIGURE_KEYS, percent_text(f).alias("forecast_text"), percent_text(a).alias("actual_text"),
        signed_percent_text(a - f).alias("same_day_text"), percent_text(m).alias("monday_text"),
        signed_percent_text(a - m).alias("monday_variance_text"), fixed2(r).alias("rate_text"))


def monthly_accuracy(in_force: DataFrame) -> DataFrame:
    a, f, m = (F.col(c).cast("double") for c in ("actual_pct", "forecast_pct", "monday_forecast_pct"))
    both = a.isNotNull() & f.isNotNull()
    return in_force.groupBy("property_id", "building", F.trunc("day", "month").alias("month")).agg(
        F.count(F.when(both, F.lit(1))).alias("days"),
        F.avg(F.when(both, F.abs(a - f))).alias("mean_abs_error"),
        F.avg(F.when(both, a - f)).alias("mean_bias"),
        F.avg(F.when(a.isNotNull() & m.isNotNull(), F.abs(a - m))).alias("monday_mean_abs_error"))


BRIEFING_FIGURES = [f"{b}_{m}" for b in ("a", "b") for m in
                    ("occupancy_pct", "revenue", "avg_rate", "guests", "restaurant_guests", "on_book_pct")] + [
    "app_nights_yesterday", "app_nights_today"]


def briefings(figures: DataFrame) -> DataFrame:
    """One briefing paragraph per (property, day) from its newest entry; null if a figure is missing."""
    latest = latest_by(figures, ["property_id", "day"], ["entered_at", "entry_id"], BRIEFING_FIGURES)

    def d(c: str) -> Column:
        return one_decimal(F.col(c))

    def i(c: str) -> Column:
        return F.col(c).cast("string")

    def building(p: str, label: str) -> list[Column]:
        return [F.lit(f"{label}出租率"), d(f"{p}_occupancy_pct"), F.lit("%，收入"), d(f"{p}_revenue"),
                F.lit("元，平均房价"), d(f"{p}_avg_rate"), F.lit("元，总人数"), i(f"{p}_guests"), F.lit("人，餐厅"),
                i(f"{p}_restaurant_guests"), F.lit("人。")]

    text = F.concat(F.lit("昨日"), *building("a", "A楼"), *building("b", "B楼"),
                    F.lit("目前on book出租率A楼"), d("a_on_book_pct"), F.lit("%，B楼"), d("b_on_book_pct"),
                    F.lit("%。小程序订房昨日"), i("app_nights_yesterday"), F.lit("间夜，今日"),
                    i("app_nights_today"), F.lit("间夜。"))
    complete = F.lit(True)
    for c in BRIEFING_FIGURES:
        complete = complete & F.col(c).isNotNull()
    return latest.select("property_id", "day", "entry_id", F.when(complete, text).alias("briefing"))
