"""Jobs over booking lines counted once: how bookings built up, what they say of typed-in figures and coming nights, and the managers' report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators import exports, management, occupancy, stays
from nightaudit.operators.lookup import room_dimension
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.dashboard import DASHBOARD_LIST
from nightaudit.plans.exports import MERGE_RESERVATION_EXPORTS_SQL
from nightaudit.plans.occupancy import LATEST_OCCUPANCY_FIGURES_SQL
from nightaudit.sources.tables import read_table

# The nights of each booking line, counted once however often it was exported.
_LINES = f"WITH lines AS ({MERGE_RESERVATION_EXPORTS_SQL}), {sql.typed_bookings_cte(DASHBOARD_LIST).replace('FROM reservation_export e', 'FROM lines e')}"
BOOKING_PACE_SQL = f"""{_LINES},
n AS (SELECT nights.*, lines.first_exported_at FROM nights JOIN lines USING (row_id))
SELECT property_id, building, stay_date, CAST(k AS INTEGER) AS days_before,
       CAST(SUM(CASE WHEN first_exported_at <= CAST(stay_date - CAST(k AS INTEGER) AS TIMESTAMP) THEN rooms ELSE 0 END) AS BIGINT) AS rooms,
       CAST(SUM(rooms) AS BIGINT) AS final_rooms
FROM n, (SELECT unnest({list(stays.PACE_DAYS)}) AS k) GROUP BY ALL"""
CHECK_TYPED_OCCUPANCY_SQL = f"""{_LINES},
typed_in AS ({LATEST_OCCUPANCY_FIGURES_SQL}),
booked AS (SELECT property_id, building, stay_date AS day, CAST(SUM(rooms) AS BIGINT) AS rooms FROM nights GROUP BY ALL),
both_sides AS (
  SELECT property_id, building, day, t.actual_pct AS typed_pct, coalesce(b.rooms, 0) AS rooms
  FROM typed_in t FULL JOIN booked b USING (property_id, building, day)),
pct AS (SELECT b.*, CAST(round(CAST(100 * rooms AS DECIMAL(30, 8)) / nullif(CASE building WHEN 'A' THEN rooms_a ELSE rooms_b END, 0), 2)
                         AS DECIMAL(20, 2)) AS booked_pct
        FROM both_sides b LEFT JOIN properties USING (property_id))
SELECT property_id, building, day, typed_pct, rooms, booked_pct, typed_pct - booked_pct AS difference FROM pct"""

DAILY_MANAGER_REPORT_SQL = f"""{_LINES},
days AS (SELECT property_id, building, stay_date AS day, SUM(rooms) AS rooms, SUM(rooms * rate) AS revenue FROM nights GROUP BY ALL),
periods AS (SELECT property_id, building, day, period, CAST(date_trunc(period, day) AS DATE) AS start, CAST(day - INTERVAL 1 YEAR AS DATE) AS ago
            FROM days, (SELECT unnest(['day', 'month', 'year']) AS period)),
sums AS (
  SELECT p.property_id, p.building, p.day, p.period, p.start,
         CAST(SUM(CASE WHEN d.day BETWEEN p.start AND p.day THEN d.rooms ELSE 0 END) AS BIGINT) AS rooms,
         SUM(CASE WHEN d.day BETWEEN p.start AND p.day THEN d.revenue ELSE 0 END) AS revenue,
         CAST(SUM(CASE WHEN d.day BETWEEN date_trunc(p.period, p.ago) AND p.ago THEN d.rooms ELSE 0 END) AS BIGINT) AS rooms_last_year,
         SUM(CASE WHEN d.day BETWEEN date_trunc(p.period, p.ago) AND p.ago THEN d.revenue ELSE 0 END) AS revenue_last_year
  FROM periods p JOIN days d USING (property_id, building) GROUP BY ALL)
SELECT property_id, building, day, period, rooms, revenue, revenue / nullif(rooms, 0) AS avg_rate,
       100.0::DOUBLE * rooms / (nullif(CASE building WHEN 'A' THEN rooms_a WHEN 'B' THEN rooms_b END, 0) * (day - start + 1)) AS occupancy_pct,
       rooms_last_year, revenue_last_year
FROM sums LEFT JOIN properties USING (property_id)"""
FORECAST_OCCUPANCY_SQL = f"""{_LINES},
n AS (SELECT nights.*, lines.first_exported_at AS known FROM nights JOIN lines USING (row_id)),
days AS (SELECT property_id, building, stay_date AS day, CAST(SUM(rooms) AS BIGINT) AS rooms FROM n GROUP BY ALL),
made AS (SELECT days.*, week, day AS same_day, CAST(date_trunc('week', day) AS DATE) AS monday, CAST(day - 7 * week AS DATE) AS before
         FROM days, (SELECT CAST(unnest(range(9)) AS INTEGER) AS week)),
f AS (
  SELECT m.property_id, m.building, m.day, m.rooms,
         {", ".join(f"""SUM(CASE WHEN week = 0 AND known <= {t} THEN n.rooms WHEN week > 0 AND known <= {t} AND known > {t} - 7 * week
                        THEN n.rooms / 8.0::DOUBLE ELSE 0 END) AS {name}""" for t, name in (("same_day", "forecast_rooms"), ("monday", "monday_forecast_rooms")))}
  FROM made m LEFT JOIN n ON n.property_id = m.property_id AND n.building = m.building AND n.stay_date = m.before GROUP BY ALL)
SELECT f.*, 100 * forecast_rooms / capacity AS forecast_pct, 100 * monday_forecast_rooms / capacity AS monday_forecast_pct
FROM f LEFT JOIN (SELECT property_id, unnest(['A', 'B']) AS building, nullif(unnest([rooms_a, rooms_b]), 0) AS capacity FROM properties)
  USING (property_id, building)"""


def _line_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay nights of every booking line once, with the time of its first export."""
    lines = exports.merge_lines(exports.as_merged(read_table(spark, data_dir, "reservation_export")))
    rooms = room_dimension(read_table(spark, data_dir, "room_catalog"), DASHBOARD_LIST)
    first = ("first_exported_at",)
    return stays.expand_stay_nights(stays.typed_bookings(lines, rooms, keep=first), keep=first)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the rooms on the books for each night built up over the 90 days before it."""
    return stays.booking_pace(_line_nights(spark, data_dir))


def check_typed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupancy that staff typed in for each day beside the one that the bookings give."""
    figures = occupancy.figures_in_force(read_table(spark, data_dir, "occupancy_figures"))
    return occupancy.compare_with_bookings(figures, _line_nights(spark, data_dir), read_table(spark, data_dir, "properties"))


def daily_manager_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, revenue, average rate and occupancy for each day, month to date and year to date, beside last year's."""
    return management.report_to_date(_line_nights(spark, data_dir), read_table(spark, data_dir, "properties"))


def forecast_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's occupancy as the bookings let it be foreseen on that day and on its week's Monday."""
    return management.forecast_occupancy(_line_nights(spark, data_dir), read_table(spark, data_dir, "properties"))
