"""The occupancy dashboard: typed bookings, stay nights and the day and rate-band reports.

The export is parsed once into typed bookings; arrivals, departures and the banded
night matrix are aggregates over them, partially computed before every shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.operators import stays
from nightaudit.plans import duckdb_parts as sql
from nightaudit.operators.lookup import room_dimension
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources import versioned
from nightaudit.sources.tables import BOOKING_COLUMNS, read_table, require_columns, require_rows

DASHBOARD_LIST = "dashboard"
REPORT_NAMES = ("arrivals", "departures", "matrix", "matrix_total")

_WITH = "WITH " + sql.typed_bookings_cte(DASHBOARD_LIST)
_BAND = sql.band_case(stays.DEFAULT_BANDS, stays.band_bounds)
_LABEL = sql.band_label_case(stays.DEFAULT_BANDS)


def _by_building(day: str, out_day: str, statuses) -> str:
    kept = ", ".join(f"'{s}'" for s in statuses)
    return f"""{_WITH}
SELECT t.property_id, t.{day} AS {out_day}, b.building,
       CAST(SUM(CASE WHEN t.building = b.building THEN t.rooms ELSE 0 END) AS BIGINT) AS rooms
FROM typed t CROSS JOIN (VALUES ('A'), ('B')) b(building)
WHERE t.status IN ({kept})
GROUP BY t.property_id, t.{day}, b.building"""


# Reference SQL (DuckDB) of the dashboard queries.
PREPARE_RESERVATIONS_SQL = f"""{_WITH}
SELECT row_id, property_id, status, room_type, building, rooms, arrival, departure, nights, rate, market FROM typed"""
EXPAND_STAY_NIGHTS_SQL = f"""{_WITH}
SELECT * FROM nights"""
DAILY_ARRIVALS_SQL = _by_building("arrival", "arrival_date", stays.ARRIVAL_STATUSES)
DAILY_DEPARTURES_SQL = _by_building("departure", "departure_date", stays.DEPARTURE_STATUSES)
RATE_BAND_MATRIX_SQL = f"""{_WITH},
banded AS (SELECT property_id, building, stay_date, {_BAND} AS band_no, rooms, rate FROM nights)
SELECT property_id, building, stay_date, band_no, {_LABEL} AS band, CAST(SUM(rooms) AS BIGINT) AS rooms
FROM banded WHERE band_no IS NOT NULL GROUP BY property_id, building, stay_date, band_no"""
MATRIX_DAILY_TOTALS_SQL = f"""{_WITH}
SELECT property_id, building, stay_date, CAST(SUM(rooms) AS BIGINT) AS daily_total
FROM nights GROUP BY property_id, building, stay_date"""
RATE_BAND_OF_BOOKINGS_SQL = f"""{_WITH},
banded AS (SELECT row_id, property_id, building, rate, {_BAND} AS band_no FROM typed)
SELECT row_id, property_id, building, rate, band_no, {_LABEL} AS band FROM banded"""
BOOKING_VALUE_LISTS_SQL = f"""{_WITH}
SELECT DISTINCT property_id, field, value FROM (
  SELECT property_id, 'status' AS field, status AS value FROM typed
  UNION ALL SELECT property_id, 'market', market FROM typed
  UNION ALL SELECT property_id, 'room_type', room_type FROM typed) v
WHERE value IS NOT NULL"""
EARLIEST_REPORT_DATES_SQL = f"""{_WITH}
SELECT property_id, MIN(arrival) AS first_arrival, MIN(departure) AS first_departure,
       MIN(CASE WHEN status IN ('R', 'I') AND departure > arrival THEN arrival END) AS first_stay_date
FROM typed GROUP BY property_id"""
LENGTH_OF_STAY_DISTRIBUTION_SQL = f"""{_WITH}
SELECT property_id, building, nights, COUNT(*) AS bookings, CAST(SUM(rooms) AS BIGINT) AS rooms
FROM typed GROUP BY property_id, building, nights"""
MONTHLY_ROOM_NIGHTS_BY_MARKET_SQL = f"""{_WITH}
SELECT property_id, building, CAST(date_trunc('month', stay_date) AS DATE) AS month, market,
       CAST(SUM(rooms) AS BIGINT) AS room_nights
FROM nights GROUP BY ALL"""
NIGHTLY_ROOM_REVENUE_SQL = f"""{_WITH}
SELECT property_id, building, stay_date, CAST(SUM(rooms) AS BIGINT) AS rooms, SUM(rooms * rate) AS revenue,
       CASE WHEN SUM(rooms) <> 0 THEN SUM(rooms * rate) / SUM(rooms) END AS avg_rate
FROM nights GROUP BY property_id, building, stay_date"""
OCCUPANCY_FROM_STAY_NIGHTS_SQL = f"""{_WITH},
per_night AS (SELECT property_id, building, stay_date, CAST(SUM(rooms) AS BIGINT) AS rooms
              FROM nights GROUP BY property_id, building, stay_date)
SELECT n.property_id, n.building, n.stay_date, n.rooms,
       CAST(CASE n.building WHEN 'A' THEN p.rooms_a WHEN 'B' THEN p.rooms_b END AS INTEGER) AS capacity,
       CASE WHEN CASE n.building WHEN 'A' THEN p.rooms_a WHEN 'B' THEN p.rooms_b END <> 0
            THEN 100.0 * n.rooms / CASE n.building WHEN 'A' THEN p.rooms_a WHEN 'B' THEN p.rooms_b END END
            AS occupancy_pct
FROM per_night n LEFT JOIN properties p ON n.property_id = p.property_id"""
OCCUPANCY_DASHBOARD_SQL = f"""{_WITH},
days AS (
  SELECT 'arrivals' AS report, t.property_id, b.building, t.arrival AS day,
         CAST(SUM(CASE WHEN t.building = b.building THEN t.rooms ELSE 0 END) AS BIGINT) AS rooms
  FROM typed t CROSS JOIN (VALUES ('A'), ('B')) b(building) WHERE t.status = 'R' GROUP BY ALL
  UNION ALL
  SELECT 'departures', t.property_id, b.building, t.departure,
         CAST(SUM(CASE WHEN t.building = b.building THEN t.rooms ELSE 0 END) AS BIGINT)
  FROM typed t CROSS JOIN (VALUES ('A'), ('B')) b(building) WHERE t.status IN ('R', 'S', 'I', 'O') GROUP BY ALL),
banded AS (SELECT property_id, building, stay_date, {_BAND} AS band_no, rooms, rate FROM nights)
SELECT report, property_id, building, day, CAST(NULL AS INTEGER) AS band_no, CAST(NULL AS VARCHAR) AS band, rooms
FROM days
UNION ALL
SELECT 'matrix', property_id, building, stay_date, band_no, {_LABEL}, CAST(SUM(rooms) AS BIGINT)
FROM banded WHERE band_no IS NOT NULL GROUP BY property_id, building, stay_date, band_no
UNION ALL
SELECT 'matrix_total', property_id, building, stay_date, NULL, NULL, CAST(SUM(rooms) AS BIGINT)
FROM banded WHERE band_no IS NOT NULL GROUP BY property_id, building, stay_date"""
WRITE_RESULT_BUNDLE_SQL = f"""WITH d AS ({OCCUPANCY_DASHBOARD_SQL})
SELECT report AS result_name, COUNT(*) AS row_count FROM d GROUP BY report"""


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bookings of the dashboard's room list."""
    export = read_table(spark, data_dir, "reservation_export")
    catalog = read_table(spark, data_dir, "room_catalog")
    return stays.typed_bookings(export, room_dimension(catalog, DASHBOARD_LIST))


def nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.expand_stay_nights(bookings(spark, data_dir))


def prepare_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: check the export's columns, type its rows and write them partitioned by property."""
    export = read_table(spark, data_dir, "reservation_export")
    require_columns(export, BOOKING_COLUMNS, "booking export")
    typed = stays.typed_bookings(export, room_dimension(read_table(spark, data_dir, "room_catalog"),
                                                        DASHBOARD_LIST))
    run = start_run(spark, "typed_bookings")
    out = write_and_read(spark, typed, f"{run}/bookings", partition_by=["property_id"],
                         range_keys=["property_id", "row_id"])
    finish_run(spark, run)
    return out


def expand_stay_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the stay-night table (one row per booking and night) partitioned by property."""
    run = start_run(spark, "stay_nights")
    out = write_and_read(spark, nights(spark, data_dir), f"{run}/nights", partition_by=["property_id"],
                         range_keys=["property_id", "row_id", "stay_date"])
    finish_run(spark, run)
    return out


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.daily_arrivals(bookings(spark, data_dir))


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.daily_departures(bookings(spark, data_dir))


def rate_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.rate_band_matrix(nights(spark, data_dir))


def matrix_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.matrix_daily_totals(stays.rate_band_matrix(nights(spark, data_dir)))


def rate_band_of_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    banded = stays.with_rate_band(bookings(spark, data_dir))
    return banded.select("row_id", "property_id", "building", "rate", "band_no", "band")


def booking_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.booking_value_lists(bookings(spark, data_dir))


def earliest_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.earliest_report_dates(bookings(spark, data_dir))


def length_of_stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.length_of_stay_distribution(bookings(spark, data_dir))


def monthly_room_nights_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.monthly_room_nights(bookings(spark, data_dir))


def nightly_room_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.nightly_room_revenue(nights(spark, data_dir))


def occupancy_from_stay_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.occupancy_against_capacity(nights(spark, data_dir), read_table(spark, data_dir, "properties"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    q = stays.rate_quantiles(nights(spark, data_dir))
    return q.select("property_id", "building", "month", "room_nights",
                    F.col("_q0").alias("median_rate"), F.col("_q1").alias("p90_rate"))


@dataclass(frozen=True)
class Choice:
    """What a dashboard shows.  An empty selection leaves its reports empty; None selects everything."""

    arrival_statuses: tuple[str, ...] = stays.ARRIVAL_STATUSES
    departure_statuses: tuple[str, ...] = stays.DEPARTURE_STATUSES
    markets: tuple[str, ...] | None = None
    first_day: str | None = None
    last_day: str | None = None
    bands: Mapping[str, list[str]] = field(default_factory=lambda: stays.DEFAULT_BANDS)

    def days(self, rows: DataFrame, day: str) -> DataFrame:
        if self.first_day is not None:
            rows = rows.filter(F.col(day) >= F.lit(self.first_day).cast("date"))
        if self.last_day is not None:
            rows = rows.filter(F.col(day) <= F.lit(self.last_day).cast("date"))
        return rows


def dashboard_reports(typed: DataFrame, night_rows: DataFrame, choice: Choice = Choice()) -> dict[str, DataFrame]:
    """The four result sets in one long schema: report, property, building, day, band, rooms."""
    no_band = [F.lit(None).cast("int").alias("band_no"), F.lit(None).cast("string").alias("band")]
    arrivals = stays.daily_arrivals(choice.days(typed, "arrival"), choice.arrival_statuses).select(
        F.lit("arrivals").alias("report"), "property_id", "building", F.col("arrival_date").alias("day"),
        *no_band, "rooms")
    departures = stays.daily_departures(choice.days(typed, "departure"), choice.departure_statuses).select(
        F.lit("departures").alias("report"), "property_id", "building", F.col("departure_date").alias("day"),
        *no_band, "rooms")
    matrix = stays.rate_band_matrix(choice.days(night_rows, "stay_date"), choice.bands, choice.markets)
    banded = matrix.select(F.lit("matrix").alias("report"), "property_id", "building",
                           F.col("stay_date").alias("day"), "band_no", "band", "rooms")
    totals = stays.matrix_daily_totals(matrix).select(
        F.lit("matrix_total").alias("report"), "property_id", "building", F.col("stay_date").alias("day"),
        *no_band, F.col("daily_total").alias("rooms"))
    return {"arrivals": arrivals, "departures": departures, "matrix": banded, "matrix_total": totals}


def run_dashboard(spark: SparkSession, data_dir: str, choice: Choice = Choice()) -> tuple[str, DataFrame]:
    """Job: typed bookings and stay nights are written first and the reports read them back,
    so the export is parsed once.  The four result sets are then written in one job, each
    into its own folder (``reports/report=<name>``) holding exactly its rows, the date an
    ordinary column.  A set without rows gets its folder too."""
    export = read_table(spark, data_dir, "reservation_export")
    require_columns(export, BOOKING_COLUMNS, "booking export")
    require_rows(export, "booking export")
    catalog = read_table(spark, data_dir, "room_catalog")
    run = start_run(spark, "dashboard")
    typed = write_and_read(spark, stays.typed_bookings(export, room_dimension(catalog, DASHBOARD_LIST)),
                           f"{run}/typed_bookings", partition_by=["property_id"],
                           range_keys=["property_id", "row_id"])
    night_rows = write_and_read(spark, stays.expand_stay_nights(typed, first_night=choice.first_day, last_night=choice.last_day), f"{run}/stay_nights",
                                partition_by=["property_id"], range_keys=["property_id", "row_id", "stay_date"])
    sets = dashboard_reports(typed, night_rows, choice)
    every = sets[REPORT_NAMES[0]]
    for name in REPORT_NAMES[1:]:
        every = every.unionByName(sets[name])
    written = write_and_read(spark, every, f"{run}/reports", partition_by=["report"],
                             range_keys=["report", "property_id", "building", "day"])
    empty = spark.createDataFrame([], written.drop("report").schema).coalesce(1)
    for name in REPORT_NAMES:
        folder = f"{run}/reports/report={name}"
        if not versioned.exists(spark, folder):
            versioned.write_table(empty, folder)
    return run, written


# The choices of the monthly group-business dashboard.
GROUP_BUSINESS = Choice(
    arrival_statuses=("R", "I"), departure_statuses=("O",), markets=("MGM1", "MGM2", "MTC", "GTO"),
    first_day="2025-10-01", last_day="2025-10-31",
    bands={"A": stays.parse_bands("401-480, 481-500, 501-550"), "B": stays.parse_bands("<501, 501-600, 601-699")})


def dashboard_by_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the dashboard of one month's group business, in rate bands typed by its users."""
    run, written = run_dashboard(spark, data_dir, GROUP_BUSINESS)
    finish_run(spark, run)
    return written


def occupancy_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the whole dashboard, written as a result bundle; returns the four reports together."""
    run, written = run_dashboard(spark, data_dir)
    finish_run(spark, run)
    return written


def write_result_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the four dashboard result sets, one folder each, then a manifest of row counts.

    The manifest lists every set, empty ones included, is written last, after every set is
    complete, and only then is the run marked complete.
    """
    run, written = run_dashboard(spark, data_dir)
    names = spark.createDataFrame([(n,) for n in REPORT_NAMES], "result_name string")
    counts = written.groupBy(F.col("report").alias("result_name")).agg(F.count(F.lit(1)).alias("row_count"))
    manifest = names.join(counts, "result_name", "left").select(
        "result_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    out = write_and_read(spark, manifest.coalesce(1), f"{run}/_manifest")
    finish_run(spark, run)
    return out


def property_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one workbook per property holding its four dashboard result sets, one sheet each.

    A property's dashboard is bounded by its calendar (days x buildings x bands), so each
    workbook is built by one task without risk of an unbounded group.
    """
    from nightaudit.sources.workbooks import table_sheet_rows, write_workbooks

    typed = bookings(spark, data_dir)
    sets = dashboard_reports(typed, stays.expand_stay_nights(typed))
    name = F.concat(F.lit("property_"), F.col("property_id").cast("string"), F.lit(".xlsx"))
    rows = None
    for number, report in enumerate(REPORT_NAMES, start=1):
        part = table_sheet_rows(sets[report].drop("report"), name, report, number,
                                ["building", "day", "band_no"], ["property_id"])
        rows = part if rows is None else rows.unionByName(part)
    run = start_run(spark, "property_workbooks")
    written = write_workbooks(rows, run)
    out = write_and_read(spark, written, f"{run}/_written")
    finish_run(spark, run)
    return out
