"""The managers' report, forecasts, double bookings and open issues, against reference SQL and rows made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from nightaudit.operators import conflicts, management
from nightaudit.plans import issues, pace
from tests.compare import assert_close_rows

CASES = [
    (pace.daily_manager_report, pace.DAILY_MANAGER_REPORT_SQL, 4),
    (pace.forecast_occupancy, pace.FORECAST_OCCUPANCY_SQL, 3),
    (issues.double_booked_rooms, issues.DOUBLE_BOOKED_ROOMS_SQL, 3),
]


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


@pytest.mark.parametrize("query, reference, keys", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_matches_reference_sql(spark, dataset, query, reference, keys):
    data_dir, duck = dataset
    cursor = duck.execute(reference)
    assert_close_rows(query(spark, data_dir), cursor.fetchall(), [d[0] for d in cursor.description], keys)


def test_a_run_ends_when_the_bookings_of_a_room_change(spark):
    rows = [(1, "101", "250101", "250110", "R"), (2, " 101 ", "250103", "250109", "I"), (3, "101", "250105", "250106", "O"),
            (4, "101", "250110", "250112", "R"), (5, "101", "250111", "250113", "S"), (6, "", "250101", "250110", "R"), (7, None, "250101", "250110", "R"),
            (8, "101", "250230", "250301", "R"), (9, "102", "250101", "250102", "R"), (10, "102", "250102", "250103", "R")]
    pms = spark.createDataFrame([(i, 1, *rest) for i, *rest in rows],
                                "row_id long, property_id long, room_no string, arrival string, departure string, status string")
    got = conflicts.double_booked_rooms(conflicts.room_stays(pms)).orderBy("first_night").collect()
    assert [(r.room_no, r.first_night, r.nights, r.row_ids) for r in got] == [
        ("101", day("2025-01-03"), 2, [1, 2]), ("101", day("2025-01-05"), 1, [1, 2, 3]), ("101", day("2025-01-06"), 3, [1, 2])]


def test_leap_day_is_set_beside_the_last_of_february(spark):
    nights = spark.createDataFrame([(1, "A", day(d), n, 100.0) for d, n in (("2023-02-01", 1), ("2023-02-28", 2), ("2023-03-01", 4), ("2024-02-29", 8))],
                                   "property_id long, building string, stay_date date, rooms int, rate double")
    rooms = spark.createDataFrame([(1, 10, 0)], "property_id long, rooms_a int, rooms_b int")
    got = {r.period: (r.rooms, r.rooms_last_year, r.occupancy_pct) for r in management.report_to_date(nights, rooms).filter("day = '2024-02-29'").collect()}
    assert got == {"day": (8, 2, 80.0), "month": (8, 3, 800 / 290), "year": (8, 3, 800 / 600)}


def test_later_exports_never_change_a_forecast(spark):
    def forecast(late: int):
        nights = spark.createDataFrame(
            [(1, "A", day("2025-01-16"), 5, datetime.datetime(2025, 1, 1)), (1, "A", day("2025-01-09"), 8, datetime.datetime(2025, 1, 8)),
             (1, "A", day("2025-01-16"), late, datetime.datetime(2025, 1, 16, 0, 0, 1))],
            "property_id long, building string, stay_date date, rooms int, first_exported_at timestamp_ntz")
        rooms = spark.createDataFrame([(1, 10, 0)], "property_id long, rooms_a int, rooms_b int")
        row = management.forecast_occupancy(nights, rooms).filter("day = '2025-01-16'").first()
        return row.forecast_rooms, row.monday_forecast_rooms

    # The earlier night gained its 8 rooms between its Monday and itself, one for each of the eight weeks averaged.
    assert forecast(1) == forecast(50) == (5.0, 6.0)
