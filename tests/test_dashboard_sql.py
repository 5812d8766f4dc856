"""Dashboard queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from nightaudit.plans import dashboard
from tests.compare import assert_same_rows

CASES = {
    "prepare_reservations": dashboard.PREPARE_RESERVATIONS_SQL,
    "expand_stay_nights": dashboard.EXPAND_STAY_NIGHTS_SQL,
    "daily_arrivals": dashboard.DAILY_ARRIVALS_SQL,
    "daily_departures": dashboard.DAILY_DEPARTURES_SQL,
    "rate_band_matrix": dashboard.RATE_BAND_MATRIX_SQL,
    "matrix_daily_totals": dashboard.MATRIX_DAILY_TOTALS_SQL,
    "rate_band_of_bookings": dashboard.RATE_BAND_OF_BOOKINGS_SQL,
    "booking_value_lists": dashboard.BOOKING_VALUE_LISTS_SQL,
    "earliest_report_dates": dashboard.EARLIEST_REPORT_DATES_SQL,
    "length_of_stay_distribution": dashboard.LENGTH_OF_STAY_DISTRIBUTION_SQL,
    "monthly_room_nights_by_market": dashboard.MONTHLY_ROOM_NIGHTS_BY_MARKET_SQL,
    "nightly_room_revenue": dashboard.NIGHTLY_ROOM_REVENUE_SQL,
    "occupancy_from_stay_nights": dashboard.OCCUPANCY_FROM_STAY_NIGHTS_SQL,
    "occupancy_dashboard": dashboard.OCCUPANCY_DASHBOARD_SQL,
    "write_result_bundle": dashboard.WRITE_RESULT_BUNDLE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    data_dir, duck = dataset
    df = getattr(dashboard, name)(spark, data_dir)
    cursor = duck.execute(CASES[name])
    assert_same_rows(df, cursor.fetchall(), [d[0] for d in cursor.description])
