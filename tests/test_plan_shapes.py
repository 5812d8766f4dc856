"""Plan checks: no cross products, no Python in the hot path, scans read only needed columns."""

from __future__ import annotations

import re

import pytest

from nightaudit.plans import audit, dashboard, datecheck, exports, guests, occupancy, reports, rosters

READ_ONLY_QUERIES = [
    dashboard.daily_arrivals, dashboard.daily_departures, dashboard.rate_band_matrix, dashboard.matrix_daily_totals,
    dashboard.rate_band_of_bookings, dashboard.booking_value_lists, dashboard.earliest_report_dates,
    dashboard.length_of_stay_distribution, dashboard.monthly_room_nights_by_market, dashboard.nightly_room_revenue,
    dashboard.occupancy_from_stay_nights, dashboard.approx_rate_quantiles, exports.merge_reservation_exports,
    exports.parse_export_numbers, audit.match_by_third_party_id, audit.clean_third_party_ids,
    datecheck.orders_not_found, datecheck.date_mismatches, datecheck.date_check_counts,
    reports.classify_report_rows, reports.report_sections, reports.report_file_status, reports.report_totals,
    reports.group_summary_sentences, reports.unknown_room_codes, reports.segment_building_summary,
    reports.order_reports, rosters.standardize_roster_lines, rosters.roster_presence, rosters.roster_matched_names,
    rosters.roster_field_diff, rosters.roster_counts,
     occupancy.latest_occupancy_figures,
    occupancy.weekly_occupancy_totals, occupancy.format_variance_metrics, occupancy.forecast_accuracy_by_month,
    occupancy.daily_briefings, guests.approx_distinct_guests,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, sf0001, query):
    df = query(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__} plans a {word}"


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    arrivals = _read_schemas(dashboard.daily_arrivals(spark, sf0001))
    assert arrivals and all("exported_at" not in s and "market" not in s for s in arrivals)
    not_found = _read_schemas(datecheck.orders_not_found(spark, sf0001))
    assert all("guest_name" not in s and "room_no" not in s for s in not_found)
