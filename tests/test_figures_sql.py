"""Occupancy figures, briefings and export queries against their reference SQL."""

from __future__ import annotations

import pytest

from nightaudit.plans import exports, occupancy
from tests.compare import assert_same_rows

CASES = {
    (occupancy, "latest_occupancy_figures"): occupancy.LATEST_OCCUPANCY_FIGURES_SQL,
    (occupancy, "weekly_occupancy_totals"): occupancy.WEEKLY_OCCUPANCY_TOTALS_SQL,
    (occupancy, "occupancy_variance_report"): occupancy.OCCUPANCY_VARIANCE_REPORT_SQL,
    (occupancy, "format_variance_metrics"): occupancy.FORMAT_VARIANCE_METRICS_SQL,
    (occupancy, "forecast_accuracy_by_month"): occupancy.FORECAST_ACCURACY_BY_MONTH_SQL,
    (occupancy, "daily_briefings"): occupancy.DAILY_BRIEFINGS_SQL,
    (exports, "merge_reservation_exports"): exports.MERGE_RESERVATION_EXPORTS_SQL,
    (exports, "parse_export_numbers"): exports.PARSE_EXPORT_NUMBERS_SQL,
    (exports, "ingest_reservation_exports"): exports.INGEST_RESERVATION_EXPORTS_SQL,
}


@pytest.mark.parametrize("case", sorted(CASES, key=lambda c: c[1]), ids=lambda c: c[1])
def test_matches_reference_sql(spark, dataset, case):
    data_dir, duck = dataset
    module, name = case
    df = getattr(module, name)(spark, data_dir)
    cursor = duck.execute(CASES[case])
    assert_same_rows(df, cursor.fetchall(), [d[0] for d in cursor.description])
