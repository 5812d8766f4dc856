"""Order audit, date check and id cleaning against their reference SQL."""

from __future__ import annotations

import pytest

from nightaudit.plans import audit, datecheck
from tests.compare import assert_same_rows

CASES = {
    (audit, "waterfall_order_matches"): audit.WATERFALL_ORDER_MATCHES_SQL,
    (audit, "audit_channel_orders"): audit.AUDIT_CHANNEL_ORDERS_SQL,
    (audit, "audit_unmatched_orders"): audit.AUDIT_UNMATCHED_ORDERS_SQL,
    (audit, "audit_round_counts"): audit.AUDIT_ROUND_COUNTS_SQL,
    (audit, "match_by_third_party_id"): audit.MATCH_BY_THIRD_PARTY_ID_SQL,
    (audit, "audit_match_dates"): audit.AUDIT_MATCH_DATES_SQL,
    (audit, "clean_third_party_ids"): audit.CLEAN_THIRD_PARTY_IDS_SQL,
    (audit, "confirmation_digits"): audit.CONFIRMATION_DIGITS_SQL,
    (datecheck, "orders_not_found"): datecheck.ORDERS_NOT_FOUND_SQL,
    (datecheck, "date_mismatches"): datecheck.DATE_MISMATCHES_SQL,
    (datecheck, "reconcile_booking_dates"): datecheck.RECONCILE_BOOKING_DATES_SQL,
    (datecheck, "date_check_counts"): datecheck.DATE_CHECK_COUNTS_SQL,
    (datecheck, "parse_compact_dates"): datecheck.PARSE_COMPACT_DATES_SQL,
}


@pytest.mark.parametrize("case", sorted(CASES, key=lambda c: c[1]), ids=lambda c: c[1])
def test_matches_reference_sql(spark, dataset, case):
    data_dir, duck = dataset
    module, name = case
    df = getattr(module, name)(spark, data_dir)
    cursor = duck.execute(CASES[case])
    assert_same_rows(df, cursor.fetchall(), [d[0] for d in cursor.description])
