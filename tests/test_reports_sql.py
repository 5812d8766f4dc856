"""Group report queries against their reference SQL."""

from __future__ import annotations

import pytest

from nightaudit.plans import reports
from tests.compare import assert_same_rows

CASES = {
    "classify_report_rows": reports.CLASSIFY_REPORT_ROWS_SQL,
    "report_sections": reports.REPORT_SECTIONS_SQL,
    "parse_group_reports": reports.PARSE_GROUP_REPORTS_SQL,
    "report_file_status": reports.REPORT_FILE_STATUS_SQL,
    "report_totals": reports.REPORT_TOTALS_SQL,
    "summarize_group_reports": reports.SUMMARIZE_GROUP_REPORTS_SQL,
    "segment_building_summary": reports.SEGMENT_BUILDING_SUMMARY_SQL,
    "unknown_room_codes": reports.UNKNOWN_ROOM_CODES_SQL,
    "order_reports": reports.ORDER_REPORTS_SQL,
    "group_summary_sentences": reports.GROUP_SUMMARY_SENTENCES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    data_dir, duck = dataset
    df = getattr(reports, name)(spark, data_dir)
    cursor = duck.execute(CASES[name])
    assert_same_rows(df, cursor.fetchall(), [d[0] for d in cursor.description])
