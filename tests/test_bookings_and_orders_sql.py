"""Booking pace, typed occupancy, rejected rows and suggested matches against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nightaudit.operators import matching, stays
from nightaudit.plans import audit, occupancy, pace, rejects
from tests.compare import assert_same_rows

CASES = [
    (pace.booking_pace, pace.BOOKING_PACE_SQL),
    (pace.check_typed_occupancy, pace.CHECK_TYPED_OCCUPANCY_SQL),
    (rejects.rejected_export_rows, rejects.REJECTED_EXPORT_ROWS_SQL),
    (audit.suggest_order_matches, audit.SUGGEST_ORDER_MATCHES_SQL),
    (occupancy.weekly_total_texts, occupancy.WEEKLY_TOTAL_TEXTS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, dataset, query, reference):
    data_dir, duck = dataset
    cursor = duck.execute(reference)
    assert_same_rows(query(spark, data_dir), cursor.fetchall(), [d[0] for d in cursor.description])


def test_good_and_rejected_rows_make_up_the_export(spark, sf0001):
    from nightaudit.plans.dashboard import bookings

    rejected = rejects.rejected_export_rows(spark, sf0001).filter(F.col("source") == "reservation_export").select("row_id")
    used = bookings(spark, sf0001).select("row_id")
    every = spark.read.parquet(f"{sf0001}/reservation_export.parquet").select("row_id")
    assert_same_rows(rejected.union(used), [tuple(r) for r in every.collect()])


def test_rooms_on_the_books_only_grow(spark, sf0001):
    rows = pace.booking_pace(spark, sf0001).filter("rooms >= 0").collect()
    nights = {}
    for r in rows:
        nights.setdefault((r.property_id, r.building, r.stay_date), []).append((-r.days_before, r.rooms, r.final_rooms))
    for days in nights.values():
        rooms = [n for _, n, _ in sorted(days)]
        assert rooms == sorted(rooms) and rooms[-1] <= days[0][2] and len(days) == len(stays.PACE_DAYS)


def test_a_common_date_is_dealt_to_several_tasks(spark):
    orders = spark.createDataFrame([(i, 1 if i < 90 else i) for i in range(100)], "row_id long, day long")
    hotel = spark.createDataFrame([(i, 1 if i < 7 else i + 85) for i in range(12)], "pms_row_id long, day long")
    got = matching.join_common_dates(orders, hotel, ["day"], orders_per_task=10)
    want = orders.join(hotel, "day").select(got.columns)
    assert_same_rows(got, [tuple(r) for r in want.collect()])
    assert got.count() == 90 * 7 + 5
