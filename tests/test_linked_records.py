"""Bookings put together from linked records, against a plain search for everything reachable."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from nightaudit.operators import linking
from nightaudit.plans import audit

COLUMNS = ["source", "row_id", "property_id", "group_source", "group_row_id", "hotel_rows", "channel_rows"]


def linked(pms, orders) -> Counter:
    numbers = {}
    for r in pms:
        cleaned = re.sub(r"R\d+\Z", "", (r.third_party_id or "").strip())
        numbers[0, r.row_id, r.property_id] = [("order", cleaned), ("booking", r.booking_id)]
    for r in orders:
        digits = re.sub(r"\D", "", r.confirmation_no or "")
        numbers[1, r.row_id, r.property_id] = [("order", r.order_id), ("booking", r.booking_ref), ("booking", digits)]
    holders = defaultdict(list)
    for record, own in numbers.items():
        numbers[record] = {(record[2], kind, value.strip().upper()) for kind, value in own if value and value.strip()}
        for number in numbers[record]:
            holders[number].append(record)
    names, seen, rows = ("pms_orders", "channel_orders"), set(), Counter()
    for start in sorted(numbers):
        if start in seen:
            continue
        seen.add(start)
        group = [start]
        for record in group:
            for number in numbers[record]:
                new = [r for r in holders.pop(number, ()) if r not in seen]
                seen.update(new)
                group += new
        sides = Counter(r[0] for r in group)
        rows.update((names[side], row_id, property_id, names[start[0]], start[1], sides[0], sides[1]) for side, row_id, property_id in group)
    return rows


def test_groups_hold_all_that_is_reachable(spark, dataset):
    data_dir, _ = dataset
    got = audit.link_order_records(spark, data_dir)
    assert got.columns == COLUMNS
    pms, orders = (spark.read.parquet(f"{data_dir}/{name}.parquet").collect() for name in ("pms_orders", "channel_orders"))
    assert Counter(map(tuple, got.collect())) == linked(pms, orders)


def test_chains_and_shared_numbers(spark):
    # Made-up orders: a chain over both exports, one number on many rows, the same number at another property, and blank numbers.
    pms = spark.createDataFrame([(5, 1, "B1", "X1R2"), (6, 1, "B2", "X2"), (7, 2, "B1", "X1"), (8, 1, " ", None), (9, 1, "", " ")]
                                + [(100 + i, 3, "same", None) for i in range(50)], "row_id long, property_id long, booking_id string, third_party_id string")
    orders = spark.createDataFrame([(5, 1, "x1", " b2 ", None), (6, 1, "Y", None, "no. 77"), (7, 1, "Z", "77", "")],
                                   "row_id long, property_id long, order_id string, booking_ref string, confirmation_no string")
    rows = linking.link_records(pms, orders)
    assert Counter(map(tuple, rows.collect())) == linked(pms.collect(), orders.collect())
    assert {(r.group_row_id, r.hotel_rows, r.channel_rows) for r in rows.filter("property_id = 1").collect()} == {
        (5, 2, 1), (8, 1, 0), (9, 1, 0), (6, 0, 2)}
