"""CSV uploads and booking filters on small rows built here."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from nightaudit.operators import stays
from nightaudit.operators.columns import normalize_headers, resolve_columns
from nightaudit.sources.csv import scan_csv


def test_csv_reads_text_and_binds_headers(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        " STATUS ,Room Category,ROOMS,ARRIVAL,DEPARTURE,RATE,market\n"
        'R,DKN,02,25/10/01,25/10/03,"1,280",MGM1\n'
        "I,ETN,1,25/10/01,25/10/02,,\n", encoding="utf-8")
    raw = scan_csv(spark, str(tmp_path / "export.csv"))
    assert all(isinstance(f.dataType, T.StringType) for f in raw.schema.fields)
    bound = normalize_headers(raw)
    assert bound.columns == ["status", "room_type", "rooms", "arrival", "departure", "rate", "market"]
    rows = sorted(tuple(r) for r in bound.collect())
    assert rows[1] == ("R", "DKN", "02", "25/10/01", "25/10/03", "1,280", "MGM1")
    assert rows[0][5] is None


def test_resolve_columns_exact_then_contained():
    found, missing = resolve_columns(["订单号码", "客人姓名(主)", "确认号", "离店日期"], {
        "order_id": ("订单号", "订单号码"), "guest_name": ("客人姓名",), "confirmation_no": ("确认号",),
        "arrival": ("入住日期",), "departure": ("离店日期",)})
    assert found == {"order_id": "订单号码", "guest_name": "客人姓名(主)", "confirmation_no": "确认号",
                     "departure": "离店日期"}
    assert missing == ["arrival"]


def test_filter_bookings(spark):
    rows = [(1, "R", datetime.date(2025, 10, 1), 2, "MGM1"), (2, "I", datetime.date(2025, 10, 2), 1, None),
            (3, "O", datetime.date(2025, 10, 1), 0, "GTO")]
    df = spark.createDataFrame(rows, "row_id bigint, status string, arrival date, nights int, market string")

    def ids(**kw):
        return sorted(r.row_id for r in stays.filter_bookings(df, **kw).collect())

    assert ids() == [1, 2, 3]
    assert ids(statuses=["R", "I"], min_nights=1) == [1, 2]
    assert ids(days=["2025-10-01"]) == [1, 3]
    assert ids(markets=["GTO"]) == [3]
    assert ids(statuses=[]) == []
