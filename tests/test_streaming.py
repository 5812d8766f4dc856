"""Streams fed in two phases, restarted in between, end equal to the batch queries."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from nightaudit.plans import audit
from nightaudit.streaming import jobs
from tests.compare import assert_same_rows


def _landing(spark, data_dir: str, name: str, files: int, order_by: str) -> tuple[str, list[str]]:
    """Split a table into several files (shuffled order, so late rows land after later ones)."""
    staging = tempfile.mkdtemp(prefix="landing-src-")
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    df.repartition(files, order_by).write.mode("overwrite").parquet(f"{staging}/t")
    parts = sorted(glob.glob(f"{staging}/t/part-*.parquet"))
    return tempfile.mkdtemp(prefix="landing-"), parts


def _deliver(parts: list[str], target: str) -> None:
    for p in parts:
        shutil.copy(p, os.path.join(target, os.path.basename(p)))


def test_order_audit_stream(spark, sf0001):
    chan_dir, chan_parts = _landing(spark, sf0001, "channel_orders", 3, "row_id")
    hotel_dir, hotel_parts = _landing(spark, sf0001, "pms_orders", 3, "row_id")
    _deliver(chan_parts[:1], chan_dir)
    _deliver(hotel_parts[:2], hotel_dir)
    jobs.stream_order_audit(spark, sf0001, chan_dir, hotel_dir)
    _deliver(chan_parts[1:], chan_dir)
    _deliver(hotel_parts[2:], hotel_dir)
    result = jobs.stream_order_audit(spark, sf0001, chan_dir, hotel_dir)
    assert_same_rows(result, [tuple(r) for r in audit.audit_channel_orders(spark, sf0001).collect()])


def test_late_older_figure_does_not_replace_newer(spark, sf0001):
    import datetime
    from decimal import Decimal as Dec

    landing = tempfile.mkdtemp(prefix="landing-late-")
    schema = ("entry_id bigint, property_id bigint, building string, day date, forecast_pct decimal(9,2), "
              "actual_pct decimal(9,2), monday_forecast_pct decimal(9,2), avg_rate decimal(9,2), "
              "entered_at timestamp_ntz")
    day = datetime.date(2025, 10, 6)
    newer = [(2, 1, "A", day, Dec(80), Dec(82), Dec(75), Dec(500), datetime.datetime(2025, 10, 7))]
    older = [(1, 1, " a", day, Dec(10), Dec(10), Dec(10), Dec(100), datetime.datetime(2025, 10, 6)),
             (3, 1, "B", day, Dec(70), Dec(71), Dec(72), Dec(600), datetime.datetime(2025, 11, 20))]   # weeks late
    spark.createDataFrame(newer, schema).coalesce(1).write.parquet(f"{landing}/first")
    jobs.stream_latest_figures(spark, sf0001, f"{landing}/*")
    spark.createDataFrame(older, schema).coalesce(1).write.parquet(f"{landing}/second")
    got = {(r.building, r.entry_id) for r in jobs.stream_latest_figures(spark, sf0001, f"{landing}/*").collect()}
    assert got == {("A", 2), ("B", 3)}


def test_compacted_audit_staging(spark, sf0001, monkeypatch):
    from nightaudit.streaming import common

    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    monkeypatch.setattr(common, "MAX_FILES_PER_TRIGGER", 1)
    chan_dir, chan_parts = _landing(spark, sf0001, "channel_orders", 3, "row_id")
    hotel_dir, hotel_parts = _landing(spark, sf0001, "pms_orders", 3, "row_id")
    _deliver(chan_parts, chan_dir)
    _deliver(hotel_parts, hotel_dir)
    result = jobs.stream_order_audit(spark, sf0001, chan_dir, hotel_dir)
    assert_same_rows(result, [tuple(r) for r in audit.audit_channel_orders(spark, sf0001).collect()])


def test_date_check_stream(spark, sf0001):
    from nightaudit.plans import datecheck

    chan_dir, chan_parts = _landing(spark, sf0001, "channel_orders", 3, "row_id")
    hotel_dir, hotel_parts = _landing(spark, sf0001, "pms_orders", 3, "row_id")
    _deliver(hotel_parts, hotel_dir)
    _deliver(chan_parts[:1], chan_dir)
    first = jobs.stream_date_check(spark, sf0001, chan_dir, hotel_dir)
    assert first.filter("kind = 'not_found'").count() > 0
    _deliver(chan_parts[1:], chan_dir)
    result = jobs.stream_date_check(spark, sf0001, chan_dir, hotel_dir)
    assert_same_rows(result, [tuple(r) for r in datecheck.reconcile_booking_dates(spark, sf0001).collect()])
