"""What staff have to settle: rooms given away twice, and the open issues of all checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.operators import conflicts
from nightaudit.plans import audit, datecheck, reports, texts
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import read_table

# Reference SQL (DuckDB): the bookings of every room night, then runs of nights with equal lists.
DOUBLE_BOOKED_ROOMS_SQL = f"""
WITH stays AS (SELECT row_id, property_id, {sql.trim('room_no')} AS room_no, {sql.compact_date('arrival')} AS a, {sql.compact_date('departure')} AS d
               FROM pms_orders WHERE status IN ('R', 'I', 'O')),
held AS (SELECT row_id, property_id, room_no, CAST(a + CAST(unnest(range(CAST(d - a AS INTEGER))) AS INTEGER) AS DATE) AS night
         FROM stays WHERE room_no <> '' AND d > a),
shared AS (SELECT property_id, room_no, night, list(row_id ORDER BY row_id) AS row_ids FROM held GROUP BY ALL HAVING COUNT(*) > 1),
runs AS (SELECT *, night - CAST(row_number() OVER (PARTITION BY property_id, room_no, row_ids ORDER BY night) AS INTEGER) AS run FROM shared)
SELECT property_id, room_no, MIN(night) AS first_night, CAST(COUNT(*) AS INTEGER) AS nights, row_ids
FROM runs GROUP BY property_id, room_no, row_ids, run"""
# The issues of all checks but that of the booking texts, whose reading SQL cannot state.
TABLE_ISSUES_SQL = f"""
SELECT kind, property_id, ref, CAST(SUM(n) AS BIGINT) AS findings FROM (
  SELECT 'order_' || reason AS kind, property_id, CAST(row_id AS VARCHAR) AS ref, 1 AS n FROM ({audit.AUDIT_UNMATCHED_ORDERS_SQL})
  UNION ALL SELECT 'order_not_found', property_id, booking_id, 1 FROM ({datecheck.ORDERS_NOT_FOUND_SQL})
  UNION ALL SELECT 'date_mismatch', property_id, booking_id, 1 FROM ({datecheck.DATE_MISMATCHES_SQL})
  UNION ALL SELECT 'report_' || status, property_id, CAST(file_id AS VARCHAR), 1 FROM ({reports.REPORT_FILE_STATUS_SQL}) WHERE status IN ('failed', 'empty')
  UNION ALL SELECT 'unknown_room', property_id, code, row_count FROM ({reports.UNKNOWN_ROOM_CODES_SQL})) GROUP BY ALL"""


def double_booked_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that two or more bookings hold for the same nights."""
    return conflicts.double_booked_rooms(conflicts.room_stays(read_table(spark, data_dir, "pms_orders")))


def open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kind of issue, property and order, file, room code or text concerned, with the number of findings."""
    def issues(rows: DataFrame, kind, ref: str, findings=F.lit(1)) -> DataFrame:
        return rows.select(kind.alias("kind"), "property_id", F.col(ref).cast("string").alias("ref"), findings.cast("bigint").alias("findings"))

    files = reports.report_file_status(spark, data_dir).filter(F.col("status").isin("failed", "empty"))
    found = [
        issues(audit.audit_unmatched_orders(spark, data_dir), F.concat(F.lit("order_"), "reason"), "row_id"),
        issues(datecheck.orders_not_found(spark, data_dir), F.lit("order_not_found"), "booking_id"),
        issues(datecheck.date_mismatches(spark, data_dir), F.lit("date_mismatch"), "booking_id"),
        issues(files, F.concat(F.lit("report_"), "status"), "file_id"),
        issues(reports.unknown_room_codes(spark, data_dir), F.lit("unknown_room"), "code", F.col("row_count")),
        issues(texts.failed_texts(spark, data_dir), F.lit("text_failed"), "doc_id"),
    ]
    return reduce(DataFrame.unionByName, found).groupBy("kind", "property_id", "ref").agg(F.sum("findings").cast("bigint").alias("findings"))


def nightly_issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run all checks over all properties and write each property's open issues as a list of its own."""
    run = start_run(spark, "open_issues")
    out = write_and_read(spark, open_issues(spark, data_dir), f"{run}/issues", partition_by=["property_id"],
                         range_keys=["property_id", "kind", "ref"])
    finish_run(spark, run)
    return out
