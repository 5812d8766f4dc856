"""The input check: every export row that the dashboard or the date check cannot use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.operators import rejects
from nightaudit.operators.lookup import room_dimension
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.plans.dashboard import DASHBOARD_LIST
from nightaudit.sources.tables import read_table


def _bad(faults: dict[str, str]) -> str:
    cases = ", ".join(f"CASE WHEN {fault} THEN '{name}' END" for name, fault in faults.items())
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


_NUMBER = {"rooms": f"TRY_CAST(trunc({sql.number('rooms')}) AS INTEGER) IS NULL"}
_FAULTS = {
    "reservation_export": {
        "room_type": f"coalesce(room_type NOT IN (SELECT room_type FROM room_catalog WHERE list_name = '{DASHBOARD_LIST}'), true)",
        **_NUMBER, "arrival": f"{sql.yy_date('arrival')} IS NULL", "departure": f"{sql.yy_date('departure')} IS NULL",
        "rate": f"{sql.number('rate')} IS NULL"},
    "pms_orders": {"booking_id": f"coalesce({sql.trim('booking_id')} = '', true)", "arrival": f"{sql.compact_date('arrival')} IS NULL",
                   "departure": f"{sql.compact_date('departure')} IS NULL"},
    "channel_orders": {"booking_ref": f"coalesce({sql.trim('booking_ref')} = '', true)", "arrival": f"{sql.ymd_date('arrival')} IS NULL",
                       "departure": f"{sql.ymd_date('departure')} IS NULL"},
}
REJECTED_EXPORT_ROWS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{table}' AS source, row_id, property_id, {_bad(faults)} AS bad_columns FROM {table}"
    + (" WHERE channel = 'OTA'" if table == "pms_orders" else "") for table, faults in _FAULTS.items()) + ") x WHERE len(bad_columns) > 0"


def rejected_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: pass each export once and write its good and its rejected rows apart; returns the rejected ones.

    Every row goes to exactly one side, ``outcome=good`` or ``outcome=rejected``, with all its columns.
    """
    checked = {
        "reservation_export": rejects.check_reservations(read_table(spark, data_dir, "reservation_export"),
                                                         room_dimension(read_table(spark, data_dir, "room_catalog"), DASHBOARD_LIST)),
        "pms_orders": rejects.check_hotel_orders(read_table(spark, data_dir, "pms_orders")),
        "channel_orders": rejects.check_channel_orders(read_table(spark, data_dir, "channel_orders")),
    }
    run = start_run(spark, "export_check")
    outcome = F.when(F.size("bad_columns") > 0, F.lit("rejected")).otherwise(F.lit("good"))
    parts = []
    for source, rows in checked.items():
        written = write_and_read(spark, rows.withColumn("outcome", outcome), f"{run}/{source}", partition_by=["outcome"])
        parts.append(written.filter(F.col("outcome") == "rejected").select(F.lit(source).alias("source"), "row_id", "property_id", "bad_columns"))
    finish_run(spark, run)
    return reduce(DataFrame.unionByName, parts)
