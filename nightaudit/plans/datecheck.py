"""The date check: hotel orders of a channel that the channel lacks, or whose dates differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import compact_date
from nightaudit.operators import reconcile
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import read_table, require_columns

# Reference SQL (DuckDB) of the date check.
_SIDES = f"""WITH
hotel AS (SELECT property_id, upper({sql.trim('booking_id')}) AS booking_id,
                 {sql.compact_date('arrival')} AS arrival_pms, {sql.compact_date('departure')} AS departure_pms
          FROM pms_orders WHERE channel = 'OTA'),
hk AS (SELECT * FROM hotel WHERE booking_id <> '' AND arrival_pms IS NOT NULL AND departure_pms IS NOT NULL),
chan AS (SELECT property_id, upper({sql.trim('booking_ref')}) AS booking_id,
                {sql.ymd_date('arrival')} AS arrival_channel, {sql.ymd_date('departure')} AS departure_channel
         FROM channel_orders),
ck AS (SELECT * FROM chan WHERE booking_id <> '' AND arrival_channel IS NOT NULL AND departure_channel IS NOT NULL),
nf AS (SELECT * FROM hk WHERE NOT EXISTS (
         SELECT 1 FROM ck WHERE ck.property_id = hk.property_id AND ck.booking_id = hk.booking_id)),
mm AS (SELECT hk.property_id, hk.booking_id, hk.arrival_pms, hk.departure_pms, ck.arrival_channel,
              ck.departure_channel
       FROM hk JOIN ck ON hk.property_id = ck.property_id AND hk.booking_id = ck.booking_id
       WHERE hk.arrival_pms <> ck.arrival_channel OR hk.departure_pms <> ck.departure_channel)"""
ORDERS_NOT_FOUND_SQL = f"""{_SIDES}
SELECT property_id, booking_id, arrival_pms, departure_pms FROM nf"""
DATE_MISMATCHES_SQL = f"""{_SIDES}
SELECT * FROM mm"""
RECONCILE_BOOKING_DATES_SQL = f"""{_SIDES}
SELECT 'mismatch' AS kind, * FROM mm
UNION ALL
SELECT 'not_found', property_id, booking_id, arrival_pms, departure_pms, NULL, NULL FROM nf"""
DATE_CHECK_COUNTS_SQL = f"""{_SIDES},
c AS (SELECT property_id, COUNT(*) AS checked FROM hk GROUP BY property_id),
m AS (SELECT property_id, COUNT(*) AS mismatched FROM mm GROUP BY property_id),
n AS (SELECT property_id, COUNT(*) AS not_found FROM nf GROUP BY property_id)
SELECT c.property_id, c.checked, coalesce(m.mismatched, 0) AS mismatched, coalesce(n.not_found, 0) AS not_found
FROM c LEFT JOIN m USING (property_id) LEFT JOIN n USING (property_id)"""
PARSE_COMPACT_DATES_SQL = f"""
SELECT row_id, {sql.compact_date('arrival')} AS arrival_date, {sql.compact_date('departure')} AS departure_date
FROM pms_orders"""

OUTPUT = ["kind", "property_id", "booking_id", "arrival_pms", "departure_pms", "arrival_channel",
          "departure_channel"]


def _sides(spark: SparkSession, data_dir: str):
    pms = require_columns(read_table(spark, data_dir, "pms_orders"),
                          ["property_id", "booking_id", "channel", "arrival", "departure"], "hotel export")
    chan = require_columns(read_table(spark, data_dir, "channel_orders"),
                           ["property_id", "booking_ref", "arrival", "departure"], "channel export")
    return reconcile.hotel_dates(pms), reconcile.channel_dates(chan)


def orders_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.orders_not_found(*_sides(spark, data_dir))


def date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.date_mismatches(*_sides(spark, data_dir))


def reconcile_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: check both exports, then write the mismatch and not-found sets apart.

    Mismatches come from an inner join and misses from an anti join, rather than one outer
    join, so adaptive execution can split a booking id repeated very many times on either
    side.
    """
    hotel, chan = _sides(spark, data_dir)
    no_channel = [F.lit(None).cast("date").alias("arrival_channel"), F.lit(None).cast("date").alias("departure_channel")]
    run = start_run(spark, "date_check")
    mismatch = write_and_read(spark, reconcile.date_mismatches(hotel, chan).select(F.lit("mismatch").alias("kind"), "*"),
                              f"{run}/mismatch")
    not_found = write_and_read(spark, reconcile.orders_not_found(hotel, chan).select(
        F.lit("not_found").alias("kind"), "*", *no_channel), f"{run}/not_found")
    finish_run(spark, run)
    return mismatch.unionByName(not_found)


def date_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hotel, chan = _sides(spark, data_dir)
    # Channel rows are counted per key and per date pair first, so each hotel row meets
    # one row per key: pairs with differing dates = rows of the key - rows with equal dates.
    keys = ["property_id", "booking_id"]
    same = (chan.groupBy(*keys, F.col("arrival_channel").alias("arrival_pms"),
                         F.col("departure_channel").alias("departure_pms"))
            .agg(F.count(F.lit(1)).alias("n_same")))
    any_dates = chan.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_any"))
    joined = (hotel.join(any_dates, keys, "left")
              .join(same, [*keys, "arrival_pms", "departure_pms"], "left"))
    return joined.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.sum(F.coalesce("n_any", F.lit(0)) - F.coalesce("n_same", F.lit(0))).cast("bigint").alias("mismatched"),
        F.count(F.when(F.col("n_any").isNull(), F.lit(1))).alias("not_found"))


def parse_compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel export's yymmdd arrival and departure texts as dates (null when not strictly yymmdd)."""
    pms = read_table(spark, data_dir, "pms_orders")
    return pms.select("row_id", compact_date("arrival").alias("arrival_date"),
                      compact_date("departure").alias("departure_date"))
