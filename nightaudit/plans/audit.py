"""The order audit: channel orders matched one to one to hotel records in three rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import channel_date, compact_date, digits_only, strip_id_suffix, trim_ws
from nightaudit.operators import linking, matching
from nightaudit.operators.columns import CHANNEL_ORDER_ALIASES, resolve_columns, named
from nightaudit.sources.tables import MissingColumnsError
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import read_table, require_columns, require_rows

def _round_sql(number: int, key: str, settled: list[str], used: list[str]) -> str:
    not_settled = "".join(f" AND row_id NOT IN (SELECT order_row_id FROM {r} WHERE has_room)" for r in settled)
    not_used = "".join(f" AND row_id NOT IN (SELECT pms_row_id FROM {r})" for r in used)
    return f"""r{number} AS (
  SELECT a.row_id AS order_row_id, b.row_id AS pms_row_id, a.property_id, {number} AS match_round, b.has_room
  FROM (SELECT *, row_number() OVER (PARTITION BY property_id, {key} ORDER BY row_id) AS rn
        FROM o WHERE {key} IS NOT NULL AND {key} <> ''{not_settled}) a
  JOIN (SELECT *, row_number() OVER (PARTITION BY property_id, {key} ORDER BY row_id) AS rn
        FROM h WHERE {key} IS NOT NULL AND {key} <> ''{not_used}) b
    ON a.property_id = b.property_id AND a.{key} = b.{key} AND a.rn = b.rn)"""


# Reference SQL (DuckDB): the audit as three rank joins, each seeing only unsettled
# orders and unused hotel rows.
_AUDIT_WITH = f"""WITH
o AS (SELECT row_id, property_id, {sql.trim('order_id')} AS k1,
             nullif(regexp_replace(confirmation_no, '[^0-9]', '', 'g'), '') AS k2, {sql.trim('guest_name')} AS k3
      FROM channel_orders),
h AS (SELECT row_id, property_id, regexp_replace({sql.trim('third_party_id')}, 'R[0-9]+$', '') AS k1,
             booking_id AS k2, {sql.trim('guest_name')} AS k3, room_no IS NOT NULL AS has_room
      FROM pms_orders),
{_round_sql(1, "k1", [], [])},
{_round_sql(2, "k2", ["r1"], ["r1"])},
{_round_sql(3, "k3", ["r1", "r2"], ["r1", "r2"])},
m AS (SELECT *, match_round = max(match_round) OVER (PARTITION BY order_row_id) AS is_final
      FROM (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3) x),
final AS (SELECT * FROM m WHERE is_final)"""
WATERFALL_ORDER_MATCHES_SQL = f"""{_AUDIT_WITH}
SELECT order_row_id, pms_row_id, property_id, match_round, is_final FROM m"""
AUDIT_CHANNEL_ORDERS_SQL = f"""{_AUDIT_WITH}
SELECT c.row_id, c.property_id, c.order_id, {sql.trim('c.guest_name')} AS guest_name, c.arrival,
       coalesce(p.departure, c.departure) AS departure, coalesce(p.room_no, c.room_no) AS room_no,
       coalesce(p.status, c.status) AS status, f.match_round, f.pms_row_id
FROM channel_orders c LEFT JOIN final f ON f.order_row_id = c.row_id LEFT JOIN pms_orders p ON p.row_id = f.pms_row_id"""
AUDIT_UNMATCHED_ORDERS_SQL = f"""{_AUDIT_WITH}
SELECT c.row_id, c.property_id, c.order_id, {sql.trim('c.guest_name')} AS guest_name,
       CASE WHEN f.order_row_id IS NULL THEN 'no_match' ELSE 'no_room' END AS reason
FROM channel_orders c LEFT JOIN final f ON f.order_row_id = c.row_id
WHERE f.order_row_id IS NULL OR NOT f.has_room"""
AUDIT_ROUND_COUNTS_SQL = f"""{_AUDIT_WITH}
SELECT c.property_id, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE f.has_room AND f.match_round = 1) AS round1,
       COUNT(*) FILTER (WHERE f.has_room AND f.match_round = 2) AS round2,
       COUNT(*) FILTER (WHERE f.has_room AND f.match_round = 3) AS round3,
       COUNT(*) FILTER (WHERE NOT f.has_room) AS roomless,
       COUNT(*) FILTER (WHERE f.order_row_id IS NULL) AS unmatched
FROM channel_orders c LEFT JOIN final f ON f.order_row_id = c.row_id GROUP BY c.property_id"""
MATCH_BY_THIRD_PARTY_ID_SQL = f"""{_AUDIT_WITH}
SELECT r.order_row_id, r.pms_row_id, r.property_id, o.k1 AS match_key FROM r1 r JOIN o ON o.row_id = r.order_row_id"""
AUDIT_MATCH_DATES_SQL = f"""{_AUDIT_WITH}
SELECT f.order_row_id AS row_id, f.property_id, f.pms_row_id, f.match_round,
       {sql.ymd_date('c.arrival')} AS arrival_channel, {sql.compact_date('p.arrival')} AS arrival_hotel,
       {sql.ymd_date('c.departure')} AS departure_channel, {sql.compact_date('p.departure')} AS departure_hotel,
       {sql.ymd_date('c.arrival')} = {sql.compact_date('p.arrival')}
         AND {sql.ymd_date('c.departure')} = {sql.compact_date('p.departure')} AS dates_agree
FROM final f JOIN channel_orders c ON c.row_id = f.order_row_id JOIN pms_orders p ON p.row_id = f.pms_row_id"""
SUGGEST_ORDER_MATCHES_SQL = f"""{_AUDIT_WITH},
c AS (SELECT *, {sql.ymd_date('arrival')} AS a, {sql.ymd_date('departure')} AS d FROM channel_orders
      WHERE row_id NOT IN (SELECT order_row_id FROM m)),
p AS (SELECT *, {sql.compact_date('arrival')} AS a, {sql.compact_date('departure')} AS d FROM pms_orders
      WHERE channel = 'OTA' AND row_id NOT IN (SELECT pms_row_id FROM m))
SELECT c.row_id, c.property_id, c.order_id, {sql.trim('c.guest_name')} AS guest_name, c.a AS arrival, c.d AS departure,
       p.row_id AS pms_row_id, p.booking_id, {sql.trim('p.guest_name')} AS pms_guest_name, p.room_no
FROM c JOIN p ON c.property_id = p.property_id AND c.a = p.a AND c.d = p.d"""
CLEAN_THIRD_PARTY_IDS_SQL = f"""
SELECT row_id, third_party_id, regexp_replace({sql.trim('third_party_id')}, 'R[0-9]+$', '') AS cleaned_id
FROM pms_orders"""
CONFIRMATION_DIGITS_SQL = """
SELECT row_id, confirmation_no, nullif(regexp_replace(confirmation_no, '[^0-9]', '', 'g'), '') AS digits
FROM channel_orders"""

CHANNEL_REQUIRED = ("row_id", "property_id", "order_id", "confirmation_no", "guest_name", "arrival", "departure")
HOTEL_REQUIRED = ("row_id", "property_id", "booking_id", "third_party_id", "guest_name", "arrival", "departure",
                  "room_no", "status")


def _inputs(spark: SparkSession, data_dir: str, check_rows: bool = False):
    orders = require_columns(read_table(spark, data_dir, "channel_orders"), CHANNEL_REQUIRED, "channel export")
    pms = require_columns(read_table(spark, data_dir, "pms_orders"), HOTEL_REQUIRED, "hotel export")
    if check_rows:
        require_rows(orders, "channel export")
        require_rows(pms, "hotel export")
    return orders, pms


def _matches(orders: DataFrame, pms: DataFrame) -> DataFrame:
    return matching.waterfall_match(matching.order_keys(orders), matching.hotel_keys(pms))


def waterfall_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, pms = _inputs(spark, data_dir)
    return _matches(orders, pms).select("order_row_id", "pms_row_id", "property_id", "match_round", "is_final")


def audit_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: check both exports, run the audit and write its result partitioned by property."""
    orders, pms = _inputs(spark, data_dir, check_rows=True)
    result = matching.audit_orders(orders, pms, _matches(orders, pms))
    run = start_run(spark, "order_audit")
    out = write_and_read(spark, result, f"{run}/audit", partition_by=["property_id"],
                         range_keys=["property_id", "row_id"])
    finish_run(spark, run)
    return out


def audit_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, pms = _inputs(spark, data_dir)
    outcome = matching.audit_outcome(orders, _matches(orders, pms))
    reason = F.when(F.col("match_round").isNull(), F.lit("no_match")).when(~F.col("has_room"), F.lit("no_room"))
    return (outcome.select("row_id", "property_id", "order_id", trim_ws("guest_name").alias("guest_name"),
                           reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def audit_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, pms = _inputs(spark, data_dir)
    outcome = matching.audit_outcome(orders, _matches(orders, pms))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    roomed = F.col("has_room") == F.lit(True)
    return outcome.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(roomed & (F.col("match_round") == 1))("round1"),
        count_if(roomed & (F.col("match_round") == 2))("round2"),
        count_if(roomed & (F.col("match_round") == 3))("round3"),
        count_if(F.col("has_room") == F.lit(False))("roomless"),
        count_if(F.col("match_round").isNull())("unmatched"))


def audit_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per final audit match, the stay dates of both exports and whether they agree.

    Matching ignores dates, so a name match can land on another stay of the same guest; this
    lists each match with both date pairs for staff to review.  Unreadable dates are null,
    and then the dates do not count as agreeing (null).
    """
    orders, pms = _inputs(spark, data_dir)
    final = _matches(orders, pms).filter("is_final").select(
        F.col("order_row_id").alias("row_id"), "property_id", "pms_row_id", "match_round")
    chan = orders.select("row_id", channel_date("arrival").alias("arrival_channel"),
                         channel_date("departure").alias("departure_channel"))
    hotel = pms.select(F.col("row_id").alias("pms_row_id"), compact_date("arrival").alias("arrival_hotel"),
                       compact_date("departure").alias("departure_hotel"))
    joined = final.join(chan, "row_id", "inner").join(hotel, "pms_row_id", "inner")
    agree = ((F.col("arrival_channel") == F.col("arrival_hotel"))
             & (F.col("departure_channel") == F.col("departure_hotel")))
    return joined.select("row_id", "property_id", "pms_row_id", "match_round", "arrival_channel", "arrival_hotel",
                         "departure_channel", "departure_hotel", agree.alias("dates_agree"))


def suggest_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For orders the audit cannot match, the unused hotel bookings with the same stay dates, for staff to settle."""
    orders, pms = _inputs(spark, data_dir)
    return matching.suggest_matches(orders, pms, _matches(orders, pms))


def link_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hotel rooms and channel lines of one booking together, which the one-to-one audit leaves apart."""
    orders, pms = _inputs(spark, data_dir)
    return linking.link_records(pms, orders)


def match_by_third_party_id(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, pms = _inputs(spark, data_dir)
    pairs = matching.match_one_to_one(matching.order_keys(orders), matching.hotel_keys(pms),
                                      "k_order", "k_third_party")
    return pairs.select(F.col("left_row_id").alias("order_row_id"), F.col("right_row_id").alias("pms_row_id"),
                        "property_id", "match_key")


def clean_third_party_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    pms = read_table(spark, data_dir, "pms_orders")
    return pms.select("row_id", "third_party_id", strip_id_suffix("third_party_id").alias("cleaned_id"))


def confirmation_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "channel_orders")
    return orders.select("row_id", "confirmation_no", digits_only("confirmation_no").alias("digits"))


def resolve_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel export projected onto the audit's roles, each found through its alias list
    (exact header first, then the first header containing an alias); fails listing every
    role it cannot find."""
    orders = read_table(spark, data_dir, "channel_orders")
    found, missing = resolve_columns(orders.columns, CHANNEL_ORDER_ALIASES)
    if missing:
        raise MissingColumnsError(f"channel export lacks: {', '.join(missing)}")
    return orders.select("row_id", "property_id", *[named(src).alias(role) for role, src in found.items()])
