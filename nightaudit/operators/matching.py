"""One-to-one matching of channel orders to hotel records.

Within one round every row has one key, so "each order, in row_id order, takes the
unused hotel row with the smallest row_id and an equal key" pairs the k-th order of a
key with the k-th hotel row of that key.  A round is therefore a rank on each side and
an equi-join on (key, rank) - no loop and no pairs within a key.

Ranks are computed in blocks of row_ids: the row number inside a (key, block) window
plus the count of the key's rows in earlier blocks.  A key holding a third of all rows
(a very common guest name) is thus spread over many tasks instead of one window.

Rounds share one "used up" set of hotel rows and one "settled" set of orders; each
round's narrow id pairs are checkpointed to the shared folder, which keeps the plan of
later rounds short and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightaudit.functions import channel_date, compact_date, digits_only, strip_id_suffix, trim_ws
from nightaudit.session import shared_dir

# Row ids per rank block: bounds the rows any single window task sorts for one key (a key
# holding billions of rows becomes thousands of tasks of at most ~4M rows), while keys that
# fit in one block - nearly all of them - need no offset at all.
RANK_BLOCK = 1 << 22


def rank_within_key(df: DataFrame, keys: list[str], order_col: str, rank_col: str = "rank",
                    block: int = RANK_BLOCK) -> DataFrame:
    """Add the 1-based position of each row among the rows of its key, ordered by the unique ``order_col``."""
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)).cast("bigint"))
    counts = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.sum("_n").over(before))
               .filter(F.col("_off") > 0).select(*keys, "_blk", "_off"))
    local = blocked.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col)))
    return (local.join(offsets, [*keys, "_blk"], "left")
            .withColumn(rank_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_blk", "_off", "_local"))


def _valid(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def match_one_to_one(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     partition_keys=("property_id",), left_id: str = "row_id", right_id: str = "row_id",
                     right_extra=(), block: int = RANK_BLOCK) -> DataFrame:
    """Pair the k-th left row of each key with the k-th right row of the same key, both in id order.

    Null and empty keys never match.  Returns (partition keys..., match_key, left_row_id,
    right_row_id, extra right columns).
    """
    pk = list(partition_keys)
    lk = (left.filter(_valid(F.col(left_key)))
          .select(*pk, F.col(left_key).alias("match_key"), F.col(left_id).alias("left_row_id")))
    rk = (right.filter(_valid(F.col(right_key)))
          .select(*pk, F.col(right_key).alias("match_key"), F.col(right_id).alias("right_row_id"), *right_extra))
    lr = rank_within_key(lk, [*pk, "match_key"], "left_row_id", block=block)
    rr = rank_within_key(rk, [*pk, "match_key"], "right_row_id", block=block)
    return lr.join(rr, [*pk, "match_key", "rank"], "inner").drop("rank")


@dataclass(frozen=True)
class MatchRound:
    """One audit round: the order key, the hotel key, and which orders may take part."""
    order_key: str
    hotel_key: str


# The audit's rounds, in order: channel order number against the hotel's third-party
# number; confirmation-number digits against the hotel booking id; guest name.
AUDIT_ROUNDS = (MatchRound("k_order", "k_third_party"), MatchRound("k_confirmation", "k_booking"),
                MatchRound("k_name", "k_name"))


def order_keys(orders: DataFrame) -> DataFrame:
    """Channel-side match keys: trimmed order id, confirmation digits, trimmed guest name."""
    return orders.select("row_id", "property_id",
                         trim_ws("order_id").alias("k_order"),
                         digits_only("confirmation_no").alias("k_confirmation"),
                         trim_ws("guest_name").alias("k_name"))


def hotel_keys(pms: DataFrame) -> DataFrame:
    """Hotel-side match keys: third-party number without its room suffix, booking id as given, trimmed name."""
    return pms.select("row_id", "property_id",
                      strip_id_suffix("third_party_id").alias("k_third_party"),
                      F.col("booking_id").alias("k_booking"),
                      trim_ws("guest_name").alias("k_name"),
                      F.col("room_no").isNotNull().alias("has_room"))


def waterfall_match(orders: DataFrame, hotel: DataFrame, rounds=AUDIT_ROUNDS, checkpoint: bool = True,
                    block: int = RANK_BLOCK) -> DataFrame:
    """Every match of the multi-round one-to-one audit, with its round and whether it is final.

    ``orders`` and ``hotel`` carry the key columns of ``order_keys``/``hotel_keys``.  Round 1
    sees every order; later rounds see orders whose latest match has no room.  A hotel row
    matched in any round is used up.  An order keeps its latest match.
    Returns (order_row_id, pms_row_id, property_id, match_round, has_room, is_final).
    """
    if checkpoint:
        shared_dir(orders.sparkSession)
    found: list[DataFrame] = []
    for number, rnd in enumerate(rounds, start=1):
        eligible, available = orders, hotel
        if found:
            used = found[0].select(F.col("pms_row_id").alias("row_id"))
            settled = found[0].filter("has_room").select(F.col("order_row_id").alias("row_id"))
            for earlier in found[1:]:
                used = used.unionByName(earlier.select(F.col("pms_row_id").alias("row_id")))
                settled = settled.unionByName(earlier.filter("has_room").select(F.col("order_row_id").alias("row_id")))
            eligible = orders.join(settled, "row_id", "left_anti")
            available = hotel.join(used, "row_id", "left_anti")
        pairs = match_one_to_one(eligible, available, rnd.order_key, rnd.hotel_key, right_extra=("has_room",),
                                 block=block)
        pairs = pairs.select(F.col("left_row_id").alias("order_row_id"), F.col("right_row_id").alias("pms_row_id"),
                             "property_id", F.lit(number).alias("match_round"), "has_room")
        found.append(pairs.checkpoint() if checkpoint else pairs)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    last = F.max("match_round").over(Window.partitionBy("order_row_id"))
    return every.withColumn("is_final", F.col("match_round") == last)


def audit_orders(orders: DataFrame, pms: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per channel order with the final match's departure, room and status overlaid."""
    final = (matches.filter("is_final").select("order_row_id", "pms_row_id", "match_round")
             .join(pms.select(F.col("row_id").alias("pms_row_id"), F.col("departure").alias("m_departure"),
                              F.col("room_no").alias("m_room_no"), F.col("status").alias("m_status")),
                   "pms_row_id", "inner"))
    joined = orders.join(final.withColumnRenamed("order_row_id", "row_id"), "row_id", "left")
    return joined.select(
        "row_id", "property_id", "order_id", trim_ws("guest_name").alias("guest_name"), "arrival",
        F.coalesce("m_departure", "departure").alias("departure"),
        F.coalesce("m_room_no", "room_no").alias("room_no"),
        F.coalesce("m_status", "status").alias("status"),
        F.col("match_round").cast("int").alias("match_round"), "pms_row_id")


def join_common_dates(orders: DataFrame, hotel: DataFrame, keys: list[str], order_id: str = "row_id",
                      orders_per_task: int = 1000) -> DataFrame:
    """All pairs of an order and a hotel row that are equal in ``keys``.

    Orders of a common key are dealt into parts of about ``orders_per_task``, and the key's hotel rows go to
    each part, so one busy date keeps several tasks busy instead of one.
    """
    parts = F.ceil(F.count(F.lit(1)) / orders_per_task).cast("int")
    common = orders.groupBy(*keys).agg(parts.alias("_parts")).filter(F.col("_parts") > 1)
    own = F.pmod(F.xxhash64(order_id), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = orders.join(common, keys, "left").withColumn("_part", own).drop("_parts")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return dealt.join(hotel.join(common, keys, "left").withColumn("_part", every).drop("_parts"), [*keys, "_part"]).drop("_part")


def suggest_matches(orders: DataFrame, pms: DataFrame, matches: DataFrame, channel: str = "OTA") -> DataFrame:
    """Orders without any match beside the hotel rows of the channel that no match used, by equal stay dates.

    Rows with an unreadable date take no part.
    """
    open_orders = orders.join(matches.select(F.col("order_row_id").alias("row_id")), "row_id", "left_anti").select(
        "property_id", channel_date("arrival").alias("arrival"), channel_date("departure").alias("departure"), "row_id", "order_id",
        trim_ws("guest_name").alias("guest_name"))
    unused = (pms.filter(F.col("channel") == channel).withColumnRenamed("row_id", "pms_row_id")
              .join(matches.select("pms_row_id"), "pms_row_id", "left_anti"))
    unused = unused.select("property_id", compact_date("arrival").alias("arrival"), compact_date("departure").alias("departure"),
                           "pms_row_id", "booking_id", trim_ws("guest_name").alias("pms_guest_name"), "room_no")
    pairs = join_common_dates(open_orders, unused, ["property_id", "arrival", "departure"])
    return pairs.select("row_id", "property_id", "order_id", "guest_name", "arrival", "departure", "pms_row_id", "booking_id",
                        "pms_guest_name", "room_no")


def audit_outcome(orders: DataFrame, matches: DataFrame) -> DataFrame:
    """Per channel order: final round, whether its final match has a room, or no match at all."""
    final = matches.filter("is_final").select(F.col("order_row_id").alias("row_id"), "match_round", "has_room")
    return orders.join(final, "row_id", "left")
