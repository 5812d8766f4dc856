"""One-to-one matching against a sequential model, on generated rows with hot keys.

Tiny rank blocks make every key span several blocks, so the block offsets are exercised.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightaudit.operators import matching


def sequential_rank(rows):
    seen, out = {}, {}
    for row_id, key in sorted(rows):
        seen[key] = seen.get(key, 0) + 1
        out[row_id] = seen[key]
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_block_rank_equals_sequential(spark, keys, block):
    ids = random.Random(len(keys)).sample(range(1, 500), len(keys))
    rows = list(zip(ids, keys))
    df = spark.createDataFrame(rows, "row_id bigint, k string")
    got = {r.row_id: r.rank for r in matching.rank_within_key(df, ["k"], "row_id", block=block).collect()}
    assert got == sequential_rank(rows)


def sequential_audit(orders, hotel):
    """Each order in row order takes the first unused hotel row with an equal key, three rounds."""
    used, state = set(), {}
    for rnd, (ok, hk) in enumerate([("k_order", "k_third_party"), ("k_confirmation", "k_booking"),
                                    ("k_name", "k_name")], start=1):
        for o in sorted(orders, key=lambda r: r["row_id"]):
            if rnd > 1 and o["row_id"] in state and state[o["row_id"]][2]:
                continue
            key = o[ok]
            if not key:
                continue
            for h in sorted(hotel, key=lambda r: r["row_id"]):
                if h["row_id"] not in used and h[hk] == key and h["property_id"] == o["property_id"]:
                    used.add(h["row_id"])
                    state[o["row_id"]] = (rnd, h["row_id"], h["has_room"])
                    break
    return state


names = st.sampled_from(["Ann", "Ann", "Bo", "", None])
ids = st.sampled_from(["900", "900", "901", "", None])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(ids, ids, names, st.sampled_from([1, 2])), min_size=1, max_size=25),
       st.lists(st.tuples(ids, ids, names, st.booleans(), st.sampled_from([1, 2])), min_size=1, max_size=25))
def test_waterfall_equals_sequential(spark, order_rows, hotel_rows):
    orders = [dict(row_id=i + 1, property_id=p, k_order=a, k_confirmation=b, k_name=n)
              for i, (a, b, n, p) in enumerate(order_rows)]
    hotel = [dict(row_id=i + 1, property_id=p, k_third_party=a, k_booking=b, k_name=n, has_room=r)
             for i, (a, b, n, r, p) in enumerate(hotel_rows)]
    odf = spark.createDataFrame(orders, "row_id bigint, property_id bigint, k_order string, k_confirmation string, "
                                        "k_name string")
    hdf = spark.createDataFrame(hotel, "row_id bigint, property_id bigint, k_third_party string, k_booking string, "
                                       "k_name string, has_room boolean")
    matches = matching.waterfall_match(odf, hdf, checkpoint=False, block=3).collect()
    final = {m.order_row_id: (m.match_round, m.pms_row_id, m.has_room) for m in matches if m.is_final}
    assert final == sequential_audit(orders, hotel)
    used = [m.pms_row_id for m in matches]
    assert len(used) == len(set(used))


def test_hot_key_spreads_over_tasks(spark):
    """One key holding every row is ranked correctly while its rows sit in many tasks."""
    rows = [(i, "hot") for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "row_id bigint, k string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = matching.rank_within_key(df, ["k"], "row_id", block=100)
        tasks = ranked.select(F.spark_partition_id().alias("task")).distinct().count()
        got = {r.row_id: r.rank for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == {i: i for i in range(1, 2001)}
    assert tasks > 1
