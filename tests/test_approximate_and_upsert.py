"""Approximate queries against exact answers, and the batch-wise export merge."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from nightaudit.operators.exports import as_merged, merge_lines
from nightaudit.plans import dashboard, exports, guests
from nightaudit.plans import duckdb_parts as sql
from nightaudit.session import output_root
from nightaudit.sources import versioned
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck_over


def test_distinct_guests_within_tolerance(spark, sf001):
    got = {(r.property_id, r.month): r.distinct_guests for r in guests.approx_distinct_guests(spark, sf001).collect()}
    exact = duck_over(sf001).execute(f"""
        SELECT property_id, CAST(date_trunc('month', {sql.compact_date('arrival')}) AS DATE),
               COUNT(DISTINCT {sql.trim('guest_name')})
        FROM pms_orders
        WHERE {sql.compact_date('arrival')} IS NOT NULL AND {sql.trim('guest_name')} <> ''
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for pid, month, n in exact:
        est = got[(pid, month)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_rate_quantiles_meet_rank_rule(spark, sf001):
    nights = dashboard.nights(spark, sf001).withColumn("month", F.trunc("stay_date", "month"))
    per_rate = (nights.groupBy("property_id", "building", "month", "rate").agg(F.sum("rooms").alias("n"))
                .toPandas())
    got = dashboard.approx_rate_quantiles(spark, sf001).toPandas()
    assert len(got) == per_rate.groupby(["property_id", "building", "month"]).ngroups
    merged = per_rate.merge(got, on=["property_id", "building", "month"])
    for _, g in merged.groupby(["property_id", "building", "month"]):
        total = g.n.sum()
        assert g.room_nights.iloc[0] == total
        for col, p in (("median_rate", 0.5), ("p90_rate", 0.9)):
            r = g[col].iloc[0]
            below, upto = g.n[g.rate < r].sum(), g.n[g.rate <= r].sum()
            assert below - 0.01 * total <= p * total <= upto + 0.01 * total


def test_merge_in_batches_with_a_repeat(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/reservation_export.parquet")
    cut = rows.approxQuantile("row_id", [0.5], 0.0)[0]
    first, second = rows.filter(F.col("row_id") <= cut), rows.filter(F.col("row_id") > cut)
    spark.conf.set("spark.nightaudit.output.dir", spark.conf.get("spark.nightaudit.output.dir") + "/merge-test")
    try:
        exports.upsert_export_batch(spark, second, "b2")
        exports.upsert_export_batch(spark, first, "b1")
        merged = exports.upsert_export_batch(spark, first, "b1")   # the same batch again, as after a restart
        assert_same_rows(merged, list(rows_of(exports.merge_reservation_exports(spark, sf0001)).elements()))
    finally:
        spark.conf.set("spark.nightaudit.output.dir",
                       spark.conf.get("spark.nightaudit.output.dir").removesuffix("/merge-test"))


def test_a_grown_export_adds_only_what_is_new(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/reservation_export.parquet")
    middle = statistics.median_low(r[0] for r in rows.filter("property_id = 1001").select("exported_at").collect())
    job, late = "grown-export", (F.col("property_id") == 1001) & (F.col("exported_at") > F.lit(middle))

    def merge(now):
        got = exports.merge_new_exports(spark, now, job)
        assert_same_rows(got, list(rows_of(merge_lines(as_merged(now))).elements()))
        latest = versioned.latest_run(spark, output_root(spark), job)
        return latest, {r.property_id for r in spark.read.parquet(f"{latest}/parts").collect() if latest.rpartition("/")[2] in r.folder}

    first, _ = merge(rows.filter(~late))
    second, written = merge(rows)
    assert second != first and written == {1001}
    assert merge(rows)[0] == second                                   # nothing new
    changed = rows.withColumn("rate", F.when((F.col("property_id") == 1002), F.lit("1")).otherwise(F.col("rate")))
    assert merge(changed)[1] == {1002}                                # earlier rows differ: merged afresh
    assert merge(changed.filter("property_id <> 1003"))[1] == set()   # a property that is gone leaves the table
    assert exports.merge_new_exports(spark, rows.limit(0), job).isEmpty()
