"""Cases written by hand for rules that sample tables rarely reach; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nightaudit.operators import columns, rosters, sketches, stays
from nightaudit.plans import dashboard, exports
from nightaudit.session import OUTPUT_DIR_CONF, output_root
from nightaudit.sources import versioned, xlsx


def texts(spark, *rows):
    return spark.createDataFrame([(k, 1, t, p) for k, (t, p) in enumerate(rows)], "doc_id long, property_id long, text string, payload string")


def test_bands_as_typed(spark):
    assert stays.parse_bands("501-600, <501,601-699") == ["< 501", "501-600", "601-699"]
    for wrong in ("501", "600-501", "a-b", ""):
        with pytest.raises(ValueError):
            stays.parse_bands(wrong)
    bands = {"A": stays.parse_bands("401-480, 481-500")}
    rates = spark.createDataFrame([(r, "A") for r in (10.0, 401.0, 481.0, 481.5, 500.0, 1000.0, None)], "rate double, building string")
    got = rates.select(stays.band_number(F.col("rate"), F.col("building"), bands)).collect()
    assert [r[0] for r in got] == [None, 1, 1, 2, 2, None, None]


def test_reports_without_rows_have_a_folder(spark, sf0001):
    for choice, empty in ((dashboard.Choice(arrival_statuses=(), departure_statuses=()), {"arrivals", "departures"}),
                          (dashboard.Choice(markets=()), {"matrix", "matrix_total"})):
        run, written = dashboard.run_dashboard(spark, sf0001, choice)
        assert {r.report for r in written.select("report").distinct().collect()} == set(dashboard.REPORT_NAMES) - empty
        assert all(versioned.exists(spark, f"{run}/reports/report={name}") for name in dashboard.REPORT_NAMES)
        assert spark.read.parquet(f"{run}/reports").count() == written.count()


def test_small_groups_of_guests_are_exact(spark):
    names = spark.createDataFrame([(1, "Guest 21838"), (1, "Guest 26719"), (1, "Guest 26719")], "k int, name string")
    assert [tuple(r) for r in sketches.approx_distinct(names, ["k"], F.col("name"), "n").collect()] == [(1, 2.0)]


def test_output_stays_in_place_when_the_checkpoint_folder_is_set_again(spark, tmp_path):
    context, before, own = spark.sparkContext, spark.sparkContext.getCheckpointDir(), spark.conf.get(OUTPUT_DIR_CONF)
    try:
        spark.conf.unset(OUTPUT_DIR_CONF)
        roots = []
        for _ in range(2):
            context.setCheckpointDir(str(tmp_path))
            roots.append(output_root(spark))
        assert roots[0] == roots[1]
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, own)
        context.setCheckpointDir(before)


def test_merging_writes_only_the_properties_of_a_batch(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/reservation_export.parquet")
    one = rows.filter("property_id = 1001")
    exports.upsert_export_batch(spark, rows.filter("property_id <> 1001"), "a", "merge-parts")
    merged = exports.upsert_export_batch(spark, one, "b", "merge-parts")
    latest = versioned.latest_run(spark, output_root(spark), "merge-parts")
    assert [r[0] for r in spark.read.parquet(f"{latest}/lines").select("property_id").distinct().collect()] == [1001]
    assert merged.agg(F.sum("copies")).first()[0] == rows.count()


def test_headers_with_dots(spark):
    orders = spark.createDataFrame([("7", "x")], "`确认号No.` string, `a.b` string")
    found, _ = columns.resolve_columns(orders.columns, {"confirmation_no": ("确认号",)})
    assert orders.select(columns.named(found["confirmation_no"])).first()[0] == "7"
    assert columns.project_roles(orders, {"name": "a.b", "price": None}).first().asDict() == {"name": "x", "price": None}


def test_workbook_text_survives(spark):
    values = ["_x0041_", "a\u0001b", "张三", " kept "]
    assert xlsx.read_first_sheet(xlsx.build_workbook([("s", {0: values})])) == [values]
    names = xlsx.sheet_names(["a" * 40, "a" * 35, "A" * 31, "b/c"])
    assert len({n.lower() for n in names}) == 4 and max(map(len, names)) <= 31 and names[3] == "b_c"


def test_guest_names_are_split(spark):
    rows = spark.createDataFrame([(1, "张三、李四"), (2, "Ann / Bob,Cy"), (3, None)], "row_id long, name string")
    got = rosters.explode_names(rows)
    assert got.filter("row_id = 1").count() == 2 and got.filter("row_id = 2").count() == 3
