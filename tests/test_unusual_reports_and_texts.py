"""Cases that the given tables lack: broken group names, headers without a column, negative rooms, codes ending in digits."""

from __future__ import annotations

from pyspark.sql import functions as F

from nightaudit.operators import reports, stays

GRID = "file_id string, file_stem string, property_id long, row_no long, cells array<string>"
CATALOG = "list_name string, room_type string, building string"


def walk(spark, files):
    """Made-up report files: one list of rows for each."""
    rows = [(f"f{k}", "次日到达", 1, n, cells) for k, lines in enumerate(files) for n, cells in enumerate(lines)]
    return reports.walk_rows(spark.createDataFrame(rows, GRID))


HEADER = ["房号", "姓名", "状态", "房类", "房数", "人数"]


def test_a_group_name_with_a_line_feed_is_unreadable_for_bookings(spark):
    walked = walk(spark, [[["团体名称: Two\nlines 市场码：MGM1"], ["团体/单位/旅行社/订房中心：agency"], HEADER, ["1", "a", "R", "DKN", "2", "3"]]])
    assert [r.group_name for r in reports.bookings(walked).collect()] == ["未知团队(解析失败) agency"]
    assert walked.filter("kind = 'booking'").first().group_name == "Two\nlines agency"


def test_a_failed_file_has_no_figures(spark):
    complete = [["团体名称: g 市场码：GTO"], HEADER, ["1", "a", "R", "DKN", "2", "3"]]
    lacking = [["团体名称: g"], ["房号", "姓名", "状态", "房数", "人数"], ["1", "a", "R", "2", "3"]]
    walked = walk(spark, [complete, lacking, [["nothing"]]])
    catalog = spark.createDataFrame([("report", "DKN", "A")], CATALOG)
    got = {r.file_id: r for r in reports.file_summaries(reports.report_files(walked), reports.enrich(reports.bookings(walked), catalog), True).collect()}
    assert (got["f0"].total_rooms, got["f0"].gto_a, got["f0"].status) == (2, 2, "ok")
    assert got["f1"].status == "failed" and all(got["f1"][c] is None for c in reports.SUMMARY_COLUMNS)
    assert got["f2"].status == "empty" and all(got["f2"][c] == 0 for c in reports.SUMMARY_COLUMNS)


def test_negative_rooms_weigh_nothing_in_quantiles(spark):
    nights = spark.createDataFrame([(1, "A", -50, 100.0), (1, "A", 60, 200.0), (1, "A", 40, 300.0)], "property_id long, building string, rooms int, rate double")
    got = stays.rate_quantiles(nights.withColumn("stay_date", F.lit("2025-03-04").cast("date"))).first()
    assert (got.room_nights, got._q0, got._q1) == (50, 200.0, 300.0)
