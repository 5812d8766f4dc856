"""Uploaded files with differing headers, broken and empty files; all files are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nightaudit.operators import uploads
from nightaudit.operators.columns import CHANNEL_ORDER_ALIASES
from nightaudit.plans.common import start_run
from nightaudit.plans.uploads import CHANNEL_EXTRAS, _orders, audit_uploaded_orders, compare_uploaded_rosters, summarize_uploaded_reports
from nightaudit.session import output_root
from nightaudit.sources import versioned, workbooks, xlsx
from nightaudit.sources.tables import MissingColumnsError
from nightaudit.sources.workbooks import SLICE_ROWS, scan_csv_grid, scan_workbook_grid, write_csv_files, write_workbooks


def save(folder, name, content) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def sheet(*rows) -> bytes:
    return xlsx.build_workbook([("s", dict(enumerate(rows)))])


def test_orders_under_other_headers_and_problem_files(spark, tmp_path):
    channel, hotel = tmp_path / "channel", tmp_path / "hotel"
    save(channel, "1/a.xlsx", sheet(["订单号", "确认号", "客人姓名", "到达", "离开"], ["007", None, " A ", "d1", "d2"], ["8", "No.5", "B\nb", "d1", "d2"]))
    save(hotel, "1/a.xlsx", sheet(["第三方预订号", "预订号No.", "姓名", " 离店日期 ", "房号", "状态"], ["007R1", "4", "x", "d9", "11", "O"], [None, "5", "y", None, None, "R"]))
    save(channel, "2/a.xlsx", sheet(["确认号", "入住人", "到店日期", "离店日期", "订单号码"], ["", "C", "d3", "d4", "9"]))  # no hotel file
    save(channel, "3/a.xlsx", sheet(["订单号", "备注"], ["1", "lacks columns"]))
    save(channel, "4/a.xlsx", sheet(["订单号", "确认号", "客人姓名", "到达", "离开"]))
    save(channel, "5/a.xlsx", b"not a workbook")
    save(channel, "6/a.xlsx", sheet(["订单号", "确认号", "客人姓名", "到达", "离开"], ["3", None, "D", "d1", "d2"]))
    save(hotel, "6/a.xlsx", sheet(["预订号"], ["3"]))  # unusable, so its property is left out
    got = {(r.property_id, r.order_id): (r.guest_name, r.departure, r.room_no, r.status, r.match_round) for r in
           audit_uploaded_orders(spark, str(channel), str(hotel)).collect()}
    assert got == {(1, "007"): ("A", "d9", "11", "O", 1), (1, "8"): ("B\nb", "d2", None, "R", 2), (2, "9"): ("C", "d4", None, None, None)}
    run = versioned.latest_run(spark, output_root(spark), "uploaded_order_audit")
    problems = {(r.property_id, "channel" in r.file_id): (r.missing, r.rows, r.error is not None) for r in spark.read.parquet(f"{run}/problems").collect()}
    assert problems.pop((5, True))[2]
    assert problems == {(3, True): (["confirmation_no", "guest_name", "arrival", "departure"], 1, False), (4, True): ([], 0, False),
                        (6, False): (["third_party_id", "guest_name", "departure", "room_no", "status"], 1, False)}


def test_a_header_of_another_role_is_never_taken(spark):
    header = F.array(*[F.lit(h) for h in ("第三方预订号", "订单预订号", "预订号.")])
    places = uploads.find_columns(header, {"booking": ("预订号",), "third": ("第三方预订号",), "none": ("房号",)})
    assert tuple(spark.range(1).select(*[c.alias(r) for r, c in places.items()]).first()) == (2, 1, None)


def test_reports_with_a_file_that_breaks_off(spark, tmp_path):
    rows = [["团体名称: g 市场码：GTO"], ["房号", "姓名", "状态", "房类", "房数", "人数"], ["01", "_x0041_", "R", "DKN", "2", "3"]]
    save(tmp_path, "1/a/次日在住.xlsx", sheet(*rows))
    save(tmp_path, "1/a/次日到达.xlsx", sheet(*rows)[:-40])
    save(tmp_path, "1/b/次日到达.xlsx", sheet())
    catalog = spark.createDataFrame([("report", "DKN", "A")], "list_name string, room_type string, building string")
    got = {r.file_id: (r.report_rank, r.file_position, r.summary) for r in summarize_uploaded_reports(spark, str(tmp_path), catalog).collect()}
    assert got["a/次日到达.xlsx"] == (1, 1, "【次日到达】处理失败")
    assert got["b/次日到达.xlsx"][:2] == (1, 2) and "未解析到有效预订数据行" in got["b/次日到达.xlsx"][2]
    assert got["a/次日在住.xlsx"][:2] == (2, 3) and "有效总房数 2 间 (共 3 人)" in got["a/次日在住.xlsx"][2]


def test_lists_with_chosen_columns(spark, tmp_path):
    left, right, columns = tmp_path / "left", tmp_path / "right", {"name": "n", "start_date": "from", "price": "p"}
    save(left, "7/l.csv", 'n,from,p\n"Li, Wei",2025/03/01,"5"\n"Ann ""A""\nB",,\n')
    save(right, "7/l.csv", "姓名,from\r\nli,2025-03-01\r\nwei,2025-03-02\r\n陈,\r\n".encode("gb18030"))
    synonyms = spark.createDataFrame([], "row_id long, canonical string, alias string")
    got = {(r.name, r.side): (r.price_1, r.price_2, r.matched) for r in compare_uploaded_rosters(
        spark, str(left), str(right), columns, {**columns, "name": "姓名"}, synonyms).collect()}
    assert got == {("li", "both"): (5.0, None, True), ("wei", "both"): (5.0, None, False), ('ann"a"b', "left_only"): (None, None, False),
                   ("陈", "right_only"): (None, None, False)}
    with pytest.raises(MissingColumnsError, match="no name column"):
        compare_uploaded_rosters(spark, str(left), str(right), {"name": None}, columns, synonyms)


def test_texts_survive_and_large_sheets_come_in_slices(spark, tmp_path):
    texts = ["007", " a ", "1\r\n2\r3\n4", "_x0041_", "2025-01-02", "<&\"'>", "\x01￾", "1e5", None]
    rows = [(f"{k}.xlsx", 1, "s", n, [*texts, str(n)]) for k in range(2) for n in range(SLICE_ROWS + 5)]
    sheets = spark.createDataFrame(rows, "file_name string, sheet_no int, sheet string, row_no long, cells array<string>").repartition(7)
    assert sorted(tuple(r)[2:] for r in write_workbooks(sheets, str(tmp_path)).collect()) == [(1, SLICE_ROWS + 5)] * 2
    assert sorted(os.listdir(tmp_path)) == ["0.xlsx", "1.xlsx"]
    got = scan_workbook_grid(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(r.error is None and r.cells == [*texts, str(r.row_no)] for r in got)
    save(tmp_path, "x.csv", 'a,b\n1,"open')
    broken = scan_csv_grid(spark, str(tmp_path)).collect()
    assert [r.error is not None for r in broken if r.row_no is None] == [True]


def test_lists_named_by_their_number_in_one_folder(spark, tmp_path):
    # Made-up guest lists whose values hold commas, quotes and line breaks.
    cells = {"left/7.csv": [["姓名", "价"], ["Ann \"A\"\nLee", "5"], ["Bo", None]], "left/12.csv": [["姓名"], [" x,y "]]}
    rows = [(name, None if k == 0 else k, line) for name, lines in cells.items() for k, line in enumerate(lines)]
    written = write_csv_files(spark.createDataFrame(rows[::-1], "file_name string, row_no bigint, cells array<string>"), str(tmp_path)).collect()
    assert sorted((w.file_name, w.rows) for w in written) == [("left/12.csv", 2), ("left/7.csv", 3)]
    grid = scan_csv_grid(spark, str(tmp_path / "left")).withColumn("owner", uploads.owner_of("file_id", str(tmp_path / "left")))
    assert sorted((r.owner, r.row_no, r.cells) for r in grid.collect()) == [
        (7, 0, ["姓名", "价"]), (7, 1, ["Ann \"A\"\nLee", "5"]), (7, 2, ["Bo", ""]), (12, 0, ["姓名"]), (12, 1, [" x,y "])]


def test_very_many_small_files_share_tasks(spark, tmp_path, monkeypatch):
    for k in range(100):
        (tmp_path / f"{k}.csv").write_text(f"name\n{k}\n")
    monkeypatch.setattr(workbooks, "MAX_SCAN_TASKS", 1)
    grid = scan_csv_grid(spark, str(tmp_path))
    assert grid.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(int(r.cells[0]) for r in grid.filter("row_no = 1").collect()) == list(range(100))


def test_orders_are_bound_to_their_columns_once(spark, tmp_path):
    save(tmp_path, "1/a.xlsx", sheet(["订单号", "确认号", "客人姓名", "到达", "离开"], ["007", None, "A", "d1", "d2"]))
    run = start_run(spark, "bound_once")
    orders, _ = _orders(spark, str(tmp_path), CHANNEL_ORDER_ALIASES, CHANNEL_EXTRAS, f"{run}/channel")
    assert [(r.property_id, r.order_id, r.guest_name) for r in orders.collect()] == [(1, "007", "A")]
    assert "Join" not in orders._jdf.queryExecution().optimizedPlan().toString()
