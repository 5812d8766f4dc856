"""The spreadsheet codec and workbook jobs on small rows built here, odd values included."""

from __future__ import annotations

import glob
import io
import os
import re
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from nightaudit.plans import dashboard
from nightaudit.sources import xlsx
from nightaudit.sources.workbooks import bind_header, scan_workbook_grid, write_workbooks


def test_codec_round_trip():
    rows = {0: ["房号", "姓名", None, "人数"], 1: ["101", " Ann ", None, "2"], 3: ["a\x01b", "&<>\"'", "ＡＢ", None],
            4: []}
    data = xlsx.build_workbook([("first", rows), ("second", {0: ["x"]})])
    got = xlsx.read_first_sheet(data)
    assert got[0] == ["房号", "姓名", None, "人数"]
    assert got[1] == ["101", " Ann ", None, "2"]
    assert got[2] == []
    assert got[3] == ["a\x01b", "&<>\"'", "ＡＢ", None]
    assert got[4] == []


def _sheet(rows: str, start: str = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>',
           end: str = "</sheetData></worksheet>") -> bytes:
    """A workbook whose sheet holds the given XML."""
    plain, out = zipfile.ZipFile(io.BytesIO(xlsx.build_workbook([("s", {0: ["x"]})]))), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in plain.namelist():
            z.writestr(name, f"{start}{rows}{end}" if name == "xl/worksheets/sheet1.xml" else plain.read(name))
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{xlsx._MAIN}"><si><t>one</t></si><si><r><t>t</t></r><r><t>wo</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{xlsx._MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return out.getvalue()


def test_rows_of_every_form_read_as_the_xml_parser_reads_them():
    rows = ('<row r="1" spans="1:4"><c r="A1" s="0" t="s"><v>1</v></c><c r="C1" s="1"><v>45000</v></c><c r="D1" t="b"><v>1</v></c></row>'
            '<row r="3"><c r="B3"><f>A1&lt;2</f><v>7</v></c><c r="C3" t="str"><f>A1</f><v>a</v></c><c r="D3" s="1"/></row><row r="4"/>'
            '<row r="6"><c r="A6" t="inlineStr"><is><t>a &amp; b</t></is></c><c r="B6" t="inlineStr"><is><t></t></is></c></row>'
            '<row><c><v>1.5</v></c><c t="s"><v>0</v></c></row>'
            '<row r="9"><c r="A9" t="inlineStr"><is><r><t>x</t></r><r><t>_x0041_</t></r></is></c></row><row r="10"/>')
    want = [(0, ["two", None, "2023-03-15", "TRUE"]), (2, [None, "7", "a", None]), (3, []), (5, ["a & b", ""]), (6, ["1.5", "one"]),
            (8, ["xA"]), (9, [])]
    assert list(xlsx.iter_first_sheet(_sheet(rows))) == want
    # A comment that holds the end of a row, and a sheet whose elements have a prefix.
    assert list(xlsx.iter_first_sheet(_sheet(rows.replace('<row r="6">', '<row r="6"><!-- </row> -->')))) == want
    prefixed = re.sub(r"<(/?)(?=\w)", r"<\1x:", rows)
    assert list(xlsx.iter_first_sheet(_sheet(f"{prefixed}</x:sheetData></x:worksheet>", f'<x:worksheet xmlns:x="{xlsx._MAIN}"><x:sheetData>', ""))) == want


def test_a_sheet_cut_short_gives_its_rows_and_an_error():
    rows = xlsx.iter_first_sheet(_sheet('<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2">', end=""))
    assert next(rows) == (0, ["1"])
    with pytest.raises(ElementTree.ParseError):
        next(rows)


def test_a_grid_with_headers_is_bound_in_one_scan(spark, tmp_path):
    sheets = {"a": {0: [" id\u3000", "rooms"], 1: ["007", "2"], 2: [None, ""]}, "b": {0: ["rooms", None, "id"], 1: ["x", "y", "8"]},
              "no_header": {1: ["9", "9"]}, "empty": {}}
    for name, rows in sheets.items():
        (tmp_path / f"{name}.xlsx").write_bytes(xlsx.build_workbook([("s", rows)]))
    schema = spark.createDataFrame([], "id string, rooms int").schema
    once = bind_header(scan_workbook_grid(spark, str(tmp_path), with_header=True), schema)
    assert sorted(tuple(r)[1:] for r in once.collect()) == [(1, "007", 2), (1, "8", None)]
    assert sorted(once.collect()) == sorted(bind_header(scan_workbook_grid(spark, str(tmp_path)), schema).collect())
    assert once._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_column_letters():
    for i in (0, 25, 26, 701, 702, 16383):
        assert xlsx.column_index(xlsx.column_letters(i) + "1") == i


def test_scan_reports_broken_file_as_row(spark, tmp_path):
    good = xlsx.build_workbook([("s", {0: ["团体名称: A"], 1: ["房号", "姓名", "人数"]})])
    (tmp_path / "次日到达_P1.xlsx").write_bytes(good)
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip at all")  # made up: a corrupted upload
    grid = scan_workbook_grid(spark, str(tmp_path)).collect()
    broken = [r for r in grid if r.file_stem == "broken"]
    assert len(broken) == 1 and broken[0].error and broken[0].row_no is None
    good_rows = sorted((r.row_no, tuple(r.cells)) for r in grid if r.file_stem == "次日到达_P1")
    assert good_rows == [(0, ("团体名称: A",)), (1, ("房号", "姓名", "人数"))]


def test_write_then_bind_header(spark, tmp_path):
    sheet = spark.createDataFrame(
        [("a.xlsx", 1, "s", 0, [" booking_id ", "rooms"]), ("a.xlsx", 1, "s", 1, ["00123", "2"]),
         ("a.xlsx", 1, "s", 2, ["00124", "x"]), ("a.xlsx", 1, "s", 4, [None, None])],
        "file_name string, sheet_no int, sheet string, row_no bigint, cells array<string>")
    written = write_workbooks(sheet, str(tmp_path)).collect()
    assert [(w.file_name, w.sheets, w.rows) for w in written] == [("a.xlsx", 1, 4)]
    grid = scan_workbook_grid(spark, str(tmp_path))
    bound = bind_header(grid, spark.createDataFrame([], "booking_id string, rooms int").schema, ("booking_id",))
    assert sorted(tuple(r)[2:] for r in bound.collect()) == [("00123", 2), ("00124", None)]


def test_property_workbooks_hold_the_dashboard(spark, sf0001):
    written = dashboard.property_workbooks(spark, sf0001).collect()
    assert written and all(w.sheets == 4 for w in written)
    first = sorted(written, key=lambda w: w.file_name)[0]
    path = first.path.replace("file://", "").replace("file:", "")
    rows = xlsx.read_first_sheet(open(path, "rb").read())
    pid = int(first.file_name.split("_")[1].split(".")[0])
    arrivals = (dashboard.daily_arrivals(spark, sf0001).filter(F.col("property_id") == pid).count())
    assert rows[0] == ["property_id", "building", "day", "band_no", "band", "rooms"]
    assert len(rows) - 1 == arrivals
    assert glob.glob(os.path.join(os.path.dirname(path), "*.xlsx"))
