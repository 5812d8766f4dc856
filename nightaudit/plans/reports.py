"""Group reports: spreadsheet grids of many properties -> bookings, file status and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import number_or_zero, truncate_long
from nightaudit.operators import reports
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import read_table

BOOKING_COLUMNS = ["file_id", "file_stem", "property_id", "row_no", "group_name", "market", "room_no",
                   "guest_name", "status", "room_type", "rooms", "guests"]

# Reference SQL (DuckDB) of the report walk: the same rules, stated with window functions.
_R = reports
_WORD = r"[\p{L}\p{N}\p{M}\p{Pc}-]"
_WALK = f"""WITH
l AS (SELECT file_id, file_stem, property_id, row_no, cells,
             array_to_string(list_filter(list_transform(cells, lambda x: {sql.trim('x')}), lambda x: x IS NOT NULL AND x <> ''),
                             ' ') AS line
      FROM report_cells),
f AS (SELECT *, contains(line, '{_R.GROUP_MARK}') AS g,
             NOT contains(line, '{_R.GROUP_MARK}') AND contains(line, '{_R.DESCRIPTION_MARK}') AS d
      FROM l),
f2 AS (SELECT *, NOT g AND NOT d AND contains(line, '{_R.MARKET_MARK}') AS m FROM f),
f3 AS (SELECT *, NOT g AND NOT d AND NOT m AND contains(line, '{_R.HEADER_WORDS[0]}')
                 AND contains(line, '{_R.HEADER_WORDS[1]}') AND contains(line, '{_R.HEADER_WORDS[2]}') AS h,
              nullif(regexp_extract(line, '{_R.MARKET_MARK}[{sql.WS}]*({_WORD}+)', 1), '') AS mcode
       FROM f2),
r AS (SELECT *,
        CASE WHEN line = '' THEN 'blank' WHEN g THEN 'group' WHEN d THEN 'description' WHEN m THEN 'market'
             WHEN h THEN 'header' END AS rule,
        CASE WHEN g THEN {sql.trim(f"split_part(substr(line, strpos(line, '{_R.GROUP_MARK}') + {len(_R.GROUP_MARK)}), '{_R.MARKET_MARK}', 1)")} END AS gname,
        CASE WHEN d THEN nullif({sql.trim(f"substr(line, strpos(line, '{_R.DESCRIPTION_MARK}') + {len(_R.DESCRIPTION_MARK)})")}, '') END AS rest,
        CASE WHEN g THEN coalesce(mcode, '{_R.NO_MARKET}') WHEN m THEN mcode END AS market_v,
        CASE WHEN g THEN CAST([] AS VARCHAR[])
             WHEN h THEN list_transform(cells, lambda x: regexp_replace(x, '[{sql.WS}]', '', 'g')) END AS header_v,
        CAST(SUM(CASE WHEN g THEN 1 ELSE 0 END) OVER (PARTITION BY file_id ORDER BY row_no
                                                       ROWS UNBOUNDED PRECEDING) AS INTEGER) AS section
      FROM f3),
s AS (SELECT *,
        coalesce(first_value(gname IGNORE NULLS) OVER w, '{_R.UNKNOWN_GROUP}') AS base,
        string_agg(rest, ' ') OVER w AS rests,
        coalesce(last_value(market_v IGNORE NULLS) OVER w, '{_R.NO_MARKET}') AS market,
        last_value(header_v IGNORE NULLS) OVER w AS header
      FROM r
      WINDOW w AS (PARTITION BY file_id, section ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
walked AS (SELECT *, concat_ws(' ', base, rests) AS group_name,
             concat_ws(' ', CASE WHEN contains(base, chr(10)) THEN '{_R.UNREADABLE_GROUP}' ELSE base END, rests) AS booked_group,
             coalesce(rule, CASE WHEN coalesce(len(header), 0) > 0
                                 THEN CASE WHEN contains(line, '{_R.SUBTOTAL_MARK}') THEN 'subtotal' ELSE 'booking' END
                                 ELSE 'other' END) AS kind
           FROM s)"""


def _field_sql(name: str) -> str:
    p = f"list_position(list_reverse(header), '{name}')"
    return f"(CASE WHEN {p} > 0 THEN cells[len(header) - {p} + 1] END)"


_BOOK = f"""{_WALK},
book AS (
  SELECT file_id, file_stem, property_id, row_no,
         CASE WHEN list_contains(header, '{_R.GROUP_HEADER}') THEN {_field_sql(_R.GROUP_HEADER)} ELSE booked_group END
           AS group_name,
         CASE WHEN list_contains(header, '{_R.MARKET_HEADER}') THEN {_field_sql(_R.MARKET_HEADER)} ELSE market END
           AS market,
         {", ".join(f"{_field_sql(h)} AS {f}" for f, h in _R.FIELD_HEADERS.items())},
         {" AND ".join(f"list_contains(header, '{h}')" for h in _R.REQUIRED_HEADERS)} AS complete
  FROM walked WHERE kind = 'booking'),
files AS (SELECT DISTINCT file_id, file_stem, property_id FROM report_cells),
dim AS (SELECT DISTINCT room_type, building FROM room_catalog WHERE list_name = 'report'),
e AS (
  SELECT b.*, {sql.trim('b.room_type')} AS code, coalesce(dim.building, 'OTHER') AS bld,
         coalesce(list_contains(CASE WHEN contains(b.file_stem, '在住') THEN ['R', 'I']
                                     WHEN contains(b.file_stem, '离店') OR contains(b.file_stem, '后天') THEN ['R', 'I', 'O']
                                     ELSE ['R'] END, {sql.trim('b.status')}), false) AS valid,
         CASE WHEN starts_with({sql.trim('b.market')}, 'MGM') OR starts_with({sql.trim('b.market')}, 'MTC') THEN 'meeting'
              WHEN starts_with({sql.trim('b.market')}, 'GTO') THEN 'gto' END AS seg,
         coalesce({sql.number('b.rooms')}, 0) AS rooms_n, coalesce({sql.number('b.guests')}, 0) AS guests_n
  FROM book b LEFT JOIN dim ON dim.room_type = {sql.trim('b.room_type')}),
status AS (
  SELECT files.file_id, files.file_stem, files.property_id, CAST(coalesce(x.n, 0) AS BIGINT) AS bookings,
         CASE WHEN coalesce(x.n, 0) = 0 THEN 'empty' WHEN NOT x.complete THEN 'failed' ELSE 'ok' END AS status
  FROM files LEFT JOIN (SELECT file_id, COUNT(*) AS n, bool_and(complete) AS complete FROM book GROUP BY file_id) x
    ON x.file_id = files.file_id)"""


def _tsum(cond: str, value: str = "rooms_n") -> str:
    return f"CAST(coalesce(trunc(SUM({value}) FILTER (WHERE {cond})), 0) AS BIGINT)"


_SUMMARY = f"""{_BOOK},
agg AS (
  SELECT file_id, {_tsum('valid')} AS total_rooms, {_tsum('valid', 'guests_n')} AS total_guests,
    CAST(COUNT(DISTINCT group_name) FILTER (WHERE valid AND seg = 'meeting') AS BIGINT) AS meeting_groups,
    {_tsum("valid AND seg = 'meeting'")} AS meeting_rooms, {_tsum("valid AND seg = 'meeting' AND bld = 'A'")} AS meeting_a,
    {_tsum("valid AND seg = 'meeting' AND bld = 'B'")} AS meeting_b,
    {_tsum("valid AND seg = 'meeting' AND bld = 'OTHER'")} AS meeting_other,
    CAST(COUNT(DISTINCT group_name) FILTER (WHERE valid AND seg = 'gto') AS BIGINT) AS gto_groups,
    {_tsum("valid AND seg = 'gto'")} AS gto_rooms, {_tsum("valid AND seg = 'gto'", 'guests_n')} AS gto_guests,
    {_tsum("valid AND seg = 'gto' AND bld = 'A'")} AS gto_a, {_tsum("valid AND seg = 'gto' AND bld = 'B'")} AS gto_b,
    {_tsum("valid AND seg = 'gto' AND bld = 'OTHER'")} AS gto_other
  FROM e GROUP BY file_id),
summary AS (
  SELECT files.file_id, files.file_stem, files.property_id,
    {", ".join(f"CASE WHEN status.status <> 'failed' THEN coalesce(agg.{c}, 0) END AS {c}" for c in _R.SUMMARY_COLUMNS)}
  FROM files JOIN status ON status.file_id = files.file_id LEFT JOIN agg ON agg.file_id = files.file_id)"""

CLASSIFY_REPORT_ROWS_SQL = f"""{_WALK}
SELECT file_id, row_no, line, kind FROM walked"""
REPORT_SECTIONS_SQL = f"""{_WALK}
SELECT file_id, row_no, section, group_name, market FROM walked WHERE kind <> 'blank'"""
PARSE_GROUP_REPORTS_SQL = f"""{_BOOK}
SELECT file_id, file_stem, property_id, row_no, group_name, market, room_no, guest_name, status, room_type, rooms,
       guests
FROM book"""
REPORT_FILE_STATUS_SQL = f"""{_BOOK}
SELECT * FROM status"""
REPORT_TOTALS_SQL = f"""{_BOOK}
SELECT files.file_id, {_tsum('valid')} AS total_rooms, {_tsum('valid', 'guests_n')} AS total_guests
FROM files LEFT JOIN e ON e.file_id = files.file_id GROUP BY files.file_id"""
SUMMARIZE_GROUP_REPORTS_SQL = f"""{_SUMMARY}
SELECT * FROM summary"""
SEGMENT_BUILDING_SUMMARY_SQL = f"""{_BOOK}
SELECT file_id, seg AS segment, COUNT(DISTINCT group_name) AS group_count, {_tsum('true')} AS rooms,
       {_tsum("bld = 'A'")} AS rooms_a, {_tsum("bld = 'B'")} AS rooms_b, {_tsum("bld = 'OTHER'")} AS rooms_other,
       {_tsum('true', 'guests_n')} AS guests
FROM e WHERE valid AND seg IS NOT NULL GROUP BY file_id, seg"""
UNKNOWN_ROOM_CODES_SQL = f"""{_BOOK}
SELECT property_id, code, COUNT(*) AS row_count FROM e
WHERE valid AND code IS NOT NULL AND code <> '' AND lower(code) <> 'nan'
  AND code NOT IN (SELECT room_type FROM dim)
GROUP BY property_id, code"""
ORDER_REPORTS_SQL = f"""
WITH files AS (SELECT DISTINCT file_id, property_id, file_stem FROM report_cells),
ranked AS (SELECT *, CAST({' '.join(['CASE'] + [f"WHEN contains(file_stem, '{w}') THEN {i}" for i, w in enumerate(_R.REPORT_ORDER, 1)] + [f"ELSE {len(_R.REPORT_ORDER) + 1} END"])} AS INTEGER) AS report_rank FROM files)
SELECT file_id, property_id, file_stem, report_rank,
       CAST(row_number() OVER (PARTITION BY property_id ORDER BY report_rank, file_id) AS INTEGER) AS file_position
FROM ranked"""


def _n(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _spread(prefix: str) -> str:
    return (f"'分布: A楼 ' || {_n(prefix + '_a')} || ' 间, B楼 ' || {_n(prefix + '_b')} || ' 间' || "
            f"CASE WHEN {prefix}_other > 0 THEN ', 其他楼 ' || {_n(prefix + '_other')} || ' 间' ELSE '' END || '.'")


GROUP_SUMMARY_SENTENCES_SQL = f"""{_SUMMARY}
SELECT summary.file_id,
  CASE WHEN status.status = 'failed' THEN '【' || summary.file_stem || '】处理失败'
       WHEN status.status = 'empty' THEN '【' || summary.file_stem ||
         '】: 未解析到有效预订数据行。总房数 0 间 (共 0 人)，(无会议/公司团队房). | (无GTO旅行社房).'
       ELSE '【' || summary.file_stem || '】: 有效总房数 ' || {_n('total_rooms')} || ' 间 (共 ' || {_n('total_guests')} ||
         ' 人)' ||
         CASE WHEN meeting_groups > 0 THEN '，其中会议/公司团队房(MGM/MTC)(' || {_n('meeting_groups')} || '个团队, 共' ||
              {_n('meeting_rooms')} || '间)' || {_spread('meeting')} ELSE '，(无会议/公司团队房).' END ||
         CASE WHEN gto_rooms > 0 THEN ' | 旅行社(GTO)房(' || {_n('gto_groups')} || '个团队, ' || {_n('gto_rooms')} ||
              '间, 共' || {_n('gto_guests')} || '人)' || {_spread('gto')} ELSE ' | (无GTO旅行社房).' END
  END AS summary
FROM summary JOIN status ON status.file_id = summary.file_id"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_cells")


def _bookings(cells: DataFrame) -> DataFrame:
    return reports.bookings(reports.walk_rows(cells))


def classify_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.walk_rows(_cells(spark, data_dir)).select("file_id", "row_no", "line", "kind")


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    walked = reports.walk_rows(_cells(spark, data_dir))
    return walked.filter(F.col("kind") != "blank").select("file_id", "row_no", "section", "group_name", "market")


def parse_group_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the booking table and one status row per file; returns the bookings."""
    cells = _cells(spark, data_dir)
    book = _bookings(cells)
    run = start_run(spark, "group_reports")
    written = write_and_read(spark, book, f"{run}/bookings_full", partition_by=["property_id"],
                             range_keys=["property_id", "file_id", "row_no"])
    write_and_read(spark, reports.file_status(reports.report_files(cells), written), f"{run}/file_status")
    finish_run(spark, run)
    return written.select(*BOOKING_COLUMNS)


def report_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    return reports.file_status(reports.report_files(cells), _bookings(cells))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    book = _bookings(cells)
    valid = reports.valid_status(F.col("file_stem"), F.col("status"))

    def total(c: str):
        return F.coalesce(truncate_long(F.sum(F.when(valid, number_or_zero(c)))), F.lit(0)).cast("bigint")

    per_file = book.groupBy("file_id").agg(total("rooms").alias("total_rooms"), total("guests").alias("total_guests"))
    files = reports.report_files(cells).select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_rooms", "total_guests")])


def _summaries(spark: SparkSession, data_dir: str):
    cells = _cells(spark, data_dir)
    catalog = read_table(spark, data_dir, "room_catalog")
    enriched = reports.enrich(_bookings(cells), catalog)
    return cells, catalog, enriched


def summarize_group_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the per-file summary and the unknown room codes; returns the summary."""
    cells, catalog, enriched = _summaries(spark, data_dir)
    run = start_run(spark, "group_summary")
    enriched = write_and_read(spark, enriched, f"{run}/valid_bookings")
    summary = write_and_read(spark, reports.file_summaries(reports.report_files(cells), enriched), f"{run}/summary")
    write_and_read(spark, reports.unknown_room_codes(enriched, catalog), f"{run}/unknown_room_codes")
    finish_run(spark, run)
    return summary


def group_summary_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, _, enriched = _summaries(spark, data_dir)
    return reports.summary_sentence(reports.file_summaries(reports.report_files(cells), enriched, with_status=True))


def unknown_room_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog, enriched = _summaries(spark, data_dir)
    return reports.unknown_room_codes(enriched, catalog)


def segment_building_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, enriched = _summaries(spark, data_dir)
    return reports.segment_building_summary(enriched)


def order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_reports(_cells(spark, data_dir))
