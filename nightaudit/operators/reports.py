"""Sectioned group reports: spreadsheet rows -> classified lines -> bookings -> per-file figures.

A report is read top to bottom; a row's meaning depends on the rows above it (the group
line opening its section, the market line, the header row).  That state is carried down
with running windows per file, ordered by row number.  The first window partitions by
file; the section-level windows partition by (file, section), which the file
partitioning already satisfies, so the whole walk costs one shuffle.  A file is bounded
by the spreadsheet format's row limit, so no window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightaudit.functions import WHITE_SPACE, number_or_zero, strip_white_space, trim_ws, truncate_long
from nightaudit.operators.lookup import room_dimension, sized_broadcast
from nightaudit.operators.ranking import number_rows

# Markers of the report layout, as printed in the reports.
GROUP_MARK = "团体名称:"          # group line, ASCII colon
DESCRIPTION_MARK = "团体/单位/旅行社/订房中心："  # description line, full-width colon
MARKET_MARK = "市场码："          # market code, full-width colon
HEADER_WORDS = ("房号", "姓名", "人数")  # a header row holds all three
SUBTOTAL_MARK = "小计"
UNKNOWN_GROUP = "未知团队"
UNREADABLE_GROUP = "未知团队(解析失败)"  # a group line whose name breaks the line
NO_MARKET = "无"

# Booking fields and the header naming each.
FIELD_HEADERS = {"room_no": "房号", "guest_name": "姓名", "status": "状态", "room_type": "房类",
                 "rooms": "房数", "guests": "人数"}
# Header columns that, when present, override the section's market and group name.
MARKET_HEADER, GROUP_HEADER = "市场码", "团队名称"
# Headers a file needs for its figures; a booking under a header without one fails the file.
REQUIRED_HEADERS = ("状态", "房类", "房数", "人数")

# Report kinds by file name, in reading order: next-day arrivals, next-day in-house,
# next-day departures, day-after arrivals.
REPORT_ORDER = ("次日到达", "次日在住", "次日离店", "后天到达")

FILE_KEYS = ["file_id", "file_stem", "property_id"]


def _after(line: Column, mark: str) -> Column:
    """The text after the first occurrence of ``mark``."""
    return line.substr(F.instr(line, mark) + F.lit(len(mark)), F.length(line) + F.lit(1))


def _market_code(line: Column) -> Column:
    return F.nullif(F.regexp_extract(line, f"(?U){MARKET_MARK}[{WHITE_SPACE}]*([\\w-]+)", 1), F.lit(""))


def walk_rows(cells: DataFrame) -> DataFrame:
    """Classify every row and carry section, group name, market and header down each file.

    Adds: line, kind, section, group_name, booked_group (the name that bookings get), market,
    header (the section's header cells with white space removed).  State is the state in force
    after the row.
    """
    kept = F.filter(F.transform("cells", lambda x: trim_ws(x)), lambda x: x.isNotNull() & (x != ""))
    rows = cells.withColumn("line", F.concat_ws(" ", kept))
    line = F.col("line")
    is_group = line.contains(GROUP_MARK)
    is_desc = ~is_group & line.contains(DESCRIPTION_MARK)
    is_market = ~is_group & ~is_desc & line.contains(MARKET_MARK)
    is_header = ~is_group & ~is_desc & ~is_market
    for word in HEADER_WORDS:
        is_header = is_header & line.contains(word)
    rows = rows.select(
        *cells.columns, "line",
        F.when(line == "", F.lit("blank")).when(is_group, F.lit("group")).when(is_desc, F.lit("description"))
        .when(is_market, F.lit("market")).when(is_header, F.lit("header")).alias("_rule"),
        F.when(is_group, trim_ws(F.substring_index(_after(line, GROUP_MARK), MARKET_MARK, 1))).alias("_name"),
        F.when(is_desc, F.nullif(trim_ws(_after(line, DESCRIPTION_MARK)), F.lit(""))).alias("_rest"),
        F.when(is_group, F.coalesce(_market_code(line), F.lit(NO_MARKET)))
        .when(is_market, _market_code(line)).alias("_market"),
        F.when(is_group, F.array().cast("array<string>"))
        .when(is_header, F.transform("cells", lambda x: strip_white_space(x))).alias("_header"))
    upto = (Window.unboundedPreceding, Window.currentRow)
    by_file = Window.partitionBy("file_id").orderBy("row_no").rowsBetween(*upto)
    rows = rows.withColumn("section", F.sum(F.when(F.col("_rule") == "group", F.lit(1)).otherwise(F.lit(0))).over(by_file).cast("int"))
    by_section = Window.partitionBy("file_id", "section").orderBy("row_no").rowsBetween(*upto)
    base = F.coalesce(F.first("_name", ignorenulls=True).over(by_section), F.lit(UNKNOWN_GROUP))
    rows = rows.select(
        *cells.columns, "line", "_rule", "section",
        F.concat_ws(" ", base, F.collect_list("_rest").over(by_section)).alias("group_name"),
        F.concat_ws(" ", F.when(base.contains("\n"), F.lit(UNREADABLE_GROUP)).otherwise(base),
                    F.collect_list("_rest").over(by_section)).alias("booked_group"),
        F.coalesce(F.last("_market", ignorenulls=True).over(by_section), F.lit(NO_MARKET)).alias("market"),
        F.last("_header", ignorenulls=True).over(by_section).alias("header"))
    has_header = F.coalesce(F.size("header"), F.lit(0)) > 0
    kind = F.coalesce(F.col("_rule"), F.when(has_header, F.when(line.contains(SUBTOTAL_MARK), F.lit("subtotal"))
                                              .otherwise(F.lit("booking"))).otherwise(F.lit("other")))
    return rows.withColumn("kind", kind).drop("_rule")


def _field(header: Column, cells: Column, name: str) -> Column:
    """The cell under the last header column called ``name``, or null."""
    pos = F.array_position(F.reverse(header), F.lit(name))
    return F.when(pos > 0, F.get(cells, F.size(header) - pos))


def bookings(walked: DataFrame) -> DataFrame:
    """Booking rows with their fields read through the section's header."""
    rows = walked.filter(F.col("kind") == "booking")
    h, c = F.col("header"), F.col("cells")
    has = {name: F.array_contains(h, F.lit(name)) for name in (MARKET_HEADER, GROUP_HEADER)}
    complete = F.lit(True)
    for name in REQUIRED_HEADERS:
        complete = complete & F.array_contains(h, F.lit(name))
    return rows.select(
        "file_id", "file_stem", "property_id", "row_no",
        F.when(has[GROUP_HEADER], _field(h, c, GROUP_HEADER)).otherwise(F.col("booked_group")).alias("group_name"),
        F.when(has[MARKET_HEADER], _field(h, c, MARKET_HEADER)).otherwise(F.col("market")).alias("market"),
        *[_field(h, c, header).alias(field) for field, header in FIELD_HEADERS.items()],
        complete.alias("header_complete"))


def valid_status(stem: Column, status: Column) -> Column:
    """Statuses counted by report kind: in-house R, I; departures or day-after R, I, O; else R."""
    allowed = (F.when(stem.contains("在住"), F.array(F.lit("R"), F.lit("I")))
               .when(stem.contains("离店") | stem.contains("后天"), F.array(F.lit("R"), F.lit("I"), F.lit("O")))
               .otherwise(F.array(F.lit("R"))))
    return F.coalesce(F.array_contains(allowed, trim_ws(status)), F.lit(False))


def segment(market: Column) -> Column:
    m = trim_ws(market)
    return (F.when(m.startswith("MGM") | m.startswith("MTC"), F.lit("meeting"))
            .when(m.startswith("GTO"), F.lit("gto")))


def enrich(book: DataFrame, catalog: DataFrame, list_name: str = "report") -> DataFrame:
    """Add valid, segment, building (A, B or OTHER by trimmed room type) and numeric rooms and guests."""
    dim = sized_broadcast(room_dimension(catalog, list_name).select(
        F.col("room_type").alias("_code"), F.col("building").alias("_building")))
    return (book.withColumn("_code", trim_ws("room_type"))
            .join(dim, "_code", "left")
            .withColumn("building", F.coalesce("_building", F.lit("OTHER"))).drop("_building")
            .withColumn("code", F.col("_code")).drop("_code")
            .withColumn("valid", valid_status(F.col("file_stem"), F.col("status")))
            .withColumn("segment", segment(F.col("market")))
            .withColumn("rooms_n", number_or_zero("rooms"))
            .withColumn("guests_n", number_or_zero("guests")))


def report_files(cells: DataFrame) -> DataFrame:
    """Every file of the grid, empty files included."""
    return cells.select(*FILE_KEYS).distinct()


def file_status(files: DataFrame, book: DataFrame) -> DataFrame:
    """Per file: bookings found and 'ok', 'empty' or 'failed' (a booking header lacks a needed column)."""
    per_file = book.groupBy("file_id").agg(F.count(F.lit(1)).alias("bookings"),
                                           F.min(F.col("header_complete").cast("int")).alias("_complete"))
    joined = files.join(per_file, "file_id", "left")
    n = F.coalesce("bookings", F.lit(0)).cast("bigint")
    status = F.when(n == 0, F.lit("empty")).when(F.col("_complete") == 0, F.lit("failed")).otherwise(F.lit("ok"))
    return joined.select(*FILE_KEYS, n.alias("bookings"), status.alias("status"))


def _tsum(cond: Column, value: str) -> Column:
    return F.coalesce(truncate_long(F.sum(F.when(cond, F.col(value)))), F.lit(0)).cast("bigint")


def _groups(cond: Column) -> Column:
    return F.size(F.collect_set(F.when(cond, F.col("group_name")))).cast("bigint")


SUMMARY_COLUMNS = ["total_rooms", "total_guests", "meeting_groups", "meeting_rooms", "meeting_a", "meeting_b",
                   "meeting_other", "gto_groups", "gto_rooms", "gto_guests", "gto_a", "gto_b", "gto_other"]


def file_summaries(files: DataFrame, enriched: DataFrame, with_status: bool = False) -> DataFrame:
    """Per file (every file of ``files``): valid rooms and guests, meeting and agency figures by building.

    A file whose bookings lack a needed header column has failed and has no figures.  With
    ``with_status`` the same aggregation also yields the file's booking count and status (as in
    ``file_status``), so the grid is walked once for both.
    """
    v = F.col("valid")
    meet, gto = v & (F.col("segment") == "meeting"), v & (F.col("segment") == "gto")
    b = F.col("building")
    agg = enriched.groupBy("file_id").agg(
        _tsum(v, "rooms_n").alias("total_rooms"), _tsum(v, "guests_n").alias("total_guests"),
        _groups(meet).alias("meeting_groups"), _tsum(meet, "rooms_n").alias("meeting_rooms"),
        _tsum(meet & (b == "A"), "rooms_n").alias("meeting_a"), _tsum(meet & (b == "B"), "rooms_n").alias("meeting_b"),
        _tsum(meet & (b == "OTHER"), "rooms_n").alias("meeting_other"),
        _groups(gto).alias("gto_groups"), _tsum(gto, "rooms_n").alias("gto_rooms"),
        _tsum(gto, "guests_n").alias("gto_guests"),
        _tsum(gto & (b == "A"), "rooms_n").alias("gto_a"), _tsum(gto & (b == "B"), "rooms_n").alias("gto_b"),
        _tsum(gto & (b == "OTHER"), "rooms_n").alias("gto_other"),
        F.count(F.lit(1)).alias("bookings"), F.min(F.col("header_complete").cast("int")).alias("_complete"))
    joined = files.join(agg, "file_id", "left")
    figures = [F.when(F.coalesce("_complete", F.lit(1)) == 1, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
               for c in SUMMARY_COLUMNS]
    if not with_status:
        return joined.select(*FILE_KEYS, *figures)
    n = F.coalesce("bookings", F.lit(0)).cast("bigint")
    status = F.when(n == 0, F.lit("empty")).when(F.col("_complete") == 0, F.lit("failed")).otherwise(F.lit("ok"))
    return joined.select(*FILE_KEYS, *figures, n.alias("bookings"), status.alias("status"))


def summary_sentence(summary: DataFrame) -> DataFrame:
    """The one-line group arrival summary per file, from ``file_summaries(..., with_status=True)``."""
    s = summary
    stem = F.col("file_stem")

    def n(c: str) -> Column:
        return F.col(c).cast("string")

    def spread(prefix: str) -> Column:
        other = F.when(F.col(f"{prefix}_other") > 0, F.concat(F.lit(", 其他楼 "), n(f"{prefix}_other"), F.lit(" 间")))
        return F.concat(F.lit("分布: A楼 "), n(f"{prefix}_a"), F.lit(" 间, B楼 "), n(f"{prefix}_b"), F.lit(" 间"),
                        F.coalesce(other, F.lit("")), F.lit("."))

    meeting = F.when(F.col("meeting_groups") > 0, F.concat(
        F.lit("，其中会议/公司团队房(MGM/MTC)("), n("meeting_groups"), F.lit("个团队, 共"), n("meeting_rooms"),
        F.lit("间)"), spread("meeting"))).otherwise(F.lit("，(无会议/公司团队房)."))
    agency = F.when(F.col("gto_rooms") > 0, F.concat(
        F.lit(" | 旅行社(GTO)房("), n("gto_groups"), F.lit("个团队, "), n("gto_rooms"), F.lit("间, 共"),
        n("gto_guests"), F.lit("人)"), spread("gto"))).otherwise(F.lit(" | (无GTO旅行社房)."))
    full = F.concat(F.lit("【"), stem, F.lit("】: 有效总房数 "), n("total_rooms"), F.lit(" 间 (共 "),
                    n("total_guests"), F.lit(" 人)"), meeting, agency)
    text = (F.when(F.col("status") == "failed", F.concat(F.lit("【"), stem, F.lit("】处理失败")))
            .when(F.col("status") == "empty", F.concat(
                F.lit("【"), stem, F.lit("】: 未解析到有效预订数据行。总房数 0 间 (共 0 人)，(无会议/公司团队房). | (无GTO旅行社房).")))
            .otherwise(full))
    return s.select("file_id", text.alias("summary"))


def unknown_room_codes(enriched: DataFrame, catalog: DataFrame, list_name: str = "report") -> DataFrame:
    """Room codes of valid bookings in no building of the room list, counted by rows."""
    known = sized_broadcast(room_dimension(catalog, list_name).select(F.col("room_type").alias("code")))
    rows = enriched.filter(F.col("valid") & F.col("code").isNotNull() & (F.col("code") != "")
                           & (F.lower("code") != "nan"))
    return (rows.join(known, "code", "left_anti").groupBy("property_id", "code")
            .agg(F.count(F.lit(1)).alias("row_count")))


def segment_building_summary(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter(F.col("valid") & F.col("segment").isNotNull())
    b = F.col("building")
    true = F.lit(True)
    return rows.groupBy("file_id", "segment").agg(
        F.count_distinct("group_name").alias("group_count"), _tsum(true, "rooms_n").alias("rooms"),
        _tsum(b == "A", "rooms_n").alias("rooms_a"), _tsum(b == "B", "rooms_n").alias("rooms_b"),
        _tsum(b == "OTHER", "rooms_n").alias("rooms_other"), _tsum(true, "guests_n").alias("guests"))


def order_reports(cells: DataFrame, order=REPORT_ORDER) -> DataFrame:
    """Reading order of the files of each property: by report kind, then file id."""
    files = cells.select(*FILE_KEYS).distinct()
    rank = F.lit(len(order) + 1)
    for i, word in reversed(list(enumerate(order, start=1))):
        rank = F.when(F.col("file_stem").contains(word), F.lit(i)).otherwise(rank)
    ranked = files.withColumn("report_rank", rank.cast("int"))
    placed = number_rows(ranked, ["report_rank", "file_id"], within=("property_id",), name="file_position")
    return placed.select("file_id", "property_id", "file_stem", "report_rank", F.col("file_position").cast("int").alias("file_position"))
