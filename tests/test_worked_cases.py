"""Small hand-worked cases for each job, built here, with odd rows mixed in."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from nightaudit.operators import matching, occupancy, reconcile, reports, rosters, stays

D = datetime.date
EXPORT = ("row_id bigint, property_id bigint, status string, room_type string, rooms string, arrival string, "
          "departure string, rate string, market string")


def _dim(spark):
    return spark.createDataFrame([("DKN", "A"), ("ETN", "A"), ("JDKN", "B")], "room_type string, building string")


def _export(spark):
    rows = [
        (1, 1, "R", "DKN", "2", "25/10/01 14:00", "25/10/03", "401", "MGM1"),
        (2, 1, "I", "ETN", "1", "25/10/01", "25/10/02", "481", "GTO"),
        (3, 1, "R", "JDKN", "3", "25/10/02", "25/10/03", "800", None),
        (4, 1, "R", "DKN", "1", "25/10/01", "25/10/01", "500", "WEB"),
        (5, 1, "O", "DKN", "1", "25/10/01", "25/10/02", "500", "WEB"),
        (6, 1, "R", "DKS", "1", "25/10/01", "25/10/02", "500", "WEB"),     # not a dashboard room type
        (7, 1, "R", "DKN", "1", "25/10/01", "25/10/02", "free", "WEB"),    # rate is not a number
        (8, 1, " R", "DKN", " 2.0 ", "25/10/01", "25/10/02", "1,280", "WEB"),  # bad rate; padded status
        (9, 1, "R", "dkn", "1", "25/10/01", "25/10/02", "500", "WEB"),     # room type in the wrong case
        (10, 1, "R", "DKN", "1", "25/02/30", "25/03/02", "500", "WEB"),    # impossible date
        (11, 1, None, "DKN", "x", None, "25/10/02", None, None),           # nulls and junk
    ]
    return spark.createDataFrame(rows, EXPORT)


def test_stays(spark):
    typed = stays.typed_bookings(_export(spark), _dim(spark))
    assert sorted(r.row_id for r in typed.collect()) == [1, 2, 3, 4, 5]
    arrivals = {(r.arrival_date, r.building): r.rooms for r in stays.daily_arrivals(typed).collect()}
    assert arrivals == {(D(2025, 10, 1), "A"): 3, (D(2025, 10, 1), "B"): 0,
                        (D(2025, 10, 2), "A"): 0, (D(2025, 10, 2), "B"): 3}
    departures = {(r.departure_date, r.building): r.rooms for r in stays.daily_departures(typed).collect()}
    assert departures == {(D(2025, 10, 1), "A"): 1, (D(2025, 10, 1), "B"): 0, (D(2025, 10, 2), "A"): 2,
                          (D(2025, 10, 2), "B"): 0, (D(2025, 10, 3), "A"): 2, (D(2025, 10, 3), "B"): 3}
    nights = stays.expand_stay_nights(typed)
    matrix = {(r.building, r.stay_date, r.band): r.rooms for r in stays.rate_band_matrix(nights).collect()}
    assert matrix == {("A", D(2025, 10, 1), "< 401"): 2, ("A", D(2025, 10, 2), "< 401"): 2,
                      ("A", D(2025, 10, 1), "401-480"): 1, ("B", D(2025, 10, 2), "> 799"): 3}
    totals = {(r.building, r.stay_date): r.daily_total
              for r in stays.matrix_daily_totals(stays.rate_band_matrix(nights)).collect()}
    assert totals == {("A", D(2025, 10, 1)): 3, ("A", D(2025, 10, 2)): 2, ("B", D(2025, 10, 2)): 3}
    assert nights.agg(F.sum("rooms")).first()[0] == (
        typed.filter("status in ('R','I') and nights > 0").agg(F.sum(F.col("rooms") * F.col("nights"))).first()[0])


def test_band_bounds_follow_labels():
    assert stays.band_bounds(stays.DEFAULT_BANDS["A"]) == [401, 481, 501, 551, 599]
    assert stays.band_bounds(stays.DEFAULT_BANDS["B"]) == [501, 601, 700, 750, 799]


def test_monthly_room_nights_cut_at_month_ends(spark):
    rows = [(1, 1, "R", "DKN", "2", "25/01/30", "25/02/02", "500", "WEB")]
    typed = stays.typed_bookings(spark.createDataFrame(rows, EXPORT), _dim(spark))
    got = {r.month: r.room_nights for r in stays.monthly_room_nights(typed).collect()}
    assert got == {D(2025, 1, 1): 4, D(2025, 2, 1): 2}


ORDERS = "row_id bigint, property_id bigint, order_id string, confirmation_no string, guest_name string"
HOTEL = ("row_id bigint, property_id bigint, booking_id string, third_party_id string, guest_name string, "
         "room_no string")


def test_audit_rounds(spark):
    hotel = spark.createDataFrame([
        (1, 1, "501", "900R1", "Ann", "101"), (2, 1, "502", "900R2", "Ann", "102"), (3, 1, "503", None, "Bo", "103"),
        (4, 1, "504", "902", "Cy", None), (5, 1, "505", None, "Cy", "105"), (6, 1, "506", "903", "Di", None),
        (7, 1, "507", None, None, "107")], HOTEL)
    orders = spark.createDataFrame([
        (1, 1, "900", None, "Ann"), (2, 1, "900", None, "Ann"), (3, 1, "900", None, "Ann"),
        (4, 1, "901", "No.5-03", "Zed"), (5, 1, "902", None, "Cy"), (6, 1, "903", None, "Di"),
        (7, 1, "904", "504", "Ed"), (8, 1, "905", None, None)], ORDERS)
    matches = matching.waterfall_match(matching.order_keys(orders), matching.hotel_keys(hotel), checkpoint=False,
                                       block=2).collect()
    final = {m.order_row_id: (m.pms_row_id, m.match_round) for m in matches if m.is_final}
    assert final == {1: (1, 1), 2: (2, 1), 4: (3, 2), 5: (5, 3), 6: (6, 1)}
    assert sorted((m.order_row_id, m.pms_row_id) for m in matches if not m.is_final) == [(5, 4)]


def test_date_check(spark):
    pms = spark.createDataFrame([
        (1, " a1 ", "OTA", "251001", "251003"), (1, "A2", "OTA", "251001", "251003"),
        (1, "A3", "OTA", "251001", "251003"), (1, "A4", "OTA", "251001", "251003"),
        (1, "A6", "DIRECT", "251001", "251003"), (1, "A7", "OTA", "251001.0", "251003")],
        "property_id bigint, booking_id string, channel string, arrival string, departure string")
    chan = spark.createDataFrame([
        (1, "A1", "2025/10/01", "2025/10/03"), (1, "A2", "2025/10/01", "2025-10-04 12:00"),
        (1, "A4", "bad", "2025/10/03"), (1, "A5", "2025/10/01", "2025/10/03")],
        "property_id bigint, booking_ref string, arrival string, departure string")
    hotel, channel = reconcile.hotel_dates(pms), reconcile.channel_dates(chan)
    assert sorted(r.booking_id for r in reconcile.orders_not_found(hotel, channel).collect()) == ["A3", "A4"]
    assert [(r.booking_id, r.departure_channel) for r in reconcile.date_mismatches(hotel, channel).collect()] == [
        ("A2", D(2025, 10, 4))]


def test_rosters(spark):
    lines = spark.createDataFrame([
        (1, 1, 1, "ＡＮＮ Li、Bo", "10/1", None, "DKN", "500"), (2, 1, 2, "ann li", "2025-10-01", None, "King Room", "500.0"),
        (3, 1, 1, "Cy", "10/2", None, "DKN", None), (4, 1, 2, "CY", "2025-10-02", None, "DKN", None),
        (5, 1, 1, "Di", "10/2", None, "DKN", "500"), (6, 1, 2, "Di​", "2025-10-02", None, "DKN", "520"),
        (7, 1, 1, "Ed", None, None, None, None), (8, 1, 2, "Ed", "2025-10-02", None, "DKN", "500"),
        (9, 1, 1, None, "10/2", None, "DKN", "500"), (10, 1, 2, " ", "2/30", None, "DKN", "待定")],
        "row_id bigint, roster_id bigint, side int, name string, start_date string, end_date string, "
        "room_type string, price string")
    syn = spark.createDataFrame([(1, "DKN", "King Room"), (2, "ETN", "ＫＩＮＧ ROOM ")], "row_id bigint, canonical string, "
                                                                                    "alias string")
    # The second alias cleans to 'KINGROOM', unlike 'KingRoom', so 'King Room' still maps to DKN.
    std = rosters.standardize(lines, rosters.alias_map(syn))
    compared = {(r.name, r.side): r.matched for r in rosters.compare(std).collect()}
    assert compared == {("annli", "both"): True, ("bo", "left_only"): False, ("cy", "both"): True,
                        ("di", "both"): False, ("ed", "both"): False}
    counts = rosters.roster_counts(std).first()
    assert (counts.paired, counts.matched, counts.left_only, counts.right_only) == (4, 2, 1, 0)


def test_report_sections(spark):
    grid = [["团体名称: Alpha", "市场码：MGM1"], ["团体/单位/旅行社/订房中心：Acme"], ["房号", "姓名", "状态", "房类", "房数", "人数"],
            ["101", "Ann", "R", "DKN", "2", "3"], ["102", "Bo", "I", "JDKN", "1", "1"], ["小计", None, None, None, "3", "4"],
            ["团体名称: Beta"], ["市场码：GTO"], ["房号", "姓名", "状态", "房类", "房数", "人数"],
            ["201", "Cy", "R", "ZZZ", "4", "x"], ["202", "Di", "O", "DKN", "1", "2"], [None, " "]]
    rows = [(f"f{k}", stem, 1, i, cells) for k, stem in enumerate(["次日到达", "次日在住", "后天到达"])
            for i, cells in enumerate(grid)]
    cells = spark.createDataFrame(rows, "file_id string, file_stem string, property_id bigint, row_no bigint, "
                                        "cells array<string>")
    catalog = spark.createDataFrame([("report", "DKN", "A"), ("report", "JDKN", "B")],
                                    "list_name string, room_type string, building string")
    book = reports.bookings(reports.walk_rows(cells))
    assert sorted({(r.group_name, r.market) for r in book.collect()}) == [("Alpha Acme", "MGM1"), ("Beta", "GTO")]
    summary = {r.file_stem: r for r in reports.file_summaries(reports.report_files(cells),
                                                              reports.enrich(book, catalog)).collect()}
    want = {"次日到达": (6, 3, (2, 0, 0), (0, 0, 4)), "次日在住": (7, 4, (2, 1, 0), (0, 0, 4)),
            "后天到达": (8, 6, (2, 1, 0), (1, 0, 4))}
    for stem, (rooms, guests, meeting, gto) in want.items():
        s = summary[stem]
        assert (s.total_rooms, s.total_guests) == (rooms, guests)
        assert (s.meeting_a, s.meeting_b, s.meeting_other) == meeting
        assert (s.gto_a, s.gto_b, s.gto_other) == gto
    unknown = reports.unknown_room_codes(reports.enrich(book, catalog), catalog).collect()
    assert [(r.code, r.row_count) for r in unknown] == [("ZZZ", 3)]


def test_variance_texts(spark):
    figs = spark.createDataFrame([
        (1, 1, "A", D(2025, 10, 6), 80.0, 82.5, 75.0, 500.0, datetime.datetime(2025, 10, 6)),
        (2, 1, "a ", D(2025, 10, 7), 90.0, 88.0, 91.0, None, datetime.datetime(2025, 10, 7)),
        (3, 1, "A", D(2025, 10, 7), 10.0, 10.0, 10.0, None, datetime.datetime(2025, 10, 1)),   # older re-entry
        (4, 1, None, D(2025, 10, 7), 10.0, 10.0, 10.0, None, datetime.datetime(2025, 10, 9))],  # no building
        "entry_id bigint, property_id bigint, building string, day date, forecast_pct double, actual_pct double, "
        "monday_forecast_pct double, avg_rate double, entered_at timestamp")
    figs = figs.select(*[F.col(c).cast("decimal(9,2)").alias(c) if c.endswith(("pct", "rate")) else c
                         for c in figs.columns])
    in_force = occupancy.figures_in_force(figs)
    texts = {r.day: (r.same_day_text, r.monday_variance_text) for r in occupancy.variance_texts(in_force).collect()}
    assert texts == {D(2025, 10, 6): ("+2.50%", "+7.50%"), D(2025, 10, 7): ("-2.00%", "-3.00%")}
    week = occupancy.weekly_totals(in_force).first()
    assert (str(week.total_actual), str(week.total_forecast), str(week.difference)) == ("170.50", "170.00", "0.50")
    table = occupancy.weekly_table(in_force).collect()
    assert len(table) == 7 and [r.weekday for r in table if r.day == D(2025, 10, 6)] == ["周一"]
