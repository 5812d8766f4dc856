"""The order audit, the group statistics and the guest-list comparison from files as users upload them.

Files lie in one folder for each property or guest list (``1001/orders.xlsx``), or are named by it (``1001.xlsx``);
the latter is much faster to list where there are very many.  They are decoded once into a
table of text cells; everything after that is read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.operators import matching, reports, rosters, uploads
from nightaudit.operators.columns import CHANNEL_ORDER_ALIASES, HOTEL_ORDER_ALIASES
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import MissingColumnsError
from nightaudit.sources.workbooks import scan_csv_grid, scan_workbook_grid

# Columns that an export may have besides those it must have.
CHANNEL_EXTRAS = {"room_no": ("房号", "room_no"), "status": ("状态", "status"), "row_id": ("row_id",)}
HOTEL_EXTRAS = {"row_id": ("row_id",)}
# A sheet has at most 2 ** 20 rows, so property and row number together name a row that has no id.
_SHEET_ROWS = 1 << 20


def _orders(spark: SparkSession, folder: str, aliases: dict, extras: dict, where: str) -> tuple[DataFrame, DataFrame]:
    """The order rows of all files in ``folder``, and what is known of each file."""
    grid = write_and_read(spark, scan_workbook_grid(spark, folder), f"{where}_cells")
    files = uploads.describe_files(grid, aliases | extras, optional=tuple(extras)).withColumn("property_id", uploads.owner_of("file_id", folder))
    files = write_and_read(spark, files, f"{where}_files")
    owner = uploads.owner_of("file_id", folder)
    rows = uploads.read_roles(grid, files).withColumn("property_id", owner).withColumn(
        "row_id", F.coalesce(F.col("row_id").try_cast("bigint"), F.col("property_id") * _SHEET_ROWS + F.col("row_no")))
    # The audit reads the orders many times, each time a few columns, so their cells are looked up only once.
    return write_and_read(spark, rows, f"{where}_rows"), files


def audit_uploaded_orders(spark: SparkSession, channel_folder: str, hotel_folder: str) -> DataFrame:
    """Job: audit every channel order of the uploaded exports against the property's hotel export.

    Headers may differ from file to file; columns are found by their known names.  Files that cannot be read, lack
    columns (all are named) or hold no rows are written to ``problems``.  A property one of whose files cannot be used
    is left out rather than reported as unmatched; one without hotel rows keeps its orders, unmatched.
    """
    run = start_run(spark, "uploaded_order_audit")
    orders, channel_files = _orders(spark, channel_folder, CHANNEL_ORDER_ALIASES, CHANNEL_EXTRAS, f"{run}/channel")
    hotel, hotel_files = _orders(spark, hotel_folder, HOTEL_ORDER_ALIASES, HOTEL_EXTRAS, f"{run}/hotel")
    files = channel_files.drop("places").unionByName(hotel_files.drop("places"))
    write_and_read(spark, files.filter(~F.col("usable") | (F.col("rows") == 0)), f"{run}/problems")
    orders = orders.join(files.filter("not usable").select("property_id").distinct(), "property_id", "left_anti")
    matches = matching.waterfall_match(matching.order_keys(orders), matching.hotel_keys(hotel))
    out = write_and_read(spark, matching.audit_orders(orders, hotel, matches), f"{run}/audit", partition_by=["property_id"],
                         range_keys=["property_id", "row_id"])
    finish_run(spark, run)
    return out


def summarize_uploaded_reports(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """Job: word the summary of every uploaded group report, in reading order within its property.

    Also writes the booking table, the unknown room codes and the files that could not be read.  Such a file gets
    the sentence of a failed one; none of its rows count.
    """
    run = start_run(spark, "uploaded_group_reports")
    path = F.col("file_id")
    grid = scan_workbook_grid(spark, folder).select(
        F.regexp_replace(uploads.below("file_id", folder), "^[^/]*/", "").alias("file_id"), "file_stem",
        uploads.owner_of("file_id", folder).alias("property_id"), "row_no", "cells", "error", path.alias("path"))
    grid = write_and_read(spark, grid, f"{run}/cells")
    files = reports.report_files(grid)
    broken = write_and_read(spark, grid.filter("error is not null").select("file_id", "path", "error"), f"{run}/unreadable_files")
    cells = grid.filter("row_no is not null").select(*reports.FILE_KEYS, "row_no", "cells").join(broken, "file_id", "left_anti")
    booked = write_and_read(spark, reports.enrich(reports.bookings(reports.walk_rows(cells)), catalog), f"{run}/bookings")
    write_and_read(spark, reports.unknown_room_codes(booked, catalog), f"{run}/unknown_room_codes")
    figures = reports.file_summaries(files, booked, with_status=True).join(broken.select("file_id", "error"), "file_id", "left")
    figures = figures.withColumn("status", F.when(F.col("error").isNotNull(), F.lit("failed")).otherwise(F.col("status")))
    summary = reports.order_reports(files).join(reports.summary_sentence(figures), "file_id").select(
        "file_id", "property_id", "report_rank", "file_position", "summary")
    out = write_and_read(spark, summary, f"{run}/summary")
    finish_run(spark, run)
    return out


def _list(spark: SparkSession, folder: str, chosen: dict[str, str | None], side: int, where: str) -> tuple[DataFrame, DataFrame]:
    """The lines of one side's guest lists, and which fields each of them has."""
    if not chosen.get("name"):
        raise MissingColumnsError(f"no name column is chosen for the lists in {folder}")
    names = {role: (chosen[role],) if chosen.get(role) else () for role in ("name", *rosters.FIELDS)}
    grid = write_and_read(spark, scan_csv_grid(spark, folder), f"{where}_cells")
    files = uploads.describe_files(grid, {r: n or ("\0",) for r, n in names.items()}, optional=rosters.FIELDS, contained=False)
    files = write_and_read(spark, files.withColumn("roster_id", uploads.owner_of("file_id", folder)), f"{where}_files")
    fields = F.filter(F.array(*[F.when(F.col(f"places.{f}").isNotNull(), F.lit(f)) for f in rosters.FIELDS]), lambda f: f.isNotNull())
    lines = uploads.read_roles(grid, files).select(F.col("row_no").alias("row_id"), uploads.owner_of("file_id", folder).alias("roster_id"),
                                                   F.lit(side).alias("side"), *names)
    return lines, files.filter("usable").select("roster_id", fields.alias(f"fields_{side}"))


def compare_uploaded_rosters(spark: SparkSession, left_folder: str, right_folder: str, left_columns: dict[str, str | None],
                             right_columns: dict[str, str | None], synonyms: DataFrame) -> DataFrame:
    """Job: compare guest lists uploaded as CSV, through the columns chosen for each side.

    ``*_columns`` name the header for ``name``, ``start_date``, ``end_date``, ``room_type`` and ``price``; only the name
    is needed.  A field that a list lacks is null there, and guests match when the fields that both lists have agree.
    Writes the matched, differing and one-sided lines apart, and returns them all.
    """
    run = start_run(spark, "uploaded_roster_comparison")
    left, left_fields = _list(spark, left_folder, left_columns, 1, f"{run}/left")
    right, right_fields = _list(spark, right_folder, right_columns, 2, f"{run}/right")
    std = write_and_read(spark, rosters.standardize(left.unionByName(right), rosters.alias_map(synonyms)), f"{run}/standardized")
    shared = left_fields.join(right_fields, "roster_id").select("roster_id", F.array_intersect("fields_1", "fields_2").alias("shared"))
    agree = uploads.all_of([~F.array_contains("shared", f) | F.col(f"{f}_1").eqNullSafe(F.col(f"{f}_2")) for f in rosters.FIELDS])
    pairs = rosters.name_pairs(std)
    pairs = write_and_read(spark, pairs.join(shared, "roster_id").withColumn("matched", agree).select(*pairs.columns), f"{run}/pairs",
                           partition_by=["matched"])
    alone = [write_and_read(spark, rosters.unpaired(std, n), f"{run}/{name}") for n, name in ((1, "left_only"), (2, "right_only"))]
    finish_run(spark, run)
    return pairs.unionByName(alone[0]).unionByName(alone[1])
