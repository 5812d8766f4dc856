"""Roster comparison: two guest lists per roster, standardised and compared by guest name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import plain_number, roster_date
from nightaudit.operators import rosters
from nightaudit.operators.columns import project_roles
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import read_table

# Roles of a guest list and the roster column chosen for each.
DEFAULT_ROLES = {"name": "name", "start_date": "start_date", "end_date": "end_date", "room_type": "room_type",
                 "price": "price"}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_roles(read_table(spark, data_dir, "roster_lines"), DEFAULT_ROLES)


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.alias_map(read_table(spark, data_dir, "room_synonyms"))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.standardize(_lines(spark, data_dir), _aliases(spark, data_dir))


def map_roster_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guest lists projected onto the roles name, start and end date, room type and price."""
    return _lines(spark, data_dir)


def explode_guest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.explode_names(_lines(spark, data_dir)).select("row_id", "part_no", "roster_id", "side", "name_part")


def clean_room_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aliases(spark, data_dir)


def remap_room_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    right = _lines(spark, data_dir).filter(F.col("side") == 2)
    return rosters.remap_room_types(right, _aliases(spark, data_dir)).select(
        "row_id", "room_type", "room_type_clean", "mapped")


def parse_roster_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return lines.select("row_id", roster_date("start_date", rosters.DEFAULT_YEAR).alias("start_date"),
                        roster_date("end_date", rosters.DEFAULT_YEAR).alias("end_date"))


def parse_roster_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("row_id", plain_number("price").alias("price_value"))


def standardize_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standardized(spark, data_dir)


def roster_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.presence(_standardized(spark, data_dir))


def roster_matched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.matched_pair_counts(_standardized(spark, data_dir))


def roster_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.field_diff(_standardized(spark, data_dir))


def roster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rosters.roster_counts(_standardized(spark, data_dir))


def roster_field_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster and field (dates, room type, price): guest pairs compared and how many disagree,
    so staff see which field to check first."""
    return rosters.field_mismatch_counts(_standardized(spark, data_dir))


def compare_guest_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: standardise once, then write the pairs, the matched ones, both lists' unpaired lines, and per-roster counts."""
    run = start_run(spark, "roster_comparison")
    std = write_and_read(spark, _standardized(spark, data_dir), f"{run}/standardized")
    pairs = write_and_read(spark, rosters.name_pairs(std), f"{run}/pairs")
    write_and_read(spark, pairs.filter("matched"), f"{run}/matched")
    left = write_and_read(spark, rosters.unpaired(std, 1), f"{run}/left_only")
    right = write_and_read(spark, rosters.unpaired(std, 2), f"{run}/right_only")
    write_and_read(spark, rosters.roster_counts(std), f"{run}/counts")
    finish_run(spark, run)
    return pairs.unionByName(left).unionByName(right)
