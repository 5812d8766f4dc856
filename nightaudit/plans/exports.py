"""Loading and merging the booking exports of all properties."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import plain_number, truncate_int
from nightaudit.operators import exports
from nightaudit.plans import duckdb_parts as sql
from nightaudit.operators.columns import normalize_headers
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.session import output_root
from nightaudit.sources import versioned
from nightaudit.sources.tables import read_table, table_path

# Reference SQL (DuckDB) of the export queries.
MERGE_RESERVATION_EXPORTS_SQL = """
SELECT arg_max(row_id, (exported_at, row_id)) AS row_id, property_id, status, room_type, rooms, arrival, departure,
       rate, market, MIN(exported_at) AS first_exported_at, MAX(exported_at) AS last_exported_at, COUNT(*) AS copies
FROM reservation_export GROUP BY property_id, status, room_type, rooms, arrival, departure, rate, market"""
PARSE_EXPORT_NUMBERS_SQL = f"""
SELECT row_id, TRY_CAST(trunc({sql.number('rooms')}) AS INTEGER) AS rooms_value, {sql.number('rate')} AS rate_value
FROM reservation_export"""
INGEST_RESERVATION_EXPORTS_SQL = "SELECT * FROM reservation_export"


def ingest_reservation_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: read the export with its declared schema (a missing column fails the run) and write it
    unchanged, partitioned by property.  Each run writes a new version; readers see the latest
    complete one, so a rerun replaces instead of appending."""
    rows = read_table(spark, data_dir, "reservation_export")
    run = start_run(spark, "booking_lines")
    out = write_and_read(spark, rows, f"{run}/lines", partition_by=["property_id"],
                         range_keys=["property_id", "row_id"])
    finish_run(spark, run)
    return out


def bind_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with trimmed, upper-cased headers bound to the seven booking columns."""
    return normalize_headers(read_table(spark, data_dir, "reservation_export"))


def merge_reservation_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: keep a table of the booking lines of the exports in ``data_dir``: every line once, with its
    first and last export time and number of copies.

    Each run merges only what was exported since the last one, and writes only the properties concerned.  A restarted
    run finds nothing new.  A property whose earlier rows were changed or removed is merged afresh.
    """
    source = hashlib.sha256(table_path(data_dir, "reservation_export").encode()).hexdigest()[:16]
    return merge_new_exports(spark, read_table(spark, data_dir, "reservation_export"), f"merged_exports/{source}")


def merge_new_exports(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Bring the merged-lines table of ``job`` up to the booking rows as they now are, and return it."""
    current, run = versioned.latest_run(spark, output_root(spark), job), start_run(spark, job)
    known = spark.read.parquet(f"{current}/properties") if current else spark.createDataFrame(
        [], "property_id bigint, through timestamp_ntz, n bigint, digest decimal(38,0)")
    found = write_and_read(spark, exports.find_changes(rows, known).coalesce(1), f"{run}/properties")
    changed = found.filter("changed")
    if current and changed.isEmpty() and found.count() == known.count():
        return read_merged(spark, current)
    new = _of(rows, changed.select("property_id", "since"), "inner").filter("since is null or exported_at > since")
    _write_version(spark, run, current, exports.as_merged(new), changed, changed.filter("since is not null"), found)
    return read_merged(spark, run)


def _of(rows: DataFrame, properties: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given properties, a missing property included."""
    other = properties.withColumnRenamed("property_id", "_property")
    return rows.join(other, F.col("property_id").eqNullSafe(F.col("_property")), how)


def _write_version(spark: SparkSession, run: str, current: str | None, new: DataFrame, touched: DataFrame,
                   continued: DataFrame, held: DataFrame | None = None) -> None:
    """Write the lines of the ``touched`` properties as a new version that points to earlier runs for all others.

    The lines so far of the ``continued`` ones are merged with the new ones.  ``held`` names the properties that the
    table keeps, by default all.
    """
    part = F.coalesce(F.col("property_id").cast("string"), F.lit("none"))
    parts = touched.select("property_id", F.concat(F.lit(f"{run}/lines/part="), part).alias("folder"))
    if current:
        new = _of(read_merged(spark, current), continued.select("property_id")).unionByName(new)
        others = _of(spark.read.parquet(f"{current}/parts"), touched.select("property_id"), "left_anti")
        parts = (others if held is None else _of(others, held.select("property_id"))).unionByName(parts)
    write_and_read(spark, exports.merge_lines(new).withColumn("part", part), f"{run}/lines", partition_by=["part"])
    write_and_read(spark, parts.coalesce(1), f"{run}/parts")
    finish_run(spark, run)


def read_merged(spark: SparkSession, version: str) -> DataFrame:
    """The merged lines of one version: each property's from the run that last changed it, all in one scan."""
    folders = [row.folder for row in spark.read.parquet(f"{version}/parts").select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], exports.MERGED_SCHEMA)
    return spark.read.schema(exports.MERGED_SCHEMA).parquet(*folders)


def upsert_export_batch(spark: SparkSession, batch: DataFrame, batch_id: str, job: str = "merged_exports") -> DataFrame:
    """Merge one new export batch into the merged-lines table and return the table as it now is.

    Only properties that occur in the batch are merged and written.  A version records which batches it holds, so a
    batch merged before (say, by a run that is restarted after it finished) is skipped, and a run stopped half-way left
    no complete version behind: a restarted merge gives the same table.
    """
    current, run = versioned.latest_run(spark, output_root(spark), job), start_run(spark, job)
    seen = spark.read.parquet(f"{current}/batches") if current else spark.createDataFrame([], "batch_id string")
    if not seen.filter(F.col("batch_id") == batch_id).isEmpty():
        return read_merged(spark, current)
    write_and_read(spark, seen.unionByName(spark.createDataFrame([(batch_id,)], "batch_id string")).coalesce(1), f"{run}/batches")
    touched = batch.select("property_id").distinct()
    _write_version(spark, run, current, exports.as_merged(batch), touched, touched)
    return read_merged(spark, run)


def parse_export_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counts and rates read leniently: plain decimal text becomes a value, anything else null."""
    rows = read_table(spark, data_dir, "reservation_export")
    return rows.select("row_id", truncate_int(plain_number("rooms")).alias("rooms_value"),
                       plain_number("rate").alias("rate_value"))
