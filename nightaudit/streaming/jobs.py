"""The streaming jobs.  Each function runs its stream until it has caught up with the
input (``availableNow``) and returns the result table as it stands.  Called again later,
it resumes from its checkpoint and processes only rows that arrived since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightaudit.operators import extract, matching, occupancy, reconcile, reports, stays
from nightaudit.operators.lookup import room_dimension
from nightaudit.plans.dashboard import DASHBOARD_LIST
from nightaudit.plans.texts import TEXT_LIST
from nightaudit.sources.tables import SCHEMAS, read_table
from nightaudit.streaming import common


def _start(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_stay_nights(spark: SparkSession, data_dir: str, source_dir: str | None = None) -> DataFrame:
    """Append each arriving export row's stay nights to the stay-night table (exactly once)."""
    where = common.home(spark, "stay_nights", data_dir, source_dir)
    rows = common.source(spark, data_dir, "reservation_export", source_dir)
    dim = room_dimension(read_table(spark, data_dir, "room_catalog"), DASHBOARD_LIST)
    nights = stays.expand_stay_nights(stays.typed_bookings(rows, dim))
    writer = nights.writeStream.format("parquet").partitionBy("property_id").option("path", f"{where}/data")
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    return spark.read.schema(nights.schema).parquet(f"{where}/data").select(*stays.NIGHT_COLUMNS)


def stream_daily_arrivals(spark: SparkSession, data_dir: str, source_dir: str | None = None) -> DataFrame:
    """Keep arrival rooms per property, day and building current; the state holds one row per
    (property, day), and every micro-batch writes the whole, small result as a new version."""
    where = common.home(spark, "daily_arrivals", data_dir, source_dir)
    rows = common.source(spark, data_dir, "reservation_export", source_dir)
    dim = room_dimension(read_table(spark, data_dir, "room_catalog"), DASHBOARD_LIST)
    typed = stays.typed_bookings(rows, dim).filter(F.col("status").isin(*stays.ARRIVAL_STATUSES))
    sums = [F.sum(F.when(F.col("building") == b, F.col("rooms")).otherwise(F.lit(0))).cast("bigint").alias(b)
            for b in stays.BUILDINGS]
    per_day = typed.groupBy("property_id", F.col("arrival").alias("arrival_date")).agg(*sums)
    cells = F.array(*[F.struct(F.lit(b).alias("building"), F.col(b).alias("rooms")) for b in stays.BUILDINGS])

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch.select("property_id", "arrival_date", F.inline(cells)), f"{where}/snapshots", batch_id)

    writer = per_day.writeStream.outputMode("complete").foreachBatch(snapshot)
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    schema = T.StructType([T.StructField("property_id", T.LongType()), T.StructField("arrival_date", T.DateType()),
                           T.StructField("building", T.StringType()), T.StructField("rooms", T.LongType())])
    return common.read_newest_batch(spark, f"{where}/snapshots", schema)


def stream_latest_figures(spark: SparkSession, data_dir: str, source_dir: str | None = None) -> DataFrame:
    """Upsert the figures in force as entries arrive; a late entry older than the one in force
    loses, because every version is resolved by (entered_at, entry_id), not by arrival."""
    where = common.home(spark, "latest_figures", data_dir, source_dir)
    rows = common.source(spark, data_dir, "occupancy_figures", source_dir)
    rows = rows.withColumn("building", F.upper(occupancy.trim_ws("building"))).filter(
        F.col("building").isin(*occupancy.BUILDINGS))
    best = occupancy.latest_by(rows, occupancy.FIGURE_KEYS, ["entered_at", "entry_id"], list(occupancy.FIGURES))

    def resolve(versions: DataFrame) -> DataFrame:
        return occupancy.latest_by(versions, occupancy.FIGURE_KEYS, ["entered_at", "entry_id"],
                                   [*occupancy.FIGURES, common.SEQ])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{where}/versions", batch_id)
        common.maybe_compact(spark, f"{where}/versions", best.schema, batch_id, resolve)

    writer = best.writeStream.outputMode("update").foreachBatch(upsert)
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    versions = common.read_batches(spark, f"{where}/versions", best.schema).drop(common.SEQ)
    return occupancy.latest_by(versions, occupancy.FIGURE_KEYS, ["entered_at", "entry_id"],
                               list(occupancy.FIGURES)).select(*occupancy.FIGURE_KEYS, "entry_id",
                                                                *occupancy.FIGURES)


def stream_ocr_extraction(spark: SparkSession, data_dir: str, source_dir: str | None = None) -> DataFrame:
    """Append each arriving document's extracted booking (or failure) exactly once."""
    where = common.home(spark, "ocr_extraction", data_dir, source_dir)
    docs = common.source(spark, data_dir, "ocr_texts", source_dir)
    codes = extract.room_codes(read_table(spark, data_dir, "room_catalog"), TEXT_LIST)
    booked = extract.bookings(extract.analyse(docs, codes))
    writer = booked.writeStream.format("parquet").partitionBy("property_id").option("path", f"{where}/data")
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    return spark.read.schema(booked.schema).parquet(f"{where}/data").select(*booked.columns)


def stream_report_summaries(spark: SparkSession, data_dir: str, source_dir: str | None = None) -> DataFrame:
    """Re-summarise each report file whose rows arrive; a file's figures come from all of its
    rows received so far, in row order, whatever order and batches they came in."""
    where = common.home(spark, "report_summaries", data_dir, source_dir)
    rows = common.source(spark, data_dir, "report_cells", source_dir)
    catalog = read_table(spark, data_dir, "room_catalog")
    schema = SCHEMAS["report_cells"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{where}/staging", batch_id, partition_by=["property_id"])
        common.maybe_compact(spark, f"{where}/staging", schema, batch_id,
                             lambda rows: rows.dropDuplicates(["file_id", "row_no"]), partition_by=["property_id"])
        staged = common.read_batches(spark, f"{where}/staging", schema).drop(common.SEQ)
        # Joining on the staging partition column lets partition pruning skip the staged
        # rows of properties this batch did not touch.
        touched = batch.select("property_id", "file_id").distinct()
        cells = staged.join(touched, ["property_id", "file_id"], "left_semi").dropDuplicates(["file_id", "row_no"])
        enriched = reports.enrich(reports.bookings(reports.walk_rows(cells)), catalog)
        summaries = reports.file_summaries(reports.report_files(cells), enriched)
        common.write_batch(summaries, f"{where}/summaries", batch_id)
        common.maybe_compact(spark, f"{where}/summaries", summaries.schema, batch_id,
                             lambda v: common.newest_with_seq(v, ["file_id"]))

    writer = rows.writeStream.foreachBatch(refresh)
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    probe = reports.file_summaries(reports.report_files(spark.createDataFrame([], schema)),
                                   spark.createDataFrame([], "file_id string, valid boolean, segment string, "
                                                         "building string, rooms_n double, guests_n double, "
                                                         "group_name string, header_complete boolean"))
    return common.newest_per_key(common.read_batches(spark, f"{where}/summaries", probe.schema), ["file_id"])


AUDIT_COLUMNS = ["row_id", "property_id", "order_id", "confirmation_no", "booking_ref", "booking_id",
                 "third_party_id", "channel", "guest_name", "arrival", "departure", "room_no", "status"]


def stream_order_audit(spark: SparkSession, data_dir: str, channel_dir: str | None = None,
                       hotel_dir: str | None = None) -> DataFrame:
    """Keep the audit current as rows of either export arrive: both streams feed one query
    that stages the rows and re-runs the audit for the properties they touch."""
    where = common.home(spark, "order_audit", data_dir, channel_dir or hotel_dir)
    chan = common.source(spark, data_dir, "channel_orders", channel_dir).withColumn("side", F.lit("channel"))
    hotel = common.source(spark, data_dir, "pms_orders", hotel_dir).withColumn("side", F.lit("hotel"))
    both = chan.unionByName(hotel, allowMissingColumns=True).select("side", *AUDIT_COLUMNS)
    staged_schema = both.schema

    def refresh(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{where}/staging", batch_id, partition_by=["property_id"])
        common.maybe_compact(spark, f"{where}/staging", staged_schema, batch_id,
                             lambda rows: rows.dropDuplicates(["side", "row_id"]), partition_by=["property_id"])
        staged = common.read_batches(spark, f"{where}/staging", staged_schema).drop(common.SEQ)
        touched = batch.select("property_id").distinct()
        rows = staged.join(touched, "property_id", "left_semi").dropDuplicates(["side", "row_id"])
        orders = rows.filter(F.col("side") == "channel")
        pms = rows.filter(F.col("side") == "hotel")
        matches = matching.waterfall_match(matching.order_keys(orders), matching.hotel_keys(pms))
        audited = matching.audit_orders(orders, pms, matches)
        common.write_batch(audited, f"{where}/audit", batch_id)
        common.maybe_compact(spark, f"{where}/audit", audited.schema, batch_id,
                             lambda v: common.newest_with_seq(v, ["property_id"]))

    writer = both.writeStream.foreachBatch(refresh)
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    empty = spark.createDataFrame([], staged_schema)
    probe = matching.audit_orders(empty, empty, spark.createDataFrame(
        [], "order_row_id bigint, pms_row_id bigint, property_id bigint, match_round int, has_room boolean, "
            "is_final boolean"))
    return common.newest_per_key(common.read_batches(spark, f"{where}/audit", probe.schema), ["property_id"])


def stream_date_check(spark: SparkSession, data_dir: str, channel_dir: str | None = None,
                      hotel_dir: str | None = None) -> DataFrame:
    """Keep the date check current as rows of either export arrive: rows are staged by property
    and the mismatch and not-found sets of each touched property are recomputed in full, so a
    late channel row can turn an order from not found into matched or mismatched.

    A property's newest check may be empty, so each micro-batch also records which properties
    it re-checked; readers keep, per property, the rows of its newest check (by micro-batch id,
    which only grows within one stream).
    """
    where = common.home(spark, "date_check", data_dir, channel_dir or hotel_dir)
    chan = common.source(spark, data_dir, "channel_orders", channel_dir).withColumn("side", F.lit("channel"))
    hotel = common.source(spark, data_dir, "pms_orders", hotel_dir).withColumn("side", F.lit("hotel"))
    both = chan.unionByName(hotel, allowMissingColumns=True).select("side", *AUDIT_COLUMNS)
    staged_schema = both.schema

    def check(rows: DataFrame) -> DataFrame:
        h = reconcile.hotel_dates(rows.filter(F.col("side") == "hotel"))
        c = reconcile.channel_dates(rows.filter(F.col("side") == "channel"))
        no_channel = [F.lit(None).cast("date").alias("arrival_channel"),
                      F.lit(None).cast("date").alias("departure_channel")]
        return (reconcile.date_mismatches(h, c).select(F.lit("mismatch").alias("kind"), "*")
                .unionByName(reconcile.orders_not_found(h, c).select(F.lit("not_found").alias("kind"), "*",
                                                                     *no_channel)))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{where}/staging", batch_id, partition_by=["property_id"])
        common.maybe_compact(spark, f"{where}/staging", staged_schema, batch_id,
                             lambda rows: rows.dropDuplicates(["side", "row_id"]), partition_by=["property_id"])
        staged = common.read_batches(spark, f"{where}/staging", staged_schema).drop(common.SEQ)
        touched = batch.select("property_id").distinct()
        rows = staged.join(touched, "property_id", "left_semi").dropDuplicates(["side", "row_id"])
        version = F.lit(batch_id).cast("bigint").alias("version")
        common.write_batch(check(rows).select("*", version), f"{where}/result", batch_id)
        common.write_batch(touched.select("property_id", version), f"{where}/touched", batch_id)

    writer = both.writeStream.foreachBatch(refresh)
    common.run_until_caught_up(_start(writer, f"{where}/checkpoint"))
    schema = check(spark.createDataFrame([], staged_schema)).schema
    with_version = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    results = common.read_batches(spark, f"{where}/result", with_version)
    touched = common.read_batches(spark, f"{where}/touched", T.StructType(
        [T.StructField("property_id", T.LongType()), T.StructField("version", T.LongType())]))
    latest = touched.groupBy("property_id").agg(F.max("version").alias("version"))
    newest = results.join(latest, ["property_id", "version"], "left_semi")
    return _one_copy(newest, schema)


def _one_copy(newest: DataFrame, schema) -> DataFrame:
    """A micro-batch run again after a restart writes its rows twice; keep one copy of each
    version by taking the rows of its earliest write."""
    first = newest.groupBy("property_id", "version").agg(F.min(common.SEQ).alias(common.SEQ))
    return newest.join(first, ["property_id", "version", common.SEQ], "left_semi").select(*schema.fieldNames())
