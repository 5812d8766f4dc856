"""Find documents of equal text, in Spark's own functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """The text with A-Z as a-z and nothing else changed."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """For every document its group of equal texts, the group's size, and which document stays.

    Texts are equal when they only differ in the case of A-Z; null counts as empty.  The largest ``doc_id``
    of a group stays.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256).

    Every partition makes one run of digests, each with its largest id and its number of copies.  Runs are
    merged in rounds, ``fan_in`` at a time, until one is left; entries only merge if their texts' lengths agree
    as well.  The answer then goes back the same way, from the last round to the partitions.  A text that half of
    all documents share is thus one entry a run, and no task ever holds more of it than one partition did.

    Rows without a ``doc_id`` stay only where no row of their group has one, and then all do.  Repeated rows are
    one document, stay together and count each.  An empty table gives an empty result.  Other columns are not read.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("size"),
                       F.spark_partition_id().alias("run")).checkpoint()
    last_run = rows.agg(F.max("run")).first()[0] or 0
    same = ["digest", "size", "run"]
    # The largest of structs is found by sorting, so what a task sends and what it merges are sorted runs.
    merged = rows.groupBy(*same).agg(F.max(F.struct("doc_id")).alias("stays"), F.count(F.lit(1)).alias("copies"))
    into = F.floor(F.col("run") / fan_in).cast("int")
    rounds = []
    while last_run > 0:
        rounds.append(merged.checkpoint())
        merged = rounds[-1].withColumn("run", into).groupBy(*same).agg(F.max("stays").alias("stays"), F.sum("copies").alias("copies"))
        last_run //= fan_in
    groups = merged.where("copies > 1")
    for earlier in reversed(rounds):
        groups = (earlier.select("digest", "size", F.col("run").alias("own"), into.alias("run")).join(groups, same)
                  .select("digest", "size", F.col("own").alias("run"), "stays", "copies"))
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id"))
    return rows.join(groups, same, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")
