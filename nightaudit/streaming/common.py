"""Stream sources, the per-stream home folder and the versioned micro-batch sink."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightaudit.session import output_root
from nightaudit.sources import versioned
from nightaudit.sources.tables import SCHEMAS, table_path

SEQ = "_seq"
# Files taken per micro-batch when a source folder holds many (None: all available).
MAX_FILES_PER_TRIGGER: int | None = None


def source(spark: SparkSession, data_dir: str, name: str, source_dir: str | None = None,
           max_files: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` with its declared schema.

    ``source_dir`` is a folder that export files land in; without it the table file (or
    folder) of ``data_dir`` is streamed.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    max_files = max_files or MAX_FILES_PER_TRIGGER
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source_dir is not None:
        return reader.parquet(source_dir)
    path = table_path(data_dir, name)
    fs, hpath = versioned._fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: a glob naming exactly it keeps the file source's base folder a directory.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def home(spark: SparkSession, name: str, data_dir: str, source_dir: str | None = None) -> str:
    """Fixed folder of one stream over one input, holding its checkpoint and output."""
    digest = hashlib.sha1((source_dir or data_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{name}-{digest}"


def run_until_caught_up(query) -> None:
    """Wait for an availableNow query: it processes everything present, then stops."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows as a new folder, tagged with a sequence number.

    A batch run again after a restart writes another folder with the same content, and
    never touches the first; readers resolve versions by sequence.  The number is made of the
    batch id and the attempt, so the order does not depend on any clock.
    """
    attempt = sum(1 for i, _ in _folders(df.sparkSession, root, "batch=") if i == batch_id)
    path = f"{root}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    out = df.withColumn(SEQ, F.lit((batch_id << 16) + attempt).cast("bigint"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = out.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Every this many micro-batches a stream folds its versions into one compacted folder.
COMPACT_EVERY = 16


def _folders(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """Complete folders ``<prefix><batch id>-<tag>`` under ``root`` as (batch id, path), oldest first."""
    fs, hpath = versioned._fs(spark, root)
    if not fs.exists(hpath):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(jvm_path(status.getPath(),
                                                                                   versioned.SUCCESS)):
            found.append((int(name[len(prefix):].split("-")[0]), status.getPath().toString()))
    return sorted(found)


COMPACTED = "-compact-"


def complete_batches(spark: SparkSession, root: str) -> list[str]:
    """The folders a reader needs: the newest compaction, then every batch written after it.

    Compactions are named like batches (``batch=<id>-compact-<tag>``), so all folders share
    one partition-style name when read together.
    """
    folders = _folders(spark, root, "batch=")
    compactions = [(i, p) for i, p in folders if COMPACTED in p.rsplit("/", 1)[-1]]
    since = compactions[-1][0] if compactions else -1
    later = [p for i, p in folders if i > since and COMPACTED not in p.rsplit("/", 1)[-1]]
    return ([compactions[-1][1]] if compactions else []) + later


def _with_seq(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(SEQ, T.LongType(), True)])


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows a reader needs under ``root`` (empty, with the schema, when there are none)."""
    full = _with_seq(schema)
    paths = complete_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*paths).select(*full.fieldNames())


def read_newest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Only the newest complete batch folder: for streams whose every batch is the whole result."""
    batches = [(i, p) for i, p in _folders(spark, root, "batch=") if COMPACTED not in p.rsplit("/", 1)[-1]]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(_with_seq(schema)).parquet(batches[-1][1]).select(*schema.fieldNames())


def maybe_compact(spark: SparkSession, root: str, schema: T.StructType, batch_id: int, resolve,
                  partition_by: list[str] | None = None) -> None:
    """Every COMPACT_EVERY batches, write the resolved state (``resolve`` keeps the _seq column)
    as a compaction folder; readers then start from it.  Older folders stay untouched."""
    if batch_id % COMPACT_EVERY != COMPACT_EVERY - 1:
        return
    state = resolve(read_batches(spark, root, schema))
    writer = state.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={batch_id:012d}{COMPACTED}{uuid.uuid4().hex[:8]}")


def newest_with_seq(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest version of each key (a key may hold many rows, e.g. a property)."""
    latest = batches.groupBy(*keys).agg(F.max(SEQ).alias(SEQ))
    return batches.join(latest, [*keys, SEQ], "left_semi").select(*batches.columns)


def newest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    return newest_with_seq(batches, keys).drop(SEQ)
