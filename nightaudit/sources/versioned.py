"""Versioned job output: every run writes a fresh folder; readers take the newest complete one.

A rerun therefore replaces what readers see without deleting anything, and a run that
stops half-way is never read, because its completion marker is missing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_run(root: str, job: str) -> str:
    """A fresh run folder name under ``root/job``; names sort by start time."""
    return f"{root.rstrip('/')}/{job}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, run_path: str) -> None:
    """Write the run's completion marker; call it after every output of the run is written."""
    fs, hpath = _fs(spark, f"{run_path}/{SUCCESS}")
    fs.create(hpath, True).close()


def latest_run(spark: SparkSession, root: str, job: str) -> str | None:
    """The newest run folder of ``root/job`` holding a completion marker, or None."""
    fs, hpath = _fs(spark, f"{root.rstrip('/')}/{job}")
    if not fs.exists(hpath):
        return None
    runs = sorted((s.getPath().toString() for s in fs.listStatus(hpath)
                   if s.isDirectory() and s.getPath().getName().startswith("run-")), reverse=True)
    for run in runs:
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run}/{SUCCESS}")):
            return run
    return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                range_keys: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder (never over an existing one).

    With ``partition_by`` the rows are first rebalanced on the partition keys: adaptive
    execution hashes them to tasks, splits a busy property's share over several tasks and
    merges small ones, so files come out few and evenly sized without a sampling pass
    over the input.  ``range_keys`` additionally orders rows within each file.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        if range_keys:
            df = df.sortWithinPartitions(*range_keys)
        df.write.mode("errorifexists").partitionBy(*partition_by).format(fmt).save(path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)
    return path
