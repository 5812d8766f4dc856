"""Helpers shared by the plans: reading inputs and writing a job's outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.session import output_root
from nightaudit.sources import versioned


def start_run(spark: SparkSession, job: str) -> str:
    """A new run folder for ``job`` under the session's output root."""
    return versioned.new_run(output_root(spark), job)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None, range_keys=None) -> DataFrame:
    """Write ``df`` to a new folder and return it read back with the same schema and column order."""
    versioned.write_table(df, path, partition_by=partition_by, range_keys=range_keys)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def finish_run(spark: SparkSession, run_path: str) -> None:
    versioned.mark_complete(spark, run_path)
