"""Session defaults and the shared folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.nightaudit.output.dir"


def build_session(master: str | None = None, app_name: str = "nightaudit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC dates."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage is cut and job output is written there, never on a machine-local
    folder.  Only a local-mode session with no setting at all gets a private
    folder of its own, as in unit tests.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and (own := spark.sparkContext.getCheckpointDir()):
        found = own.rstrip("/").rpartition("/")[0]  # Spark adds a folder that is new in every session
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="nightaudit-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.nightaudit.output.dir`` or a folder in the shared dir."""
    return (spark.conf.get(OUTPUT_DIR_CONF, None) or shared_dir(spark) + "/nightaudit-output").rstrip("/")
