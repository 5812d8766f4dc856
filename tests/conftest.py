"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import pytest

from nightaudit.session import build_session

HOTEL_TABLES = ("properties", "room_catalog", "room_synonyms", "reservation_export", "pms_orders", "channel_orders",
                "roster_lines", "report_cells", "ocr_texts", "occupancy_figures", "briefing_figures")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; there is no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nightaudit-test-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.nightaudit.output.dir": f"{scratch}/out",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(data_dir: str):
    """A DuckDB connection with the tables of ``data_dir`` as views under their names."""
    import duckdb

    con = duckdb.connect()
    for name in HOTEL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_over(sf001)


# The scale-factor tables, and a small copy with nulls, repeated rows and repeated keys.
DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="session", params=DATASETS)
def dataset(request):
    data_dir = os.path.join(data_root(), request.param)
    return data_dir, duck_over(data_dir)
