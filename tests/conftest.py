"""Shared fixtures: one local Spark session per test run, scratch folders
for its warehouse and checkpoints, and the test data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; it must be named
    by TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds the test data folders")
    return Path(value)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="loglens-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    from loglens.session import build_session

    session = build_session(
        "local[4]",
        app_name="loglens-tests",
        shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str):
    """A DuckDB connection with the log tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    for name in ("ssh_log", "linux_log", "hdfs_log", "block_labels", "source_tier_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def canonical(pdf, columns=None, digits: int = 8):
    """Rows as sorted tuples of text, floats rounded, for bag comparison."""
    import datetime as dt
    import math

    columns = list(columns or pdf.columns)
    rows = []
    for rec in pdf[columns].itertuples(index=False):
        out = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                out.append("<null>")
            elif isinstance(v, float):
                out.append(repr(round(v, digits) + 0.0))
            elif isinstance(v, dt.datetime):
                out.append(v.isoformat())
            elif isinstance(v, dt.date):
                out.append(dt.datetime(v.year, v.month, v.day).isoformat())
            else:
                out.append(str(v))
        rows.append(tuple(out))
    return sorted(rows)
