"""Shared fixtures: one local Spark session, data folders, DuckDB views."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from voltaic.session import get_spark


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = get_spark(app="voltaic-tests", master="local[*]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="voltaic-tests-")
        session.conf.set("spark.checkpoint.dir", path)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
