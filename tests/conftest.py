"""Shared fixtures: one local Spark session and DuckDB views over the input tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from contango.session import local_session
from contango.sources.tables import TABLES


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="contango-tests")


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in TABLES:
        p = Path(base) / f"{n}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{p}')")
    return con
