"""Shared fixtures: one local session and DuckDB views over stored tables."""

from __future__ import annotations

import os

import pytest

from barwright.session import build_session

TABLES = ["market_bars", "bar_csv_lines", "feature_snapshots", "snapshot_manifest",
          "walk_forward_folds", "model_predictions"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="barwright-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()
