"""Shared fixtures: one local Spark session, the test-data folder, DuckDB."""

from __future__ import annotations

import os
import tempfile

import pytest

from openbell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="openbell-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="openbell-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_over(base_dir: str):
    """A DuckDB connection with the landed tables of ``base_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["companies", "bars", "holidays", "model_weights", "model_routes",
                 "buy_trades", "sell_trades", "broker_messages"]:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
