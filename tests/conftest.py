"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hotgrid.session import local_session

TABLES = ("trip_points", "zone_boxes", "trip_fixes", "study_areas")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hotgrid-test-")
    session = local_session(8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/shared")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.fixture()
def scratch(spark):
    from hotgrid.session import shared_dir

    os.makedirs(shared_dir(spark), exist_ok=True)
    return tempfile.mkdtemp(prefix="t-", dir=shared_dir(spark))
