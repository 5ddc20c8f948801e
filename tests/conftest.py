"""Shared fixtures: one local Spark session, scratch storage, and the test-data folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from rentgrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="rentgrid-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd-row tables next to the scale folders")
    return str(odd)
