"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from storeloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="storeloom-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="storeloom-tests-ckpt-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture()
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="storeloom-test-"))
