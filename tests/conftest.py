"""Shared fixtures: one local session per test run and the folder holding the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from kartoteka.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kartoteka-test-")
    session = build_session("local[4]", app="kartoteka-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": scratch,
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"
