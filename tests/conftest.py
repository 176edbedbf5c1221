"""Shared fixtures: one local session and the sample export folders.

``TEST_DATA_DIR`` names the folder holding the sample exports ``sf0.001``,
``sf0.01`` and ``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from paylake.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="paylake-test-")
    session = build_session("local[4]", app_name="paylake-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": shared})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
