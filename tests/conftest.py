"""Shared fixtures: one local Spark session and the small hand-made feed."""

from __future__ import annotations

import os
import tempfile

import pytest

from tramline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tramline-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_feed(spark):
    """A six-stop feed whose expected results were worked out by hand."""
    from tests.worked_example import make_feed
    return make_feed(spark)
