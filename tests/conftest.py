"""Shared fixtures for the Spark session, sample data and a per-test landing directory."""

import os

import pytest

from houselights.session import build_session
from tests.support import PipelineHarness


@pytest.fixture(scope="session")
def spark():
    session = build_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    # Results must not depend on the session time zone, so use one with different DST transitions.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def site(spark, tmp_path):
    return PipelineHarness(spark, tmp_path)
