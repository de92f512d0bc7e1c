"""Shared Spark session and dataset fixtures."""

import os
from multiprocessing import get_context
from pathlib import Path

import pytest

from reelmart import build_session
from tests.support import TEST_JVM_CONFIG
from tests.support.awkward import generate_edge_case_dataset
from tests.support.shop import DatasetBuilder
from tests.support.trial import TRACED_QUERIES, trace_queries


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **TEST_JVM_CONFIG,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose unintended shifts of wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_out(spark):
    """Session with partition coalescing and auto-broadcast disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Sample dataset with about 700 customers and 16,000 rentals."""
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case dataset with ties, nulls, orphaned rows and extreme values."""
    return generate_edge_case_dataset(
        tmp_path_factory.mktemp("awkward"), seed=1
    ).write()


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset in which every table is empty."""
    return DatasetBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture(scope="session", autouse=True)
def trial(request, tmp_path_factory):
    """Start tracing queries for data skew in a background process if any test needs the traces."""
    if not any("traces" in item.fixturenames for item in request.session.items):
        yield None
        return
    dataset_dir = request.getfixturevalue("data_dir") / "sf0.1"
    with get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            trace_queries,
            (dataset_dir, TRACED_QUERIES, tmp_path_factory.mktemp("trial")),
        )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_tables(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(tmp_path):
    """Empty dataset builder for a test to populate."""
    return DatasetBuilder(tmp_path / "tables")


@pytest.fixture
def output(tmp_path):
    """Output directory for the job under test."""
    return tmp_path / "output"
