"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.support.sessions import duck_session, settings
from trastienda.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create the shared Spark session.

    The session time zone observes daylight saving time and differs from the data's time zone, so
    that tests catch results that depend on it.
    """
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample dataset path. Set ``TEST_SAMPLE`` to use another in ``TEST_DATA_DIR``."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SAMPLE", "sf0.01"))
    )


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path of a dataset large enough to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def duck(sample: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duck_session(sample) as connection:
        yield connection


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
