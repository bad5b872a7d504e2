"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reeltally.session import build_session
from tests.builders import make_low_threshold_session, write_warehouse
from tests.odd_rows import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "reeltally tests",
        {
            "spark.master": "local[*]",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so optimize for job startup latency.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def cramped(spark) -> SparkSession:
    return make_low_threshold_session(spark)


@pytest.fixture(scope="session")
def warehouses(tmp_path_factory) -> dict[str, str]:
    """Return warehouse directories by name: two sizes of sample data, edge-case rows and empty tables."""
    test_data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{test_data_dir}/sf0.001",
        "medium": f"{test_data_dir}/sf0.01",
        "odd": write_warehouse(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty"), {}),
    }
