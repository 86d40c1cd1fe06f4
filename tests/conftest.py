"""Shared fixtures for the Spark session and the sample data directories."""

import json
import logging
import os

import pytest

from gleanery.session import build_session

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny queries; these three settings cut compilation and allocation overhead.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def out(tmp_path):
    """Return a fresh output directory path."""
    return str(tmp_path / "out")


@pytest.fixture
def reported(caplog):
    """Return a function that gets the most recently logged metrics for a subject."""
    caplog.set_level(logging.INFO, logger="gleanery")

    def get_latest_metrics(subject):
        lines = [
            message
            for message in caplog.messages
            if message.startswith(f"{subject} {{")
        ]
        return json.loads(lines[-1].removeprefix(subject))

    return get_latest_metrics
