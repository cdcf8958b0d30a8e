"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from patronage.session import configure


REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers start from the environment, so they must find the package too.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [REPO_ROOT, os.environ.get("PYTHONPATH", "")] if p
    )
    checkpoint = tempfile.mkdtemp(prefix="patronage-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("patronage-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's tables and checkpoints."""
    from patronage.session import scratch_path

    return scratch_path(spark, "test")
