"""Shared fixtures: one local Spark session for the whole run, and the test data folders."""

from __future__ import annotations

import os

import pytest

from gridspark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "gridspark.output.dir": str(scratch / "tables"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
