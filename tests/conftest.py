"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os

import pytest

from encore.session import local_session, work_dir
from encore.sources import load_store


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="encore-tests")
    work_dir(s)
    yield s


@pytest.fixture(scope="session")
def store_small(spark, data_dir):
    return load_store(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="session")
def store_odd(spark, data_dir):
    return load_store(spark, f"{data_dir}/odd")
