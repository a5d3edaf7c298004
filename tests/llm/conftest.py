"""Fixture for the smallest sample dataset, used when the reference SQL is expensive to run."""

import os

import pytest


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
