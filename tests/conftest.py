"""Shared fixtures: one Spark session and the test-table folders (from TEST_DATA_DIR)."""

from __future__ import annotations

import os

import pytest

from almoner.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", "almoner-tests", 8)


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")
