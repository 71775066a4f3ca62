"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest

from annuaire.session import build_session


def tables_dir(scale: str) -> str:
    """Folder of the test tables at one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session
    session.stop()
