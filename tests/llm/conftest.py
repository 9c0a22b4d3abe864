"""Fixture for a dataset large enough to measure accuracy."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_data_dir(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.1"))
