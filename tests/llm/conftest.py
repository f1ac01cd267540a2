"""The largest folder of test tables, for what needs many labelled texts."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
