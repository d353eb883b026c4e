"""Shared fixtures: one local Spark session and the folders of the sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from glasswing.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "glasswing-tests",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="4g",
    )
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="glasswing-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
