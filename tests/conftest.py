"""Shared fixture: one local Spark session for the test run."""

from __future__ import annotations

import tempfile

import pytest

from carelake.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="carelake-test-ckpt-"))
    yield session
    session.stop()
