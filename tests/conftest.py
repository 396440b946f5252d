"""Shared fixture: one local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from callscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", partitions=8, app="callscope-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callscope-test-ckpt-"))
    yield s
    s.stop()
