"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest

from carepath.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carepath-tests-")
    session = build_session(
        "local[*]", app_name="carepath-tests", shuffle_partitions=8,
        extra_conf={"spark.ui.enabled": "false",
                    "spark.checkpoint.dir": f"{scratch}/checkpoint"})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("carepath.output.dir", f"{scratch}/output")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="carepath-case-")
