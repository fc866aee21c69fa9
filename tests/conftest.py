"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from lodgelens.session import build_session
from tests import awkward, sessions


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_folder(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(params=["ordinary", "awkward"])
def either_dir(request):
    """Run a test on regular data, then on edge-case data treated as a large dataset."""
    if request.param == "ordinary":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            sessions.override_conf(spark, overrides)
        )


@pytest.fixture
def as_if_large(spark):
    with sessions.as_if_large(spark):
        yield
