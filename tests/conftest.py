"""Shared Spark session and data directory fixtures."""

import pytest

from tests.odd_site import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    local_session,
    sample_folder,
    session_with,
    write_site,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge(spark):
    """Return a session configured to treat every input as large."""
    return session_with(spark, LARGE_INPUT_SETTINGS)


@pytest.fixture(params=["spark", "huge"])
def either_session(request):
    """Parametrize a test over the small-table and large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def either_folder(request):
    """Parametrize a test over the realistic sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
