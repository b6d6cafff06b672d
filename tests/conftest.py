import os

import pytest

from caretally.operators import hot_keys
from caretally.session import build_local_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("caretally-tests", cores=8, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{dataset_name}"


@pytest.fixture(scope="session")
def tiny_dir():
    """Data directory for a provider with about a hundred clients."""
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory for a small provider."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Data directory for a provider large enough to exercise estimates and size limits."""
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Data directory of synthetic exports with a high proportion of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def low_hot_key_threshold(monkeypatch):
    """Lower the hot key threshold so that small tables exercise the skew-handling query plans."""
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 60)
    monkeypatch.setattr(hot_keys, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "shuffle_partitions", lambda _: 1000)
