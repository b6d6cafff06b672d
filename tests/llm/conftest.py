import duckdb
import pyarrow.parquet as pq
import pytest

from caretally.llm import lookups


@pytest.fixture(scope="session")
def documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


@pytest.fixture
def database(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        yield connection


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Simulate a large corpus by treating every table as too large to broadcast."""
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
