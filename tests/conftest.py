import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.messy import write_messy_tables
from tests.support import get_physical_plan, start_test_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def session(spark):
    """Return a per-test session with isolated configuration and temporary views."""
    return spark.newSession()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
