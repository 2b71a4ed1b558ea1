"""Shared test fixtures."""

import itertools
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from macroseries.directory import discover_queries
from macroseries.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local SparkSession shared by all tests."""
    session = create_local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Directory of sample tables covering about 100 areas."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with ties, duplicates, missing data and invalid rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def seeded(spark: SparkSession, tmp_path: Path, awkward_dir: str) -> Warehouse:
    """A warehouse seeded with the edge-case raw tables."""
    return Warehouse(spark, str(tmp_path / "seeded"), seed_dir=awkward_dir)


@pytest.fixture
def ask(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """A function that runs a named query, with any extra arguments, on tables passed as rows."""
    counter = itertools.count()

    def run_query(name: str, *args: object, **tables: Iterable[Mapping]) -> DataFrame:
        data_dir = write_tables(tmp_path / f"tables-{next(counter)}", **tables)
        return discover_queries()[name](spark, data_dir, *args)

    return run_query
