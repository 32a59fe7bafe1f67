"""Shared fixtures for the Spark session and test data exports."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.rows import planned_as_if_large, shuffled_in_blocks, write_export
from tripmart.plans.warehouse import Warehouse
from tripmart.session import session_builder
from tripmart.storage.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks, as a cluster would."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tripmart-tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.log.level", "OFF")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={base_dir}/derby.log",
        )
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def outage(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Provide a context manager that fails writes to the named table and expects the error."""

    @contextmanager
    def simulate_outage(name: str, after_writes: int = 0) -> Iterator[None]:
        original_write = Table.write

        def write_or_fail(table, base, *args, **kwargs):
            if table.name == name and (base.number if base else 0) >= after_writes:
                raise OSError(f"the storage of {name} is unavailable")
            return original_write(table, base, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="unavailable"
        ):
            patch.setattr(Table, "write", write_or_fail)
            yield

    return simulate_outage


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with planned_as_if_large(spark):
        yield


@pytest.fixture
def in_blocks(spark: SparkSession) -> Iterator[None]:
    with shuffled_in_blocks(spark):
        yield
