"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import create_local_dataframe
from ledgerloom.session import build_session
from ledgerloom.sources.lake import Lake
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "ledgerloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: Mapping[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(data_root, tmp_path_factory) -> str:
    """Copy the smallest extracts, adding handwritten edge-case rows and a hot account key."""
    data_dir = tmp_path_factory.mktemp("extracts")
    write_with_edge_case_rows(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(landing) -> Callable[..., None]:
    """Write a file with the given lines to the landing zone."""

    def write_file(name: str, *lines: str) -> None:
        file = Path(landing, name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")

    return write_file
