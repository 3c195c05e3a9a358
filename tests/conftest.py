"""Fixtures for a local SparkSession and three data directories: smallest shared scale, edge-case and empty."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from daybook.plans.reporting import create_metrics_df
from daybook.scratch import scratch_database
from daybook.session import build_session
from daybook.sources.datasets import SCHEMAS
from tests.odd_rows import write_empty_datasets, write_edge_case_datasets

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone skipped a whole day in 2011, which exposes any dependence on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _shared_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(output_dir, Path(small_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_datasets(output_dir, Path(small_dir), list(SCHEMAS))
    return str(output_dir)


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["small", "odd"])
def filled_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema_ddl, *rows: create_metrics_df(spark, schema_ddl, rows)


@pytest.fixture
def database(spark: SparkSession) -> str:
    return scratch_database(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
