from __future__ import annotations

import os

import pytest

from plaudit.models.frozen import FrozenModel
from plaudit.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The tests run thousands of tiny jobs whose runtime is dominated by codegen and file creation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    with build_session("plaudit tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with about 500 reviews."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with about 5,000 reviews, enough for statistical checks and model training."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Data directory with edge cases: nulls, duplicates, ties, hot keys and unusual text."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with the toy models but no reviews or businesses."""
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def toy_model(spark, empty_dir) -> FrozenModel:
    return FrozenModel.load(spark, empty_dir)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config values for the duration of one test."""
    original_values = {}

    def override_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)
