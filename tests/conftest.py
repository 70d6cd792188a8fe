import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pytest

from tallyhouse.queries.registry import all_queries
from tallyhouse.session import build_session
from tests.awkward import EdgeCaseCompany
from tests.building import write_folder


class QueryResult(NamedTuple):
    """A registered query's result and the data folder it ran against."""

    data_dir: str
    columns: list[str]
    rows: list


class DataDirs(dict):
    """Resolves the sample path lazily, so tests that do not need sample data run without it."""

    def __missing__(self, kind):
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"sample": "sf0.01"}[kind])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task so that tests can inject a failure into the first.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data folders by kind: a realistic sample, edge cases, and empty tables."""
    return DataDirs(
        awkward=write_folder(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseCompany(1).tables()
        ),
        empty=write_folder(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def outcome(request, started_queries, name, kind) -> QueryResult:
    """Return the result of query `name` on dataset `kind`, both parameters of the test.

    Small queries leave most cores idle, so queries for the module's other tests run concurrently.
    """
    for test in request.session.items:
        if test.module is request.module and "outcome" in test.fixturenames:
            started_queries(test.callspec.params["name"], test.callspec.params["kind"])
    return started_queries(name, kind).result()


@pytest.fixture(scope="module")
def started_queries(spark, data_dirs):
    def run_query(name, kind):
        result_df = all_queries()[name](spark, data_dirs[kind])
        return QueryResult(data_dirs[kind], result_df.columns, result_df.collect())

    pool = ThreadPoolExecutor(5)
    yield cache(lambda name, kind: pool.submit(run_query, name, kind))
    pool.shutdown(cancel_futures=True)
