"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from barlab.session import build_session
from tests.odd_market import write_empty_market, write_edge_case_market


class _LazyMarketFolders(dict):
    """Mapping that resolves the sample data directory only when a test requests it."""

    def __missing__(self, name):
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barlab-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def markets(tmp_path_factory):
    """Map dataset names to directories: realistic sample data, edge cases and empty tables."""
    return _LazyMarketFolders(
        odd=str(write_edge_case_market(tmp_path_factory.mktemp("odd"))),
        empty=str(write_empty_market(tmp_path_factory.mktemp("empty"))),
    )


@pytest.fixture(params=["sample", "odd"])
def folder(request, markets):
    """Parametrize a test over the directories of the non-empty datasets."""
    return markets[request.param]


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fail_next(monkeypatch):
    """Simulate an interruption by making a callable's next calls raise ``InterruptedError``."""

    def inject_failure(target, name, times=1):
        original = getattr(target, name)
        failures = iter(range(times))

        def failing_wrapper(*args, **kwargs):
            if next(failures, None) is not None:
                raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, failing_wrapper)

    return inject_failure
