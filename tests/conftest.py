"""Shared fixtures: the Spark session, generated test data and custom table directories."""

import os
from pathlib import Path

import pytest

from rolodisc.operators import components, joins
from rolodisc.session import build_session
from rolodisc.sources.tables import TableFolder
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request):
    """Parametrize a test over realistic tables and small tables of conflicts and edge cases."""
    if request.param == "generated":
        return str(request.getfixturevalue("test_data") / "sf0.01")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows by table name, leaving the other tables empty."""
    return lambda **rows_by_table: TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-data code paths: no partition coalescing, small chunks, a low broadcast limit."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 24)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 24)
