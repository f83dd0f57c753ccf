"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from tallymill.operators import skew
from tallymill.session import build_local_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_local_session(memory="6g", settings=conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def stored_tables(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def training_tables(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small inputs by disabling auto-broadcast and lowering skew thresholds."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "TILE_SIDE", 4)
    monkeypatch.setattr(skew, "HOT_KEY_LIMIT", 25)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs keep as many partitions as a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def settings(spark):
    """Yield a function that sets session config values, which are unset when the test ends."""
    overridden_keys = set()

    def set_conf(overrides: dict):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
