from __future__ import annotations

import os
import uuid
from pathlib import Path

import hypothesis
import pytest

from quayside import Warehouse
from quayside.operators.loading import load_table
from quayside.session import create_local_session
from tests import odd_tables
from tests.events import (
    EVENT_PARTITIONS,
    EVENTS,
    make_events_df,
    make_event_description,
)
from tests.feeds import Feed

# Each example runs a Spark job over many generated rows, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST gap on 2025-03-09, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", root=str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(folder, "sf0.01"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request, tmp_path_factory):
    """Return a data directory, parametrized over sample, edge-case and empty tables."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    folder = tmp_path_factory.mktemp(request.param)
    odd_tables.write(folder, empty=request.param == "empty")
    return str(folder)


@pytest.fixture
def events(spark, warehouse):
    """Return a populated table with range partitions on ``day`` and list subpartitions on ``kind``."""
    return load_table(
        make_events_df(spark, EVENTS),
        warehouse,
        make_event_description(),
        EVENT_PARTITIONS,
    )


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)
