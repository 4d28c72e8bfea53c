"""Shared SparkSession and snapshot fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dinemart.plans.loading.setup import initialise_warehouse
from dinemart.session import build_session
from dinemart.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_tables
from tests.snapshots import write_lines, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Tests run many short jobs, on which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Create an edge-case snapshot with nulls, duplicates, hot keys and malformed values."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["odd", "medium"])
def location(request) -> str:
    """Parametrize a test over the edge-case snapshot and the sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def snapshot(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables, creates the rest empty, and returns their location."""
    return partial(write_snapshot, tmp_path / "snapshot")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with seven empty tables."""
    location = str(tmp_path / "warehouse")
    initialise_warehouse(spark, location)
    return Warehouse(spark, location)


@pytest.fixture
def bucket(tmp_path) -> Path:
    """Create a bucket with one pending file per feed, each with a synthetic bad record, and an in-progress upload."""
    visits = [
        {"placeID": "7", "salesAmount": 20.5, "visitDate": "2020-05-10 12:00:00"},
        {"placeID": "7.0", "salesAmount": "99", "visitDate": "2020-05-10 19:00:00"},
        {"placeID": 8, "salesAmount": "30", "visitDate": "2020-05-10T23:30:00-05:00"},
        {"placeID": "8", "visitDate": "30/05/2020"},
    ]
    user = {
        "userId": "U1",
        "budget": "Mid-Range",
        "weight": "71.9",
        "height": 1.75,
        "placeInteractionDetails": visits,
    }
    folder = tmp_path / "bucket" / "pending" / "site 1"
    write_lines(folder / "userDetails.json", user, "", '{"userId": "U2", "bud')
    write_lines(folder / "userDetails.json.tmp", {"userId": "U3"})
    write_lines(
        folder / "placeDetails.json",
        {"placeId": 7, "servedCuisines": ["Tex-Mex"], "parkingType": ["Own-Lot"]},
        {"placeId": " 008", "servedCuisines": ["TEX-MEX"]},
        {"placeId": "P-9"},
    )
    return tmp_path / "bucket"
