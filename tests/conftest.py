import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rigsight.cli import SESSION_SETTINGS
from tests import fleets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with DST and a half-hour offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return fleets.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(fleets.SCHEMAS, [])
    )
