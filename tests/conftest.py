from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from pubsync.session import build_session
from tests.builders import write_tables
from tests.fake_service import FakeService
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that writes rows to a folder of tables, leaving unspecified tables empty."""
    return lambda *datasets, **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), *datasets, rows_by_table
    )


@pytest.fixture
def service(tmp_path_factory) -> FakeService:
    return FakeService(tmp_path_factory.mktemp("calls"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_tables(settings):
    """Disable automatic broadcast joins so queries are planned as if all tables were large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
            "spark.sql.ui.explainMode": "formatted",
        }
    )


@pytest.fixture
def mounted_folder(spark, tmp_path) -> str:
    """Return a new folder URI under a Hadoop ViewFS mount, which non-Hadoop clients cannot open."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mounted"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/mounted/folder"
