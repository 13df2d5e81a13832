from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pawledger import Shelter, build_session, storage
from tests.support.awkward import generate_edge_case_records
from tests.support.records import Records

# On tiny inputs, code generation and adaptive replanning take far longer than running the query.
SMALL_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # This time zone has DST transitions at midnight, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    storage.release_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so jobs use their large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which covers ten years for a group of shelters."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write synthetic edge-case records (ties, boundary values, nulls and duplicates) and return their directory."""
    return generate_edge_case_records().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Shelter:
    return Shelter.from_folder(spark, awkward_dir)


@pytest.fixture(scope="session")
def awkward_at_scale(spark_at_scale, awkward_dir) -> Shelter:
    return Shelter.from_folder(spark_at_scale, awkward_dir)


@pytest.fixture
def file_per_row(spark) -> Iterator[None]:
    """Make Spark write one row per file, to simulate the file count of a large table."""
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


@pytest.fixture
def records() -> Records:
    """Return empty tables for a test to populate."""
    return Records()


@pytest.fixture
def shelter_of(spark, tmp_path_factory) -> Iterator[Callable[[Records], Shelter]]:
    """Yield a factory that writes a small set of test records and loads them as a ``Shelter``."""
    original_conf = {name: spark.conf.get(name) for name in SMALL_DATA_CONF}
    for name, value in SMALL_DATA_CONF.items():
        spark.conf.set(name, value)
    yield lambda records: Shelter.from_folder(
        spark, records.write(tmp_path_factory.mktemp("records"))
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)
