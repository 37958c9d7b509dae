"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from stallbook import Warehouse, build_session
from stallbook.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.building import write_inputs

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Small test queries finish too quickly to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, restoring the original values after the test."""
    original_conf = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs use large-data plans."""
    settings(LARGE_DATA_SETTINGS)


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample inputs sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    sc = spark.sparkContext

    def count_input_records(action):
        sc.addJobTag(tag := uuid.uuid4().hex)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        jvm_sc = sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if sc.statusTracker().getStageInfo(stage_id)
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records


@pytest.fixture
def days_read(monkeypatch):
    """Record which existing date partitions are read, keyed by table name."""
    partitions_read = defaultdict(set)

    def spy_on(read_method):
        def wrapper(table, days=None):
            partitions_read[table.spec.name].update(
                day for day in table.days() if days is None or day in days
            )
            return read_method(table, days)

        return wrapper

    for name in ("read", "read_as_found"):
        monkeypatch.setattr(Table, name, spy_on(getattr(Table, name)))
    return partitions_read
