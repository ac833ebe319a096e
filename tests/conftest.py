import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.builders import write_dataset
from wakeline.operators.groups import GROUP_LIMIT_SETTING
from wakeline.plans.lake import Lake
from wakeline.runtime import settings

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with DST to expose wall-clock values converted through the session time zone.
    "spark.sql.session.timeZone": "Europe/Paris",
    # The suite runs thousands of tiny jobs, so query planning and compilation dominate runtime.
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=_SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest shared dataset."""
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def season_dir():
    """Return the path to a shared dataset with enough races for model training."""
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def archive_dir():
    """Return the path to the largest shared dataset."""
    return _get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "the lake"))


@pytest.fixture
def group_limit(spark):
    """Return a context manager factory that sets the row count above which a group is skewed."""
    return lambda max_rows: settings(spark, {GROUP_LIMIT_SETTING: max_rows})
