import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from harborspark.scaling.hot_keys import MIN_SLICE_ROWS_SETTING
from harborspark.session import build_session, configured
from harborspark.sources.store import Store
from tests.awkward import write_edge_case_dataset

settings.register_profile(
    "spark", deadline=None, max_examples=5, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the JVM's optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic sample dataset."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample dataset sf0.01"
        )
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """Return the path to a small dataset with hot keys, ties, nulls and boundary values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_data", "awkward_data"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case dataset paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with configured(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
