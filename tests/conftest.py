from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from debtlens.session import build_session, session_settings
from tests import samples
from tests.comparison import get_query_plan

# Make small test inputs exercise large-scale code paths: shuffle joins, multiple sorted
# partitions, skewed partition splitting, and many Arrow batches per task.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "debtlens-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark) -> Iterator[None]:
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame written or collected during the test, including intermediate tables."""
    plans = []

    def patch_action(target_cls: type, action: str) -> None:
        original_method = getattr(target_cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(
                get_query_plan(self._df if target_cls is DataFrameWriter else self)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_cls, action, wrapper)

    for action in ("parquet", "csv", "json", "insertInto"):
        patch_action(DataFrameWriter, action)
    for action in ("collect", "count", "isEmpty", "toArrow"):
        patch_action(type(spark.range(0)), action)
    return plans


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in samples.SCHEMAS}
    )


@pytest.fixture(params=["medium", "odd", "empty"])
def any_dir(request) -> str:
    """Parametrize over the test datasets; the edge-case ("odd") dataset uses the cluster-like settings."""
    if request.param == "odd":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(f"{request.param}_dir")
