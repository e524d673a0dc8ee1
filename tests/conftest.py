from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter, SparkSession

from peakcast.jobs.training import train_and_evaluate
from peakcast.session import local_session
from peakcast.sources.store import TableStore
from tests.rough_tables import write_dirty_tables
from tests.support import data_folder, executed_plan

# Keep max_examples low: each example is a whole table and runs a Spark job.
settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone far from UTC, to catch results that depend on the session time zone."""
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
    }
    session = local_session(os.cpu_count(), settings=overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_folder(sample_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = str(tmp_path_factory.mktemp("rough"))
    write_dirty_tables(sample_folder, folder)
    return folder


@pytest.fixture(scope="session")
def trained(
    spark: SparkSession, rough_folder: str, tmp_path_factory: pytest.TempPathFactory
) -> TableStore:
    """The output store of a completed training run on the dirty tables."""
    return train_and_evaluate(
        spark, rough_folder, str(tmp_path_factory.mktemp("models"))
    )


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the executed plan of every Parquet write, including a query's intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
