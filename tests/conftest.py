"""Shared pytest fixtures for the Spark session and generated test tables."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import build_local_session, overridden
from tests.awkward_tables import write_tables
from tests.support import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_local_session(
        cores=8,
        memory="6g",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            # Without its native library, Hadoop spawns a process per file created; checksum files would double that cost.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths, even for small test inputs."""
    with overridden(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize the test over the small-table and large-table code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)
