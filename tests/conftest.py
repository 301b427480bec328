import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.feeds import StreamSource, write_edge_case_data_dir, write_data_dir
from tillstream.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    PAIRED_KEY_ROWS,
    WIDE_BASKET_ITEMS,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """A session with low thresholds, so tiny inputs use the plans for skewed keys, large lookups and wide baskets."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, 20)
    session.conf.set(PAIRED_KEY_ROWS, 3)
    session.conf.set(BROADCAST_BYTES, 0)
    session.conf.set(WIDE_BASKET_ITEMS, 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def workers() -> Iterator[ThreadPoolExecutor]:
    """A thread pool for running many small Spark jobs concurrently, since they spend most of their time waiting."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield pool
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data_dir(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path: Path) -> str:
    """The root directory for a job's tables and checkpoints."""
    return str(tmp_path / "job")


@pytest.fixture
def folder(tmp_path: Path) -> Path:
    """An empty landing directory."""
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> StreamSource:
    return StreamSource(spark, tmp_path / "inbox")
