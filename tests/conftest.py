import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from againcast.operators.ranges import HOT_ROWS_SETTING
from tests.awkward_shop import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession tuned for small tables. Its time zone observes DST, which must not affect results."""
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward-shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def tiny_ranges(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so small tables exercise the same skew handling as large ones."""
    spark.conf.set(HOT_ROWS_SETTING, "8")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture(scope="module")
def check_all(
    request: pytest.FixtureRequest,
) -> Callable[[Callable], dict[Callable, Future]]:
    """Return a function that runs a check concurrently for every selected ``query`` in the module.

    On small tables, runtime is dominated by Spark's query planning, which uses one core per query.
    """
    items = [item for item in request.session.items if item.module is request.module]
    queries = [
        item.callspec.params["query"] for item in items if "query" in item.fixturenames
    ]

    def run_checks(check: Callable) -> dict[Callable, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(check, query) for query in dict.fromkeys(queries)
            }

    return run_checks
