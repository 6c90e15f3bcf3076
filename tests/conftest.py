"""Shared Spark session and test data fixtures."""

import os
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests import awkward
from tests.support import write_inputs
from tierline import Warehouse, build_session
from tierline.jobs import all_jobs
from tierline.scale.profile import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Tests run many small plans once each, so the optimizing JIT compiler would only add overhead.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    jvm_options += f" -Dderby.stream.error.file={tmp_dir / 'derby.log'}"
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that plans queries as if the tables were large and skewed.

    Automatic broadcast joins are disabled, and any key with three rows is treated as a hot key.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def written_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[str]]:
    """Capture the physical plan of each write in the test, excluding background job runs."""
    plans = []
    original_write = ClassicDataFrame.write
    spark_context = spark.sparkContext

    def recording_write(df: DataFrame):
        if spark_context.getLocalProperty("tests.recording"):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(ClassicDataFrame, "write", property(recording_write))
    spark_context.setLocalProperty("tests.recording", "true")
    yield plans
    spark_context.setLocalProperty("tests.recording", None)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample data at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


def _is_job_case(item: pytest.Item) -> bool:
    return (
        hasattr(item, "callspec") and {"tables", "job"} <= item.callspec.params.keys()
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run job tests last so their background runs have time to finish."""
    items.sort(key=_is_job_case)


@pytest.fixture(scope="session", autouse=True)
def job_runs(
    request, spark, strained_spark, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Submit a background run for each ``(tables, job)`` pair required by the selected tests.

    Jobs run concurrently with the other tests to use idle cores. Each future returns the input
    directory, the result rows, and the physical plans of the result and of any recorded writes.
    """
    cases = [
        (item.callspec.params["tables"], item.callspec.params["job"])
        for item in request.session.items
        if _is_job_case(item)
    ]
    if not cases:
        yield {}
        return
    input_dirs = {
        "sample": request.getfixturevalue("sample_dir"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **awkward.EDGE_CASE_TABLES
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    default_spark = spark.newSession()
    plans = defaultdict(list)
    original_write = ClassicDataFrame.write

    def recording_write(df: DataFrame):
        if case := spark.sparkContext.getLocalProperty("tests.case"):
            plans[case].append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write.fget(df)

    def run_job(tables: str, job: str) -> tuple:
        session = strained_spark if tables == "awkward" else default_spark
        spark.sparkContext.setLocalProperty(
            "tests.case", job if tables == "awkward" else None
        )
        result = all_jobs()[job](session, input_dirs[tables])
        rows = result.toArrow()
        write_plans = plans[job] if tables == "awkward" else []
        result_plan = result._jdf.queryExecution().executedPlan().toString()
        return input_dirs[tables], rows, "\n".join([*write_plans, result_plan])

    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(ClassicDataFrame, "write", property(recording_write))
        yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)
