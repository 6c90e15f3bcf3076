"""Job runtime helpers: shared scratch storage, materialization, caching, retries, concurrency."""

import logging
import tempfile
import threading
import time
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

log = logging.getLogger(__name__)
_ship_package_lock = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside the folder that the cluster shares, named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, by default in the same session.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return the aggregate ``metric`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def materialize_partitioned(rows: DataFrame, label: str, *columns: str) -> DataFrame:
    """Like ``materialize``, but partitioned by ``columns``, which should have low cardinality.

    Filters on those columns then benefit from partition pruning.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*columns).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, in case it is not installed."""
    package_dir = Path(__file__).resolve().parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    with _ship_package_lock:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        spark.sparkContext.addPyFile(archive_path.as_uri())


def map_batches(
    rows: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed load, and the delay between attempts."""

    retries: int = 2
    wait_seconds: float = 30.0

    def run(self, action: Callable[[], T], description: str) -> T:
        """Call ``action``, which must be idempotent, until it succeeds or retries are exhausted."""
        for attempt in range(1, self.retries + 1):
            try:
                return action()
            except Exception as error:
                # Log only the exception type: connection error messages can expose the address.
                log.warning(
                    "Attempt %d at %s failed with %s",
                    attempt,
                    description,
                    type(error).__name__,
                )
                time.sleep(self.wait_seconds)
        return action()


DEFAULT_RETRY_POLICY = RetryPolicy()
