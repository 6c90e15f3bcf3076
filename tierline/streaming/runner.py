"""Helpers for starting streaming jobs and backfilling them from stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierline.runtime import scratch_path
from tierline.scale.profile import estimate_size_in_bytes, get_shuffle_partitions
from tierline.sources.inputs import read_input, read_input_stream

REPLAY_BATCHES = 3

_BYTES_PER_STATE_STORE = 16 * 2**20


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    Restarting with the same checkpoint and warehouse resumes the job. The two must stay paired:
    a new checkpoint resets the batch IDs and therefore requires new tables.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame, output_mode: str = "append") -> DataStreamWriter:
        """Return a stream writer for ``df`` configured with this trigger and checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_job: Callable[[DataFrame, StreamRunConfig], StreamingQuery],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job with every row of the input table ``table_name``.

    Rows are hash-partitioned into ``batches`` batches, regardless of event time. The job stops
    after each batch and restarts from its checkpoint for the next.
    """
    input_df = read_input(spark, data_dir, table_name)
    assigned_batch = F.pmod(F.xxhash64(*input_df.columns), F.lit(batches))
    staging_dir = scratch_path(spark, "inbox")
    run_config = StreamRunConfig(scratch_path(spark, "progress"))
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_in_bytes(input_df) // _BYTES_PER_STATE_STORE,
    )
    session = _cap_shuffle_partitions(spark, max_partitions)
    for batch_index in range(batches):
        input_df.where(assigned_batch == batch_index).write.mode("append").parquet(
            staging_dir
        )
        start_job(
            read_input_stream(session, staging_dir, table_name), run_config
        ).awaitTermination()


def _cap_shuffle_partitions(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Clone the session with capped shuffle partitions, since each one commits a state store."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value and (
            spark.conf.isModifiable(key) or ".tierline." in key
        ):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        min(get_shuffle_partitions(spark), max_partitions),
    )
    return session
