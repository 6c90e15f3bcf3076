"""Bounded-size table statistics that joins and windows use to choose a partitioning strategy.

These statistics only affect how work is balanced across tasks, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.tierline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
MAX_BLOCKS = 50_000

_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_BLOCK = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to about one partition per core, so a global sketch has few partials to merge."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on file sizes for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planned size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def is_hash_in(columns: Sequence[str], hashes: Sequence[int]) -> Column:
    """Build a predicate that checks whether the ``xxhash64`` of ``columns`` is in ``hashes``.

    Uses a SQL expression so that even a long list takes a single JVM call.
    """
    if not hashes:
        return F.lit(False)
    quoted_columns = ", ".join(f"`{column}`" for column in columns)
    return F.expr(
        f"xxhash64({quoted_columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns, hashed so that nulls need no special case."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def complete(self) -> bool:
        """Whether all hot keys are listed. If not, no omitted key has over 0.1% of the rows."""
        return len(self.hashes) < MAX_HOT_KEYS

    def matches(self) -> Column:
        """Build a predicate that matches rows with one of these keys."""
        return is_hash_in(self.columns, self.hashes)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], least_share: float = 0.0
) -> HotKeys:
    """Find keys that meet both ``spark.tierline.hotKeyRows`` and ``least_share`` of all rows.

    Counts are approximate: only the key columns are read, and only a sample is shuffled. Hot keys
    are frequent enough to show up in the sample.
    """
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    min_samples = min(min_rows, _SAMPLES_PER_HOT_KEY)
    key_counts = dict(
        df.select(F.xxhash64(*keys).alias("hash"))
        .sample(min_samples / min_rows, seed=0)
        .rollup("hash")
        .count()
        .where(F.col("count") >= min_samples)
        .orderBy(F.desc("count"), "hash")
        .take(MAX_HOT_KEYS + 1)
    )
    min_count = least_share * key_counts.pop(None, 0)
    return HotKeys(
        tuple(keys),
        tuple(key for key, count in key_counts.items() if count >= min_count),
    )


def find_blocks_with_duplicates(df: DataFrame, block_col: str, slot: Column) -> HotKeys:
    """Find the values of ``block_col`` in which two rows share a ``slot``, an integer in 0-63.

    Scans all rows, but each task shuffles only a count and a bitmask per block.
    """
    slot_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.cast("int"))
    )
    blocks = df.groupBy(block_col).agg(
        (F.count("*") > F.bit_count(slot_mask)).alias("_repeats")
    )
    block_hashes = (
        blocks.where("_repeats")
        .select(F.xxhash64(block_col).alias("hash"))
        .orderBy("hash")
    )
    return HotKeys(
        (block_col,), tuple(row.hash for row in block_hashes.take(MAX_HOT_KEYS))
    )


def find_range_boundaries(df: DataFrame, sort_key: Column) -> tuple[float, ...]:
    """Find values of a numeric or timestamp ``sort_key`` that split ``df`` into even blocks.

    Like Spark's range partitioner, this approximates from a bounded sample on large tables.
    """
    num_blocks = min(4 * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS)
    values_df = df.select(sort_key.cast("double").alias("position"))
    if not fits_broadcast(values_df):
        sample_size = num_blocks * _SAMPLES_PER_BLOCK
        values_df = values_df.sample(sample_size / max(df.count(), sample_size), seed=0)
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    return tuple(
        sorted(
            set(values_df.approxQuantile("position", probabilities, 0.25 / num_blocks))
        )
    )


def with_block_id(
    df: DataFrame, sort_key: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add a zero-based ``_block`` ID that is non-decreasing in ``sort_key``, with nulls first."""
    bucketizer = Bucketizer(
        splits=[float("-inf"), *(boundaries or [0.0]), float("inf")],
        inputCol="_position",
        outputCol="_block",
    )
    numeric_key = F.coalesce(sort_key.cast("double"), F.lit(float("-inf")))
    bucketed = bucketizer.transform(df.withColumn("_position", numeric_key))
    return bucketed.withColumn("_block", F.col("_block").cast("int")).drop("_position")
