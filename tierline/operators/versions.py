"""Record versioning for ingested rows: lineage columns, deduplication and snapshot comparison."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierline.functions.rules import all_violations
from tierline.scale.profile import find_blocks_with_duplicates

INGESTED_AT = "_ingested_at"
SOURCE_SYSTEM = "_source_system"

# Source system label for bronze rows ingested from the operational database.
OPERATIONAL_SYSTEM = "azure_sql"


def add_lineage_columns(
    rows: DataFrame,
    loaded_at: datetime | Column,
    source_system: str = OPERATIONAL_SYSTEM,
) -> DataFrame:
    """Add the ingestion timestamp and source system to each row."""
    return rows.withColumns(
        {INGESTED_AT: F.lit(loaded_at), SOURCE_SYSTEM: F.lit(source_system)}
    )


def version_sort_key(
    rows: DataFrame, keys: Sequence[str], stamp: str = INGESTED_AT
) -> Column:
    """Build a sort key whose maximum identifies the latest version of a record.

    Versions are ordered by ``stamp``. Ties are broken by the other non-key columns in schema order,
    with nulls lowest, so the result never depends on row order or partitioning.
    """
    sort_columns = [stamp, *[column for column in rows.columns if column != stamp]]
    return F.struct(*[column for column in sort_columns if column not in keys])


def newest_versions(
    rows: DataFrame, keys: Sequence[str], stamp: str = INGESTED_AT
) -> DataFrame:
    """Keep the latest version of each key, treating null keys as equal. Supports streaming.

    Partial aggregation shuffles one row per key and task, regardless of the number of duplicates.
    """
    latest = rows.groupBy(*keys).agg(
        F.max(version_sort_key(rows, keys, stamp)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*rows.columns)


def newest_of_snapshot(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``newest_versions``, optimized for a stored table with few duplicate keys.

    A scan of the keys finds the blocks that contain duplicates. Other rows pass through without a
    sort or shuffle. If there are too many such blocks to list, the whole table is deduplicated.
    """
    is_integral_key = len(keys) == 1 and isinstance(
        rows.schema[keys[0]].dataType, IntegralType
    )
    numeric_key = (
        F.coalesce(keys[0], F.lit(0)) if is_integral_key else F.xxhash64(*keys)
    )
    with_blocks = rows.withColumn("_block", F.shiftright(numeric_key, 6))
    duplicate_blocks = find_blocks_with_duplicates(
        with_blocks, "_block", numeric_key.bitwiseAND(63)
    )
    if not duplicate_blocks.complete:
        return newest_versions(rows, keys)
    deduplicated = newest_versions(
        with_blocks.where(duplicate_blocks.matches()).drop("_block"), keys
    )
    return (
        with_blocks.where(~duplicate_blocks.matches())
        .drop("_block")
        .unionByName(deduplicated)
    )


def split_at_cutoff(
    rows: DataFrame, cutoff: datetime, stamp: str = INGESTED_AT
) -> tuple[DataFrame, DataFrame]:
    """Split rows by timestamp into those before ``cutoff`` and those at or after it."""
    return rows.where(F.col(stamp) < cutoff), rows.where(F.col(stamp) >= cutoff)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, flagging those where distinct versions share the latest timestamp."""
    data_columns = [
        column for column in rows.columns if column not in (INGESTED_AT, SOURCE_SYSTEM)
    ]
    versions = rows.groupBy(*data_columns).agg(
        F.count("*").alias("rows"), F.max(INGESTED_AT).alias(INGESTED_AT)
    )
    # Versions tie on the latest timestamp if and only if the min and max ids at that time differ.
    max_version_id = F.max(F.struct(INGESTED_AT, "content_no"))["content_no"]
    min_version_id = -F.max(
        F.struct(INGESTED_AT, (-F.col("content_no")).alias("negated"))
    )["negated"]
    return (
        versions.withColumn("content_no", F.monotonically_increasing_id())
        .groupBy(F.col(key).alias("record_id"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("version_count"),
            F.max(INGESTED_AT).alias("newest_at"),
            (min_version_id != max_version_id).alias("ambiguous"),
        )
        .where("row_count > 1")
    )


def compare_snapshots(
    old: DataFrame, new: DataFrame, key: str, nullable_key: bool = False
) -> DataFrame:
    """Diff two snapshots that each have one row per key, comparing values null-safely.

    Returns ``change_type`` (insert, update or delete), the ``changed_columns`` of an update, and the
    non-key columns of ``new`` as the structs ``old`` and ``new``, which are null for a missing side.
    ``nullable_key`` makes the join null-safe, but then it cannot reuse an existing partitioning.
    """
    value_columns = [column for column in new.columns if column != key]
    before = old.select(
        F.col(key).alias("_old_key"), F.struct(*value_columns).alias("old")
    )
    after = new.select(key, F.struct(*value_columns).alias("new"))
    equality_checks = {
        name: F.col("old")[name].eqNullSafe(F.col("new")[name])
        for name in value_columns
    }
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_columns = F.when(
        change_type == "update", all_violations(equality_checks)
    ).otherwise(F.array())
    return (
        before.join(
            after, F.expr(f"_old_key {'<=>' if nullable_key else '='} {key}"), "full"
        )
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            F.coalesce(key, "_old_key").alias(key),
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
            "old",
            "new",
        )
    )
