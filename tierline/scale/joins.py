"""Skew-resistant and null-safe joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.scale.profile import find_hot_keys, fits_broadcast, get_shuffle_partitions

_FACT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")
# Only salt keys that account for at least this fraction of an average task's rows.
_HOT_KEY_TASK_SHARE = 0.25


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a dimension with few rows per join key.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are
    salted across tasks, and only the dimension rows for those keys are replicated.

    Hot keys are detected in ``profile``, which defaults to ``facts``. Pass the materialized table
    that the facts derive from to avoid computing them twice.
    """
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_FACT_PRESERVING_JOINS}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    num_salts = get_shuffle_partitions(facts.sparkSession)
    hot_keys = find_hot_keys(
        facts if profile is None else profile, keys, _HOT_KEY_TASK_SHARE / num_salts
    )
    if not hot_keys:
        return facts.join(dimension, keys, how)

    # Salt by source partition ID. This spreads even exact duplicates and, unlike a random salt,
    # is stable across task retries.
    is_hot = hot_keys.matches()
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", fact_salt)
        .join(dimension.withColumn("_salt", dimension_salt), [*keys, "_salt"], how)
        .drop("_salt")
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_anti")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label: str, /, **tables: DataFrame) -> DataFrame:
    """Union the tables, prepending a ``label`` column with each row's source table name."""
    return union_by_name(
        *[df.select(F.lit(name).alias(label), "*") for name, df in tables.items()]
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    df = union_by_name(*summaries)
    return df.agg(*[F.first(name, ignorenulls=True).alias(name) for name in df.columns])


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )
