"""Incremental aggregation of revenue per day and city from a stream of order versions."""

import warnings
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tierline.functions.packed import serialize_table, deserialize_table
from tierline.functions.totals import sum_counts, sum_money
from tierline.operators import cleansing, marts
from tierline.operators.versions import INGESTED_AT
from tierline.runtime import cached, map_batches
from tierline.scale.joins import null_safe_semi_join, join_dimension
from tierline.sources import tables
from tierline.sources.live_table import MergeOnReadTable
from tierline.sources.warehouse import Warehouse
from tierline.streaming.runner import StreamRunConfig

_MART_KEY = ("order_date", "city")
_MART_SCHEMA = "order_date date, city string, revenue decimal(22,2), order_count bigint"
_REVENUE_DELTA_COLUMNS = ("order_id", "customer_id", "quantity", "amount", "order_date")
# Orders whose IDs differ only in this many low bits share a bucket, which is one state store entry.
_BUCKET_BITS = 10
# Each bucket costs one Python call, so cap the bucket count regardless of how sparse the IDs are.
_NUM_BUCKETS = 4093
_PACK_CHUNK_ROWS = 500_000


def maintain_revenue(
    warehouse: Warehouse,
    versions: DataFrame,
    run: StreamRunConfig,
    clean_customers: DataFrame,
) -> StreamingQuery:
    """Aggregate revenue from each order's latest version, retracting superseded versions.

    A micro-batch reads only the state buckets of its own orders and the mart dates they affect.
    ``clean_customers`` must not change for the lifetime of the checkpoint.
    """
    mart_schema = StructType.fromDDL(_MART_SCHEMA)
    mart = MergeOnReadTable(
        warehouse, tables.DAILY_CITY_REVENUE, _MART_KEY, mart_schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        mart.fold_if_due(batch_id)
        with cached(batch_df), cached(
            _compute_revenue_deltas(batch_df, clean_customers)
        ) as deltas_df:
            affected_dates_df = mart.before(batch_id).where(
                _build_order_date_filter(deltas_df)
            )
            previous_df = null_safe_semi_join(
                affected_dates_df, deltas_df.select(*_MART_KEY).distinct(), _MART_KEY
            )
            totals_df = marts.apply_deltas(previous_df, deltas_df, _MART_KEY)
            mart.upsert(totals_df, batch_id, keep=marts.has_orders())

    return (
        run.writer(_build_order_changelog(versions), "update")
        .foreachBatch(upsert_batch)
        .start()
    )


def _build_order_date_filter(deltas_df: DataFrame) -> Column:
    """Build a pushdown predicate for the dates in ``deltas_df``, plus null dates.

    It is written as SQL so that a long list of dates takes a single JVM call.
    """
    (dates,) = deltas_df.agg(F.collect_set(F.col("order_date").cast("string"))).first()
    date_literals = ", ".join(f"DATE '{date}'" for date in dates) or "NULL"
    return F.expr(f"order_date IS NULL OR order_date IN ({date_literals})")


def _build_order_changelog(versions: DataFrame) -> DataFrame:
    """Emit each order's new latest version with ``sign`` 1, and the superseded one with -1.

    Versions are shuffled and stored per bucket in a compressed columnar format. Timestamps, dates
    and amounts are encoded as integers, which preserve sort order and survive pandas conversion.
    """
    versions = cleansing.essentials(versions)
    amount_type = versions.schema["amount"].dataType
    encoded_columns = {
        INGESTED_AT: F.unix_micros(INGESTED_AT),
        "quantity": F.col("quantity").cast("bigint"),
        "amount": (F.col("amount") * 10**amount_type.scale).cast("bigint"),
        "order_date": F.unix_date("order_date").cast("bigint"),
    }
    bucketed_df = versions.withColumns(encoded_columns).select(
        F.pmod(F.shiftright("order_id", _BUCKET_BITS), _NUM_BUCKETS)
        .cast("int")
        .alias("block"),
        *("order_id", INGESTED_AT, *versions.drop("order_id", INGESTED_AT).columns),
    )
    changelog_df = (
        map_batches(
            bucketed_df.fillna({"block": -1}),
            _pack_rows_by_bucket,
            "block int, versions binary",
        )
        .groupBy("block")
        .applyInPandasWithState(
            _update_latest_version_state,
            ", ".join(f"{name} bigint" for name in (*_REVENUE_DELTA_COLUMNS, "sign")),
            "leaders binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    amount = (F.col("amount") * F.expr(f"1E-{amount_type.scale}BD")).cast(amount_type)
    order_date = F.date_from_unix_date(F.col("order_date").cast("int"))
    return changelog_df.withColumns({"amount": amount, "order_date": order_date})


def _pack_rows_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows by bucket, dropping superseded versions to limit shuffle skew from hot keys."""
    for chunk in _coalesce_batches(batches):
        latest_rows = chunk.take(_find_latest_version_indices(chunk))
        bucket_ends, versions = _find_run_end_indices(
            latest_rows["block"]
        ), latest_rows.drop_columns("block")
        serialized = [
            serialize_table(versions[start:stop])
            for start, stop in pairwise([0, *(bucket_ends + 1)])
        ]
        yield pa.record_batch(
            {
                "block": latest_rows["block"].to_numpy()[bucket_ends],
                "versions": serialized,
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into non-empty Arrow tables of bounded size."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _PACK_CHUNK_ROWS:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _find_latest_version_indices(versions: pa.Table) -> np.ndarray:
    """Return the row index of each order's latest version.

    The latest is the last when sorted by all columns, nulls first. Ties go to the last input row.
    """
    sort_keys = [(name, "ascending") for name in versions.column_names]
    sorted_indices = pc.sort_indices(
        versions, sort_keys=sort_keys, null_placement="at_start"
    )
    return sorted_indices.to_numpy()[
        _find_run_end_indices(versions["order_id"].take(sorted_indices))
    ].astype(np.int64)


def _find_run_end_indices(values: pa.ChunkedArray) -> np.ndarray:
    """Return the last index of each run of equal values, treating nulls as equal."""
    filled = values.fill_null(0).to_numpy()
    is_null = values.is_null().to_numpy()
    is_run_end = (filled[:-1] != filled[1:]) | (is_null[:-1] != is_null[1:])
    return np.flatnonzero(np.append(is_run_end, True))


def _update_latest_version_state(
    _block: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    # Spark pads the output with untyped rows, which would trigger a pandas warning on every batch.
    warnings.filterwarnings(
        "ignore", "The behavior of DataFrame concatenation", FutureWarning
    )
    incoming_tables = [
        deserialize_table(payload) for pdf in arrivals for payload in pdf["versions"]
    ]
    state_tables = [deserialize_table(state.get[0])] if state.exists else []
    # Stored versions go last so they win ties, and a duplicate version emits no change.
    candidates = pa.concat_tables([*incoming_tables, *state_tables]).combine_chunks()
    latest_indices = _find_latest_version_indices(candidates)
    signs = np.bincount(latest_indices, minlength=len(candidates))
    signs[sum(map(len, incoming_tables)) :] -= 1
    if signs.any():
        state.update((serialize_table(candidates.take(latest_indices)),))
        changes = (
            candidates.select(_REVENUE_DELTA_COLUMNS)
            .append_column("sign", pa.array(signs))
            .filter(signs != 0)
        )
        yield changes.to_pandas(
            types_mapper=lambda _: pd.Int64Dtype(), use_threads=False
        )


def _compute_revenue_deltas(changelog_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the net change in revenue and order count per day and city from valid orders."""
    valid_df = changelog_df.where(cleansing.is_valid_order())
    enriched_df = join_dimension(
        valid_df, customers.select("customer_id", "city"), "customer_id", "inner"
    )
    return enriched_df.groupBy(*_MART_KEY).agg(
        sum_money(F.col("sign") * F.col("amount")).alias("revenue"),
        sum_counts(F.when(F.isnotnull("order_id"), F.col("sign"))).alias("order_count"),
    )
