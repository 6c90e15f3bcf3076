"""Jobs that update tables incrementally from newly ingested rows instead of rebuilding them.

``merge_increment`` is the recurring step. The jobs below it first load the state before a cutoff,
then treat all rows ingested since as the increment.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.functions.totals import as_money
from tierline.operators import cleansing, increments, marts
from tierline.operators.history import TRACKED_COLUMNS
from tierline.operators.versions import INGESTED_AT, compare_snapshots, split_at_cutoff
from tierline.plans import stages
from tierline.runtime import run_concurrently, materialize
from tierline.scale.joins import union_with_label
from tierline.sources import tables
from tierline.sources.inputs import read_input, read_landed
from tierline.sources.live_table import MergeOnReadTable
from tierline.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)

# Maps each target table, in merge order, to its merge key and change set table.
_MERGE_TARGETS = {
    tables.VALIDATED_CUSTOMERS: ("customer_id", tables.CUSTOMER_CHANGES),
    tables.VALIDATED_ORDERS: ("order_id", tables.ORDER_CHANGES),
    tables.CUSTOMER_SALES: ("customer_id", tables.CUSTOMER_SALES_CHANGES),
    tables.CITY_REVENUE: ("city", tables.CITY_REVENUE_CHANGES),
    tables.DAILY_REVENUE: ("order_date", tables.DAILY_REVENUE_CHANGES),
}
_PENDING_CHANGES_PROPERTY = "tierline.pending_changes"


def merge_increment(
    warehouse: Warehouse,
    customers: DataFrame,
    orders: DataFrame | None = None,
    stop_after: str | None = None,
) -> None:
    """Merge newly ingested rows into the silver tables and any existing marts.

    Only changed rows are written. The result matches a full rebuild, regardless of how the rows are
    split into increments or replayed.

    Multi-table transactions are not supported, so all change sets are staged before any is applied.
    Changes left pending by a merge that was interrupted, or paused after the ``stop_after`` table,
    are applied first on the next call.
    """
    with warehouse.exclusive():
        _apply_pending_changes(warehouse)
        stages.require_silver_views(warehouse)
        targets = list(filter(warehouse.exists, _MERGE_TARGETS))
        _write_change_sets(warehouse, targets, customers, orders)
        warehouse.set_property(
            tables.VALIDATED_CUSTOMERS, _PENDING_CHANGES_PROPERTY, " ".join(targets)
        )
        _apply_pending_changes(warehouse, stop_after)


def restate_daily_revenue(warehouse: Warehouse, current_df: DataFrame) -> None:
    """Update the daily mart to match ``current_df``, writing only the days that differ."""
    published_df = warehouse.read(tables.DAILY_REVENUE)
    changes_df = compare_snapshots(
        published_df, current_df, "order_date", nullable_key=True
    )
    warehouse.replace(tables.DAILY_REVENUE_CHANGES, changes_df)
    _apply_changes(warehouse, tables.DAILY_REVENUE)


def _write_change_sets(
    warehouse: Warehouse,
    targets: list[str],
    customers: DataFrame,
    orders: DataFrame | None,
) -> None:
    def stage_changes(
        target: str, compute_changes: Callable[..., DataFrame], *input_dfs: DataFrame
    ) -> DataFrame:
        changes_df = compute_changes(warehouse.read(target), *input_dfs)
        return warehouse.replace(_MERGE_TARGETS[target][1], changes_df)

    changed_customers = stage_changes(
        tables.VALIDATED_CUSTOMERS, increments.customer_changes, customers
    )
    if targets == [tables.VALIDATED_CUSTOMERS]:
        return
    if orders is None:
        orders = warehouse.read(tables.ORDERS).limit(0)
    customer_dfs = (
        cleansing.filter_valid(stages.judged_customers(warehouse)),
        changed_customers,
    )
    changed_orders = stage_changes(
        tables.VALIDATED_ORDERS, increments.order_changes, orders, *customer_dfs
    )

    def stage_customer_and_city_changes() -> None:
        if tables.CUSTOMER_SALES in targets or tables.CITY_REVENUE in targets:
            input_dfs = *customer_dfs, changed_orders
            changed_sales = stage_changes(
                tables.CUSTOMER_SALES, increments.customer_sales_changes, *input_dfs
            )
            if tables.CITY_REVENUE in targets:
                stage_changes(
                    tables.CITY_REVENUE, increments.city_revenue_changes, changed_sales
                )

    def stage_daily_changes() -> None:
        if tables.DAILY_REVENUE in targets:
            stage_changes(
                tables.DAILY_REVENUE, increments.daily_revenue_changes, changed_orders
            )

    run_concurrently(
        warehouse.spark, stage_customer_and_city_changes, stage_daily_changes
    )


def _apply_pending_changes(warehouse: Warehouse, stop_after: str | None = None) -> None:
    pending = (
        warehouse.get_property(tables.VALIDATED_CUSTOMERS, _PENDING_CHANGES_PROPERTY)
        or ""
    ).split()
    if not pending:
        return
    to_apply = pending[: pending.index(stop_after) + 1] if stop_after else pending
    run_concurrently(
        warehouse.spark,
        *[partial(_apply_changes, warehouse, name) for name in to_apply],
    )
    warehouse.set_property(
        tables.VALIDATED_CUSTOMERS,
        _PENDING_CHANGES_PROPERTY,
        " ".join(pending[len(to_apply) :]),
    )


def _apply_changes(warehouse: Warehouse, target: str) -> None:
    """Merge the staged change set into ``target``. Idempotent, as it holds full rows, not deltas."""
    merge_key, changes_table = _MERGE_TARGETS[target]
    changes_df = warehouse.read(changes_table)
    if target in tables.MART_TABLES:
        updates_df = marts.with_build_time(
            changes_df.select(merge_key, "change_type", "new.*"), utc_now()
        )
        keep_condition = F.col("change_type") != "delete"
    else:
        updates_df = cleansing.with_quarantine_time(
            changes_df.where("differs"), utc_now()
        )
        keep_condition = None
    # Even an empty merge could trigger log compaction, which rewrites the whole table.
    if not updates_df.isEmpty():
        MergeOnReadTable(warehouse, target, [merge_key]).merge(
            updates_df, keep_condition
        )


def merge_customer_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge customers ingested since the cutoff, and return all with their old and new outcomes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_df, increment_df = split_at_cutoff(
        read_input(spark, data_dir, "customers_raw"), cutoff
    )
    stages.publish_customers(warehouse, initial_df, utc_now())
    merge_increment(warehouse, increment_df)

    merged_df = stages.judged_customers(warehouse).withColumn(
        "outcome", cleansing.validation_outcome()
    )
    changes_df = warehouse.read(tables.CUSTOMER_CHANGES).selectExpr(
        "customer_id AS changed_id", "previous_outcome"
    )
    return merged_df.join(
        changes_df, F.expr("customer_id <=> changed_id"), "left"
    ).select(
        "customer_id",
        F.coalesce("previous_outcome", "outcome").alias("previous_outcome"),
        *("outcome", *TRACKED_COLUMNS, INGESTED_AT),
    )


def merge_order_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge all rows ingested since the cutoff.

    Returns the orders that are in the increment or whose validation outcome changed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_dfs, increment_dfs = _split_landed(spark, data_dir, cutoff)
    stages.publish_silver(warehouse, *initial_dfs, utc_now())
    merge_increment(warehouse, *increment_dfs)
    changes_df = warehouse.read(tables.ORDER_CHANGES).withColumn(
        "outcome", cleansing.validation_outcome()
    )
    return changes_df.where("in_increment OR outcome != previous_outcome").select(
        "order_id",
        "previous_outcome",
        "outcome",
        "in_increment",
        "customer_id",
        "amount",
    )


def incremental_customer_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update the customer mart with rows ingested since the cutoff, and return the changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_dfs, increment_dfs = _split_landed(spark, data_dir, cutoff)
    initial_mart_df = marts.with_build_time(
        marts.LandedSales(*initial_dfs).by_customer(), utc_now()
    )
    run_concurrently(
        spark,
        partial(stages.publish_silver, warehouse, *initial_dfs, utc_now()),
        partial(warehouse.replace, tables.CUSTOMER_SALES, initial_mart_df),
    )
    merge_increment(warehouse, *increment_dfs)
    return warehouse.read(tables.CUSTOMER_SALES_CHANGES).select(
        "customer_id",
        "change_type",
        F.col("old.total_revenue").alias("previous_revenue"),
        "new.*",
    )


def incremental_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge into all three marts, pausing midway and restarting, then return their rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_dfs, increment_dfs = _split_landed(spark, data_dir, cutoff)
    stages.publish_silver(warehouse, *initial_dfs, utc_now())
    stages.publish_marts(warehouse, utc_now())
    key_cols = "mart", "customer_id", "city", "order_date"
    # Use only the first non-null key column, so a customer's city is not part of their join key.
    join_key = F.struct(
        "mart", F.coalesce(*[F.col(key).cast("string") for key in key_cols[1:]])
    )

    def read_marts() -> DataFrame:
        mart_dfs = {
            name.partition(".")[2]: warehouse.read(name) for name in tables.MART_TABLES
        }
        return union_with_label("mart", **mart_dfs).withColumns(
            {"revenue": F.coalesce("revenue", "total_revenue"), "key": join_key}
        )

    previous_df = materialize(
        read_marts().selectExpr("key", "revenue AS previous_revenue"), "marts"
    )
    merge_increment(warehouse, *increment_dfs, stop_after=tables.CUSTOMER_SALES)
    merge_increment(warehouse, *increment_dfs)
    value_cols = "name", "revenue", "order_count", "avg_order_value", "previous_revenue"
    return read_marts().join(previous_df, "key", "left").select(*key_cols, *value_cols)


def daily_revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Restate published days affected by late-arriving orders, corrections or customer fixes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_dfs, _ = _split_landed(spark, data_dir, cutoff)
    published_df = marts.with_build_time(
        marts.LandedSales(*initial_dfs).by_day(), utc_now()
    )
    _, current_df = run_concurrently(
        spark,
        partial(warehouse.replace, tables.DAILY_REVENUE, published_df),
        partial(
            materialize,
            marts.LandedSales(*read_landed(spark, data_dir)).by_day(),
            "days",
        ),
    )
    restate_daily_revenue(warehouse, current_df)
    old_revenue = as_money("old.revenue")
    new_revenue = as_money("new.revenue")
    return warehouse.read(tables.DAILY_REVENUE_CHANGES).select(
        "order_date",
        old_revenue.alias("previous_revenue"),
        F.coalesce("old.order_count", F.lit(0)).alias("previous_order_count"),
        new_revenue.alias("revenue"),
        F.coalesce("new.order_count", F.lit(0)).alias("order_count"),
        as_money(new_revenue - old_revenue).alias("revenue_change"),
    )


def _split_landed(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> list[tuple[DataFrame, DataFrame]]:
    """Return two ``(customers, orders)`` pairs: rows ingested before the cutoff, then the rest."""
    customer_splits, order_splits = (
        split_at_cutoff(df, cutoff) for df in read_landed(spark, data_dir)
    )
    return list(zip(customer_splits, order_splits, strict=True))
