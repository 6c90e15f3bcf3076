"""Pipeline stages that populate a warehouse.

Stages share data only through warehouse tables, so each can run independently. They are
idempotent: rerunning a stage with the same run time has the same effect as running it once.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators import cleansing, health, incidents, marts
from tierline.operators.governance import DEFAULT_POLICY, GROUPS, Policy
from tierline.operators.row_counts import UNREADABLE_COUNT
from tierline.operators.versions import (
    INGESTED_AT,
    newest_versions,
    add_lineage_columns,
)
from tierline.runtime import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    run_concurrently,
    materialize_with_metric,
)
from tierline.scale.joins import null_safe_anti_join, union_by_name
from tierline.scale.ranking import last_id
from tierline.sources import tables
from tierline.sources.inputs import SCHEMAS, Extract
from tierline.sources.jdbc import discreetly
from tierline.sources.warehouse import Warehouse

# Deduplicates a DataFrame on the given key columns, keeping the latest version of each key.
Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]

_SILVER_VIEWS = {
    tables.VALIDATED_CUSTOMERS: (tables.CUSTOMERS, tables.CUSTOMERS_QUARANTINE),
    tables.VALIDATED_ORDERS: (tables.ORDERS, tables.ORDERS_QUARANTINE),
}

log = logging.getLogger(__name__)


def land_snapshot(
    warehouse: Warehouse,
    extract: Extract,
    entity: str,
    run_time: datetime,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> None:
    """Overwrite an entity's bronze table, adding lineage columns unless the source has them.

    Every attempt overwrites the whole table, so a retry cannot create duplicates.
    """
    table_name = f"bronze.{entity}_raw"

    def ingest() -> None:
        with discreetly(extract, entity):
            source_df = extract(entity)
            bronze_df = (
                source_df
                if INGESTED_AT in source_df.columns
                else add_lineage_columns(source_df, run_time)
            )
            warehouse.replace(table_name, bronze_df)

    retry.run(ingest, table_name)


def land_snapshots(
    warehouse: Warehouse,
    extract: Extract,
    run_time: datetime,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> None:
    """Overwrite both bronze tables concurrently."""
    ingest = partial(land_snapshot, warehouse, extract, run_time=run_time, retry=retry)
    run_concurrently(
        warehouse.spark, partial(ingest, "customers"), partial(ingest, "orders")
    )


def publish_customers(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_time: datetime,
    newest: Deduplicator = newest_versions,
) -> None:
    """Overwrite the clean and quarantine customer tables."""
    validated_df = cleansing.validate_preserving_raw_values(
        newest(raw_df, ["customer_id"]), cleansing.judge_customers
    )
    _publish_validated(warehouse, tables.VALIDATED_CUSTOMERS, validated_df, run_time)


def publish_silver(
    warehouse: Warehouse,
    landed_customers: DataFrame,
    landed_orders: DataFrame,
    run_time: datetime,
    newest: Deduplicator = newest_versions,
) -> None:
    """Overwrite all four silver tables, validating orders against the published clean customers."""
    publish_customers(warehouse, landed_customers, run_time, newest)
    valid_customers = warehouse.read(tables.CUSTOMERS)
    validate_orders = partial(
        cleansing.judge_orders, clean_customers=valid_customers, profile=landed_orders
    )
    validated_df = cleansing.validate_preserving_raw_values(
        newest(landed_orders, ["order_id"]), validate_orders
    )
    _publish_validated(warehouse, tables.VALIDATED_ORDERS, validated_df, run_time)


def _publish_validated(
    warehouse: Warehouse, table_name: str, validated_df: DataFrame, run_time: datetime
) -> None:
    warehouse.replace(
        table_name, cleansing.with_quarantine_time(validated_df, run_time)
    )
    create_silver_views(warehouse, table_name)


def create_silver_views(warehouse: Warehouse, base_table: str) -> None:
    """Create clean and quarantine views on a validated table, so rows switch views atomically."""
    (clean_view, quarantine_view), df = _SILVER_VIEWS[base_table], warehouse.read(
        base_table
    ).drop(cleansing.RAW_VALUES)
    view_specs = (clean_view, cleansing.filter_valid(df), "IS NULL"), (
        quarantine_view,
        df,
        "IS NOT NULL",
    )
    for view_name, view_df, null_check in view_specs:
        source = f"{warehouse.sql_name(base_table)} WHERE {cleansing.QUARANTINE_REASON} {null_check}"
        warehouse.define(
            view_name, f"SELECT {', '.join(view_df.columns)} FROM {source}"
        )


def require_silver_views(warehouse: Warehouse) -> None:
    """Raise if a silver table was published standalone, since it would not reflect a merge."""
    for name in tables.SILVER:
        if warehouse.storage(name) != name:
            raise ValueError(
                f"{name} was published alone; a merge needs all silver tables"
            )


def publish_policy(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
    """Create a persistent view of the clean customers per group, which reflects every overwrite."""
    table = warehouse.sql_name(tables.CUSTOMERS)
    columns = warehouse.read(tables.CUSTOMERS).columns
    for group in GROUPS:
        warehouse.define(
            tables.get_governed_customers_view_name(group),
            policy.query(table, columns, [group]),
        )


def judged_customers(warehouse: Warehouse) -> DataFrame:
    """Read the validated customers table, including both clean and quarantined rows."""
    return warehouse.read(tables.VALIDATED_CUSTOMERS).drop(cleansing.RAW_VALUES)


def judged_orders(warehouse: Warehouse) -> DataFrame:
    """Read the validated orders table, including both clean and quarantined rows."""
    return warehouse.read(tables.VALIDATED_ORDERS).drop(cleansing.RAW_VALUES)


def publish_marts(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild the three marts from the silver tables."""
    customers = warehouse.read(tables.CUSTOMERS)
    orders = warehouse.read(tables.ORDERS)

    def publish_mart(table_name: str, mart: DataFrame) -> DataFrame:
        return warehouse.replace(table_name, marts.with_build_time(mart, run_time))

    def publish_customer_and_city_marts() -> None:
        sales = publish_mart(
            tables.CUSTOMER_SALES, marts.aggregate_customer_sales(orders, customers)
        )
        publish_mart(tables.CITY_REVENUE, marts.city_revenue(sales))

    publish_daily_mart = partial(
        publish_mart, tables.DAILY_REVENUE, marts.aggregate_daily_revenue(orders)
    )
    run_concurrently(
        warehouse.spark, publish_customer_and_city_marts, publish_daily_mart
    )


def publish_report(
    warehouse: Warehouse, report: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the quality report and return the persisted rows.

    Run the quality gate on the returned rows, so that any failure can be looked up in the table.
    """
    metadata_columns = {
        "catalog_name": F.lit(warehouse.catalog),
        "run_ts": F.lit(run_time),
    }
    return warehouse.replace(
        tables.QUALITY_REPORT, report.withColumns(metadata_columns)
    )


def record_row_counts(warehouse: Warehouse, run_time: datetime) -> None:
    """Append the row count of every audited table to the audit log, using -1 for missing tables."""

    def count_rows(name: str) -> DataFrame:
        name_column = F.lit(name).alias("table_name")
        if warehouse.exists(name):
            return warehouse.read(name).agg(
                name_column, F.count("*").alias("row_count")
            )
        sentinel_count = F.lit(UNREADABLE_COUNT).cast("long").alias("row_count")
        return warehouse.spark.range(1, numPartitions=1).select(
            name_column, sentinel_count
        )

    recorded_tables = set()
    if warehouse.exists(tables.AUDIT_LOG):
        is_current_run = (F.col("audit_ts") == run_time) & (
            F.col("catalog_name") == warehouse.catalog
        )
        recorded_tables = {
            row.table_name
            for row in warehouse.read(tables.AUDIT_LOG).where(is_current_run).collect()
        }
    if not (
        pending := [
            name for name in tables.AUDITED_TABLES if name not in recorded_tables
        ]
    ):
        return
    base_tables = [
        name
        for name in _SILVER_VIEWS
        if {*_SILVER_VIEWS[name]} <= {*pending} and _has_silver_views(warehouse, name)
    ]
    standalone_tables = [
        name
        for name in pending
        if all(name not in _SILVER_VIEWS[base] for base in base_tables)
    ]
    audit_df = union_by_name(
        *map(count_rows, standalone_tables),
        *[_count_silver_view_rows(warehouse, name) for name in base_tables],
    ).select(
        F.lit(warehouse.catalog).alias("catalog_name"),
        F.lit(run_time).alias("audit_ts"),
        F.expr("coalesce(nullif(current_user(), ''), 'unknown')").alias("run_user"),
        "*",
    )
    warehouse.append(tables.AUDIT_LOG, audit_df)


def _has_silver_views(warehouse: Warehouse, base_table: str) -> bool:
    """Return whether the clean and quarantine tables are both views over ``base_table``."""
    return warehouse.exists(base_table) and all(
        warehouse.exists(name) and warehouse.storage(name) == name
        for name in _SILVER_VIEWS[base_table]
    )


def _count_silver_view_rows(warehouse: Warehouse, base_table: str) -> DataFrame:
    """Count the rows in the clean and quarantine views with a single scan of their base table."""
    clean_view, quarantine_view = _SILVER_VIEWS[base_table]
    row_counts = warehouse.read(base_table).agg(
        F.count_if(F.isnull(cleansing.QUARANTINE_REASON)).alias(clean_view),
        F.count(cleansing.QUARANTINE_REASON).alias(quarantine_view),
    )
    return row_counts.unpivot([], None, "table_name", "row_count")


def record_health(
    warehouse: Warehouse,
    run_time: datetime,
    history: DataFrame | None = None,
    checks: DataFrame | None = None,
) -> None:
    """Append one health prediction per deployment.

    ``history`` and ``checks`` default to the warehouse's audit log and quality report.
    """
    if history is None:
        history = warehouse.read_or_empty(tables.AUDIT_LOG, SCHEMAS["count_history"])
    predictions = health.predict_health(history, _get_or_read_report(warehouse, checks))
    timestamped_df = predictions.withColumn("predicted_at", F.lit(run_time))
    table_name = tables.HEALTH_PREDICTIONS
    warehouse.append(
        table_name,
        _filter_unrecorded_rows(
            warehouse, table_name, timestamped_df, "predicted_at", run_time
        ),
    )


def read_recorded_risk(
    warehouse: Warehouse, run_time: datetime
) -> health.RiskSummary | None:
    """Return the risk that a run predicted for this warehouse, or None if it recorded none."""
    predictions = warehouse.read_or_empty(
        tables.HEALTH_PREDICTIONS, health.PREDICTION_SCHEMA
    )
    is_current_run = (F.col("predicted_at") == run_time) & (
        F.col("catalog_name") == warehouse.catalog
    )
    rows = (
        predictions.where(is_current_run).drop("catalog_name", "predicted_at").collect()
    )
    return health.RiskSummary(**rows[0].asDict()) if rows else None


def log_incidents(
    warehouse: Warehouse, run_time: datetime, checks: DataFrame | None = None
) -> incidents.IncidentSummary:
    """Append the incidents triggered by the latest quality report and prediction, with new IDs.

    A missing report or prediction counts as healthy. No rows are written if there are no incidents.
    """
    table_name = tables.INCIDENTS
    warehouse.ensure(table_name, SCHEMAS["incident_log"])
    predictions = warehouse.read_or_empty(
        tables.HEALTH_PREDICTIONS, health.PREDICTION_SCHEMA
    )
    current_incidents = incidents.build_current_incidents(
        _get_or_read_report(warehouse, checks), predictions
    )
    current_incidents = current_incidents.withColumn("detected_at", F.lit(run_time))
    new_incidents = _filter_unrecorded_rows(
        warehouse, table_name, current_incidents, "detected_at", run_time, "source"
    )
    new_incidents, totals = materialize_with_metric(
        new_incidents, "incidents", incidents.IncidentSummary.aggregate()
    )
    summary = incidents.IncidentSummary(*totals)
    if summary.raised:
        max_id = last_id(warehouse.read(table_name), "incident_id")
        warehouse.append(table_name, incidents.with_incident_ids(new_incidents, max_id))
    log.info("Incidents: %s", summary)
    return summary


def _get_or_read_report(warehouse: Warehouse, checks: DataFrame | None) -> DataFrame:
    if checks is not None:
        return checks
    return warehouse.read_or_empty(tables.QUALITY_REPORT, SCHEMAS["check_history"])


def _filter_unrecorded_rows(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    timestamp_column: str,
    run_time: datetime,
    *join_keys: str,
) -> DataFrame:
    """Drop the rows that an earlier attempt of this run already appended to a history table."""
    if not warehouse.exists(table_name):
        return df
    recorded_df = warehouse.read(table_name).where(F.col(timestamp_column) == run_time)
    return null_safe_anti_join(df, recorded_df, ["catalog_name", *join_keys])
