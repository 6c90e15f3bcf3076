"""Backfills that run each streaming job over a full input table and return its output.

Use them to populate a job's tables from historical data, or to verify that it matches its batch
equivalent. The job's target tables must be empty.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_date
from tierline.functions.totals import sum_money
from tierline.operators import cleansing
from tierline.operators.history import TRACKED_COLUMNS
from tierline.operators.versions import INGESTED_AT
from tierline.plans.silver import clean_customers
from tierline.plans.stages import judged_customers
from tierline.scale.joins import union_by_name
from tierline.scale.ranking import last_id
from tierline.sources import tables
from tierline.sources.inputs import read_input, read_inputs
from tierline.sources.warehouse import Warehouse
from tierline.streaming import customers, monitoring, orders, revenue
from tierline.streaming.runner import run_backfill


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the operational orders into the bronze layer, exactly once across restarts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_backfill(spark, data_dir, "shop_orders", partial(orders.land_orders, warehouse))
    return warehouse.read(tables.BRONZE_ORDER_STREAM).drop(INGESTED_AT)


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the clean and quarantine customer tables from versions that arrive out of order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_backfill(
        spark, data_dir, "customers_raw", partial(customers.upsert_customers, warehouse)
    )
    outcome = cleansing.validation_outcome().alias("outcome")
    return judged_customers(warehouse).select(
        "customer_id", outcome, *TRACKED_COLUMNS, INGESTED_AT
    )


def stream_order_routing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate and route raw order rows, then aggregate by ingestion date and outcome."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customers_df = clean_customers(spark, data_dir, warehouse)
    job = partial(orders.route_orders, warehouse, clean_customers=customers_df)
    run_backfill(spark, data_dir, "orders_raw", job)
    routed_df = union_by_name(
        *map(warehouse.read, (tables.ROUTED_ORDERS, tables.ROUTED_ORDERS_QUARANTINE))
    )
    return routed_df.groupBy(
        utc_date(INGESTED_AT).alias("ingest_date"),
        cleansing.validation_outcome().alias("outcome"),
    ).agg(F.count("*").alias("row_count"), sum_money("amount").alias("amount"))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate revenue per day and city from order versions, retracting superseded ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customers_df = clean_customers(spark, data_dir, warehouse)
    job = partial(revenue.maintain_revenue, warehouse, clean_customers=customers_df)
    run_backfill(spark, data_dir, "orders_raw", job)
    return warehouse.read(tables.DAILY_CITY_REVENUE)


def stream_order_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Accept or reject each order request once, ignoring duplicate deliveries."""
    warehouse = warehouse or Warehouse.scratch(spark)
    users_df, customers_df = read_inputs(spark, data_dir, "app_users", "shop_customers")
    max_order_id = last_id(read_input(spark, data_dir, "shop_orders"), "order_id")
    job = partial(
        orders.accept_orders,
        warehouse,
        users=users_df,
        customers=customers_df,
        after_id=max_order_id,
    )
    run_backfill(spark, data_dir, "api_requests", job)
    outcomes_df = union_by_name(
        *map(warehouse.read, (tables.STREAMED_ORDERS, tables.REJECTED_ORDER_REQUESTS))
    )
    return outcomes_df.select(
        "request_id", "status_code", "order_id", "customer_id", "amount", "order_date"
    )


def stream_metric_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate infrastructure alerts from a stream of metric samples, including late ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_backfill(
        spark, data_dir, "metric_samples", partial(monitoring.watch_metrics, warehouse)
    )
    return warehouse.read(tables.METRIC_ALERTS)


def stream_count_anomalies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each table's row-count baseline and anomaly flag from a stream of audit records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_backfill(
        spark,
        data_dir,
        "count_history",
        partial(monitoring.watch_row_counts, warehouse),
    )
    return warehouse.read(tables.COUNT_ANOMALIES)


def stream_failed_logins(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect bursts of failed logins per username in the streaming audit trail."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_backfill(
        spark, data_dir, "action_log", partial(monitoring.watch_logins, warehouse)
    )
    return warehouse.read(tables.LOGIN_ALERTS)
