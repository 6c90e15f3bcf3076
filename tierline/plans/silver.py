"""Silver layer jobs that build clean, quarantine and history tables from raw record versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.operators import cleansing, history
from tierline.plans import stages
from tierline.scale.joins import union_with_label
from tierline.sources import tables
from tierline.sources.inputs import read_input, read_landed
from tierline.sources.warehouse import Warehouse


def silver_cleansing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all four silver tables and reconcile row counts and amounts with the raw input."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customers, orders = read_landed(spark, data_dir)
    stages.publish_silver(warehouse, customers, orders, utc_now())
    return union_with_label(
        "entity",
        customers=cleansing.summarize_outcomes(
            customers,
            stages.judged_customers(warehouse),
            list(cleansing.customer_rules()),
        ),
        orders=cleansing.summarize_outcomes(
            orders,
            stages.judged_orders(warehouse),
            list(cleansing.order_rules(F.lit(True))),
        ),
    )


def clean_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each customer's latest version, standardized, if it has an ID and a valid email."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        tables.CUSTOMERS,
        cleansing.filter_valid(_load_validated_customers(spark, data_dir)),
    )


def quarantine_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine customers whose latest version is invalid, with one reason per row."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _publish_quarantine(
        warehouse,
        tables.CUSTOMERS_QUARANTINE,
        _load_validated_customers(spark, data_dir),
    )


def clean_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each order's latest version if it has positive values and a valid customer."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        tables.ORDERS, cleansing.filter_valid(_load_validated_orders(spark, data_dir))
    )


def quarantine_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid orders and orders from rejected customers, with one reason per row."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _publish_quarantine(
        warehouse, tables.ORDERS_QUARANTINE, _load_validated_orders(spark, data_dir)
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 customer history: one row per change, with its validity period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history_df = history.build_customer_history(
        read_input(spark, data_dir, "customers_raw")
    )
    return warehouse.replace(tables.CUSTOMER_HISTORY, history_df)


def audit_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily raw, clean and quarantined row counts from the raw input."""
    return history.compute_daily_cleansing_counts(*read_landed(spark, data_dir))


def _load_validated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.cleanse_customers(read_input(spark, data_dir, "customers_raw"))


def _load_validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = read_landed(spark, data_dir)
    valid_customers = cleansing.filter_valid(
        cleansing.cleanse_customers(cleansing.essentials(customers))
    )
    return cleansing.cleanse_orders(orders, valid_customers)


def _publish_quarantine(
    warehouse: Warehouse, name: str, validated_df: DataFrame
) -> DataFrame:
    rejected_df = cleansing.with_quarantine_time(
        cleansing.filter_rejected(validated_df), utc_now()
    )
    return warehouse.replace(name, rejected_df).drop(cleansing.QUARANTINED_AT)
