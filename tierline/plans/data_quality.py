"""Jobs that detect data quality issues and measure their revenue impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.operators import cleansing, identity, quality, reconciliation, versions
from tierline.plans import stages
from tierline.runtime import materialize
from tierline.scale.joins import union_with_label
from tierline.sources.inputs import read_input, read_landed
from tierline.sources.warehouse import Warehouse


def check_both_layers(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Run the standard checks on bronze and silver data, labelling the results by ``layer``."""
    return union_with_label(
        "layer",
        bronze=quality.run_checks({"customers": raw_customers, "orders": raw_orders}),
        silver=quality.run_checks({"customers": customers, "orders": orders}),
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fail_on_critical: bool = True,
) -> DataFrame:
    """Check both layers and save the report, then optionally raise on critical silver failures."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_dfs = read_landed(spark, data_dir)
    customers = cleansing.filter_valid(_load_validated_customers(spark, data_dir))
    customers = materialize(customers.select("customer_id", "email"), "clean-customers")
    orders = cleansing.cleanse_orders(_landed_orders(spark, data_dir), customers)
    report_df = check_both_layers(*raw_dfs, customers, cleansing.filter_valid(orders))
    published_df = stages.publish_report(warehouse, report_df, utc_now())
    if fail_on_critical:
        quality.enforce_gate(published_df.where("layer = 'silver'"))
    return published_df.select(*report_df.columns)


def source_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows against the source schema's required-column, length and sign rules."""
    customers, orders = read_landed(spark, data_dir)
    return quality.check_source_constraints({"customers": customers, "orders": orders})


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order rows with no matching raw customer."""
    customers, orders = read_landed(spark, data_dir)
    return quality.find_orphans(orders, customers, "customer_id")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables and flag those whose latest version is ambiguous."""
    customers, orders = read_landed(spark, data_dir)
    return union_with_label(
        "entity",
        customers=versions.find_duplicate_keys(customers, "customer_id"),
        orders=versions.find_duplicate_keys(orders, "order_id"),
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean customers who share an email, which the service forbids but cleansing allows."""
    return identity.find_shared_emails(
        cleansing.filter_valid(_load_validated_customers(spark, data_dir))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by a shared email or phone as merge candidates."""
    return identity.build_identity_groups(read_input(spark, data_dir, "shop_customers"))


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes in the source relative to the ingested customers."""
    raw_df = read_input(spark, data_dir, "customers_raw").where(
        F.isnotnull("customer_id")
    )
    latest_df = versions.newest_versions(
        raw_df.drop(versions.SOURCE_SYSTEM), ["customer_id"]
    )
    source_df = read_input(spark, data_dir, "shop_customers")
    return versions.compare_snapshots(latest_df, source_df, "customer_id").drop(
        "old", "new"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile operational revenue with the daily mart, breaking down each day's difference."""
    valid_customers = cleansing.filter_valid(_load_validated_customers(spark, data_dir))
    source_orders = read_input(spark, data_dir, "shop_orders")
    return reconciliation.reconcile_revenue(
        source_orders, _landed_orders(spark, data_dir), valid_customers
    )


def quarantine_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue blocked by each rejected or missing customer, to prioritize fixes."""
    orders = versions.newest_versions(_landed_orders(spark, data_dir), ["order_id"])
    return reconciliation.compute_blocked_revenue(
        orders, _load_validated_customers(spark, data_dir)
    )


def _load_validated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_input(spark, data_dir, "customers_raw")
    return cleansing.cleanse_customers(cleansing.essentials(raw_df))


def _landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.essentials(read_input(spark, data_dir, "orders_raw"))
