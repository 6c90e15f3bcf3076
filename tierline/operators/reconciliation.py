"""Revenue reconciliation between the operational tables and the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.totals import as_money, sum_money
from tierline.operators.cleansing import (
    QUARANTINE_REASON,
    VALID,
    is_valid_order,
    judge_orders,
    validation_outcome,
)
from tierline.operators.versions import INGESTED_AT, newest_versions


def reconcile_revenue(
    source_orders: DataFrame, landed_orders: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """Break down the daily difference between source and mart revenue by cause.

    Source rows are joined to the latest landed versions while those are still partitioned by order
    ID. Each side is aggregated using its own date and amount, since a correction can change both.
    """
    source = source_orders.select(
        "order_id", F.struct("order_date", "amount").alias("source")
    )
    joined = newest_versions(landed_orders, ["order_id"]).join(
        source, "order_id", "full"
    )
    # Validation results are ignored for orders that never landed. Use the order ID as their join
    # key, since a null customer ID would send them all to one task.
    join_key = F.when(F.isnull(INGESTED_AT), F.col("order_id")).otherwise(
        F.col("customer_id")
    )
    validated = judge_orders(
        joined.withColumn("customer_id", join_key), clean_customers, landed_orders
    )

    load_status = (
        F.when(F.isnull(INGESTED_AT), "not_landed")
        .when(F.isnotnull(QUARANTINE_REASON), "quarantined")
        .otherwise("landed")
    )
    source_entry = F.struct(
        "source.order_date", "source.amount", load_status.alias("book")
    )
    mart_entry = F.struct("order_date", "amount", F.lit("mart").alias("book"))
    entries = F.array(
        F.when(F.isnotnull("source"), source_entry),
        F.when(F.isnull(QUARANTINE_REASON), mart_entry),
    )

    def sum_revenue(*categories: str) -> Column:
        return sum_money(F.when(F.col("book").isin(*categories), F.col("amount")))

    return (
        validated.select(F.inline(entries))
        .where(F.isnotnull("book"))
        .groupBy("order_date")
        .agg(
            sum_revenue("not_landed", "quarantined", "landed").alias("source_revenue"),
            sum_revenue("not_landed").alias("not_landed"),
            sum_revenue("quarantined").alias("quarantined"),
            as_money(sum_revenue("mart") - sum_revenue("landed")).alias(
                "other_difference"
            ),
            sum_revenue("mart").alias("mart_revenue"),
        )
    )


def compute_blocked_revenue(
    latest_orders: DataFrame, validated_customers: DataFrame
) -> DataFrame:
    """Sum otherwise valid order revenue excluded from the marts, per quarantined or missing customer."""
    per_customer = (
        latest_orders.where(is_valid_order())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("blocked_orders"),
            F.sum("amount").alias("blocked_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    outcomes = validated_customers.select(
        "customer_id", validation_outcome().alias("verdict")
    )
    missing_reason = F.when(F.isnull("customer_id"), "no_customer_id").otherwise(
        "customer_missing"
    )
    return (
        per_customer.join(outcomes, "customer_id", "left")
        .withColumn("cause", F.coalesce("verdict", missing_reason))
        .where(F.col("cause") != VALID)
        .select(
            "customer_id",
            "cause",
            "blocked_orders",
            "blocked_revenue",
            "last_order_date",
        )
    )
