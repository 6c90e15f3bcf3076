"""Incremental changes to the silver tables and marts from newly landed versions.

A change set has one validated row per affected key, along with that key's ``previous`` row. It is
computed from the stored rows and the increment only. Stored rows retain their raw values, so they
are deduplicated against new versions with the same tie-break as a full rebuild, even when versions
arrive out of order or more than once. Marts are then updated by adding the new rows' contributions
and subtracting those of the previous rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.totals import sum_counts, sum_money
from tierline.operators import cleansing, marts
from tierline.operators.cleansing import QUARANTINED_AT, QUARANTINE_REASON, VALID
from tierline.operators.versions import compare_snapshots, version_sort_key
from tierline.runtime import materialize
from tierline.scale.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    join_dimension,
    union_by_name,
)

ABSENT = "absent"


def customer_changes(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Compute the change set for the validated customers in ``stored``."""
    existing = null_safe_semi_join(
        stored, increment.select("customer_id").distinct(), ["customer_id"]
    )
    return _resolve_latest_versions(
        existing, increment, "customer_id", cleansing.judge_customers
    )


def order_changes(
    stored: DataFrame,
    increment: DataFrame,
    clean_customers: DataFrame,
    changed_customers: DataFrame,
) -> DataFrame:
    """Compute the change set for orders in the increment or whose customer's validity changed.

    The order with a null ID is always included, because it counts toward averages but not toward
    the marts' order counts. ``clean_customers`` is the state before ``changed_customers`` is applied.
    """
    existing = materialize(
        _find_affected_orders(stored, increment, changed_customers), "rivals"
    )
    updated_customers = _apply_customer_changes(clean_customers, changed_customers)
    key_profile = union_by_name(
        existing.select("customer_id"), increment.select("customer_id")
    )
    return _resolve_latest_versions(
        existing,
        increment,
        "order_id",
        lambda df: cleansing.judge_orders(df, updated_customers, key_profile),
    )


def customer_sales_changes(
    mart: DataFrame,
    clean_customers: DataFrame,
    changed_customers: DataFrame,
    changed_orders: DataFrame,
) -> DataFrame:
    """Compute customer mart changes from both change sets, in ``compare_snapshots`` format."""
    deltas = _compute_order_deltas(changed_orders)
    all_changes = union_by_name(deltas, changed_customers.where("differs"))
    affected_ids = all_changes.select("customer_id").dropna().distinct()
    before = mart.join(affected_ids, "customer_id", "left_semi")
    total_orders = F.sum("order_count") + F.count_if("adds_order_without_id")
    totals = (
        union_by_name(before.withColumnRenamed("total_revenue", "revenue"), deltas)
        .groupBy("customer_id")
        .agg(
            sum_money("revenue").alias("total_revenue"),
            sum_counts("order_count").alias("order_count"),
            F.try_divide(sum_money("revenue"), total_orders)
            .cast(mart.schema["avg_order_value"].dataType)
            .alias("avg_order_value"),
        )
        .where("total_revenue > 0")
    )
    affected_customers = clean_customers.join(affected_ids, "customer_id", "left_semi")
    attributes = _apply_customer_changes(affected_customers, changed_customers).select(
        "customer_id", "name", "city"
    )
    return compare_snapshots(
        before, totals.join(attributes, "customer_id", "left"), "customer_id"
    )


def city_revenue_changes(mart: DataFrame, changed_sales: DataFrame) -> DataFrame:
    """Compute city mart changes from the customer mart changes."""
    retractions = changed_sales.where(F.isnotnull("old")).selectExpr(
        "old.city",
        "-old.total_revenue AS total_revenue",
        "-old.order_count AS order_count",
    )
    additions = changed_sales.where(F.isnotnull("new")).select("new.*")
    return _compute_mart_changes(
        mart, marts.city_revenue(union_by_name(retractions, additions)), "city"
    )


def daily_revenue_changes(mart: DataFrame, changed_orders: DataFrame) -> DataFrame:
    """Compute daily mart changes from the order change set."""
    return _compute_mart_changes(
        mart, _compute_order_deltas(changed_orders), "order_date"
    )


def _find_affected_orders(
    stored: DataFrame, increment: DataFrame, changed_customers: DataFrame
) -> DataFrame:
    """Find the stored orders that belong in the change set, in a single scan."""
    was_valid = F.col("previous_outcome") == VALID
    is_valid = F.isnull(QUARANTINE_REASON)
    validity_changes = changed_customers.where(was_valid != is_valid).select(
        "customer_id"
    )
    incoming_ids = increment.select("order_id").distinct()
    flagged = join_dimension(
        stored, validity_changes.withColumn("_turned", F.lit(True)), "customer_id"
    )
    flagged = flagged.join(
        incoming_ids.withColumn("_landed", F.lit(True)), "order_id", "left"
    )
    needs_revalidation = F.col("_turned") & cleansing.is_valid_order()
    is_affected = F.col("_landed") | needs_revalidation | F.isnull("order_id")
    return flagged.where(is_affected).select(*stored.columns)


def _resolve_latest_versions(
    existing: DataFrame,
    increment: DataFrame,
    key: str,
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate the latest stored or incoming version per key and flag changes in ``differs``."""
    value_columns = [
        column for column in existing.columns if column not in (key, QUARANTINED_AT)
    ]
    raw = cleansing.restore_raw_values(existing).drop(QUARANTINE_REASON, QUARANTINED_AT)
    with_previous = cleansing.restore_raw_values(
        existing.withColumn("previous", F.struct(*value_columns))
    )
    latest = (
        union_by_name(with_previous, increment.select(*raw.columns))
        .groupBy(key)
        .agg(
            F.max(version_sort_key(raw, [key])).alias("winner"),
            F.max("previous").alias("previous"),
            F.bool_or(F.isnull("previous")).alias("in_increment"),
        )
        .select(key, "winner.*", "previous", "in_increment")
    )
    previous_outcome = F.coalesce(f"previous.{QUARANTINE_REASON}", F.lit(VALID))
    return cleansing.validate_preserving_raw_values(latest, validate).withColumns(
        {
            "previous_outcome": F.when(F.isnull("previous"), ABSENT).otherwise(
                previous_outcome
            ),
            "differs": ~F.col("previous").eqNullSafe(F.struct(*value_columns)),
        }
    )


def _apply_customer_changes(
    clean_customers: DataFrame, changed_customers: DataFrame
) -> DataFrame:
    """Return the valid customers after applying the change set."""
    changed = changed_customers.where("differs")
    unchanged = null_safe_anti_join(clean_customers, changed, ["customer_id"])
    return unchanged.unionByName(
        cleansing.filter_valid(changed).select(*unchanged.columns)
    )


def _compute_order_deltas(changed_orders: DataFrame) -> DataFrame:
    """Compute mart deltas: positive for valid new rows and negative for valid previous rows.

    Unchanged orders net to zero and are skipped, except for the order with a null ID.
    """

    def build_delta(is_valid: Column, prefix: str, sign: int) -> Column:
        return F.struct(
            is_valid.alias("is_clean"),
            f"{prefix}customer_id",
            f"{prefix}order_date",
            (sign * F.col(f"{prefix}amount")).alias("revenue"),
            (sign * F.isnotnull("order_id").cast("bigint")).alias("order_count"),
            (F.isnull("order_id") & F.lit(sign > 0)).alias("adds_order_without_id"),
        )

    was_valid = F.col("previous_outcome") == VALID
    deltas = F.array(
        build_delta(F.isnull(QUARANTINE_REASON), "", 1),
        build_delta(was_valid, "previous.", -1),
    )
    relevant_orders = changed_orders.where("differs OR order_id IS NULL")
    return relevant_orders.select(F.inline(deltas)).where("is_clean").drop("is_clean")


def _compute_mart_changes(mart: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    before = null_safe_semi_join(mart, deltas.select(key).distinct(), [key])
    after = marts.apply_deltas(before, deltas, [key]).where(marts.has_orders())
    return compare_snapshots(before, after, key, nullable_key=True)
