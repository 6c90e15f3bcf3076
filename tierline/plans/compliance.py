"""Jobs for PII masking, access reviews and audit log analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import cleansing, governance, trail
from tierline.operators.governance import DEFAULT_POLICY, GROUPS, Grant, Policy
from tierline.plans.silver import clean_customers
from tierline.scale.joins import union_with_label
from tierline.sources.inputs import read_input, read_inputs
from tierline.sources.warehouse import Warehouse

_DISPLAY_COLUMNS = "customer_id", "name", "email", "phone", "city"


def governed_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the clean customers unmasked and return them with each group's policy applied.

    As a side effect, registers a ``customers_for_<group>`` view per group in the session, along
    with the policy's SQL functions as they behave for an unprivileged caller.
    """
    customers_df = clean_customers(spark, data_dir, warehouse).select(*_DISPLAY_COLUMNS)
    policy.register_functions(spark)
    views = {
        group: policy.create_view(customers_df, f"customers_for_{group}", [group])
        for group in GROUPS
    }
    return union_with_label("viewer_group", **views)


def masked_quarantine(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return quarantined customers from all cities, with contact details masked for sharing."""
    raw_df = cleansing.essentials(read_input(spark, data_dir, "customers_raw"))
    quarantine_df = cleansing.filter_rejected(cleansing.cleanse_customers(raw_df))
    return policy.mask(quarantine_df).select(
        *_DISPLAY_COLUMNS, cleansing.QUARANTINE_REASON
    )


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each table access attempt as allowed or denied according to the grants."""
    attempts_df = governance.evaluate_access_attempts(
        read_input(spark, data_dir, "table_accesses")
    )
    return attempts_df.select("access_id", "username", "layer", "allowed").distinct()


def revoke_impact(
    spark: SparkSession,
    data_dir: str,
    grants: Sequence[Grant] = governance.STANDARD_GRANTS,
    revokes: Sequence[Grant] = governance.ANALYST_GOLD_ONLY_REVOKES,
) -> DataFrame:
    """Replay the access log with planned revokes to find users who would lose access they use."""
    return governance.compute_revoke_impact(
        read_input(spark, data_dir, "table_accesses"), grants, revokes
    )


def pii_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who read PII unmasked, who read it masked, and who was denied access."""
    return governance.summarize_pii_reads(read_input(spark, data_dir, "table_accesses"))


def recent_audit_events(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Return the most recent events in the service's audit log."""
    return trail.get_recent_events(read_input(spark, data_dir, "action_log"), size)


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins, failed logins and writes per user and day."""
    return trail.aggregate_daily_activity(read_input(spark, data_dir, "action_log"))


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders not logged exactly once, and audit events that reference unknown orders."""
    return trail.find_order_logging_gaps(
        *read_inputs(spark, data_dir, "action_log", "shop_orders")
    )


def writes_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged writes with no preceding login within the token lifetime."""
    return trail.find_writes_without_login(read_input(spark, data_dir, "action_log"))
