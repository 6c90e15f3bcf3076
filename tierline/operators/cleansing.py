"""Cleansing: deduplicate to each record's latest version, then standardize and validate it.

A validated table has one row per record, with its quarantine reason or null. ``filter_valid`` and
``filter_rejected`` split it without losing rows. Deduplication runs before validation, so a newer
invalid version supersedes an older valid one.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions import text
from tierline.functions.rules import first_violation
from tierline.functions.totals import MONEY_TOTAL_TYPE, sum_counts, sum_money
from tierline.operators.versions import SOURCE_SYSTEM, newest_versions
from tierline.scale.joins import join_dimension, union_by_name

QUARANTINE_REASON = "_quarantine_reason"
QUARANTINED_AT = "_quarantined_at"
RAW_VALUES = "_as_landed"
VALID = "valid"
SUPERSEDED = "superseded"

_STANDARDIZED_COLUMNS = ("name", "email", "phone", "city", "product_name")


def customer_rules() -> dict[str, Column]:
    """Return the rules for standardized customers, by quarantine reason, in order of precedence."""
    return {
        "email_null": F.isnotnull("email"),
        "email_invalid_format": text.is_valid_stored_email(F.col("email")),
        "customer_id_null": F.isnotnull("customer_id"),
    }


def order_rules(buyer_is_clean: Column) -> dict[str, Column]:
    """Return the validation rules for orders, by quarantine reason, in order of precedence."""
    return {
        "amount_not_positive": F.col("amount") > 0,
        "quantity_not_positive": F.col("quantity") > 0,
        "customer_id_not_found": buyer_is_clean,
    }


def is_valid_order() -> Column:
    """Return whether an order passes every rule other than the customer foreign key check."""
    return first_violation(order_rules(buyer_is_clean=F.lit(True))).isNull()


def essentials(landed: DataFrame) -> DataFrame:
    """Drop the creation time and source system, for outputs that don't include them.

    They come last in the tie-break between versions, so leaving them out of the shuffle cannot
    change the selected version's other columns.
    """
    return landed.drop("created_at", SOURCE_SYSTEM)


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Standardize the name, email, phone and city columns."""
    return customers.withColumns(
        {
            "name": text.title_case("name"),
            "email": text.normalize_email("email"),
            "phone": text.digits_only("phone"),
            "city": text.title_case("city"),
        }
    )


def standardize_orders(orders: DataFrame) -> DataFrame:
    """Trim spaces from the product name, keeping its case."""
    return orders.withColumn("product_name", F.trim("product_name"))


def judge_customers(customers: DataFrame) -> DataFrame:
    """Standardize and validate each row. Only valid customers get a default for a missing city."""
    validated = standardize_customers(customers).withColumn(
        QUARANTINE_REASON, first_violation(customer_rules())
    )
    city = F.col("city")
    return validated.withColumn(
        "city",
        F.when(F.isnull(QUARANTINE_REASON), text.city_or_unknown(city)).otherwise(city),
    )


def judge_orders(
    orders: DataFrame, clean_customers: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Standardize and validate each row. All orders of a rejected customer are rejected too.

    ``clean_customers`` must have one row per id. ``profile`` is used to detect skewed customer ids.
    """
    customer_keys = clean_customers.select(
        "customer_id", F.lit(True).alias("_buyer_is_clean")
    )
    joined = join_dimension(
        standardize_orders(orders), customer_keys, "customer_id", profile=profile
    )
    reason = first_violation(order_rules(F.col("_buyer_is_clean")))
    return joined.select(*orders.columns, reason.alias(QUARANTINE_REASON))


def cleanse_customers(landed: DataFrame) -> DataFrame:
    """Standardize and validate the latest version of every landed customer."""
    return judge_customers(newest_versions(landed, ["customer_id"]))


def cleanse_orders(landed: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Standardize and validate the latest version of every landed order."""
    return judge_orders(
        newest_versions(landed, ["order_id"]), clean_customers, profile=landed
    )


def validate_preserving_raw_values(
    versions: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``validate``, saving the raw values that it changes for ``restore_raw_values``."""
    names = [name for name in _STANDARDIZED_COLUMNS if name in versions.columns]
    # Wrap values in arrays to distinguish a raw null ([null]) from an unchanged value (null).
    raw_values = F.struct(*[F.array(name).alias(name) for name in names])
    changed_values = [
        F.nullif(F.col(RAW_VALUES)[name], F.array(name)).alias(name) for name in names
    ]
    return validate(versions.withColumn(RAW_VALUES, raw_values)).withColumn(
        RAW_VALUES, F.struct(*changed_values)
    )


def restore_raw_values(validated: DataFrame) -> DataFrame:
    """Restore the raw values saved by ``validate_preserving_raw_values``."""
    names = validated.schema[RAW_VALUES].dataType.names
    raw_values = {
        name: F.coalesce(F.col(RAW_VALUES)[name], F.array(name))[0] for name in names
    }
    return validated.withColumns(raw_values).drop(RAW_VALUES)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid rows, without the quarantine columns."""
    return validated.where(F.isnull(QUARANTINE_REASON)).drop(
        QUARANTINE_REASON, QUARANTINED_AT
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine, each with its reason."""
    return validated.where(F.isnotnull(QUARANTINE_REASON))


def with_quarantine_time(validated: DataFrame, timestamp: datetime) -> DataFrame:
    """Add the quarantine timestamp to the rejected rows."""
    return validated.withColumn(
        QUARANTINED_AT, F.when(F.isnotnull(QUARANTINE_REASON), F.lit(timestamp))
    )


def validation_outcome() -> Column:
    """Return a validated row's quarantine reason, or ``valid``."""
    return F.coalesce(QUARANTINE_REASON, F.lit(VALID))


def summarize_outcomes(
    landed: DataFrame, validated: DataFrame, reasons: list[str]
) -> DataFrame:
    """Return row counts and amounts by outcome, with zeros for outcomes that don't occur.

    The totals reconcile with the landed table: rows removed by deduplication count as superseded.
    ``amount`` is null for tables without that column.
    """
    has_amount = "amount" in landed.columns
    amount = F.col("amount") if has_amount else F.lit(0)
    totals = F.count("*").alias("row_count"), sum_money(amount).alias("amount")
    outcome_totals = validated.groupBy(validation_outcome().alias("outcome")).agg(
        *totals
    )
    entries = union_by_name(
        landed.sparkSession.range(1).select(
            F.explode(F.lit([VALID, *reasons])).alias("outcome")
        ),
        landed.agg(F.lit(SUPERSEDED).alias("outcome"), *totals),
        outcome_totals.selectExpr(
            f"stack(2, outcome, row_count, amount, '{SUPERSEDED}', -row_count, -amount)"
            " AS (outcome, row_count, amount)"
        ),
    )
    return entries.groupBy("outcome").agg(
        sum_counts("row_count").alias("row_count"),
        (
            sum_money("amount") if has_amount else F.lit(None).cast(MONEY_TOTAL_TYPE)
        ).alias("amount"),
    )
