"""Historical and point-in-time views derived from landed record versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import city_or_unknown, title_case
from tierline.functions.times import utc_date
from tierline.functions.totals import sum_counts, sum_money
from tierline.operators.cleansing import (
    QUARANTINE_REASON,
    filter_valid,
    essentials,
    is_valid_order,
    judge_customers,
    standardize_customers,
)
from tierline.operators.versions import SOURCE_SYSTEM, INGESTED_AT, newest_versions
from tierline.scale.joins import union_by_name
from tierline.scale.series import Series

TRACKED_COLUMNS = ("name", "email", "phone", "city")


def build_customer_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of standardized customer attributes.

    A version that changes none of the tracked columns extends the previous validity period.
    """
    records = landed.where(F.isnotnull("customer_id")).withColumnRenamed(
        INGESTED_AT, "valid_from"
    )
    series = Series.of(records, ["customer_id"], "valid_from")
    attributes = F.struct(*TRACKED_COLUMNS)
    deduplicated = series.points(records, F.max(attributes).alias("version"))
    versions = standardize_customers(
        deduplicated.select("customer_id", "valid_from", "version.*")
    )
    versions = versions.withColumn("city", city_or_unknown(F.col("city")))

    with_previous = series.before(versions, latest={"previous": attributes})
    changes = with_previous.where(~attributes.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    numbered = series.up_to(changes, totals={"version_no": F.lit(1)})
    periods = series.after(numbered, earliest={"valid_to": F.col("valid_from")})
    return periods.select(
        "customer_id",
        F.col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to"
    )


def _standardize_city(city: str) -> Column:
    return city_or_unknown(title_case(city))


def city_revenue_as_ordered(
    landed_customers: DataFrame, landed_orders: DataFrame
) -> DataFrame:
    """Aggregate valid order revenue by the customer's city at order time and by their current city.

    Orders and customer versions are unioned into one timeline per customer and the city is
    forward-filled, which avoids joining each order to every version of its customer. Orders that
    predate the first version use that version, and orders with a null timestamp use the latest.
    """
    versions = landed_customers.where(F.isnotnull("customer_id")).select(
        "customer_id",
        F.col(INGESTED_AT).alias("at"),
        F.struct(*TRACKED_COLUMNS).alias("version"),
    )
    order_columns = "customer_id", F.col("created_at").alias("at"), "amount"
    orders = newest_versions(landed_orders.drop(SOURCE_SYSTEM), ["order_id"]).where(
        is_valid_order()
    )

    series = Series.of(
        union_by_name(versions, landed_orders.select(*order_columns)),
        ["customer_id"],
        "at",
    )
    timeline = series.points(
        union_by_name(versions, orders.select(*order_columns)),
        F.max("version").alias("version"),
        F.sum("amount").alias("amount"),
    )
    version_city = F.when(F.isnotnull("version"), _standardize_city("version.city"))
    spend = (
        series.up_to(timeline, latest={"city_then": version_city})
        .where(F.isnotnull("amount"))
        .groupBy("customer_id", "city_then", F.isnull("at").alias("undated"))
        .agg(sum_money("amount").alias("amount"))
    )

    earliest_version_key = F.struct((-F.unix_micros("at")).alias("age"), "version")
    first_and_last = versions.groupBy("customer_id").agg(
        F.max(F.struct("at", "version"))["version"].alias("last"),
        F.max(earliest_version_key)["version"].alias("first"),
    )
    first_city = _standardize_city("first.city").alias("first_city")
    valid_customers = filter_valid(
        judge_customers(first_and_last.select("customer_id", "last.*", first_city))
    )
    city_at_order = F.when(F.col("undated"), F.col("city")).otherwise(
        F.coalesce("city_then", "first_city")
    )
    return (
        spend.join(valid_customers, "customer_id")
        .select(
            "amount",
            F.posexplode(F.array(city_at_order, "city")).alias("is_current", "city"),
        )
        .groupBy("city")
        .agg(
            sum_money(F.expr("if(is_current = 0, amount, 0)")).alias(
                "revenue_as_ordered"
            ),
            sum_money(F.expr("if(is_current = 1, amount, 0)")).alias("revenue_current"),
        )
    )


def compute_daily_cleansing_counts(
    landed_customers: DataFrame, landed_orders: DataFrame
) -> DataFrame:
    """Compute raw, valid and quarantined row counts as of the end of each ingestion day.

    Instead of rerunning cleansing for each day, each version becomes a count delta on its ingestion
    day and the deltas are accumulated. Every window partition has at most one row per calendar day.
    """
    customers = judge_customers(_get_latest_per_day(landed_customers, "customer_id"))
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    is_valid = F.isnull(QUARANTINE_REASON).cast("int")
    customer_deltas = customers.select(
        "customer_id",
        "day",
        (F.row_number().over(customer_window) == 1).cast("int").alias("customers"),
        (is_valid - F.lag(is_valid, default=0).over(customer_window)).alias(
            "valid_customers"
        ),
    )

    # Each version increments its buyer's valid order count and decrements the previous buyer's.
    order_window = Window.partitionBy("order_id").orderBy("day")
    buyer_id = F.when(is_valid_order(), F.col("customer_id"))
    order_deltas = (
        _get_latest_per_day(landed_orders, "order_id")
        .select(
            "day",
            buyer_id.alias("buyer"),
            F.lag(buyer_id).over(order_window).alias("previous_buyer"),
            (F.row_number().over(order_window) == 1).cast("int").alias("is_new"),
        )
        .selectExpr(
            "day",
            "stack(2, buyer, 1, is_new, previous_buyer, -1, 0) AS (customer_id, sound, orders)",
        )
    )

    delta_columns = "customers", "valid_customers", "orders"
    per_customer = (
        union_by_name(customer_deltas, order_deltas)
        .groupBy("customer_id", "day")
        .agg(*[sum_counts(name).alias(name) for name in (*delta_columns, "sound")])
        .withColumn(
            "held",
            F.sum("valid_customers").over(customer_window)
            * F.sum("sound").over(customer_window),
        )
        .withColumn(
            "valid_orders",
            F.col("held") - F.lag("held", default=0).over(customer_window),
        )
    )

    count_columns = "raw_customers", "raw_orders", *delta_columns, "valid_orders"
    deltas = union_by_name(
        per_customer,
        landed_customers.select(
            utc_date(INGESTED_AT).alias("day"), F.lit(1).alias("raw_customers")
        ),
        landed_orders.select(
            utc_date(INGESTED_AT).alias("day"), F.lit(1).alias("raw_orders")
        ),
    )
    running_totals = [
        F.sum(sum_counts(name)).over(Window.orderBy("day")).alias(name)
        for name in count_columns
    ]
    counts = deltas.groupBy("day").agg(*running_totals)
    return counts.select(
        F.col("day").alias("as_of_date"),
        "raw_customers",
        "raw_orders",
        "valid_customers",
        F.expr("customers - valid_customers").alias("quarantined_customers"),
        "valid_orders",
        F.expr("orders - valid_orders").alias("quarantined_orders"),
    )


def _get_latest_per_day(landed: DataFrame, key: str) -> DataFrame:
    with_day = essentials(landed).withColumn("day", utc_date(INGESTED_AT))
    return newest_versions(with_day, [key, "day"])
