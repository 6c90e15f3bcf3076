"""Dashboard reports built from the marts and the live operational tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import UNKNOWN_CITY
from tierline.functions.totals import sum_counts, sum_money
from tierline.operators.cleansing import QUARANTINE_REASON, is_valid_order
from tierline.operators.governance import DEFAULT_POLICY, GROUPS, Policy
from tierline.operators.quality import compute_pass_ratio
from tierline.scale.joins import combine_summaries, union_by_name, union_with_label
from tierline.scale.ranking import rank_rows, top_n, top_n_per_group


def build_revenue_trend(daily_mart: DataFrame) -> DataFrame:
    """Number the daily mart by date, nulls first. One row per day keeps the global window small."""
    position = F.row_number().over(Window.orderBy("order_date"))
    return daily_mart.select(
        position.alias("position"), "order_date", "revenue", "order_count"
    )


def top_customers(sales: DataFrame, size: int = 10) -> DataFrame:
    """Return the top customers by revenue, breaking ties by lowest customer id."""
    top_customers = top_n(sales, [F.desc("total_revenue"), "customer_id"], size)
    return top_customers.select(
        "position", "customer_id", "name", "total_revenue", "order_count"
    )


def get_top_customers_per_city(sales: DataFrame, size: int = 10) -> DataFrame:
    """Return each city's top customers by revenue, with their share of the city total."""
    top_customers = top_n_per_group(
        sales, ["city"], [F.desc("total_revenue"), "customer_id"], size
    )
    city_totals = sales.groupBy("city").agg(
        F.sum("total_revenue").cast("double").alias("city_total")
    )
    revenue_share = (F.col("total_revenue") / F.col("city_total")).alias(
        "revenue_share"
    )
    return top_customers.join(city_totals, "city").select(
        "city", "position", "customer_id", "name", "total_revenue", revenue_share
    )


def rank_cities(city_mart: DataFrame) -> DataFrame:
    """Rank the stored city mart by revenue. City is free text, so its cardinality may be high."""
    ranked = rank_rows(city_mart, [F.desc("revenue"), "city"])
    return ranked.select(
        F.col("position").cast("int"), "city", "revenue", "order_count"
    )


def compute_revenue_measures(mart: DataFrame) -> DataFrame:
    """Return one row of total revenue and orders. The daily and city marts give the same result."""
    return mart.agg(
        sum_money("revenue").alias("total_revenue"),
        sum_counts("order_count").alias("total_orders"),
    )


def kpi_summary(
    kpi_inputs: DataFrame,
    groups: Sequence[str] = GROUPS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute KPI totals per viewer group. The row filter applies to customers, not to the marts.

    ``kpi_inputs`` holds a mart's ``revenue`` and ``order_count``, plus the non-null ``city`` of
    each clean customer, either on the same rows or on separate ones.
    """
    is_customer = F.isnotnull("city")
    group_kpis = [
        F.struct(
            F.lit(group).alias("viewer_group"),
            sum_money("revenue").alias("total_revenue"),
            sum_counts("order_count").alias("total_orders"),
            F.count_if(is_customer & policy.row_filter(F.col("city"), [group])).alias(
                "total_customers"
            ),
        )
        for group in groups
    ]
    return kpi_inputs.agg(F.array(*group_kpis).alias("seen")).select(F.inline("seen"))


def quarantine_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the failed records in the customer and order quarantine tables."""
    failed_count = F.count("*").alias("failed_records")
    return union_with_label(
        "source",
        customers_quarantine=customers.agg(failed_count),
        orders_quarantine=orders.agg(failed_count),
    )


def compute_expected_quarantine_counts(
    validated_customers: DataFrame, latest_orders: DataFrame
) -> DataFrame:
    """Compute the expected ``quarantine_counts`` in one pass, grouping orders by customer."""
    customers = validated_customers.select(
        "customer_id", F.isnull(QUARANTINE_REASON).alias("is_clean")
    )
    orders = latest_orders.select("customer_id", is_valid_order().alias("is_sound"))
    valid_order_count = F.when(F.bool_or("is_clean"), F.count_if("is_sound")).otherwise(
        0
    )
    per_customer = (
        union_by_name(customers, orders)
        .groupBy("customer_id")
        .agg(
            F.count_if(~F.col("is_clean")).alias("customers_quarantine"),
            (F.count("is_sound") - valid_order_count).alias("orders_quarantine"),
        )
    )
    totals = per_customer.agg(
        *[sum_counts(name).alias(name) for name in per_customer.columns[1:]]
    )
    return totals.unpivot([], totals.columns, "source", "failed_records")


def bi_measures(
    sales: DataFrame, quarantine_counts: DataFrame, quality_report: DataFrame
) -> DataFrame:
    """Compute the five BI measures from customer sales, quarantine counts and the quality report.

    All marts have the same totals, and ``aggregate_customer_sales`` returns one row per buyer.
    """
    return combine_summaries(
        sales.agg(
            sum_money("total_revenue").alias("total_revenue"),
            sum_counts("order_count").alias("total_orders"),
            F.count("customer_id").alias("total_customers"),
        ),
        quarantine_counts.agg(sum_counts("failed_records").alias("failed_records")),
        compute_pass_ratio(quality_report),
    )


def aggregate_operational_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate spend per buyer without cleansing, and flag whether the customer ``exists``."""
    spend = orders.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"), F.count("*").alias("order_count")
    )
    customer_lookup = customers.select(
        "customer_id", "name", "city", F.lit(True).alias("exists")
    )
    return spend.join(customer_lookup, "customer_id", "left")


def get_operational_top_customers(spend: DataFrame, size: int = 5) -> DataFrame:
    """Return the top existing customers by spend, breaking ties by lowest customer id."""
    # Filtering after the limit keeps the orders scan identical to the one used by the other
    # metrics, so Spark runs it once for all of them.
    top_customers = spend.orderBy(
        F.desc("exists"), F.desc("total_spent"), "customer_id"
    ).limit(size)
    return top_customers.where("exists").select(
        "customer_id", "name", "total_spent", "order_count"
    )


def aggregate_operational_city_revenue(spend: DataFrame) -> DataFrame:
    """Sum revenue per raw city value. Null is labelled after grouping, so it keeps its own row."""
    return _aggregate_spend_by_city(spend).where("exists").select("city", "revenue")


def dashboard_metrics(
    customers: DataFrame, orders: DataFrame, top_size: int = 5
) -> DataFrame:
    """Build the live dashboard as one nested record. Only aggregates are collected into arrays."""
    spend = aggregate_operational_spend(customers, orders)
    top_customers = get_operational_top_customers(spend, top_size)
    metrics = combine_summaries(
        _aggregate_spend_by_city(spend).agg(
            sum_money("revenue").alias("total_revenue"),
            sum_counts("order_count").alias("total_orders"),
            _collect_sorted_records(
                ["city", "revenue"], "revenue", F.col("exists")
            ).alias("revenue_by_city"),
        ),
        customers.agg(F.count("*").alias("total_customers")),
        top_customers.agg(
            _collect_sorted_records(
                top_customers.columns, "total_spent", F.lit(True)
            ).alias("top_customers")
        ),
    )
    return metrics.select(
        "total_revenue",
        "total_orders",
        "total_customers",
        "top_customers",
        "revenue_by_city",
    )


def _aggregate_spend_by_city(spend: DataFrame) -> DataFrame:
    city_totals = spend.groupBy("exists", "city").agg(
        sum_money("total_spent").alias("revenue"),
        F.sum("order_count").alias("order_count"),
    )
    return city_totals.fillna({"city": UNKNOWN_CITY})


def _collect_sorted_records(
    columns: Sequence[str], sort_column: str, condition: Column
) -> Column:
    """Collect matching rows as structs, sorted by ``sort_column`` descending, then ``columns``."""
    entry = F.struct(
        (-F.col(sort_column)).alias("rank"), F.struct(*columns).alias("row")
    )
    return F.sort_array(F.collect_list(F.when(condition, entry)))["row"]
