"""Revenue marts. An order's amount is its total, so revenue is never multiplied by quantity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import UNKNOWN_CITY
from tierline.functions.totals import sum_counts, sum_money
from tierline.operators.cleansing import (
    filter_valid,
    cleanse_customers,
    essentials,
    is_valid_order,
    standardize_orders,
)
from tierline.operators.versions import newest_versions
from tierline.scale.joins import join_dimension, union_by_name

BUILT_AT = "_built_at"


def aggregate_customer_sales(
    orders: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Aggregate revenue, order count and average order value per customer, with name and city.

    Orders are aggregated before the join so that high-volume customers do not skew it.
    """
    totals = orders.groupBy("customer_id").agg(
        F.sum("amount").alias("total_revenue"),
        F.count("order_id").alias("order_count"),
        F.avg("amount").alias("avg_order_value"),
    )
    return totals.join(
        customers.select("customer_id", "name", "city"), "customer_id", how
    )


def city_revenue(sales_by_customer: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_customer_sales`` to revenue and order count per city."""
    return sales_by_customer.groupBy(
        F.coalesce("city", F.lit(UNKNOWN_CITY)).alias("city")
    ).agg(
        sum_money("total_revenue").alias("revenue"),
        sum_counts("order_count").alias("order_count"),
    )


def aggregate_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count per order date. Null dates are grouped into one row."""
    return orders.groupBy("order_date").agg(
        F.sum("amount").alias("revenue"), F.count("order_id").alias("order_count")
    )


def apply_deltas(mart: DataFrame, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply signed deltas to a mart's ``revenue`` and ``order_count``, grouped by ``keys``."""
    totals = sum_money("revenue").alias("revenue"), sum_counts("order_count").alias(
        "order_count"
    )
    return union_by_name(mart, deltas).groupBy(*keys).agg(*totals)


def has_orders() -> Column:
    """Whether a group has orders. Valid amounts are positive, so checking revenue is sufficient."""
    return F.col("revenue") > 0


def with_build_time(mart: DataFrame, built_at: datetime) -> DataFrame:
    """Add the build timestamp column."""
    return mart.withColumn(BUILT_AT, F.lit(built_at))


class LandedSales:
    """Sales metrics computed directly from landed versions, for use without stored silver tables.

    Results match those computed from the cleansed tables. A single join both validates an order's
    customer and fetches their attributes, and unused columns are pruned before shuffling.
    """

    def __init__(self, landed_customers: DataFrame, landed_orders: DataFrame):
        self.customers = filter_valid(cleanse_customers(essentials(landed_customers)))
        latest_orders = newest_versions(essentials(landed_orders), ["order_id"])
        self._sound_orders = standardize_orders(latest_orders.where(is_valid_order()))
        self._landed_orders = landed_orders

    def orders(self, *customer_columns: str) -> DataFrame:
        """Return valid orders enriched with the given customer columns."""
        customer_dim = self.customers.select("customer_id", *customer_columns)
        return join_dimension(
            self._sound_orders,
            customer_dim,
            "customer_id",
            "inner",
            self._landed_orders,
        )

    def by_customer(self) -> DataFrame:
        """Build the ``customer_sales`` mart."""
        return aggregate_customer_sales(self._sound_orders, self.customers, how="inner")

    def per_clean_customer(self) -> DataFrame:
        """Return each valid customer's ``city``, ``revenue`` and ``order_count``.

        Both metrics are null for customers without orders.
        """
        sales = aggregate_customer_sales(
            self._sound_orders, self.customers, how="right"
        )
        return sales.select(
            "city", F.col("total_revenue").alias("revenue"), "order_count"
        )

    def by_city(self) -> DataFrame:
        """Build the ``city_revenue`` mart."""
        return city_revenue(self.by_customer())

    def by_day(self) -> DataFrame:
        """Build the ``daily_revenue`` mart."""
        return aggregate_daily_revenue(self.orders())

    def by_customer_and_month(self) -> DataFrame:
        """Aggregate revenue and order count per customer and ``order_month``, with their city."""
        monthly_sales = self._sound_orders.groupBy("customer_id", order_month()).agg(
            F.sum("amount").alias("revenue"), F.count("order_id").alias("order_count")
        )
        return monthly_sales.join(
            self.customers.select("customer_id", "city"), "customer_id"
        )


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of the month."""
    return F.trunc("order_date", "month").alias("order_month")


def build_revenue_rollup(customer_months: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and exact distinct buyers by city and month, with all subtotals.

    Each buyer has one city, so counting them only in their first month gives the distinct count
    across months. This replaces a distinct aggregation at four grains with plain sums.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    city_months = (
        customer_months.withColumn(
            "is_first", F.row_number().over(customer_window) == 1
        )
        .groupBy("city", "order_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("buyers"),
            F.count_if("is_first").alias("new_buyers"),
        )
    )
    is_all_months = F.grouping("order_month") == 1
    return aggregate_subtotals(
        city_months,
        sum_money("revenue").alias("revenue"),
        sum_counts("order_count").alias("order_count"),
        F.when(is_all_months, sum_counts("new_buyers"))
        .otherwise(sum_counts("buyers"))
        .alias("buying_customers"),
    )


def aggregate_subtotals(city_months: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate city-month rows at each ``grain``. Empty input still yields a grand total row."""
    placeholder = city_months.sparkSession.range(1).select(F.lit(False).alias("_real"))
    grain = F.lit(["city_month", "city", "month", "total"])[F.grouping_id().cast("int")]
    cube = (
        union_by_name(city_months.withColumn("_real", F.lit(True)), placeholder)
        .cube("city", "order_month")
        .agg(grain.alias("grain"), F.bool_or("_real").alias("_real"), *aggregates)
        .where("_real OR grain = 'total'")
    )
    return cube.select("grain", *cube.drop("grain", "_real").columns)
