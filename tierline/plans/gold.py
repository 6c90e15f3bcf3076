"""Jobs that build the gold revenue marts and their underlying order-level data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.functions.totals import sum_counts, sum_money
from tierline.operators import history, marts
from tierline.plans import stages
from tierline.scale.joins import union_by_name
from tierline.sources import tables
from tierline.sources.inputs import read_landed
from tierline.sources.warehouse import Warehouse


def load_landed_sales(spark: SparkSession, data_dir: str) -> marts.LandedSales:
    """Load the clean sales derived from the raw tables in ``data_dir``."""
    return marts.LandedSales(*read_landed(spark, data_dir))


def gold_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the silver tables and the three marts built on them, and return totals per mart."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stages.publish_silver(warehouse, *read_landed(spark, data_dir), utc_now())
    stages.publish_marts(warehouse, utc_now())

    def summarize_mart(name: str) -> DataFrame:
        revenue_col = "total_revenue" if name == tables.CUSTOMER_SALES else "revenue"
        return warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_money(revenue_col).alias("revenue"),
            sum_counts("order_count").alias("order_count"),
            F.max(revenue_col).alias("top_revenue"),
        )

    return union_by_name(*map(summarize_mart, tables.MART_TABLES))


def customer_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish revenue, order count and average order value per buying customer."""
    return _publish_mart(
        warehouse,
        tables.CUSTOMER_SALES,
        load_landed_sales(spark, data_dir).by_customer(),
    )


def city_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish revenue and order count per standardized city."""
    return _publish_mart(
        warehouse, tables.CITY_REVENUE, load_landed_sales(spark, data_dir).by_city()
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish revenue and order count per day."""
    return _publish_mart(
        warehouse, tables.DAILY_REVENUE, load_landed_sales(spark, data_dir).by_day()
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders enriched with the customer's name and city."""
    orders = load_landed_sales(spark, data_dir).orders("name", "city")
    detail_cols = "product_name", "quantity", "amount", "order_date"
    return orders.select("order_id", "customer_id", "name", "city", *detail_cols)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers by city and month, with all subtotals for drill-down."""
    return marts.build_revenue_rollup(
        load_landed_sales(spark, data_dir).by_customer_and_month()
    )


def city_revenue_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by the customer's city at order time with revenue by their current city."""
    return history.city_revenue_as_ordered(*read_landed(spark, data_dir))


def _publish_mart(
    warehouse: Warehouse | None, name: str, mart_df: DataFrame
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(mart_df.sparkSession)
    return warehouse.replace(name, marts.with_build_time(mart_df, utc_now())).drop(
        marts.BUILT_AT
    )
