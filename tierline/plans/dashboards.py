"""Jobs that compute the sales dashboard metrics.

When given a ``warehouse``, a job reads the small tables published by the refresh, which is the
recommended mode for live dashboards. Otherwise it computes its metrics from the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import cleansing, marts, reports
from tierline.operators.versions import newest_versions
from tierline.plans.data_quality import check_both_layers
from tierline.plans.gold import load_landed_sales
from tierline.runtime import materialize
from tierline.scale.joins import union_by_name
from tierline.sources import tables
from tierline.sources.inputs import read_inputs, read_landed
from tierline.sources.warehouse import Warehouse

_OPERATIONAL_INPUTS = "shop_customers", "shop_orders"


def top_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    size: int = 10,
) -> DataFrame:
    """Return the top customers by revenue, excluding quarantined records."""
    return reports.top_customers(_load_customer_sales(spark, data_dir, warehouse), size)


def top_customers_per_city(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    size: int = 10,
) -> DataFrame:
    """Return each city's top customers and their share of its revenue."""
    return reports.get_top_customers_per_city(
        _load_customer_sales(spark, data_dir, warehouse), size
    )


def city_ranking(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank all cities by revenue from clean orders."""
    if warehouse:
        return reports.rank_cities(warehouse.read(tables.CITY_REVENUE))
    return reports.rank_cities(
        materialize(load_landed_sales(spark, data_dir).by_city(), "cities")
    )


def revenue_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return daily revenue from clean orders, sorted by date."""
    if warehouse:
        return reports.build_revenue_trend(warehouse.read(tables.DAILY_REVENUE))
    return reports.build_revenue_trend(load_landed_sales(spark, data_dir).by_day())


def kpi_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the revenue, order and customer totals visible to each user group."""
    if warehouse:
        published_dfs = map(warehouse.read, (tables.DAILY_REVENUE, tables.CUSTOMERS))
        return reports.kpi_summary(union_by_name(*published_dfs))
    return reports.kpi_summary(load_landed_sales(spark, data_dir).per_clean_customer())


def quarantine_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the rejected records in each quarantine table."""
    if warehouse:
        return reports.quarantine_counts(*map(warehouse.read, tables.QUARANTINE_TABLES))
    customers, orders = map(cleansing.essentials, read_landed(spark, data_dir))
    latest_orders = newest_versions(orders, ["order_id"])
    return reports.compute_expected_quarantine_counts(
        cleansing.cleanse_customers(customers), latest_orders
    )


def bi_measures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute revenue, order, buyer and rejected record totals, and the quality check pass rate."""
    if warehouse:
        sales_df, report_df = map(
            warehouse.read, (tables.CUSTOMER_SALES, tables.QUALITY_REPORT)
        )
        return reports.bi_measures(
            sales_df, quarantine_counts(spark, data_dir, warehouse), report_df
        )
    raw_dfs = read_landed(spark, data_dir)
    customers, orders = _judge(*raw_dfs)
    clean_customers = cleansing.filter_valid(customers)
    clean_orders = cleansing.filter_valid(orders)
    return reports.bi_measures(
        marts.aggregate_customer_sales(clean_orders, clean_customers),
        reports.quarantine_counts(
            cleansing.filter_rejected(customers), cleansing.filter_rejected(orders)
        ),
        check_both_layers(*raw_dfs, clean_customers, clean_orders),
    )


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, top spenders and city revenue from uncleansed tables as one nested record."""
    return reports.dashboard_metrics(
        *read_inputs(spark, data_dir, *_OPERATIONAL_INPUTS)
    )


def operational_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncleansed revenue per raw city value, for lists too large for one nested record."""
    spend_df = reports.aggregate_operational_spend(
        *read_inputs(spark, data_dir, *_OPERATIONAL_INPUTS)
    )
    return reports.aggregate_operational_city_revenue(spend_df)


def _load_customer_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    if warehouse:
        return warehouse.read(tables.CUSTOMER_SALES)
    return load_landed_sales(spark, data_dir).by_customer()


def _judge(
    raw_customers: DataFrame, raw_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate customers and orders, materializing the BI measure inputs to avoid recomputation."""
    customers = cleansing.cleanse_customers(cleansing.essentials(raw_customers))
    customers = materialize(customers.drop("phone"), "judged-customers")
    valid_customers = cleansing.filter_valid(customers)
    orders = cleansing.cleanse_orders(cleansing.essentials(raw_orders), valid_customers)
    return customers, materialize(
        orders.drop("product_name", "quantity"), "judged-orders"
    )
