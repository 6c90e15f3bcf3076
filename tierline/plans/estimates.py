"""Jobs for approximate aggregation, forecasting, customer segmentation and failure prediction."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierline.models import forecast, run_failure, segments
from tierline.operators import cleansing, sketches
from tierline.operators.versions import split_at_cutoff
from tierline.plans.gold import load_landed_sales
from tierline.runtime import materialize
from tierline.scale.joins import union_with_label
from tierline.sources import tables
from tierline.sources.inputs import read_input, read_inputs, read_landed
from tierline.sources.warehouse import Warehouse

DEFAULT_FORECAST_START = date(2025, 6, 1)
DEFAULT_TRAINING_END = datetime(2025, 6, 21, tzinfo=UTC)


def approx_buying_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a distinct-buyer sketch per city and month, and estimate all subtotals from them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches_df = sketches.build_buyer_sketches(
        load_landed_sales(spark, data_dir).orders("city")
    )
    return sketches.estimate_buyers(
        warehouse.replace(tables.BUYER_SKETCHES, sketches_df)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per city."""
    return sketches.estimate_order_value_quantiles(
        load_landed_sales(spark, data_dir).orders("city")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent customers and products in the raw orders."""
    orders = cleansing.standardize_orders(read_input(spark, data_dir, "orders_raw"))
    return sketches.find_heavy_hitters(
        orders.select("customer_id", "product_name"), min_share
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null count, blank count, maximum length and distinct count."""
    customer_profile, order_profile = map(
        sketches.column_profile, read_landed(spark, data_dir)
    )
    return union_with_label(
        "table_name", customers_raw=customer_profile, orders_raw=order_profile
    )


def city_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = DEFAULT_FORECAST_START,
    horizon: int = 30,
) -> DataFrame:
    """Forecast daily revenue per city, and save the holdout errors of it and a mean baseline."""
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_df = materialize(
        forecast.aggregate_by_city_day(
            load_landed_sales(spark, data_dir).orders("city")
        ),
        "days",
    )
    forecast_df = forecast.with_actuals(
        forecast.forecast(daily_df, start, horizon), daily_df
    )
    published_df = warehouse.replace(tables.REVENUE_FORECAST, forecast_df)
    warehouse.replace(tables.FORECAST_QUALITY, forecast.held_out_errors(published_df))
    return published_df.select(
        "city", "order_date", "actual_revenue", "forecast_revenue"
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    count: int = 5,
) -> DataFrame:
    """Cluster buying customers, and save the scaling and centroids for assigning new customers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales_df = materialize(
        load_landed_sales(spark, data_dir).by_customer().drop("name", "city"), "sales"
    )
    model = warehouse.replace(tables.SEGMENT_MODEL, segments.train(sales_df, count))
    return segments.assign_segments(sales_df, model).drop("avg_order_value")


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train a check failure classifier, score the holdout runs, and save the model and ROC AUC."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history_dfs = read_inputs(spark, data_dir, "count_history", "check_history")
    features_df = materialize(
        run_failure.build_run_features(*history_dfs), "run-features"
    )
    train_df, holdout_df = split_at_cutoff(features_df, training_end, stamp="run_ts")
    model = warehouse.replace(tables.FAILURE_MODEL, run_failure.train(train_df))
    scored_df = run_failure.score(holdout_df, model)
    warehouse.replace(
        tables.FAILURE_MODEL_QUALITY, run_failure.compute_roc_auc(scored_df)
    )
    return scored_df.select("catalog_name", "run_ts", "failed", "failure_probability")
