"""Forecast each city's daily revenue as its share of the company-wide trend for that weekday.

Most cities have too few orders for their own model, so trend and weekly seasonality are fitted on
all cities together. The ``city_days`` input comes from ``aggregate_by_city_day``: ``revenue`` and
``orders`` per ``city`` and non-null ``order_date``.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.totals import as_money

# Prior weight, in orders, for shrinking a city's average order value towards the company's.
PRIOR_ORDERS = 200
# Prior weight, in trading days, for shrinking the fitted trend towards the simple daily mean.
PRIOR_DAYS = 3

_RIDGE_PENALTY = 1.0
_HUBER_DELTA = 2.0
_FIT_ITERATIONS = 30


def aggregate_by_city_day(orders: DataFrame) -> DataFrame:
    """Aggregate clean orders, enriched with the customer's city, by city and order date."""
    dated_orders = orders.where(F.isnotnull("order_date"))
    return dated_orders.groupBy("city", "order_date").agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("orders")
    )


def forecast(city_days: DataFrame, start: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` for every city with an earlier order.

    Trains only on the full history before ``start``. ``baseline_revenue`` is the city's daily mean.
    """
    history = city_days.where(F.col("order_date") < start)
    offset = F.datediff("order_date", F.lit(start)).alias("offset")
    revenue = F.col("revenue").cast("double")
    daily_totals = (
        history.groupBy(offset).agg(F.sum(revenue), F.sum("orders")).collect()
    )
    company_forecast = _forecast_company_revenue(
        {day: total for day, total, _ in daily_totals}, horizon
    )
    global_avg = sum(row[1] for row in daily_totals) / max(
        sum(row[2] for row in daily_totals), 1
    )

    n_orders = F.sum("orders")
    smoothed_avg = (F.sum(revenue) + PRIOR_ORDERS * global_avg) / (
        n_orders + PRIOR_ORDERS
    )
    city_totals = history.groupBy("city").agg(
        (n_orders * smoothed_avg).alias("weight"), F.sum(revenue).alias("revenue")
    )
    share = F.try_divide("weight", city_totals.agg(F.sum("weight")).scalar())
    trading_days = history.agg(F.count_distinct("order_date")).scalar()
    shares = city_totals.select(
        "city",
        F.coalesce(share, F.lit(0.0)).alias("share"),
        (F.col("revenue") / trading_days).alias("baseline_revenue"),
    )
    return shares.select(
        "*", F.posexplode(F.lit(company_forecast)).alias("offset", "company")
    ).select(
        "city",
        F.date_add(F.lit(start), "offset").alias("order_date"),
        F.round(F.col("share") * F.col("company"), 2).alias("forecast_revenue"),
        "baseline_revenue",
    )


def _forecast_company_revenue(
    daily_totals: dict[int, float], horizon: int
) -> list[float]:
    """Forecast company revenue from offset 0, given daily totals keyed by negative day offset.

    A single regression fits an intercept and a slope, plus each weekday's deviation from both. A
    ridge penalty shrinks coefficients with little supporting data towards zero. Huber weights cap
    the influence of outlier days, such as a bulk import.
    """
    past = np.arange(min(daily_totals, default=-1), 0)
    future = np.arange(horizon)
    revenue = np.array([daily_totals.get(day, 0.0) for day in past])

    def build_design_matrix(days: np.ndarray) -> np.ndarray:
        intercepts = np.column_stack([np.ones(len(days)), np.eye(7)[days % 7]])
        return np.column_stack(
            [intercepts, intercepts * (days[:, None] - past.mean()) / 100]
        )

    features = build_design_matrix(past)
    weights = np.ones(len(past))
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (features.shape[1] - 1))
    for _ in range(_FIT_ITERATIONS):
        weighted = features.T * weights
        coefficients = np.linalg.solve(
            weighted @ features + penalty, weighted @ revenue
        )
        abs_residuals = np.abs(revenue - features @ coefficients)
        huber_threshold = (
            _HUBER_DELTA * np.average(abs_residuals, weights=weights) or 1.0
        )
        weights = huber_threshold / np.maximum(abs_residuals, huber_threshold)

    trend_weight = len(daily_totals) / (len(daily_totals) + PRIOR_DAYS)
    return (
        trend_weight * np.maximum(build_design_matrix(future) @ coefficients, 0.0)
        + (1 - trend_weight) * revenue.mean()
    ).tolist()


def with_actuals(forecasts: DataFrame, city_days: DataFrame) -> DataFrame:
    """Add ``actual_revenue`` to each forecast row, using zero for days without orders."""
    joined = forecasts.join(city_days, ["city", "order_date"], "left")
    return joined.select(
        *forecasts.columns, as_money("revenue").alias("actual_revenue")
    )


def held_out_errors(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and baseline, on daily totals and on city totals."""
    return (
        forecasts_with_actuals.groupingSets(
            [["order_date"], ["city"]], "order_date", "city"
        )
        .agg(
            F.expr("if(grouping(city) = 1, 'daily_totals', 'city_totals')").alias(
                "measured_on"
            ),
            F.expr("abs(sum(forecast_revenue - actual_revenue))").alias("forecast"),
            F.expr("abs(sum(baseline_revenue - actual_revenue))").alias("baseline"),
        )
        .groupBy("measured_on")
        .agg(
            F.sum("forecast").alias("forecast_error"),
            F.sum("baseline").alias("baseline_error"),
        )
    )
