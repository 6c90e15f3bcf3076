"""Segments customers with orders by k-means on log-transformed, standardized sales metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.sources.inputs import create_literal_df

FEATURES = ("total_revenue", "order_count", "avg_order_value")
MODEL_SCHEMA = "segment int, feature string, mean double, std double, centre double"

_MIN_STD = 1e-12


def train(sales: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Fit feature scaling and centroids on stored or cached ``aggregate_customer_sales`` output.

    The model has one row per segment and feature. It has fewer than ``num_segments`` segments if
    there are too few distinct customers.
    """
    spark = sales.sparkSession
    stat_exprs = [
        F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name))) for name in FEATURES
    ]
    customer_count, *stats = sales.agg(F.count("*"), *stat_exprs).first()
    if not customer_count:
        return create_literal_df(spark, [], MODEL_SCHEMA)

    scaling_params = [
        (name, mean, std) for name, (mean, std) in zip(FEATURES, stats, strict=True)
    ]
    vector = array_to_vector(
        F.array(*[_log_standardize(*params) for params in scaling_params])
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(
        sales.select(vector.alias("features"))
    )
    rows = [
        (segment, *params, float(coordinate))
        for segment, centroid in enumerate(sorted(map(tuple, model.clusterCenters())))
        for params, coordinate in zip(scaling_params, centroid, strict=True)
    ]
    return create_literal_df(spark, rows, MODEL_SCHEMA)


def assign_segments(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid. Segments are numbered by ascending revenue."""
    distances: dict[int, Column] = {}
    for row in sorted(model.collect()):
        diff = _log_standardize(row.feature, row.mean, row.std) - row.centre
        distances[row.segment] = distances.get(row.segment, F.lit(0.0)) + diff * diff
    distance_array = F.array(*distances.values()).cast("array<double>")
    nearest = F.array_position(distance_array, F.array_min(distance_array)) - 1
    return sales.withColumn("segment", nearest.cast("int"))


def _log_standardize(feature: str, mean: float, std: float) -> Column:
    return (F.log1p(feature) - mean) / std if std > _MIN_STD else F.lit(0.0)
