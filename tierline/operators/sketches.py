"""Approximate aggregations whose state size is fixed regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tierline.functions.totals import sum_counts
from tierline.operators.marts import order_month, aggregate_subtotals
from tierline.scale.profile import is_hash_in, coalesce_to_cores

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of the buyers per city and month."""
    return orders.groupBy("city", order_month()).agg(
        F.count("order_id").alias("order_count"),
        F.hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at every grain, using only the ``build_buyer_sketches`` output."""
    approx_buyers = F.hll_sketch_estimate(
        F.hll_union_agg("buyers", allowDifferentLgConfigK=True)
    )
    return aggregate_subtotals(
        sketches,
        sum_counts("order_count").alias("order_count"),
        approx_buyers.alias("approx_customers"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of order amounts per city."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), int(1 / rank_error)
    )
    return orders.groupBy("city").agg(
        F.count("*").alias("order_rows"),
        F.min("amount").alias("min_amount"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("amount").alias("max_amount"),
    )


def find_heavy_hitters(rows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each column's non-null values, as strings, found in at least ``min_share`` of rows.

    A Misra-Gries pass finds a bounded set of candidates with no false negatives. A second pass
    counts only those candidates, so the long tail of rare values is never shuffled.
    """
    columns = rows.columns
    hashes = rows.select(*[F.xxhash64(name).alias(name) for name in columns])
    candidates = (
        coalesce_to_cores(hashes).freqItems(columns, support=min_share / 2).first()
    )
    candidate_values = rows.select(
        *[
            F.when(
                is_hash_in([name], frequent_hashes), F.col(name).cast("string")
            ).alias(name)
            for name, frequent_hashes in zip(columns, candidates, strict=True)
        ]
    )
    return (
        candidate_values.unpivot([], columns, "column_name", "column_value")
        .dropna()
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", rows.agg(F.count("*")).scalar())
        .where(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column from a single scan: nulls, blanks, max length and cardinality."""

    def profile_field(field: StructField) -> Column:
        value = F.col(field.name)
        is_string = isinstance(field.dataType, StringType)
        blank_count = (
            F.count_if(F.trim(value) == "") if is_string else F.lit(None).cast("long")
        )
        max_length = F.max(F.length(value)) if is_string else F.lit(None).cast("int")
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            blank_count.alias("blank_count"),
            max_length.alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = coalesce_to_cores(rows).agg(
        F.array(*map(profile_field, rows.schema)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))
