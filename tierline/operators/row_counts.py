"""Statistics over the audit history of row counts, per deployment and table."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.moments import (
    EXACT_DECIMAL_TYPE,
    Deviation,
    moment_sums,
    moment_terms,
)
from tierline.runtime import materialize
from tierline.scale.joins import join_dimension, union_by_name
from tierline.scale.profile import find_hot_keys
from tierline.scale.series import Series

TABLE_KEY = ("catalog_name", "table_name")
Z_THRESHOLD = 2.0
UNREADABLE_COUNT = -1


def row_count_anomalies(
    history: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag tables whose latest row count is a z-score outlier.

    The baseline is the table's full history, including the latest count and any -1 sentinels.
    This is a single aggregation, so it runs unchanged on a stream.
    """
    stats = history.groupBy(*TABLE_KEY).agg(
        *moment_sums(F.col("row_count")),
        F.max("audit_ts").alias("latest_ts"),
        F.max_by("row_count", "audit_ts").alias("latest_count"),
    )
    deviation = Deviation(F.col("latest_count"))
    return stats.select(
        *TABLE_KEY,
        F.col("_n").alias("run_count"),
        deviation.mean().alias("mean_count"),
        deviation.std().alias("std_count"),
        "latest_ts",
        "latest_count",
        deviation.z_score().alias("z_score"),
        deviation.exceeds(threshold).alias("is_anomaly"),
    )


def compute_anomaly_flag_changes(
    history: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return whether each audit set (1), cleared (-1) or kept (0) its table's anomaly flag.

    Each count is evaluated as of its audit time, using only the counts up to and including it.
    """
    series = Series.of(history, TABLE_KEY, "audit_ts")
    counts = history.select(*TABLE_KEY, "audit_ts", "row_count")
    anomaly_flag = Deviation(F.col("row_count")).exceeds(threshold).cast("int")
    flags = series.up_to(counts, totals=moment_terms(F.col("row_count"))).select(
        *TABLE_KEY, "audit_ts", anomaly_flag.alias("flag")
    )
    return series.before(flags, latest={"previous": F.col("flag")}).select(
        *TABLE_KEY, "audit_ts", F.expr("flag - coalesce(previous, 0)").alias("change")
    )


def detect_trend_anomalies(
    history: DataFrame,
    threshold: float = Z_THRESHOLD,
    tolerance_rows: float = 1.5,
    min_runs: int = 3,
) -> DataFrame:
    """Compare each table's latest row count with a linear regression on its earlier counts.

    Audits are numbered in time order, and unreadable counts are excluded from the fit. The latest
    count is anomalous if it differs from the prediction by more than ``threshold`` residual
    standard deviations plus ``tolerance_rows``.
    """
    series = Series.of(history, TABLE_KEY, "audit_ts")
    # Training on the lagged count holds out the latest one without another pass.
    lagged = series.before(
        history.select(*TABLE_KEY, "audit_ts", "row_count"),
        totals={"x": F.lit(1)},
        latest={"y": F.col("row_count")},
    )
    x, y = (
        F.when(F.col("y") >= 0, F.col(name).cast(EXACT_DECIMAL_TYPE)) for name in "xy"
    )
    n = F.count(y)

    def scaled_comoment(a: Column, b: Column) -> Column:
        """Return n times the sum of products of deviations; exact, or null beyond 38 digits."""
        return F.try_subtract(
            F.try_multiply(n, F.try_sum(a * b)), F.try_multiply(F.sum(a), F.sum(b))
        )

    stats = (
        lagged.groupBy(*TABLE_KEY)
        .agg(
            n.alias("training_runs"),
            F.max_by("row_count", "audit_ts").alias("latest_count"),
            (F.regr_intercept(y, x) + F.regr_slope(y, x) * F.count("*")).alias("line"),
            scaled_comoment(x, x).alias("xx"),
            scaled_comoment(x, y).alias("xy"),
            scaled_comoment(y, y).alias("yy"),
            (F.regr_syy(y, x) - F.regr_slope(y, x) * F.regr_sxy(y, x)).alias(
                "rough_residuals"
            ),
        )
        .where(F.col("training_runs") >= max(min_runs, 3))
    )
    # Prefer exact decimals: a near-perfect fit on large counts has residuals below the rounding
    # error of doubles.
    exact_numerator = F.expr(
        "double(try_subtract(try_multiply(xx, yy), try_multiply(xy, xy)))"
    )
    residual_ss = F.coalesce(
        exact_numerator / F.expr("double(xx) * training_runs"), F.abs("rough_residuals")
    )
    residual_std = F.sqrt(residual_ss / (F.col("training_runs") - 2))
    expected = F.greatest("line", F.lit(1.0))
    return stats.select(
        *TABLE_KEY,
        "training_runs",
        "latest_count",
        expected.alias("expected_count"),
        (
            F.abs(F.col("latest_count") - expected)
            > threshold * residual_std + tolerance_rows
        ).alias("is_anomaly"),
    )


def compute_clipped_baseline(
    history: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute each table's mean and standard deviation after sigma clipping to convergence.

    Unreadable counts are excluded. Histories known to be short are clipped as arrays in one
    shuffle. Long histories stay distributed and need one aggregation per iteration.
    """
    if threshold < 1:
        raise ValueError("A threshold below one deviation could remove every count")
    counts = history.where("row_count >= 0").select(*TABLE_KEY, "audit_ts", "row_count")
    hot_keys = find_hot_keys(counts, TABLE_KEY)
    is_long_history = hot_keys.matches() if hot_keys.complete else F.lit(True)
    clipped = _clip_as_arrays(counts.where(~is_long_history), threshold)
    if hot_keys:
        clipped = union_by_name(
            clipped, *_clip_iteratively(counts.where(is_long_history), threshold)
        )

    baseline = Deviation(F.col("low"))
    return clipped.select(
        *TABLE_KEY,
        "rounds",
        F.col("_n").alias("kept_runs"),
        (F.col("runs") - F.col("_n")).alias("removed_runs"),
        baseline.mean().alias("mean_count"),
        baseline.std().alias("std_count"),
        F.expr("latest NOT BETWEEN low AND high").alias("latest_removed"),
    )


def _latest_row_count() -> Column:
    return F.max_by("row_count", "audit_ts").alias("latest")


def _clip_as_arrays(counts: DataFrame, threshold: float) -> DataFrame:
    zero_moments = F.struct(
        *[(term * 0).alias(name) for name, term in moment_terms(F.lit(0)).items()]
    )

    def add_moments(acc: Column, value: Column) -> Column:
        terms = moment_terms(value)
        return F.struct(
            *[F.try_add(acc[name], terms[name]).alias(name) for name in terms]
        )

    def build_state(values: Column, previous_size: Column, rounds: Column) -> Column:
        return F.struct(
            values.alias("kept"), previous_size.alias("before"), rounds.alias("rounds")
        )

    def clip_once(state: Column, _: Column) -> Column:
        values = state["kept"]

        def remove_outliers(moments: Column) -> Column:
            return F.filter(
                values,
                lambda value: ~Deviation(value, moments.getField).exceeds(threshold),
            )

        next_state = build_state(
            F.aggregate(values, zero_moments, add_moments, remove_outliers),
            F.size(values),
            state["rounds"] + 1,
        )
        return F.when(F.size(values) == state["before"], state).otherwise(next_state)

    # Every iteration but the last removes a value, so one step per array element is enough.
    final_state = F.aggregate(
        "values", build_state(F.col("values"), F.lit(0), F.lit(-1)), clip_once
    )
    return (
        counts.repartition(*TABLE_KEY)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("runs"),
            _latest_row_count(),
            F.collect_list("row_count").alias("values"),
        )
        .select(*TABLE_KEY, "runs", "latest", F.inline(F.array(final_state)))
        .withColumns({"low": F.array_min("kept"), "high": F.array_max("kept")})
        .select("*", F.inline(F.array(F.aggregate("kept", zero_moments, add_moments))))
        .drop("kept", "before")
    )


def _clip_iteratively(counts: DataFrame, threshold: float) -> Iterator[DataFrame]:
    """Sigma-clip a histogram of the counts, yielding the tables that converge in each iteration.

    The retained values always form a range, so the state only needs its bounds and moment sums.
    """
    histogram = materialize(
        counts.groupBy(*TABLE_KEY, "row_count").agg(
            F.count("*").alias("times"), F.max("audit_ts").alias("audit_ts")
        ),
        "count-histogram",
    )
    value = F.col("row_count")
    low = F.col("low")
    high = F.col("high")
    bounds = F.min(value).alias("low"), F.max(value).alias("high")
    moments = moment_sums(value, F.col("times"))
    has_outliers = Deviation(low).exceeds(threshold) | Deviation(high).exceeds(
        threshold
    )
    is_inlier = value.between(low, high) & ~Deviation(value).exceeds(threshold)

    run_count = F.sum("times").alias("runs")
    state = histogram.groupBy(*TABLE_KEY).agg(
        run_count, _latest_row_count(), *bounds, *moments
    )
    for iteration in count():
        state = materialize(state.withColumn("is_open", has_outliers), "clipping")
        yield state.where("NOT is_open").withColumn("rounds", F.lit(iteration))
        unconverged = state.where("is_open")
        if unconverged.isEmpty():
            return
        inliers = join_dimension(histogram, unconverged, TABLE_KEY, "inner").where(
            is_inlier
        )
        state = inliers.groupBy(*TABLE_KEY, "runs", "latest").agg(*bounds, *moments)
