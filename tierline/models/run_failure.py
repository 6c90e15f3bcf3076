"""Predicts whether a deployment's next run will fail a quality check, by logistic regression.

Failures come in streaks and tend to follow quarantine growth, so the features are the recent
outcomes and how far the last audit's quarantine sizes exceeded the deployment's own baseline.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.health import build_deployment_series
from tierline.operators.quality import has_failed
from tierline.scale.joins import union_by_name
from tierline.sources import tables
from tierline.sources.inputs import create_literal_df

INTERCEPT = "intercept"
FEATURES = ("last_failed", "past_failure_rate", "customers_swell", "orders_swell")
SCORE_DECIMALS = 5

_QUARANTINE_TABLES = {
    "customers": tables.CUSTOMERS_QUARANTINE,
    "orders": tables.ORDERS_QUARANTINE,
}
# Smoothing prior: a new deployment is treated as if it had failed one run in eight.
_PRIOR_FAILURES, _PRIOR_RUNS = 1, 8


def build_run_features(history: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per run, with the ``failed`` label and features from strictly earlier rows."""
    series = build_deployment_series(history, checks)
    sizes = history.where(F.col("table_name").isin(*_QUARANTINE_TABLES.values())).where(
        "row_count >= 0"
    )
    results = checks.withColumn("failed", has_failed())
    timeline = series.points(
        union_by_name(
            sizes.select(
                "catalog_name", F.col("audit_ts").alias("at"), "table_name", "row_count"
            ),
            results.select("catalog_name", F.col("run_ts").alias("at"), "failed"),
        ),
        F.bool_or("failed").alias("failed"),
        *[
            F.max(F.when(F.col("table_name") == table, F.log1p("row_count"))).alias(
                entity
            )
            for entity, table in _QUARANTINE_TABLES.items()
        ],
    )

    failed = F.col("failed").cast("int")
    totals = {"failures": failed, "runs": failed.isNotNull().cast("int")}
    latest = {"last_failed": failed}
    for entity in _QUARANTINE_TABLES:
        totals[f"{entity}_sum"] = F.col(entity)
        totals[f"{entity}_audits"] = F.isnotnull(entity).cast("int")
        latest[f"{entity}_last"] = F.col(entity)
    runs = series.before(timeline, totals=totals, latest=latest).where(
        F.isnotnull("failed")
    )

    def quarantine_growth(entity: str) -> Column:
        """Return the latest log size minus its mean, clipped so that miscounts cannot dominate."""
        excess = F.expr(f"{entity}_last - {entity}_sum / greatest({entity}_audits, 1)")
        return F.greatest(F.least(excess, F.lit(0.5)), F.lit(-0.2)).alias(
            f"{entity}_swell"
        )

    failure_rate = (F.col("failures") + _PRIOR_FAILURES) / (F.col("runs") + _PRIOR_RUNS)
    return runs.fillna(0).select(
        *("catalog_name", F.col("at").alias("run_ts"), "failed", "last_failed"),
        failure_rate.alias("past_failure_rate"),
        *map(quarantine_growth, _QUARANTINE_TABLES),
    )


def train(runs: DataFrame) -> DataFrame:
    """Fit one ``weight`` per ``feature``, or only the intercept if either class is missing."""
    failure_count, run_count = runs.agg(F.count_if("failed"), F.count("*")).first()
    if 0 < failure_count < run_count:
        features_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(runs)
        training_df = features_df.withColumn("label", F.col("failed").cast("double"))
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(training_df)
        weights = dict(zip(FEATURES, model.coefficients, strict=True))
        weights[INTERCEPT] = model.intercept
    else:
        weights = {
            INTERCEPT: math.log((failure_count + 1) / (run_count - failure_count + 1))
        }
    # Round off floating-point noise, which depends on the order in which task results were summed.
    rounded = [(name, round(float(weight), 4)) for name, weight in weights.items()]
    return create_literal_df(
        runs.sparkSession, rounded, "feature string, weight double"
    )


def score(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add each run's ``failure_probability``."""
    weights = dict(model.collect())
    log_odds = F.lit(weights.pop(INTERCEPT))
    for feature in sorted(weights):
        log_odds += F.col(feature) * weights[feature]
    probability = F.round(1 / (1 + F.exp(-log_odds)), SCORE_DECIMALS)
    return runs.withColumn("failure_probability", probability)


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of a baseline that predicts the previous outcome.

    AUC is the fraction of correctly ranked (failed, passed) pairs, with ties counting half. It is
    computed from a histogram of the scores, whose size is bounded because scores are rounded.
    """
    histogram = (
        scored.selectExpr(
            "failed",
            "stack(2, 'model', failure_probability, 'last_outcome', double(last_failed))"
            " AS (predictor, score)",
        )
        .groupBy("predictor", "score")
        .agg(
            F.count_if("failed").alias("bad"),
            F.count_if(~F.col("failed")).alias("good"),
        )
    )
    cumulative_passed = F.sum("good").over(
        Window.partitionBy("predictor").orderBy("score")
    )
    ranked = histogram.withColumn(
        "wins", F.col("bad") * (cumulative_passed - F.col("good") / 2)
    )
    return ranked.groupBy("predictor").agg(
        F.expr("sum(bad + good)").alias("runs"),
        F.expr("try_divide(sum(wins), double(sum(bad)) * sum(good))").alias("auc"),
    )
