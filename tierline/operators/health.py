"""Deployment risk scoring based on row-count anomalies and failed data quality checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.check_history import (
    RUN_KEY,
    get_latest_reports,
    failed_check_count,
    pass_rate,
)
from tierline.operators.row_counts import (
    Z_THRESHOLD,
    compute_anomaly_flag_changes,
    row_count_anomalies,
)
from tierline.operators.versions import newest_versions
from tierline.scale.joins import union_by_name
from tierline.scale.series import Series

LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"

# Recommendation prefix for each risk level.
RECOMMENDATIONS = {
    LOW: "Pipeline health is normal. No action required.",
    MEDIUM: "Monitor closely. ",
    HIGH: "Immediate attention required. ",
}

PREDICTION_SCHEMA = (
    "catalog_name string, risk_score double, risk_level string, dq_pass_rate double, "
    "anomaly_count int, dq_fail_count int, recommendation string, predicted_at timestamp"
)
RISK_SCHEMA = (
    "risk_level string, risk_score double, dq_pass_rate double, anomaly_count int, "
    "dq_fail_count int, recommendation string"
)


@dataclass(frozen=True)
class RiskSummary:
    """Risk prediction for one deployment. Fields match ``RISK_SCHEMA``."""

    risk_level: str
    risk_score: float
    dq_pass_rate: float
    anomaly_count: int
    dq_fail_count: int
    recommendation: str

    def __str__(self) -> str:
        return (
            f"{self.risk_level}, score {self.risk_score:.0f}, "
            f"{self.dq_pass_rate:.1f}% of the checks passed"
        )


@dataclass(frozen=True)
class RiskScoringConfig:
    """Scoring weights for anomalies and failed checks, and thresholds for the risk levels."""

    z_threshold: float = Z_THRESHOLD
    per_anomaly: int = 30
    per_failed_check: int = 20
    ceiling: int = 100
    medium_from: int = 40
    high_from: int = 70

    def score(self, metrics: DataFrame) -> DataFrame:
        """Add ``risk_score`` and ``risk_level``. Null metrics are treated as healthy."""
        raw_score = (
            F.col("anomaly_count") * self.per_anomaly
            + F.col("dq_fail_count") * self.per_failed_check
        )
        score = F.least(raw_score, F.lit(self.ceiling)).cast("double")
        level = F.when(score >= self.high_from, HIGH).when(
            score >= self.medium_from, MEDIUM
        )
        filled = metrics.fillna(
            {"anomaly_count": 0, "dq_fail_count": 0, "dq_pass_rate": 100.0}
        )
        return filled.withColumns(
            {"risk_score": score, "risk_level": level.otherwise(LOW)}
        )


DEFAULT_RISK_SCORING = RiskScoringConfig()


def predict_health(
    history: DataFrame,
    checks: DataFrame,
    config: RiskScoringConfig = DEFAULT_RISK_SCORING,
) -> DataFrame:
    """Return the current risk score and recommendation for every deployment in either table."""
    z_score = F.expr("format_number(z_score, '0.00')")
    note = F.format_string("%s: count=%d z=%s", "table_name", "latest_count", z_score)
    notes = F.collect_list(
        F.when(F.col("is_anomaly"), F.struct("table_name", note.alias("text")))
    )
    anomalies = (
        row_count_anomalies(history, config.z_threshold)
        .groupBy("catalog_name")
        .agg(
            F.size(notes).alias("anomaly_count"),
            F.array_join(F.sort_array(notes)["text"], "; ").alias("anomalies"),
        )
    )
    reports = (
        get_latest_reports(checks)
        .groupBy("catalog_name")
        .agg(failed_check_count(), pass_rate())
    )
    return config.score(anomalies.join(reports, "catalog_name", "full")).select(
        *("catalog_name", "risk_score", "risk_level", "dq_pass_rate"),
        *("anomaly_count", "dq_fail_count", _recommendation().alias("recommendation")),
    )


def _recommendation() -> Column:
    level = F.col("risk_level")
    prefix = F.when(level == HIGH, RECOMMENDATIONS[HIGH]).otherwise(
        RECOMMENDATIONS[MEDIUM]
    )
    details = (
        F.when(
            F.col("anomaly_count") > 0, F.format_string("Anomalies: %s. ", "anomalies")
        ),
        F.when(
            F.col("dq_fail_count") > 0,
            F.format_string("%d DQ check(s) failing.", "dq_fail_count"),
        ),
    )
    return F.when(level == LOW, RECOMMENDATIONS[LOW]).otherwise(
        F.concat_ws("", prefix, *details)
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest stored prediction for each deployment."""
    return newest_versions(predictions, ["catalog_name"], stamp="predicted_at")


def build_deployment_series(history: DataFrame, checks: DataFrame) -> Series:
    """Build a per-deployment time series of audits and check runs, ordered by ``at``."""
    events = union_by_name(
        history.select("catalog_name", F.col("audit_ts").alias("at")),
        checks.select("catalog_name", F.col("run_ts").alias("at")),
    )
    return Series.of(events, ["catalog_name"], "at")


def backfill_health(
    history: DataFrame,
    checks: DataFrame,
    config: RiskScoringConfig = DEFAULT_RISK_SCORING,
) -> DataFrame:
    """Compute a point-in-time risk score for each past audit, using only data available then."""
    timeline = _build_scored_timeline(
        build_deployment_series(history, checks), history, checks, config
    )
    return timeline.where("is_audit").select(
        "catalog_name",
        F.col("at").alias("audit_ts"),
        *("anomaly_count", "dq_fail_count", "dq_pass_rate", "risk_score", "risk_level"),
    )


def compute_run_health(
    history: DataFrame,
    checks: DataFrame,
    config: RiskScoringConfig = DEFAULT_RISK_SCORING,
) -> DataFrame:
    """Return each run's failed check count and the latest score before the deployment's next run.

    A run that stopped before its audit gets an earlier score, or defaults to low risk if none exists.
    """
    series = build_deployment_series(history, checks)
    prediction = F.struct(F.col("at").alias("predicted_at"), "risk_score", "risk_level")
    timeline = series.up_to(
        _build_scored_timeline(series, history, checks, config),
        latest={"prediction": F.when(F.col("is_audit"), prediction)},
    )
    return (
        timeline.where(F.isnotnull("run_ts"))
        .groupBy(*RUN_KEY, "dq_fail_count")
        .agg(F.max("prediction").alias("prediction"))
        .select(*RUN_KEY, "dq_fail_count", "prediction.*")
        .fillna({"risk_score": 0.0, "risk_level": LOW})
    )


def _build_scored_timeline(
    series: Series, history: DataFrame, checks: DataFrame, config: RiskScoringConfig
) -> DataFrame:
    """Compute each deployment's metrics and risk score as of every audit and run.

    The anomaly count is a running sum of flag changes, so a table missing from an audit keeps its
    previous flag.
    """
    changes = compute_anomaly_flag_changes(
        history, config.z_threshold
    ).withColumnRenamed("audit_ts", "at")
    results = checks.select("catalog_name", F.col("run_ts").alias("at"), "status")
    report = F.struct(F.col("at").alias("run_ts"), failed_check_count(), pass_rate())
    events = series.points(
        union_by_name(changes.drop("table_name"), results),
        F.sum("change").alias("change"),
        F.when(F.count("status") > 0, report).alias("report"),
    )
    running_state = series.up_to(
        events,
        totals={"anomaly_count": F.col("change")},
        latest={"report": F.col("report")},
    )
    return config.score(
        running_state.select(
            "catalog_name",
            "at",
            F.isnotnull("change").alias("is_audit"),
            F.col("anomaly_count").cast("int"),
            "report.*",
        )
    )
