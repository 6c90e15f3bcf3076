"""Incidents for failed checks and elevated risk. Existing incidents never suppress new ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.check_history import (
    get_latest_reports,
    failed_check_count,
    failure_messages,
)
from tierline.operators.health import HIGH, MEDIUM, get_latest_predictions
from tierline.scale.ranking import number_rows, top_n_per_group

OPEN, HEALTHY = "OPEN", "HEALTHY"
QUALITY_SOURCE = "DataQuality"
RISK_SOURCE = "PredictiveMaintenance"

# Incident message templates. Titles are formatted with the failed check count or the risk score.
QUALITY_TITLE = "%d data quality check(s) failed"
RISK_TITLES = {
    HIGH: "Pipeline health risk score is %d/100",
    MEDIUM: "Pipeline health risk score elevated: %d/100",
}
RISK_DETAILS = {
    HIGH: (
        "Risk level: HIGH. Anomalies or DQ degradation detected. "
        "Review gold.pipeline_health_predictions for details."
    ),
    MEDIUM: "Risk level: MEDIUM. Monitor closely.",
}


def generate_incidents(states: DataFrame) -> DataFrame:
    """Explode each row into one row per incident triggered by ``dq_fail_count`` or ``risk_level``."""
    fail_count = F.col("dq_fail_count")
    level = F.col("risk_level")
    severity_by_source = F.create_map(
        F.lit(QUALITY_SOURCE),
        F.when(fail_count > 1, "CRITICAL").when(fail_count == 1, HIGH),
        F.lit(RISK_SOURCE),
        F.when(level.isin(HIGH, MEDIUM), level),
    )
    candidates = states.select(
        "*", F.explode(severity_by_source).alias("source", "severity")
    )
    return candidates.where(F.isnotnull("severity"))


def build_current_incidents(checks: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build incidents from each deployment's latest quality report and risk prediction."""
    reports = (
        get_latest_reports(checks)
        .groupBy("catalog_name")
        .agg(
            failed_check_count(),
            F.array_join(failure_messages(), "; ").alias("failures"),
        )
    )
    risks = get_latest_predictions(
        predictions.select("catalog_name", "predicted_at", "risk_score", "risk_level")
    ).withColumn("risk_score", F.col("risk_score").cast("int"))
    states = reports.join(risks, "catalog_name", "full").fillna(
        0, ["risk_score", "dq_fail_count"]
    )

    is_quality_incident = F.col("source") == QUALITY_SOURCE
    title = F.when(is_quality_incident, F.format_string(QUALITY_TITLE, "dq_fail_count"))
    detail = F.when(is_quality_incident, F.col("failures"))
    for level, risk_title in RISK_TITLES.items():
        title = title.when(
            F.col("severity") == level, F.format_string(risk_title, "risk_score")
        )
        detail = detail.when(F.col("severity") == level, RISK_DETAILS[level])
    return generate_incidents(states).select(
        *(
            "catalog_name",
            "severity",
            "source",
            title.alias("title"),
            detail.alias("detail"),
        ),
        *(F.lit(OPEN).alias("status"), "risk_score", "dq_fail_count"),
    )


def with_incident_ids(incidents: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential IDs after ``last_id``, with each deployment's quality incident first.

    ``incidents`` must be stored or cached.
    """
    numbered = number_rows(
        incidents,
        F.hash("catalog_name"),
        {"_number": F.lit(True)},
        ["catalog_name", "source"],
    )
    return numbered.select(
        (F.col("_number") + last_id).alias("incident_id"), *incidents.columns
    )


@dataclass(frozen=True)
class IncidentSummary:
    """Number of incidents raised by a run and the severity of the first one."""

    raised: int
    first_severity: str | None

    @staticmethod
    def aggregate() -> Column:
        """Aggregate both fields into a struct, using the same ordering as ``with_incident_ids``."""
        return F.struct(F.count("*"), F.min_by("severity", _incident_sort_key()))

    def __str__(self) -> str:
        if not self.raised:
            return HEALTHY
        return f"{self.raised} raised, the first {self.first_severity}"


def _incident_sort_key() -> Column:
    return F.struct(F.hash("catalog_name"), "catalog_name", "source")


def get_open_incidents(incidents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` open incidents per deployment, breaking ties by lowest ID."""
    newest_first = [F.desc_nulls_last("detected_at"), "incident_id"]
    output_columns = (
        "incident_id",
        "detected_at",
        "severity",
        "source",
        "title",
        "status",
    )
    open_incidents = incidents.where(F.col("status") == OPEN)
    return top_n_per_group(
        open_incidents, ["catalog_name"], newest_first, limit
    ).select("catalog_name", "position", *output_columns)
