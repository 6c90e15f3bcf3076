"""Jobs that monitor platform health across all deployments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.operators import alerts, check_history, health, incidents, row_counts
from tierline.plans import stages
from tierline.runtime import run_concurrently
from tierline.sources import tables
from tierline.sources.inputs import read_input, read_inputs, read_optional_input
from tierline.sources.warehouse import Warehouse

_HISTORY_INPUTS = "count_history", "check_history"


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tables whose latest row count is over two standard deviations from their baseline."""
    return row_counts.row_count_anomalies(read_input(spark, data_dir, "count_history"))


def clipped_count_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row count baseline per table that is robust to past spikes and failed reads."""
    return row_counts.compute_clipped_baseline(
        read_input(spark, data_dir, "count_history")
    )


def row_count_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's latest row count with its trend, so normal growth is not flagged."""
    return row_counts.detect_trend_anomalies(
        read_input(spark, data_dir, "count_history")
    )


def health_prediction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each deployment's risk, and append the scores to the prediction history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    now = utc_now()
    stages.record_health(warehouse, now, *_read_optional_histories(spark, data_dir))
    predictions_df = warehouse.read(tables.HEALTH_PREDICTIONS)
    return predictions_df.where(F.col("predicted_at") == now).drop("predicted_at")


def health_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the risk score of every past audit, using only the data available at the time."""
    return health.backfill_health(*read_inputs(spark, data_dir, *_HISTORY_INPUTS))


def incident_logging(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each deployment, log incidents for failures and risks, and return the new incidents."""
    warehouse = warehouse or Warehouse.scratch(spark)
    now = utc_now()
    counts_df, checks_df = _read_optional_histories(spark, data_dir)
    existing_incidents_df = read_optional_input(spark, data_dir, "incident_log")
    run_concurrently(
        spark,
        partial(warehouse.seed, tables.INCIDENTS, existing_incidents_df),
        partial(stages.record_health, warehouse, now, counts_df, checks_df),
    )
    stages.log_incidents(warehouse, now, checks_df)
    return (
        warehouse.read(tables.INCIDENTS)
        .where(F.col("detected_at") == now)
        .drop("detected_at")
    )


def incident_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that each past run would have raised, including stopped runs."""
    run_health_df = health.compute_run_health(
        *read_inputs(spark, data_dir, *_HISTORY_INPUTS)
    )
    return incidents.generate_incidents(run_health_df).select(
        *("catalog_name", "run_ts", "source", "severity"),
        *(F.col("risk_score").cast("int"), "dq_fail_count", "predicted_at"),
    )


def open_incidents(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the most recent open incidents for each deployment."""
    return incidents.get_open_incidents(
        read_input(spark, data_dir, "incident_log"), size
    )


def quality_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's latest quality report in dashboard order."""
    return check_history.build_quality_listing(
        read_input(spark, data_dir, "check_history")
    )


def quality_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing checks across the latest reports of all deployments."""
    checks_df = read_input(spark, data_dir, "check_history")
    return check_history.count_checks_by_status(
        check_history.get_latest_reports(checks_df)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate decision and failed checks for each recorded run."""
    return check_history.compute_gate_decisions(
        read_input(spark, data_dir, "check_history")
    )


def quality_pass_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each check's daily pass rate across all deployments."""
    return check_history.compute_daily_pass_trend(
        read_input(spark, data_dir, "check_history")
    )


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each check's streaks of consecutive failures and when it recovered."""
    return check_history.find_failure_streaks(
        read_input(spark, data_dir, "check_history")
    )


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the infrastructure alert rules over 15-minute windows that slide every 5 minutes."""
    return alerts.metric_alerts(read_input(spark, data_dir, "metric_samples"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive firing windows into episodes, one per outage."""
    return alerts.alert_episodes(read_input(spark, data_dir, "metric_samples"))


def run_alert_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the infrastructure alerts active during each run, to help diagnose failed checks."""
    checks_df = read_input(spark, data_dir, "check_history")
    return alerts.alerts_during_runs(checks_df, metric_alerts(spark, data_dir))


def _read_optional_histories(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_optional_input(spark, data_dir, name) for name in _HISTORY_INPUTS]
