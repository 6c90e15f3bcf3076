"""Nightly refresh pipeline, from the operational tables to marts, quality checks and incidents."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.functions.totals import MONEY_TOTAL_TYPE, sum_counts, sum_money
from tierline.operators import quality
from tierline.operators.governance import DEFAULT_POLICY, Policy
from tierline.operators.health import RiskSummary
from tierline.operators.incidents import IncidentSummary
from tierline.operators.versions import SOURCE_SYSTEM, INGESTED_AT, newest_of_snapshot
from tierline.plans import stages
from tierline.runtime import DEFAULT_RETRY_POLICY, RetryPolicy
from tierline.scale.joins import union_by_name
from tierline.sources import tables
from tierline.sources.inputs import Extract, make_file_extract
from tierline.sources.warehouse import Warehouse

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

# Output tables of each stage, in execution order.
STAGE_TABLES = {
    "bronze": tables.BRONZE_TABLES,
    "silver": tables.SILVER,
    "gold": tables.MART_TABLES,
    "quality": (tables.QUALITY_REPORT,),
    "audit": (tables.AUDIT_LOG,),
    "health": (tables.HEALTH_PREDICTIONS,),
    "incidents": (tables.INCIDENTS,),
}
CHECKED_TABLES = {
    "bronze": {"customers": tables.BRONZE_CUSTOMERS, "orders": tables.BRONZE_ORDERS},
    "silver": {"customers": tables.CUSTOMERS, "orders": tables.ORDERS},
}

# On completion, a stage records the run timestamp in this property of one of its output tables.
_COMPLETED_RUN_PROPERTY = "tierline.completed_run"
_STAGE_MARKER_TABLES = {stage: names[0] for stage, names in STAGE_TABLES.items()}
_STAGE_MARKER_TABLES["silver"] = tables.VALIDATED_CUSTOMERS

log = logging.getLogger(__name__)


@dataclass
class RefreshReport:
    """Status of each stage in a run, with the run's risk and incident summaries."""

    run_time: datetime
    outcomes: dict[str, str] = field(
        default_factory=lambda: dict.fromkeys(STAGE_TABLES, SKIPPED)
    )
    risk: RiskSummary | None = None
    incidents: IncidentSummary | None = None


class RefreshFailed(RuntimeError):
    """Raised when a stage fails. ``report`` holds the stage statuses, and the cause is chained."""

    def __init__(self, stage: str, cause: Exception, report: RefreshReport):
        super().__init__(f"The {stage} stage failed: {cause}")
        self.report = report


def run_refresh(
    warehouse: Warehouse,
    extract: Extract,
    *,
    fail_on_critical: bool = True,
    checked_layer: str = "silver",
    resume: bool = False,
    stop_after: str | None = None,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    policy: Policy = DEFAULT_POLICY,
) -> RefreshReport:
    """Run the stages in order while holding an exclusive lock on the warehouse.

    If a stage fails, incidents are logged, the other remaining stages are skipped and
    ``RefreshFailed`` is raised. Marts are published before the quality gate, which
    ``fail_on_critical=False`` disables. The silver stage also publishes ``policy`` as one view of
    the clean customers per group.

    ``stop_after`` pauses the run after the given stage. ``resume`` continues a paused, failed or
    killed run from its first incomplete stage, or starts a new run if the last one completed.
    """
    if stop_after not in (None, *STAGE_TABLES):
        raise ValueError(f"stop_after must be one of {list(STAGE_TABLES)}")
    with warehouse.exclusive():
        for layer in tables.LAYERS:
            warehouse.ensure_layer(layer)
        resumed_run_time = _get_unfinished_run_time(warehouse) if resume else None
        report = RefreshReport(resumed_run_time or utc_now())
        checked_tables = CHECKED_TABLES[checked_layer]
        actions = _build_stage_actions(
            warehouse, extract, report, checked_tables, fail_on_critical, retry, policy
        )
        for stage, action in actions.items():
            try:
                if (
                    not resumed_run_time
                    or _get_completed_run_time(warehouse, stage) != resumed_run_time
                ):
                    log.info("Running the %s stage", stage)
                    action()
                    marker_table = _STAGE_MARKER_TABLES[stage]
                    warehouse.set_property(
                        marker_table,
                        _COMPLETED_RUN_PROPERTY,
                        report.run_time.isoformat(),
                    )
            except Exception as error:
                report.outcomes[stage] = FAILED
                if stage != "incidents":
                    actions["incidents"]()
                    report.outcomes["incidents"] = SUCCEEDED
                raise RefreshFailed(stage, error, report) from error
            report.outcomes[stage] = SUCCEEDED
            if stage == "health":
                report.risk = stages.read_recorded_risk(warehouse, report.run_time)
            if stage == stop_after:
                break
        return report


def _build_stage_actions(
    warehouse: Warehouse,
    extract: Extract,
    report: RefreshReport,
    checked_tables: Mapping[str, str],
    fail_on_critical: bool,
    retry: RetryPolicy,
    policy: Policy,
) -> dict[str, Callable[[], None]]:
    run_time = report.run_time

    def build_silver() -> None:
        bronze_dfs = map(warehouse.read, tables.BRONZE_TABLES)
        stages.publish_silver(warehouse, *bronze_dfs, run_time, newest_of_snapshot)
        stages.publish_policy(warehouse, policy)

    def check_quality() -> None:
        results = quality.run_checks(
            {entity: warehouse.read(name) for entity, name in checked_tables.items()}
        )
        quality_report = stages.publish_report(warehouse, results, run_time)
        if fail_on_critical:
            quality.enforce_gate(quality_report)

    def log_incidents() -> None:
        report.incidents = stages.log_incidents(warehouse, run_time)

    return {
        "bronze": lambda: stages.land_snapshots(warehouse, extract, run_time, retry),
        "silver": build_silver,
        "gold": lambda: stages.publish_marts(warehouse, run_time),
        "quality": check_quality,
        "audit": lambda: stages.record_row_counts(warehouse, run_time),
        "health": lambda: stages.record_health(warehouse, run_time),
        "incidents": log_incidents,
    }


def _get_completed_run_time(warehouse: Warehouse, stage: str) -> datetime | None:
    timestamp = warehouse.get_property(
        _STAGE_MARKER_TABLES[stage], _COMPLETED_RUN_PROPERTY
    )
    return datetime.fromisoformat(timestamp) if timestamp else None


def _get_unfinished_run_time(warehouse: Warehouse) -> datetime | None:
    bronze_run_time = _get_completed_run_time(warehouse, "bronze")
    return (
        None
        if bronze_run_time == _get_completed_run_time(warehouse, "incidents")
        else bronze_run_time
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fail_on_critical: bool = True,
) -> DataFrame:
    """Run the full refresh and return the row count and revenue of each output table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_refresh(
        warehouse, make_file_extract(spark, data_dir), fail_on_critical=fail_on_critical
    )

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        money_columns = {"amount", "revenue", "total_revenue"}.intersection(df.columns)
        revenue = (
            sum_money(money_columns.pop())
            if money_columns
            else F.lit(None).cast(MONEY_TOTAL_TYPE)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue"),
        )

    return union_by_name(
        *[summarize_table(name) for names in STAGE_TABLES.values() for name in names]
    )


def bronze_ingestion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest both operational tables, adding only lineage columns, and return summary stats."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stages.land_snapshots(warehouse, make_file_extract(spark, data_dir), utc_now())

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        nulls_per_row = F.expr(
            " + ".join(f"int({column} IS NULL)" for column in df.columns)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(df.columns[0]).alias("min_id"),
            F.max(df.columns[0]).alias("max_id"),
            sum_counts(nulls_per_row).alias("null_values"),
            F.count_distinct(INGESTED_AT).alias("stamp_count"),
            F.max(SOURCE_SYSTEM).alias("source_system"),
        )

    return union_by_name(*map(summarize_table, tables.BRONZE_TABLES))
