"""Failure and recovery drills that run on real data in scratch warehouses.

Use them to validate a new release or cluster before it runs the nightly refresh.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.functions.totals import sum_counts
from tierline.operators.quality import QualityGateError
from tierline.plans import stages
from tierline.plans.increments import DEFAULT_CUTOFF
from tierline.plans.refresh import STAGE_TABLES, RefreshFailed, run_refresh
from tierline.runtime import run_concurrently
from tierline.scale.joins import union_by_name
from tierline.sources import tables
from tierline.sources.inputs import (
    filter_created_before,
    make_file_extract,
    create_literal_df,
    read_landed,
)
from tierline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_gate_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh with the quality gate enabled and disabled, and report each stage's outcome.

    The checks run on the bronze layer so that they can fail, since cleansed rows always pass.
    """

    def run_scenario(gate_enabled: bool) -> DataFrame:
        warehouse = Warehouse.scratch(spark)
        extract = make_file_extract(spark, data_dir, "{}_raw")
        try:
            report = run_refresh(
                warehouse,
                extract,
                fail_on_critical=gate_enabled,
                checked_layer="bronze",
            )
        except RefreshFailed as exc:
            if not isinstance(exc.__cause__, QualityGateError):
                raise
            log.warning("%s", exc)
            report = exc.report

        written_dfs = [
            warehouse.read(table_name).selectExpr(f"'{stage}' AS stage", "1 AS rows")
            for stage, table_names in STAGE_TABLES.items()
            for table_name in filter(warehouse.exists, table_names)
        ]
        outcomes_df = create_literal_df(
            spark, report.outcomes.items(), "stage string, outcome string"
        )
        counts_df = (
            union_by_name(*written_dfs)
            .groupBy("stage")
            .agg(sum_counts("rows").alias("rows_written"))
        )
        return outcomes_df.join(counts_df, "stage", "left").select(
            F.lit(gate_enabled).alias("gate_on"), "*"
        )

    results = run_concurrently(
        spark, partial(run_scenario, True), partial(run_scenario, False)
    )
    return union_by_name(*results).fillna({"rows_written": 0})


def refresh_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run two nightly refreshes, pausing and resuming the second twice, and return the audit log.

    The first refresh reads only rows created before ``cutoff``. Each refresh must appear in the log
    exactly once.
    """
    warehouse = Warehouse.scratch(spark)
    extract = make_file_extract(spark, data_dir)
    run_refresh(warehouse, filter_created_before(extract, cutoff))
    run_refresh(warehouse, extract, stop_after="silver")
    run_refresh(warehouse, extract, resume=True, stop_after="audit")
    run_refresh(warehouse, extract, resume=True)
    return _read_numbered_audits(warehouse, "night")


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row counts before and after the marts exist, to show how missing tables are logged."""
    warehouse = Warehouse.scratch(spark)
    extract = make_file_extract(spark, data_dir, "{}_raw")
    run_concurrently(
        spark,
        partial(stages.land_snapshots, warehouse, extract, utc_now()),
        partial(
            stages.publish_silver, warehouse, *read_landed(spark, data_dir), utc_now()
        ),
    )
    stages.record_row_counts(warehouse, utc_now())
    stages.publish_marts(warehouse, utc_now())
    stages.record_row_counts(warehouse, utc_now())
    return _read_numbered_audits(warehouse, "audit_no")


def _read_numbered_audits(warehouse: Warehouse, number: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy("audit_ts")
    )
    audit_df = warehouse.read(tables.AUDIT_LOG)
    return audit_df.select(row_number.alias(number), "table_name", "row_count")
