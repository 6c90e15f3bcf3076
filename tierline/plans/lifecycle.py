"""Multi-day jobs that run against one persistent warehouse, carrying state between runs."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.totals import sum_money
from tierline.operators import reports, writes
from tierline.operators.governance import ADMINS, ANALYSTS, GROUPS
from tierline.operators.health import RISK_SCHEMA
from tierline.operators.incidents import HEALTHY
from tierline.operators.requests import CUSTOMER_FIELDS
from tierline.plans.increments import DEFAULT_CUTOFF
from tierline.plans.refresh import run_refresh
from tierline.plans.service import apply_queue, read_seed_tables
from tierline.runtime import materialize
from tierline.scale.joins import (
    join_dimension,
    combine_summaries,
    union_by_name,
    union_with_label,
)
from tierline.sources import tables
from tierline.sources.inputs import (
    filter_created_before,
    make_file_extract,
    create_literal_df,
    read_inputs,
)
from tierline.sources.warehouse import Warehouse

QUEUE_CUTOFFS = (datetime(2025, 7, 3, tzinfo=UTC), datetime(2025, 7, 4, tzinfo=UTC))
NIGHT_CUTOFFS = tuple(datetime(2025, 6, day, tzinfo=UTC) for day in range(1, 6))


def cumulative_writes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = QUEUE_CUTOFFS,
) -> DataFrame:
    """Process the backlog queue by queue, and return each write's outcome and final customer state.

    The last queue is submitted twice to simulate a scheduler retrying after a lost response.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    backlog, users = read_inputs(spark, data_dir, "api_backlog", "app_users")
    queues = _split_backlog(backlog, cutoffs)
    seed_tables = read_seed_tables(spark, data_dir)
    for queue in (*queues, queues[-1]):
        apply_queue(warehouse, queue, users, seed_tables)

    cutoff_flags = [(F.col("received_at") >= cutoff).cast("int") for cutoff in cutoffs]
    affected_customer_id = F.when(
        writes.is_accepted(), F.coalesce("new_customer_id", "customer_id")
    )
    all_outcomes_df = warehouse.read(tables.REQUEST_OUTCOMES).withColumn(
        "customer_id", affected_customer_id
    )
    outcomes_df = (
        all_outcomes_df.join(
            backlog.select("request_id").distinct(), "request_id", "left_semi"
        )
        .join(warehouse.read(tables.LOGGED_REQUESTS), "request_id", "left")
        .select(
            "request_id",
            sum(cutoff_flags, F.lit(1)).alias("queue_no"),
            "status_code",
            "customer_id",
            F.col("new_order_id").alias("order_id"),
            F.col("event_id").alias("audit_id"),
        )
    )
    customers = warehouse.read(tables.SERVICE_CUSTOMERS)
    enriched_df = join_dimension(
        outcomes_df, customers, "customer_id", profile=all_outcomes_df
    )
    return enriched_df.select(*outcomes_df.columns, *CUSTOMER_FIELDS)


def writes_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = QUEUE_CUTOFFS,
) -> DataFrame:
    """Run a refresh after each backlog queue, and compare the published and live metrics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    backlog, users = read_inputs(spark, data_dir, "api_backlog", "app_users")
    seed_tables = read_seed_tables(spark, data_dir)
    snapshots = []
    for queue_no, queue in enumerate(_split_backlog(backlog, cutoffs), start=1):
        apply_queue(warehouse, queue, users, seed_tables)
        run_refresh(warehouse, lambda entity: warehouse.read(f"service.{entity}"))
        metrics_df = _compare_live_and_published(warehouse).select(
            F.lit(queue_no).alias("queue_no"), "*"
        )
        snapshots.append(materialize(metrics_df, "figures"))
    return union_by_name(*snapshots)


def refresh_risk_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = NIGHT_CUTOFFS,
) -> DataFrame:
    """Refresh as of each cutoff and then on all rows, and return each run's risk and incidents."""
    warehouse = warehouse or Warehouse.scratch(spark)
    runs = []
    for run_no, cutoff in enumerate((*cutoffs, None), start=1):
        report = run_refresh(
            warehouse, filter_created_before(make_file_extract(spark, data_dir), cutoff)
        )
        incident_count, severity = astuple(report.incidents)
        runs.append(
            (run_no, *astuple(report.risk), incident_count, severity or HEALTHY)
        )
    schema = (
        f"run_no int, {RISK_SCHEMA}, incidents_raised int, incident_severity string"
    )
    return create_literal_df(spark, runs, schema)


def lasting_access_policy(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run two nightly refreshes, reading every group's view from a new session after each one."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots = []
    for run_no, run_cutoff in enumerate((cutoff, None), start=1):
        run_refresh(
            warehouse,
            filter_created_before(make_file_extract(spark, data_dir), run_cutoff),
        )
        reader_session, select_list = spark.newSession(), ", ".join(
            ["customer_id", *CUSTOMER_FIELDS]
        )
        view_names = {
            group: warehouse.sql_name(tables.get_governed_customers_view_name(group))
            for group in GROUPS
        }
        view_dfs = {
            group: reader_session.sql(f"SELECT {select_list} FROM {name}")
            for group, name in view_names.items()
        }
        governed_df = union_with_label("viewer_group", **view_dfs).select(
            F.lit(run_no).alias("night"), "*"
        )
        snapshots.append(materialize(governed_df, "governed", spark))
    return union_by_name(*snapshots)


def _split_backlog(backlog: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split requests by ``received_at``: before the first cutoff, between each pair, and after."""
    bounds = [
        F.lit(True),
        *[F.col("received_at") >= cutoff for cutoff in cutoffs],
        F.lit(False),
    ]
    return [
        backlog.where(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(bounds)
    ]


def _compare_live_and_published(warehouse: Warehouse) -> DataFrame:
    def count_rows(table_name: str, alias: str) -> DataFrame:
        return warehouse.read(table_name).agg(F.count("*").alias(alias))

    return combine_summaries(
        warehouse.read(tables.SERVICE_ORDERS).agg(
            sum_money("amount").alias("live_revenue"), F.count("*").alias("live_orders")
        ),
        count_rows(tables.SERVICE_CUSTOMERS, "live_customers"),
        reports.compute_revenue_measures(warehouse.read(tables.DAILY_REVENUE)),
        count_rows(tables.get_governed_customers_view_name(ADMINS), "total_customers"),
        count_rows(
            tables.get_governed_customers_view_name(ANALYSTS), "analyst_customers"
        ),
        count_rows(tables.CUSTOMER_SALES, "buying_customers"),
        count_rows(tables.CUSTOMERS_QUARANTINE, "quarantined_customers"),
        warehouse.read(tables.ORDERS_QUARANTINE).agg(
            F.count("*").alias("quarantined_orders"),
            sum_money("amount").alias("quarantined_revenue"),
        ),
    )
