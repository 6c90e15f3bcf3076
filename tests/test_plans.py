"""Tests for the scans and shuffles in the physical plans used for large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierline.jobs import all_jobs
from tierline.scale.joins import join_dimension


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(job: str) -> str:
        df = all_jobs()[job](session, f"{data_root}/sf0.001")
        return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("recent_audit_events", 0),
        ("source_constraint_checks", 0),
        ("row_count_anomalies", 1),
        ("clipped_count_baseline", 1),
        ("row_count_trend_model", 1),
        ("check_failure_streaks", 1),
        ("order_pages", 1),
        ("incident_replay", 2),
        ("customer_snapshot_diff", 2),
        ("top_customers", 3),
        ("kpi_summary", 3),
        ("quarantine_counts", 3),
        ("enriched_orders", 3),
        ("city_revenue_as_ordered", 4),
        ("revenue_reconciliation", 5),
    ],
)
def test_hash_shuffle_count(plan_of, job, shuffles):
    assert plan_of(job).count("- Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize(
    ("job", "customer_scans", "order_scans"),
    [
        ("quality_report", 2, 2),
        ("bi_measures", 2, 2),
        ("gold_marts", 1, 1),
        ("kpi_summary", 1, 1),
        ("quarantine_counts", 1, 1),
    ],
)
def test_raw_table_scan_count_across_all_writes(
    job_runs, tables, job, customer_scans, order_scans
):
    plans = job_runs[tables, job].result()[2].partition("== Initial Plan ==")[0]
    scans = Counter(re.findall(r"FileScan.*/(\w+)_raw\.parquet", plans))
    assert scans == {"customers": customer_scans, "orders": order_scans}


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("job", ["incident_replay", "health_backfill"])
def test_chained_scans_of_hot_keys_read_each_input_once(job_runs, tables, job):
    plans = job_runs[tables, job].result()[2].partition("== Initial Plan ==")[0]
    assert Counter(re.findall(r"FileScan.*/(\w+)_history", plans)) == {
        "count": 1,
        "check": 1,
    }


def test_predicate_pushdown_and_column_pruning(plan_of):
    alerts_plan = plan_of("metric_alerts")
    assert (
        "In(metric, [Availability" in alerts_plan and "received_at" not in alerts_plan
    )
    assert "_source_system" not in plan_of("top_customers")


def test_row_numbering_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of("order_pages")


def test_live_dashboard_scans_orders_once(plan_of):
    assert len(re.findall(r"FileScan.*shop_orders", plan_of("dashboard_metrics"))) == 1


@pytest.mark.parametrize(
    "job", ["lookup_customers_by_email", "validate_order_requests"]
)
def test_request_body_is_parsed_once(plan_of, job):
    assert plan_of(job).count("from_json(") == 1


def get_shuffle_ids(rdd) -> list[int]:
    """Return the IDs of all shuffles in a JVM RDD's lineage."""
    shuffle_ids, dependencies = [], rdd.dependencies()
    for dependency in map(dependencies.apply, range(dependencies.size())):
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            shuffle_ids.append(dependency.shuffleId())
        shuffle_ids += get_shuffle_ids(dependency.rdd())
    return shuffle_ids


def test_salted_join_is_deterministic_after_shuffle_output_loss(strained_spark):
    fact_df = strained_spark.range(3000).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    dimension_df = strained_spark.range(3000).toDF("key")
    joined_rdd = (
        join_dimension(fact_df.repartition(8, "id"), dimension_df, "key", "inner")
        .select("id")
        .rdd
    )
    partitions_rdd = joined_rdd.glom().map(sorted)
    partitions_before = partitions_rdd.collect()
    assert sum(map(len, partitions_before)) == 3000

    tracker = strained_spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_ids = get_shuffle_ids(joined_rdd._jrdd.rdd())
    for shuffle_id in shuffle_ids:
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    assert len(shuffle_ids) == 3 and partitions_rdd.collect() == partitions_before
