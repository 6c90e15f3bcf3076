"""Tests for failure handling and recovery in the nightly refresh."""

from collections import Counter

import pytest

from tests.rows import make_audit_rows, customer, order
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    count_file_scans,
    table,
    values,
)
from tierline.operators.quality import QualityGateError
from tierline.operators.versions import newest_of_snapshot, newest_versions
from tierline.plans import stages
from tierline.plans.refresh import (
    FAILED,
    SKIPPED,
    SUCCEEDED,
    RefreshFailed,
    run_refresh,
)
from tierline.runtime import RetryPolicy
from tierline.sources import tables
from tierline.sources.warehouse import WarehouseLockedError

NO_WAIT_RETRY = RetryPolicy(wait_seconds=0)


@pytest.fixture
def extract(spark):
    source_rows = {
        "customers": [customer(1), customer(2, email=None)],
        "orders": [order(1, 1), order(2, 9)],
    }
    return lambda entity: table(spark, f"shop_{entity}", source_rows[entity])


def unreachable(entity):
    raise ConnectionError(entity)


def test_refresh_skips_shuffle_when_keys_are_unique(warehouse, extract, monkeypatch):
    plans, original_replace = {}, warehouse.replace

    def recording_replace(name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_replace(name, df)

    monkeypatch.setattr(warehouse, "replace", recording_replace)
    run_refresh(warehouse, extract, stop_after="silver")
    assert (
        "hashpartitioning"
        not in plans[tables.VALIDATED_CUSTOMERS] + plans[tables.VALIDATED_ORDERS]
    )
    assert values(warehouse.read(tables.ORDERS), "order_id") == [1]


@pytest.mark.parametrize(
    ("repeated", "key_type"),
    [
        ([None, -1, 63, 2**63 - 1], "bigint"),
        ([None, 5], "string"),
        (range(0, 70_000, 64), "int"),
    ],
)
def test_snapshot_deduplication_keeps_latest_version_per_key(spark, repeated, key_type):
    initial_rows = [order(key, 1) for key in {*range(-200, 200), *repeated}]
    df = table(
        spark,
        "orders_raw",
        [*initial_rows, *[order(key, 2, day=1) for key in repeated]],
    )
    df = df.withColumn("order_id", df.order_id.cast(key_type))
    assert_same_rows(
        newest_of_snapshot(df, ["order_id"]), newest_versions(df, ["order_id"])
    )


def get_silver_audit_counts(warehouse) -> list[int]:
    stages.record_row_counts(warehouse, at(1))
    counts = collect_by_key(warehouse.read(tables.AUDIT_LOG), "table_name", "row_count")
    assert counts.keys() == {*tables.AUDITED_TABLES}
    return [counts[name] for name in tables.SILVER]


def test_audit_counts_valid_and_quarantined_rows_in_one_scan(
    spark, warehouse, written_plans
):
    customers = [customer(1), customer(1), customer(2, email=None), customer(None)]
    landed = table(spark, "customers_raw", customers), table(spark, "orders_raw", [])
    stages.publish_silver(warehouse, *landed, at(1))
    written_plans.clear()
    assert get_silver_audit_counts(warehouse) == [1, 2, 0, 0]
    assert count_file_scans("judged_customers", written_plans) == 1
    assert count_file_scans("judged_orders", written_plans) == 1


def test_audit_handles_missing_and_standalone_silver_tables(spark, warehouse, extract):
    run_refresh(warehouse, extract, stop_after="silver")
    warehouse.replace(tables.CUSTOMERS, spark.range(5))
    spark.sql(f"DROP VIEW {warehouse.sql_name(tables.ORDERS_QUARANTINE)}")
    assert get_silver_audit_counts(warehouse) == [5, 1, 1, -1]


def test_partial_audit_appends_only_missing_counts(spark, warehouse, extract):
    run_refresh(warehouse, extract, stop_after="silver")
    (existing_row,) = make_audit_rows([7], tables.ORDERS, warehouse.catalog)
    warehouse.append(
        tables.AUDIT_LOG,
        table(spark, "count_history", [existing_row | {"audit_ts": at(1)}]),
    )
    assert get_silver_audit_counts(warehouse) == [1, 1, 7, 1]


def test_failed_quality_gate_logs_incidents_without_duplicates_on_resume(
    warehouse, extract
):
    with pytest.raises(
        RefreshFailed, match="email_not_null, order_customer_exists"
    ) as exc_info:
        run_refresh(warehouse, extract, checked_layer="bronze")
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    outcomes = list(exc_info.value.report.outcomes.values())
    assert outcomes == [SUCCEEDED] * 3 + [FAILED, SKIPPED, SKIPPED, SUCCEEDED]
    assert str(exc_info.value.report.incidents) == "1 raised, the first CRITICAL"
    assert warehouse.read(tables.QUALITY_REPORT).count() == 4
    assert warehouse.exists(tables.DAILY_REVENUE) and not warehouse.exists(
        tables.AUDIT_LOG
    )

    run_refresh(
        warehouse,
        unreachable,
        checked_layer="bronze",
        fail_on_critical=False,
        resume=True,
    )
    assert collect_by_key(
        warehouse.read(tables.INCIDENTS), "incident_id", "source", "severity"
    ) == {
        1: ("DataQuality", "CRITICAL"),
        2: ("PredictiveMaintenance", "MEDIUM"),
    }


def test_flaky_source_is_retried_and_unreachable_source_causes_no_data_loss(
    warehouse, extract
):
    attempts = Counter()

    def flaky_extract(entity):
        attempts[entity] += 1
        return (extract if attempts[entity] == 3 else unreachable)(entity)

    run_refresh(warehouse, flaky_extract, retry=NO_WAIT_RETRY, stop_after="bronze")
    with pytest.raises(RefreshFailed, match="bronze") as exc_info:
        run_refresh(warehouse, unreachable, retry=NO_WAIT_RETRY)
    assert str(exc_info.value.report.incidents) == "HEALTHY"
    assert values(warehouse.read(tables.BRONZE_ORDERS), "order_id") == [1, 2]


def test_crash_after_append_records_history_exactly_once(
    warehouse, extract, monkeypatch
):
    original_set_property = warehouse.set_property
    tables_to_fail = {tables.AUDIT_LOG, tables.HEALTH_PREDICTIONS}

    def crash_once_before_set_property(name, key, value):
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise SystemExit
        original_set_property(name, key, value)

    monkeypatch.setattr(warehouse, "set_property", crash_once_before_set_property)
    for _ in range(2):
        with pytest.raises(SystemExit):
            run_refresh(warehouse, extract, resume=True)
    completed_run = run_refresh(
        warehouse, unreachable, resume=True, retry=NO_WAIT_RETRY
    )

    audit_df = warehouse.read(tables.AUDIT_LOG)
    assert values(audit_df, "audit_ts") == [completed_run.run_time] * 9
    assert all(values(audit_df, "run_user"))
    assert values(warehouse.read(tables.HEALTH_PREDICTIONS), "risk_level") == ["LOW"]
    quarantine_df = warehouse.read(tables.ORDERS_QUARANTINE)
    assert values(quarantine_df, "_quarantined_at") == [completed_run.run_time]
    assert values(warehouse.read(tables.CITY_REVENUE), "_built_at") == [
        completed_run.run_time
    ]

    next_run = run_refresh(warehouse, extract, resume=True, stop_after="bronze")
    assert next_run.run_time > completed_run.run_time


def test_concurrent_refresh_is_rejected(warehouse, extract):
    with warehouse.exclusive(), pytest.raises(WarehouseLockedError):
        run_refresh(warehouse, extract)
    assert not warehouse.exists(tables.BRONZE_ORDERS)
