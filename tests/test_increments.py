"""Tests that incremental merges produce the same tables as a full rebuild."""

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.rows import customer, order
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    count_file_scans,
    table,
    values,
)
from tierline.operators import cleansing, marts
from tierline.operators.versions import split_at_cutoff
from tierline.plans import increments, stages
from tierline.sources import live_table, tables
from tierline.sources.inputs import read_landed
from tierline.sources.warehouse import Warehouse


@pytest.fixture
def landed(spark):
    return [
        table(spark, name, awkward.EDGE_CASE_TABLES[name])
        for name in ("customers_raw", "orders_raw")
    ]


@pytest.fixture
def increment(warehouse, landed):
    """Publish the rows that landed before June to silver and return the rest as an increment."""
    initial_dfs, increment_dfs = zip(*[split_at_cutoff(df, at(1)) for df in landed])
    stages.publish_silver(warehouse, *initial_dfs, at(1))
    return increment_dfs


def assert_marts_match_rebuild(warehouse, customers, orders):
    validated_customers = cleansing.cleanse_customers(customers)
    assert_same_rows(
        stages.judged_customers(warehouse).drop(cleansing.QUARANTINED_AT),
        validated_customers,
    )
    assert_same_rows(
        stages.judged_orders(warehouse).drop(cleansing.QUARANTINED_AT),
        cleansing.cleanse_orders(orders, cleansing.filter_valid(validated_customers)),
    )
    sales = marts.LandedSales(customers, orders)
    for name, mart in zip(
        tables.MART_TABLES, [sales.by_customer(), sales.by_city(), sales.by_day()]
    ):
        assert_same_rows(warehouse.read(name).drop(marts.BUILT_AT), mart)


def test_merge_matches_rebuild_and_is_idempotent(warehouse, landed, increment):
    def merge_and_collect() -> list:
        increments.merge_increment(warehouse, *increment)
        return [
            values(warehouse.read(name)) for name in tables.SILVER + tables.MART_TABLES
        ]

    stages.publish_marts(warehouse, at(1))
    assert merge_and_collect() == merge_and_collect()
    assert_marts_match_rebuild(warehouse, *landed)


def test_merge_scans_orders_once_and_rerun_rewrites_no_files(
    warehouse, increment, written_plans, monkeypatch
):
    def merge_and_list_files() -> set[str]:
        increments.merge_increment(warehouse, *increment)
        return {
            path for name in target_tables for path in warehouse.read(name).inputFiles()
        }

    target_tables = tables.SILVER + tables.MART_TABLES
    monkeypatch.setattr(live_table, "MAX_LOGGED_BATCHES", 1)
    stages.publish_marts(warehouse, at(1))
    written_plans.clear()
    files = merge_and_list_files()
    assert count_file_scans("judged_orders", written_plans) == 1
    assert merge_and_list_files() == files


def test_merge_matches_rebuild_with_null_ids_duplicates_and_empty_increments(
    strained_spark,
):
    def create_raw_dfs(customers, orders):
        rows_by_table = {"customers_raw": customers, "orders_raw": orders}
        return [
            table(strained_spark, name, rows) for name, rows in rows_by_table.items()
        ]

    customers = [
        customer(1),
        customer(2, email=None),
        customer(3),
        customer(None, name=None),
    ]
    orders = [
        order(None, 1, "7"),
        order(1, 1),
        order(2, None),
        order(3, 3, order_date=None),
    ]
    orders += [order(4, 2, None), *[order(order_id, 2) for order_id in range(5, 10)]]
    # All rows are redelivered. Order 5 is updated in the batch that fixes its customer, a hot key.
    increment_rows = [*customers, customer(2, day=1)], [
        *orders,
        order(5, 2, "4", day=1),
        order(10, 1),
    ] * 2
    warehouse = Warehouse.scratch(strained_spark)
    stages.publish_silver(warehouse, *create_raw_dfs(customers, orders), at(1))
    stages.publish_marts(warehouse, at(1))
    increments.merge_increment(warehouse, *create_raw_dfs([], []))
    increments.merge_increment(warehouse, *create_raw_dfs(*increment_rows))
    assert_marts_match_rebuild(warehouse, *create_raw_dfs(*increment_rows))


@pytest.mark.parametrize("doomed", [tables.VALIDATED_ORDERS, tables.CITY_REVENUE])
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    warehouse, landed, increment, monkeypatch, doomed
):
    stages.publish_marts(warehouse, at(1))
    original_append_batch = warehouse.append_batch

    def fail_on_one_table(name, *args, **kwargs):
        if name.startswith(doomed):
            raise OSError("disk full")
        original_append_batch(name, *args, **kwargs)

    monkeypatch.setattr(live_table, "MAX_LOGGED_BATCHES", 1)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(warehouse, "append_batch", fail_on_one_table)
        increments.merge_increment(warehouse, *increment)
    increments.merge_increment(warehouse, *increment)
    assert_marts_match_rebuild(warehouse, *landed)


def test_merging_arbitrary_batches_matches_rebuild(warehouse, landed):
    def get_hash_bucket(bucket):
        return [
            df.where(F.pmod(F.hash(*df.columns), F.lit(3)) == bucket) for df in landed
        ]

    stages.publish_silver(warehouse, *get_hash_bucket(0), at(1))
    stages.publish_marts(warehouse, at(1))
    for bucket in (2, 1, 0):
        increments.merge_increment(warehouse, *get_hash_bucket(bucket))
    assert_marts_match_rebuild(warehouse, *landed)


def test_redelivered_superseded_version_is_ignored(spark, warehouse):
    # Each pair shares a timestamp. The first row wins the tie-break on raw values, but would
    # lose on standardized values.
    customers = [customer(1, name="abe"), customer(1, name="Zed", email=None)]
    orders = [order(1, 1, "5", product_name="a "), order(1, 1, "9", product_name="a")]
    landed = table(spark, "customers_raw", customers), table(
        spark, "orders_raw", orders
    )
    stages.publish_silver(warehouse, *landed, at(1))
    superseded_dfs = table(spark, "customers_raw", customers[1:]), table(
        spark, "orders_raw", orders[1:]
    )
    increments.merge_increment(warehouse, *superseded_dfs)
    assert values(warehouse.read(tables.CUSTOMERS), "name") == ["Abe"]
    assert values(warehouse.read(tables.ORDERS), "amount") == [5]


def test_small_increment_writes_only_changed_rows(spark, warehouse, sample_dir):
    def list_files():
        return {
            path for name in target_tables for path in warehouse.read(name).inputFiles()
        }

    target_tables = (
        tables.VALIDATED_CUSTOMERS,
        tables.VALIDATED_ORDERS,
        *tables.MART_TABLES,
    )
    landed = read_landed(spark, sample_dir)
    late_filters = [F.pmod(F.hash(*df.columns), F.lit(200)) == 0 for df in landed]
    stages.publish_silver(
        warehouse,
        *[df.where(~is_late) for df, is_late in zip(landed, late_filters)],
        at(1)
    )
    stages.publish_marts(warehouse, at(1))
    files_before = list_files()
    increments.merge_increment(
        warehouse, *[df.where(is_late) for df, is_late in zip(landed, late_filters)]
    )
    written_df, existing_df = (
        spark.read.schema("x int").parquet(*paths)
        for paths in (list_files() - files_before, files_before)
    )
    assert files_before < list_files() and written_df.count() < existing_df.count() / 20
    assert_marts_match_rebuild(warehouse, *landed)


def test_customer_only_increment_revalidates_orders_and_ignores_stale_versions(
    spark, warehouse, increment
):
    customer_updates = [customer(3, day=1), customer(1, day=-99, email=None)]
    increments.merge_increment(
        warehouse, table(spark, "customers_raw", customer_updates)
    )
    reasons = collect_by_key(
        stages.judged_orders(warehouse), "order_id", cleansing.QUARANTINE_REASON
    )
    assert reasons[5] is None and reasons[1] is None
