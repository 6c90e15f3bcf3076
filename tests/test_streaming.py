"""Test streaming jobs with late data, restarts and replayed micro-batches."""

import math
from datetime import date, timedelta
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    USERS,
    make_audit_rows,
    customer,
    action_log_entry,
    create_order_request,
    order,
    sample,
)
from tests.support import (
    arrow_table,
    at,
    collect_by_key,
    money,
    table,
    values,
    write_inputs,
)
from tierline.functions.ordering import encode_sort_key
from tierline.scale.profile import get_shuffle_partitions
from tierline.sources import live_table, tables
from tierline.sources.inputs import create_literal_df, read_input_stream
from tierline.streaming import customers, monitoring, orders, revenue
from tierline.streaming.runner import StreamRunConfig, run_backfill


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that writes one input batch and runs a job until it has processed it.

    The job first fails ``num_crashes`` times so that Spark replays the batch: after its first
    write, then after its second, and so on up to ``writes_per_batch``. Change logs are compacted
    at every opportunity.
    """
    monkeypatch.setattr(live_table, "MAX_LOGGED_BATCHES", 1)
    input_dir, run_config = tmp_path / "inbox", StreamRunConfig(
        str(tmp_path / "progress")
    )
    input_dir.mkdir()
    original_append, writes_until_crash = warehouse.append_batch, math.inf

    def append_with_injected_failure(*args, **kwargs):
        nonlocal writes_until_crash
        original_append(*args, **kwargs)
        writes_until_crash -= 1
        if writes_until_crash <= 0:
            raise OSError("power cut")

    def run_batch(table_name, job, rows, num_crashes=0, writes_per_batch=2):
        nonlocal writes_until_crash
        pq.write_table(
            arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream_df = read_input_stream(spark, str(input_dir), table_name)
        for attempt in range(num_crashes):
            writes_until_crash = min(attempt + 1, writes_per_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(warehouse, stream_df, run_config).awaitTermination()
        writes_until_crash = math.inf
        query = job(warehouse, stream_df, run_config)
        query.awaitTermination()
        return query.lastProgress

    monkeypatch.setattr(warehouse, "append_batch", append_with_injected_failure)
    return run_batch


def test_small_upsert_does_not_rewrite_snapshot(spark, warehouse, monkeypatch):
    def make_df(*rows):
        return create_literal_df(spark, rows, "id bigint, size int")

    target_table = live_table.MergeOnReadTable(
        warehouse, "gold.things", ["id"], make_df().schema
    )
    target_table.upsert(make_df((1, 1), (2, 2), (None, 3), (4, None)), 0)
    with monkeypatch.context() as patched:
        patched.setattr(live_table, "MAX_LOGGED_BATCHES", 1)
        target_table.fold_if_due(1)
    snapshot_files = warehouse.read(warehouse.storage("gold.things")).inputFiles()
    for batch_id, changes_df in enumerate(
        [make_df((1, 0), (2, 0), (None, 5)), make_df((2, 7))], start=1
    ):
        target_table.fold_if_due(batch_id)
        target_table.upsert(changes_df, batch_id, keep=changes_df.size > 0)
    assert values(warehouse.read("gold.things")) == [(None, 5), (2, 7), (4, None)]
    assert values(target_table.before(2)) == [(None, 5), (4, None)]
    assert (
        snapshot_files
        and warehouse.read(warehouse.storage("gold.things")).inputFiles()
        == snapshot_files
    )


def test_customer_quarantine_follows_version_order_not_arrival_order(warehouse, feed):
    run_batch = partial(feed, "customers_raw", customers.upsert_customers)
    run_batch([customer(1, 1), customer(2, 1, email=None), customer(3, 1, name="a")])
    late_rows = [
        customer(1, 2, email="bad"),
        customer(2, 2),
        customer(3, 1, name="Z"),
        customer(3, 0),
    ]
    run_batch(late_rows, num_crashes=2, writes_per_batch=1)
    clean_df = warehouse.read(tables.CUSTOMERS)
    assert collect_by_key(clean_df, "customer_id", "name") == {2: "Person 2", 3: "A"}
    assert values(warehouse.read(tables.CUSTOMERS_QUARANTINE), "customer_id") == [1]


def test_corrections_retract_revenue_exactly_once(spark, warehouse, feed):
    customers_df = table(
        spark, "shop_customers", [customer(1), customer(2, city="Pune")]
    )
    run_batch = partial(
        feed,
        "orders_raw",
        partial(revenue.maintain_revenue, clean_customers=customers_df),
    )

    def read_mart():
        return values(warehouse.read(tables.DAILY_CITY_REVENUE))

    run_batch(
        [
            order(1, 1, "10", 1, order_date=None),
            order(2, 1, "20", 1),
            order(None, 1, "1", 1),
        ]
    )
    may_first = date(2025, 5, 1)
    assert read_mart() == [(None, "Chennai", 10, 1), (may_first, "Chennai", 21, 1)]
    run_batch(
        [order(1, 2, "15", 2), order(2, 1, "-1", 2), order(None, 1, "99", 0)],
        num_crashes=2,
        writes_per_batch=1,
    )
    assert read_mart() == [(may_first, "Chennai", 1, 0), (may_first, "Pune", 15, 1)]


def test_small_batch_updates_only_affected_state_and_mart_rows(spark, warehouse, feed):
    customers_df = table(spark, "shop_customers", [customer(1)])
    run_batch = partial(
        feed,
        "orders_raw",
        partial(revenue.maintain_revenue, clean_customers=customers_df),
    )
    days = [date(2024, 1, 1) + timedelta(i) for i in range(300)]
    run_batch([order(5000 * i, 1, order_date=day) for i, day in enumerate(days)])
    (state,) = run_batch([order(5000, 1, "25", 1, order_date=days[2])]).stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (300, 1)
    change_log_df = warehouse.read(
        warehouse.storage(tables.DAILY_CITY_REVENUE) + "_log"
    )
    assert collect_by_key(change_log_df, "order_date", "row.revenue") == {
        days[1]: None,
        days[2]: 35,
    }


def test_revenue_state_stays_small_for_dense_and_sparse_ids(spark, warehouse, feed):
    customers_df = table(spark, "shop_customers", [customer(1)])
    run_batch = partial(
        feed,
        "orders_raw",
        partial(revenue.maintain_revenue, clean_customers=customers_df),
    )
    (state,) = run_batch([order(i, 1, "1") for i in range(20_000)]).stateOperators
    assert 0 < state.customMetrics["rocksdbTotalBytesWritten"] < 20 * 20_000
    (state,) = run_batch(
        [order(i << 40, 1, "1") for i in range(1, 6001)]
    ).stateOperators
    assert state.numRowsTotal < 5000
    mart_df = warehouse.read(tables.DAILY_CITY_REVENUE)
    assert values(mart_df, "revenue", "order_count") == [(26_000, 26_000)]


def test_revenue_stream_preserves_large_values_and_breaks_ties_by_content(
    spark, warehouse, feed
):
    customer_id = 2**62 + 1
    max_amount = "9999999999.99"
    pre_epoch_date = date(1960, 1, 1)
    customers_df = table(spark, "shop_customers", [customer(customer_id)])
    run_batch = partial(
        feed,
        "orders_raw",
        partial(revenue.maintain_revenue, clean_customers=customers_df),
    )
    make_order = partial(order, order_date=pre_epoch_date)
    run_batch(
        [
            make_order(0, customer_id, product_name=None),
            make_order(1, None),
            make_order(None, customer_id, "1"),
        ]
    )
    run_batch(
        [
            make_order(0, customer_id, max_amount, product_name="é"),
            make_order(0, customer_id, "8", product_name="z"),
        ]
    )
    mart_df = warehouse.read(tables.DAILY_CITY_REVENUE)
    assert values(mart_df) == [(pre_epoch_date, "Chennai", money(max_amount) + 1, 1)]


def test_backfill_does_not_modify_caller_session_config(spark, warehouse, tmp_path):
    caller_session = spark.newSession()
    partition_counts = []
    caller_session.conf.set("spark.sql.shuffle.partitions", 500)

    def job(stream_df, run_config):
        partition_counts.append(
            (
                get_shuffle_partitions(caller_session),
                get_shuffle_partitions(stream_df.sparkSession),
            )
        )
        return orders.land_orders(warehouse, stream_df, run_config)

    run_backfill(caller_session, write_inputs(tmp_path), "shop_orders", job, batches=1)
    assert partition_counts == [(500, spark.sparkContext.defaultParallelism)]


def test_encoded_sort_key_matches_spark_ordering(spark):
    column_values = (
        [None, -(2**63), -1, 0, 2**63 - 1],
        [None, "", "a", "a\0", "a ", "é", "😀"],
        [None, money("-0.01"), money("9999999999.99")],
        [None, date(1960, 1, 1), date(2025, 1, 1)],
        [None, at(1), at(2)],
    )
    schema = "a bigint, b string, c decimal(12,2), d date, e timestamp"
    df = create_literal_df(spark, product(*column_values), schema)
    assert (
        df.sort(encode_sort_key(df.schema)).collect() == df.sort(*df.columns).collect()
    )


def test_order_routing_is_idempotent_on_batch_replay(spark, warehouse, feed):
    job = partial(
        orders.route_orders,
        clean_customers=table(spark, "shop_customers", [customer(1)]),
    )
    feed("orders_raw", job, [order(1, 1), order(1, 1), order(2, 9)], num_crashes=2)
    assert values(warehouse.read(tables.ROUTED_ORDERS), "order_id") == [1, 1]
    quarantine_df = warehouse.read(tables.ROUTED_ORDERS_QUARANTINE)
    assert values(quarantine_df, "_quarantine_reason") == ["customer_id_not_found"]


def test_redelivered_requests_are_deduplicated_across_restarts(spark, warehouse, feed):
    users_df = table(spark, "app_users", USERS)
    customers_df = table(spark, "shop_customers", [customer(1)])
    job = partial(
        orders.accept_orders, users=users_df, customers=customers_df, after_id=100
    )
    feed("api_requests", job, [create_order_request(5, 1), create_order_request(6, 9)])
    second_batch = [
        create_order_request(5, 1),
        create_order_request(6, 9),
        create_order_request(2, 1),
        create_order_request(2, 1),
    ]
    feed("api_requests", job, second_batch, num_crashes=2)
    created_df = warehouse.read(tables.STREAMED_ORDERS)
    assert collect_by_key(created_df, "request_id", "order_id") == {5: 101, 2: 102}
    rejected_df = warehouse.read(tables.REJECTED_ORDER_REQUESTS)
    assert collect_by_key(rejected_df, "request_id", "status_code") == {6: 400}


def test_late_samples_retract_alert(warehouse, feed):
    run_batch = partial(feed, "metric_samples", monitoring.watch_metrics)
    run_batch([sample("Availability", 0, "98"), sample("Availability", 600, "100")])
    assert values(warehouse.read(tables.METRIC_ALERTS), "observed") == [98] * 3
    run_batch([sample("Availability", 1, "100")], num_crashes=1)
    assert warehouse.read(tables.METRIC_ALERTS).isEmpty()


def test_late_audit_row_updates_statistics_but_not_latest_count(warehouse, feed):
    history = make_audit_rows([100] * 5 + [1000])
    for rows, expected in (
        (history[1:], (5, 1000, False)),
        (history[:1], (6, 1000, True)),
    ):
        feed("count_history", monitoring.watch_row_counts, rows)
        anomalies_df = warehouse.read(tables.COUNT_ANOMALIES)
        assert values(anomalies_df, "run_count", "latest_count", "is_anomaly") == [
            expected
        ]


def test_rows_older_than_watermark_are_dropped(warehouse, feed):
    def job(warehouse, log_df, run_config):
        return monitoring.watch_logins(
            warehouse, log_df.withWatermark("created_at", "1 hour"), run_config
        )

    def make_failed_logins(username, minute):
        return [
            action_log_entry(i, username, "LOGIN", minute, status_code=401)
            for i in range(6)
        ]

    feed("action_log", job, make_failed_logins("prompt", 600))
    feed(
        "action_log",
        job,
        [
            *make_failed_logins("a bit late", 580),
            *make_failed_logins("far too late", 0),
        ],
    )
    alerts_df = (
        warehouse.read(tables.LOGIN_ALERTS)
        .select("username", "last_failure_at")
        .distinct()
    )
    assert values(alerts_df) == [
        ("a bit late", at(-30, minute=580)),
        ("prompt", at(-30, minute=600)),
    ]
