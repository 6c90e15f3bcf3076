"""Streaming jobs that ingest orders, route them by validity and process order requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.times import utc_now
from tierline.operators import cleansing, requests, writes
from tierline.operators.versions import add_lineage_columns
from tierline.runtime import cached, run_concurrently
from tierline.scale.ranking import last_id
from tierline.sources import tables
from tierline.sources.warehouse import Warehouse
from tierline.streaming.runner import StreamRunConfig


def land_orders(
    warehouse: Warehouse, orders: DataFrame, run: StreamRunConfig
) -> StreamingQuery:
    """Append raw orders to a bronze table. The file sink's log guarantees exactly-once writes."""
    bronze_df = add_lineage_columns(orders, F.current_timestamp())
    warehouse.ensure(tables.BRONZE_ORDER_STREAM, bronze_df.schema)
    return run.writer(bronze_df).toTable(
        warehouse.sql_name(tables.BRONZE_ORDER_STREAM), "parquet"
    )


def route_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    run: StreamRunConfig,
    clean_customers: DataFrame,
) -> StreamingQuery:
    """Validate each row independently and append it to the accepted or the quarantine table."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(cleansing.judge_orders(batch_df, clean_customers)) as validated_df:
            quarantine_df = cleansing.with_quarantine_time(
                cleansing.filter_rejected(validated_df), utc_now()
            )
            dfs_by_table = {
                tables.ROUTED_ORDERS: cleansing.filter_valid(validated_df),
                tables.ROUTED_ORDERS_QUARANTINE: quarantine_df,
            }
            _append_to_tables(warehouse, dfs_by_table, batch_id)

    return run.writer(orders).foreachBatch(route_batch).start()


def accept_orders(
    warehouse: Warehouse,
    queue: DataFrame,
    run: StreamRunConfig,
    users: DataFrame,
    customers: DataFrame,
    after_id: int,
) -> StreamingQuery:
    """Create an order with an ID above ``after_id`` for each valid request, and record rejections.

    The state store retains every request ID, so duplicates are dropped however late they arrive.
    """

    def get_last_order_id(before_batch_id: int) -> int:
        prior_batch_ids = [
            n
            for n in warehouse.stored_batches(tables.STREAMED_ORDERS)
            if n < before_batch_id
        ]
        if not prior_batch_ids:
            return after_id
        latest_batch_df = warehouse.read_batches(
            tables.STREAMED_ORDERS, prior_batch_ids[-1], prior_batch_ids[-1]
        )
        return max(after_id, last_id(latest_batch_df, "order_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_order_id = get_last_order_id(batch_id)
        with cached(batch_df), cached(
            writes.decide_order_inserts(batch_df, users, customers)
        ) as validated_df:
            accepted_df = writes.assign_ids(
                validated_df.where(writes.is_accepted()), last_order_id=last_order_id
            )
            rejected_df = validated_df.where(~writes.is_accepted())
            dfs_by_table = {
                tables.STREAMED_ORDERS: writes.build_request_outcomes(
                    accepted_df, writes.order_record()
                ),
                tables.REJECTED_ORDER_REQUESTS: rejected_df.select(
                    "request_id", "status_code", "username", "received_at"
                ),
            }
            _append_to_tables(warehouse, dfs_by_table, batch_id)

    deduplicated_df = queue.where(requests.is_order_insert()).dropDuplicates(
        ["request_id"]
    )
    return run.writer(deduplicated_df).foreachBatch(process_batch).start()


def _append_to_tables(
    warehouse: Warehouse, dfs_by_table: dict[str, DataFrame], batch_id: int
) -> None:
    append_tasks = [
        partial(warehouse.append_batch, *table_and_df, batch_id)
        for table_and_df in dfs_by_table.items()
    ]
    run_concurrently(warehouse.spark, *append_tasks)
