"""Streaming upserts of customer versions into the silver customer tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.times import utc_now
from tierline.operators import cleansing
from tierline.operators.versions import newest_versions
from tierline.plans.stages import create_silver_views
from tierline.sources import tables
from tierline.sources.live_table import MergeOnReadTable
from tierline.sources.warehouse import Warehouse
from tierline.streaming.runner import StreamRunConfig


def upsert_customers(
    warehouse: Warehouse, versions: DataFrame, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert customers so that each appears in either the clean or the quarantine table, not both.

    The state store holds each customer's latest raw version, so arrival order does not matter.
    """
    latest_df = newest_versions(versions, ["customer_id"])
    validated_df = cleansing.validate_preserving_raw_values(
        latest_df, cleansing.judge_customers
    )
    schema = cleansing.with_quarantine_time(validated_df, utc_now()).schema
    table = MergeOnReadTable(
        warehouse, tables.VALIDATED_CUSTOMERS, ["customer_id"], schema
    )
    create_silver_views(warehouse, tables.VALIDATED_CUSTOMERS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold_if_due(batch_id)
        table.upsert(cleansing.with_quarantine_time(batch_df, utc_now()), batch_id)

    return run.writer(validated_df, "update").foreachBatch(upsert_batch).start()
