"""Streaming jobs that maintain alert and anomaly tables from metrics, audits and login events.

The aggregations are shared with the batch jobs. They set no watermark, so late rows are always
counted and state grows with the number of windows. To bound state, pass a stream with a watermark
on its event-time column: Spark then evicts closed windows and drops rows behind the watermark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.operators import alerts, row_counts, trail
from tierline.sources import tables
from tierline.sources.live_table import MergeOnReadTable
from tierline.sources.warehouse import Warehouse
from tierline.streaming.runner import StreamRunConfig


def watch_metrics(
    warehouse: Warehouse,
    samples: DataFrame,
    run: StreamRunConfig,
    rules: Sequence[alerts.AlertRule] = alerts.STANDARD_RULES,
) -> StreamingQuery:
    """Maintain the table of firing alert windows, deleting alerts that later samples clear."""
    windows_df = alerts.evaluate_windows(samples, rules)
    keys = [*alerts.METRIC_KEY, "window_start"]
    return _start_upsert_stream(
        warehouse, tables.METRIC_ALERTS, windows_df, keys, run, only_if="firing"
    )


def watch_row_counts(
    warehouse: Warehouse, audits: DataFrame, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain each table's row-count baseline and anomaly flag. State is a few sums per table."""
    anomaly_flags_df = row_counts.row_count_anomalies(audits)
    return _start_upsert_stream(
        warehouse, tables.COUNT_ANOMALIES, anomaly_flags_df, row_counts.TABLE_KEY, run
    )


def watch_logins(
    warehouse: Warehouse, log: DataFrame, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain the table of failed-login bursts."""
    bursts_df = trail.detect_failed_login_bursts(log)
    return _start_upsert_stream(
        warehouse, tables.LOGIN_ALERTS, bursts_df, ["username", "window_start"], run
    )


def _start_upsert_stream(
    warehouse: Warehouse,
    table_name: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    run: StreamRunConfig,
    only_if: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated groups, deleting those whose ``only_if`` column is false."""
    table = MergeOnReadTable(
        warehouse,
        table_name,
        keys,
        (aggregated_df.drop(only_if) if only_if else aggregated_df).schema,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold_if_due(batch_id)
        table.upsert(batch_df, batch_id, keep=F.col(only_if) if only_if else None)

    return run.writer(aggregated_df, "update").foreachBatch(upsert_batch).start()
