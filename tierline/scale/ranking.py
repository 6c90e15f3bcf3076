"""Ranking and row numbering without sorting a whole table in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.runtime import materialize
from tierline.scale.profile import find_range_boundaries, with_block_id


def top_n(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a one-based ``position``."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position``.

    Spark also applies the limit before the shuffle, so only a large group's top rows are shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).where(F.col("position") <= n)


def number_rows(
    rows: DataFrame,
    sort_key: Column,
    counters: Mapping[str, Column],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add one column per counter that numbers the rows matching its condition, starting at 1.

    Other rows get null. The numeric ``sort_key`` followed by ``tiebreakers`` must define a total
    order. Rows are split into evenly sized blocks, and each block is numbered independently, offset
    by the count of all earlier blocks. ``rows`` is read several times, so materialize or cache it.
    """
    bucketed = with_block_id(rows, sort_key, find_range_boundaries(rows, sort_key))
    return _number_rows_across_blocks(bucketed, [sort_key, *tiebreakers], counters)


def rank_rows(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's one-based ``position`` in ``order_by``, which must define a total order.

    Unlike ``number_rows``, this materializes the rows once, so it can range-partition on all sort
    columns. Blocks stay balanced however many rows tie on the first column.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    return _number_rows_across_blocks(
        materialize(partitioned, "ranked"), order_by, {"position": F.lit(True)}
    )


def last_id(rows: DataFrame, column: str) -> int:
    """Return the maximum ID in use, or 0 for an empty table. New IDs start after this value."""
    return rows.agg(F.max(column)).first()[0] or 0


def _number_rows_across_blocks(
    bucketed: DataFrame,
    order_by: Sequence[Column | str],
    counters: Mapping[str, Column],
) -> DataFrame:
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in counters.items()
    ]
    block_counts = {
        row["_block"]: row
        for row in bucketed.groupBy("_block").agg(*count_exprs).collect()
    }
    window = Window.partitionBy("_block").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def build_row_number(name: str, condition: Column) -> Column:
        blocks = range(max(block_counts, default=0))
        counts = [
            block_counts[block][name] if block in block_counts else 0
            for block in blocks
        ]
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(counts, initial=0)
        )
        offset = F.expr(f"array({offsets_sql})[_block]")
        return F.when(condition, offset + F.count_if(condition).over(running_window))

    row_numbers = {
        name: build_row_number(name, condition) for name, condition in counters.items()
    }
    return bucketed.withColumns(row_numbers).drop("_block")
