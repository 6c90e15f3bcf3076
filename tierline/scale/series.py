"""Skew-resistant running aggregates, forward fills and lag/lead values per key.

A plain window sorts all rows of a key in one task. This module instead splits a hot key's history
into time blocks. Each block is aggregated, then receives one seed row with the aggregate of all
earlier blocks, so that blocks can be scanned independently. Other keys are not split, and a table
without hot keys uses a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.runtime import materialize
from tierline.scale.joins import union_by_name
from tierline.scale.profile import (
    HotKeys,
    find_range_boundaries,
    find_hot_keys,
    with_block_id,
)

# Maps each output column name to the expression to aggregate into it.
Terms = Mapping[str, Column]
NO_TERMS: Terms = MappingProxyType({})


@dataclass(frozen=True)
class Series:
    """A window partitioned by ``hot.columns`` and ordered by the numeric or timestamp ``along``.

    Inputs to the window methods must have at most one row per key and value of ``along``.
    """

    along: str
    hot: HotKeys
    cuts: tuple[float, ...]

    @classmethod
    def of(cls, profile: DataFrame, keys: Sequence[str], along: str) -> "Series":
        """Compute hot keys and block boundaries from ``profile``, reusable for derived data."""
        hot_keys = find_hot_keys(profile, keys)
        boundaries = (
            find_range_boundaries(profile.where(hot_keys.matches()), F.col(along))
            if hot_keys
            else ()
        )
        return cls(along, hot_keys, boundaries)

    def points(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key and value of ``along``.

        If there are no hot keys, subsequent window scans reuse this shuffle.
        """
        keys = self.hot.columns
        partitioned = df if self.hot else df.repartition(*keys)
        return partitioned.groupBy(*keys, self.along).agg(*aggregates)

    def up_to(
        self,
        df: DataFrame,
        totals: Terms = NO_TERMS,
        peaks: Terms = NO_TERMS,
        latest: Terms = NO_TERMS,
    ) -> DataFrame:
        """Add running sums, maxima and last non-null values, including the current row."""
        return self._scan(df, totals, peaks, latest, Window.currentRow, forward=True)

    def before(
        self,
        df: DataFrame,
        totals: Terms = NO_TERMS,
        peaks: Terms = NO_TERMS,
        latest: Terms = NO_TERMS,
    ) -> DataFrame:
        """Like ``up_to``, but over preceding rows only; null if there are none."""
        return self._scan(df, totals, peaks, latest, -1, forward=True)

    def after(self, df: DataFrame, earliest: Terms) -> DataFrame:
        """Add the first non-null values over following rows only; null if there are none."""
        return self._scan(df, NO_TERMS, NO_TERMS, earliest, -1, forward=False)

    def _scan(
        self,
        df: DataFrame,
        totals: Terms,
        peaks: Terms,
        fills: Terms,
        frame_end: int,
        forward: bool,
    ) -> DataFrame:
        keys = self.hot.columns
        direction, last_by = (F.asc, F.max_by) if forward else (F.desc, F.min_by)
        commutative_aggs = {name: F.try_sum(name) for name in totals}
        commutative_aggs |= {name: F.max(name) for name in peaks}
        running_aggs = commutative_aggs | {
            name: F.last(name, ignorenulls=True) for name in fills
        }

        def apply_window(
            table: DataFrame,
            partition_by: Sequence[str],
            order_by: list[Column],
            end: int,
        ):
            window = Window.partitionBy(*partition_by).orderBy(*order_by)
            frame = window.rowsBetween(Window.unboundedPreceding, end)
            return table.withColumns(
                {name: agg.over(frame) for name, agg in running_aggs.items()}
            )

        input_df = df.withColumns({**totals, **peaks, **fills})
        if not self.hot:
            return apply_window(input_df, keys, [direction(self.along)], frame_end)

        is_hot = self.hot.matches()
        # Materialize because the input is read twice, so each chained scan would double the work.
        bucketed = with_block_id(
            materialize(input_df, "series"), F.col(self.along), self.cuts
        )
        bucketed = bucketed.withColumn(
            "_block", F.when(is_hot, F.col("_block")).otherwise(0)
        )
        sort_key = F.struct(self.along)
        block_summaries = (
            bucketed.where(is_hot)
            .groupBy(*keys, "_block")
            .agg(
                *[agg.alias(name) for name, agg in commutative_aggs.items()],
                *[
                    last_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                    for name in fills
                ],
            )
        )
        seeds = apply_window(block_summaries, keys, [direction("_block")], -1)
        seeded = union_by_name(bucketed, seeds.withColumn("_seed", F.lit(True)))
        seed_first_order = [F.isnull("_seed"), direction(self.along)]
        scanned = apply_window(seeded, [*keys, "_block"], seed_first_order, frame_end)
        return scanned.where(F.isnull("_seed")).drop("_seed", "_block")
