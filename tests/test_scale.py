"""Test that skew-resistant operators match plain Spark results and spread hot keys across tasks."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_by_key, values
from tierline.scale.components import connected_components
from tierline.scale.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    join_dimension,
)
from tierline.scale.profile import (
    find_range_boundaries,
    find_hot_keys,
    fits_broadcast,
    with_block_id,
)
from tierline.scale.ranking import number_rows, rank_rows, top_n_per_group
from tierline.scale.series import Series
from tierline.sources.inputs import create_literal_df


def make_skewed_df(spark, num_rows=600):
    """Build a skewed DataFrame: key 0 has a third of the rows, null a sixth, other keys a few."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN 1 + id div 4 END AS key",
        "if(id = 0, NULL, id * id - 50) AS at",
        "if(id % 7 < 2 AND id NOT BETWEEN 100 AND 400, id % 11, NULL) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Session with 32 shuffle partitions, the default hot key threshold, and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(any_spark, how):
    fact_df = make_skewed_df(any_spark)
    dim_df = any_spark.range(-1, 200).selectExpr(
        "if(id < 0, NULL, id div 2) AS key", "id"
    )
    assert_same_rows(
        join_dimension(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_join_dimension_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError):
        join_dimension(spark.range(1), spark.range(1), "id", "full")


def test_join_dimension_distributes_duplicate_rows_of_hot_key(wide_spark):
    fact_df = make_skewed_df(wide_spark, 90_000).select("key")
    dim_df = wide_spark.range(99).toDF("key")
    assert largest_task_share(fact_df.join(dim_df, "key", "left")) > 1 / 3
    assert largest_task_share(join_dimension(fact_df, dim_df, "key")) < 0.15


def test_fits_broadcast_requires_size_within_threshold(spark, strained_spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(strained_spark.range(1))


def test_hot_keys_include_null_and_exclude_rare_keys(wide_spark):
    df = make_skewed_df(wide_spark, 90_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert values(df.where(hot_keys.matches()).select("key").distinct(), "key") == [
        None,
        0,
    ]


def test_hot_keys_exclude_frequent_keys_below_minimum_share(strained_spark):
    df = strained_spark.range(3000).selectExpr("if(id < 1000, -1, id % 100) AS key")
    assert len(find_hot_keys(df, ["key"]).hashes) == 101
    hot_keys = find_hot_keys(df, ["key"], least_share=0.05)
    assert values(df.where(hot_keys.matches()).distinct(), "key") == [-1]


def test_series_matches_plain_window_functions(any_spark):
    df = make_skewed_df(any_spark)
    value = F.col("value")
    series = Series.of(df, ["key"], "at")
    window = Window.partitionBy("key").orderBy("at")
    for scan, frame_end in ((series.up_to, 0), (series.before, -1)):
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        assert_same_rows(
            scan(
                df,
                totals={"total": value},
                peaks={"peak": value},
                latest={"last": value},
            ),
            df.select(
                "*",
                F.sum(value).over(frame).alias("total"),
                F.max(value).over(frame).alias("peak"),
                F.last(value, ignorenulls=True).over(frame).alias("last"),
            ),
        )
    following_frame = window.rowsBetween(1, Window.unboundedFollowing)
    assert_same_rows(
        series.after(df, earliest={"next": value}),
        df.withColumn("next", F.first(value, ignorenulls=True).over(following_frame)),
    )


def test_series_distributes_hot_key_across_partitions(wide_spark):
    df = make_skewed_df(wide_spark, 90_000)
    numbered_df = Series.of(df, ["key"], "at").up_to(df, totals={"number": F.lit(1)})
    assert largest_task_share(numbered_df.where("number > 0")) < 0.15
    assert numbered_df.agg(F.max("number")).first()[0] == 30_000


def test_blocks_are_balanced_despite_id_gaps(spark):
    ids_df = spark.range(20_000).selectExpr(
        "if(id < 19990, id, id * 1000000000000) AS id"
    )
    blocks_df = with_block_id(
        ids_df, F.col("id"), find_range_boundaries(ids_df, F.col("id"))
    )
    assert max(values(blocks_df.groupBy("_block").count(), "count")) < 20_000 / 16


def test_row_numbers_are_consecutive_per_counter(spark):
    ids = [-(2**63), -5, *range(40), *range(2**62, 2**62 + 40), 2**63 - 1]
    df = create_literal_df(
        spark, zip(random.Random(1).sample(ids, len(ids))), "id bigint"
    )
    numbered_df = number_rows(
        df, F.col("id"), {"all": F.lit(True), "even": F.col("id") % 2 == 0}
    )
    even_ids = [value for value in ids if value % 2 == 0]
    assert collect_by_key(numbered_df, "id", "all", "even") == {
        value: (
            ids.index(value) + 1,
            even_ids.index(value) + 1 if value in even_ids else None,
        )
        for value in ids
    }


def test_rank_rows_distributes_ties_across_partitions(wide_spark):
    df = wide_spark.range(9000).withColumn("score", F.expr("if(id < 6000, 0, -id)"))
    ranked_df = rank_rows(df, [F.desc("score"), "id"])
    assert ranked_df.where("position = id + 1").count() == 9000
    assert largest_task_share(ranked_df.where("position > 0")) < 0.2


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = (
        top_n_per_group(make_skewed_df(spark), ["key"], ["at"], 3)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "3, Partial" in plan.toString()


def test_null_safe_joins_match_null_keys(spark):
    left_df = create_literal_df(spark, [(1,), (2,), (None,)], "id bigint")
    right_df = left_df.where("id IS NULL OR id = 1")
    assert values(null_safe_semi_join(left_df, right_df, ["id"]), "id") == [None, 1]
    assert values(null_safe_anti_join(left_df, right_df, ["id"]), "id") == [2]


@pytest.mark.parametrize("edges_per_batch", [1, 20, 1000])
def test_connected_components_of_chain_star_and_ring(spark, edges_per_batch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    ring = nodes[190:]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *pairwise(ring + ring[:1]),
    ]
    labels_df = connected_components(
        create_literal_df(spark, edges * 2, "a long, b long")
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_by_key(labels_df, "node", "component").items():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(ring),
        set(star),
        set(chain),
    ]
