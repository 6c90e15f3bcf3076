from contextlib import suppress
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tierline import Warehouse
from tierline.sources import live_table
from tierline.sources.inputs import create_literal_df
from tierline.sources.live_table import MergeOnReadTable
from tierline.sources.warehouse import WarehouseLockedError

TABLE = "gold.things"


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_df(spark, rows, "id bigint, shelf int")


class FlakyCatalog:
    """SparkSession proxy that raises ``TimeoutError`` on its n-th SQL statement."""

    def __init__(self, spark, failing: int):
        self._spark, self._left = spark, failing

    def sql(self, statement: str):
        self._left -= 1
        if self._left == 0:
            raise TimeoutError(statement)
        return self._spark.sql(statement)

    def __getattr__(self, name: str):
        return getattr(self._spark, name)


def test_replace_updates_data_and_schema_without_overwriting_files(spark, tmp_path):
    warehouse = Warehouse(spark, "shop_replace", str(tmp_path / "it's a place"))
    old_snapshots = [warehouse.replace(TABLE, spark.range(size)) for size in (1, 2, 3)]
    warehouse.replace(TABLE, warehouse.read(TABLE).selectExpr("string(id) AS label"))
    assert values(spark.sql("SELECT * FROM shop_replace_gold.things"), "label") == [
        "0",
        "1",
        "2",
    ]
    assert [df.count() for df in old_snapshots] == [1, 2, 3]


def test_retire_snapshots_returns_own_expired_paths_without_deleting_files(
    spark, tmp_path
):
    warehouse, other_warehouse = (
        Warehouse(spark, name, str(tmp_path)) for name in ("old", "old_too")
    )
    for size in (1, 2, 3):
        warehouse.replace(TABLE, spark.range(size))
        other_warehouse.replace(TABLE, spark.range(size))
    first_dir, second_dir, _ = sorted(tmp_path.glob("old_gold/things/*"))
    assert warehouse.retire_snapshots() == [f"file:{first_dir}"]
    assert warehouse.retire_snapshots(keep=1) == [f"file:{second_dir}"]
    assert first_dir.exists() and warehouse.read(TABLE).count() == 3
    assert len(other_warehouse.retire_snapshots(keep=1)) == 2


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(TABLE, spark.range(2))
    with pytest.raises(Exception, match="source is down"):
        warehouse.replace(
            TABLE,
            spark.range(9).selectExpr("if(id < 5, id, raise_error('source is down'))"),
        )
    assert values(warehouse.read(TABLE), "id") == [0, 1]


def test_append_evolves_schema_and_matches_columns_by_name(spark, warehouse):
    warehouse.append(TABLE, spark.sql("SELECT 1 AS a, 2 AS b"))
    initial_files = set(warehouse.read(TABLE).inputFiles())
    warehouse.append(TABLE, spark.sql("SELECT 'new' AS c, 20 AS B, 10 AS a"))
    warehouse.append(TABLE, spark.sql("SELECT 100 AS a"))
    assert values(warehouse.read(TABLE)) == [
        (1, 2, None),
        (10, 20, "new"),
        (100, None, None),
    ]
    assert initial_files < set(warehouse.read(TABLE).inputFiles())


def test_missing_table_reads_as_empty(warehouse):
    empty_df = warehouse.read_or_empty(TABLE, "id bigint")
    assert (
        empty_df.columns == ["id"]
        and empty_df.isEmpty()
        and not warehouse.exists(TABLE)
    )


def test_append_batch_is_idempotent(warehouse, things):
    warehouse.append_batch(TABLE, things((1, 0)), 0)
    for _ in range(2):
        warehouse.append_batch(TABLE, things((2, 0), (2, 0)), 1)
    assert values(warehouse.read(TABLE), "id") == [1, 2, 2]
    assert values(warehouse.read_batches(TABLE, 0, 0), "id") == [1]


def test_merge_upserts_and_deletes_without_rewriting_files(warehouse, things):
    initial_files = warehouse.replace(
        TABLE, things((1, 1), (2, 2), (None, 3), (9, 9))
    ).inputFiles()
    changes_df = things((1, 5), (2, -1), (None, 4), (7, 5), (8, -1))
    for _ in range(2):
        MergeOnReadTable(warehouse, TABLE, ["id"]).merge(
            changes_df, keep=F.col("shelf") > 0
        )
        assert values(warehouse.read(TABLE)) == [(None, 4), (1, 5), (7, 5), (9, 9)]
    assert initial_files and set(initial_files) <= set(
        warehouse.read(TABLE).inputFiles()
    )


def test_merge_can_delete_all_rows(warehouse, things):
    warehouse.replace(TABLE, things((1, 1)))
    MergeOnReadTable(warehouse, TABLE, ["id"]).merge(things((1, 1)), keep=F.lit(False))
    assert warehouse.read(TABLE).isEmpty()


def test_replace_resets_change_log_and_table_properties(spark, warehouse, things):
    for shelf in range(3):
        warehouse.replace(TABLE, things((1, shelf)))
        assert values(warehouse.read(TABLE)) == [(1, shelf)]
        assert warehouse.get_property(TABLE, "tierline.note") is None
        MergeOnReadTable(warehouse, TABLE, ["id"]).merge(things((10 + shelf, 0)))
        assert values(warehouse.read(TABLE), "id") == [1, 10 + shelf]
        warehouse.set_property(TABLE, "tierline.note", "seen")
    assert len(warehouse.retire_snapshots()) == 2
    assert spark.sql(f"SHOW TABLES IN {warehouse.catalog}_gold").count() == 5


def test_compaction_failure_at_any_statement_loses_no_rows(
    spark, warehouse, things, monkeypatch
):
    def assert_rows_intact():
        df = spark.newSession().table(warehouse.sql_name(TABLE))
        assert values(df) == [(1, 1), (2, 5), (3, 3)]

    warehouse.replace(TABLE, things((1, 1), (2, 2)))
    warehouse.set_property(TABLE, "tierline.note", "kept")
    table = MergeOnReadTable(warehouse, TABLE, ["id"])
    table.upsert(things((2, 5), (3, 3)), 0)
    initial_snapshot = warehouse.storage(TABLE)
    monkeypatch.setattr(live_table, "MAX_LOGGED_BATCHES", 1)
    for failing_statement in count(1):
        with monkeypatch.context() as patched, suppress(TimeoutError):
            patched.setattr(warehouse, "spark", FlakyCatalog(spark, failing_statement))
            table.fold_if_due(1)
        assert_rows_intact()
        table = MergeOnReadTable(warehouse, TABLE, ["id"], things().schema)
        if warehouse.storage(TABLE) != initial_snapshot:
            break
    assert_rows_intact()
    assert (
        failing_statement > 5
        and warehouse.get_property(TABLE, "tierline.note") == "kept"
    )


def test_orphaned_change_log_raises_instead_of_reinitializing(spark, warehouse, things):
    MergeOnReadTable(warehouse, TABLE, ["id"], things().schema).upsert(
        things((1, 1)), 0
    )
    spark.sql(f"DROP VIEW {warehouse.sql_name(TABLE)}")
    with pytest.raises(RuntimeError, match="is missing"):
        MergeOnReadTable(warehouse, TABLE, ["id"], things().schema)


def test_seeded_table_supports_append_and_schema_evolution(spark, warehouse, things):
    for seed_df in (things((1, 1)), things((2, 2))):
        warehouse.seed(TABLE, seed_df)
    warehouse.append(TABLE, spark.sql("SELECT 3L AS id, 'red' AS colour"))
    assert values(warehouse.read(TABLE)) == [(1, 1, None), (3, None, "red")]


def test_exclusive_lock_rejects_concurrent_runs_and_releases_on_exit(warehouse):
    with warehouse.exclusive():
        for _ in range(2):
            with pytest.raises(WarehouseLockedError), warehouse.exclusive():
                pass
    with pytest.raises(KeyError), warehouse.exclusive():
        raise KeyError
    with warehouse.exclusive():
        pass


def test_rejects_sql_injection_in_identifiers(spark, warehouse):
    with pytest.raises(ValueError):
        Warehouse(spark, "shop; --")
    with pytest.raises(ValueError):
        warehouse.read("gold.x WHERE 1")
