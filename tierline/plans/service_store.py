"""Persistent service tables, with exactly-once commits of request decisions."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierline.operators import requests, writes
from tierline.runtime import cached, run_concurrently
from tierline.scale.joins import union_by_name
from tierline.scale.ranking import last_id
from tierline.sources import tables
from tierline.sources.inputs import create_literal_df
from tierline.sources.live_table import MergeOnReadTable
from tierline.sources.warehouse import Warehouse

OUTCOME_SCHEMA = (
    "request_id bigint, method string, resource string, status_code int, received_at timestamp, "
    "username string, role string, customer_id bigint, new_customer_id bigint, new_order_id bigint"
)

# Primary key column of each table.
_PRIMARY_KEYS = {
    tables.SERVICE_CUSTOMERS: "customer_id",
    tables.SERVICE_ORDERS: "order_id",
    tables.ACTION_LOG: "id",
    tables.REQUEST_OUTCOMES: "request_id",
    tables.LOGGED_REQUESTS: "request_id",
}
# For each table with generated IDs, the journal column that holds them.
_NEW_ID_COLUMNS = {
    tables.SERVICE_CUSTOMERS: "new_customer_id",
    tables.SERVICE_ORDERS: "new_order_id",
    tables.ACTION_LOG: "event_id",
}
_PENDING_TABLES_PROPERTY = "tierline.pending_tables"


class ServiceStore:
    """The ``service`` layer of a warehouse, locked for the duration of one run.

    A run updates several tables, which cannot be written in one transaction. Its decisions go to a
    write-ahead journal first, so the next run can replay an interrupted commit.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._seeded_ids: dict[str, int | None] = {}

    @classmethod
    @contextmanager
    def open(
        cls, warehouse: Warehouse, seeds: Mapping[str, DataFrame] | None = None
    ) -> Iterator["ServiceStore"]:
        """Lock the warehouse, replay any pending commit and seed missing tables from ``seeds``."""
        with warehouse.exclusive():
            store = cls(warehouse)
            if pending_tables := warehouse.get_property(
                tables.WRITE_JOURNAL, _PENDING_TABLES_PROPERTY
            ):
                store._apply(
                    warehouse.read(tables.WRITE_JOURNAL),
                    pending_tables.split(),
                    resuming=True,
                )
            seed_actions = [
                partial(store._seed, *seed) for seed in (seeds or {}).items()
            ]
            run_concurrently(warehouse.spark, *seed_actions)
            yield store

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table."""
        return self._warehouse.read(name)

    def outcomes(self) -> DataFrame:
        """Return the outcome of every processed write, whether accepted or rejected."""
        return self._warehouse.read_or_empty(tables.REQUEST_OUTCOMES, OUTCOME_SCHEMA)

    def absent_from(self, name: str, queue: DataFrame) -> DataFrame:
        """Return the requests in ``queue`` that have no matching row in table ``name``."""
        if not self._warehouse.exists(name):
            return queue
        return _filter_new_rows(queue, self.read(name), "request_id")

    def compact_customers(self) -> None:
        """Compact the patch log into the customers table if needed, before a run reads it."""
        if self._warehouse.has_log(tables.SERVICE_CUSTOMERS):
            self._live_customers().compact()

    @contextmanager
    def numbering(
        self, decisions: DataFrame, table_names: Collection[str]
    ) -> Iterator[DataFrame]:
        """Yield the decisions with new IDs that continue from each given table's maximum ID."""
        sequence_tables = {
            "last_customer_id": tables.SERVICE_CUSTOMERS,
            "last_order_id": tables.SERVICE_ORDERS,
            "last_event_id": tables.ACTION_LOG,
        }
        recent_ids = self._journalled_ids | self._seeded_ids
        max_id_queries = {
            sequence: partial(
                _get_max_id, self.read(name), _PRIMARY_KEYS[name], recent_ids.get(name)
            )
            for sequence, name in sequence_tables.items()
            if name in table_names
        }
        with cached(decisions):
            last_ids = run_concurrently(
                self._warehouse.spark, *max_id_queries.values(), decisions.count
            )
            yield writes.assign_ids(decisions, **dict(zip(max_id_queries, last_ids)))

    def commit(self, decisions: DataFrame, table_names: Collection[str]) -> DataFrame:
        """Journal decisions with assigned IDs, apply them to the tables and return the journal."""
        journal = self._warehouse.replace(tables.WRITE_JOURNAL, decisions)
        self._warehouse.set_property(
            tables.WRITE_JOURNAL, _PENDING_TABLES_PROPERTY, " ".join(table_names)
        )
        self._apply(journal, table_names, resuming=False)
        return journal

    def _seed(self, name: str, rows: DataFrame) -> None:
        """Seed a table if it does not exist, capturing its maximum ID during the write."""
        if not self._warehouse.exists(name):
            observation = Observation()
            self._warehouse.seed(
                name, rows.observe(observation, F.max(_PRIMARY_KEYS[name]).alias("id"))
            )
            self._seeded_ids[name] = observation.get["id"]

    @cached_property
    def _journalled_ids(self) -> dict[str, int | None]:
        """The maximum ID assigned in the previous run's journal, keyed by table name."""
        journal = self._warehouse.read_or_empty(
            tables.WRITE_JOURNAL, "request_id bigint"
        )
        id_columns = {
            name: column
            for name, column in _NEW_ID_COLUMNS.items()
            if column in journal.columns
        }
        return (
            dict(zip(id_columns, journal.agg(*map(F.max, id_columns.values())).first()))
            if id_columns
            else {}
        )

    def _live_customers(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self._warehouse, tables.SERVICE_CUSTOMERS, ["customer_id"]
        )

    def _apply(
        self, journal: DataFrame, table_names: Collection[str], resuming: bool
    ) -> None:
        def apply_to_table(name: str) -> None:
            if name == tables.SERVICE_CUSTOMERS and "sent" in journal.columns:
                self._patch_customers(journal)
            if (new_rows := _get_rows_to_insert(name, journal)) is not None:
                if resuming and self._warehouse.exists(name):
                    new_rows = _filter_new_rows(
                        new_rows, self.read(name), _PRIMARY_KEYS[name]
                    )
                self._warehouse.append(name, new_rows)

        run_concurrently(
            self._warehouse.spark,
            *[partial(apply_to_table, name) for name in table_names],
        )
        self._warehouse.set_property(tables.WRITE_JOURNAL, _PENDING_TABLES_PROPERTY, "")

    def _patch_customers(self, journal: DataFrame) -> None:
        patches = journal.where(requests.is_customer_patch() & writes.is_accepted())
        customer_ids = patches.select("customer_id").distinct()
        target_customers = self.read(tables.SERVICE_CUSTOMERS).join(
            customer_ids, "customer_id", "left_semi"
        )
        self._live_customers().merge(writes.apply_patches(target_customers, patches))


def _get_rows_to_insert(name: str, journal: DataFrame) -> DataFrame | None:
    """Return the rows to insert into a table, or None if this kind of journal has no inserts."""
    if name == tables.SERVICE_CUSTOMERS:
        if "new_customer_id" not in journal.columns:
            return None
        new_customers = writes.extract_inserted_rows(journal, writes.customer_record())
        if "sent" not in journal.columns:
            return new_customers
        return writes.apply_patches(new_customers, journal).drop("patches_applied")
    if name == tables.SERVICE_ORDERS:
        return writes.extract_inserted_rows(journal, writes.order_record())
    if name == tables.ACTION_LOG:
        return writes.build_audit_events(journal).drop("request_id")
    if name == tables.LOGGED_REQUESTS:
        return journal.select("request_id", "event_id").dropna()
    empty_outcomes = create_literal_df(journal.sparkSession, [], OUTCOME_SCHEMA)
    return union_by_name(journal, empty_outcomes).select(*empty_outcomes.columns)


def _get_max_id(rows: DataFrame, key: str, recent: int | None) -> int:
    """Return the maximum ID, trying IDs >= ``recent`` first to skip files with only lower IDs."""
    if recent is not None and (
        max_id := last_id(rows.where(F.col(key) >= recent), key)
    ):
        return max_id
    return last_id(rows, key)


def _filter_new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing``.

    Keys increase over time, so filtering on the minimum incoming key skips older files.
    """
    (min_key,) = rows.agg(F.min(key)).first()
    return rows.join(
        existing.where(F.col(key) >= F.lit(min_key)).select(key), key, "left_anti"
    )
