"""Access to a deployment's layered warehouse tables in the Spark catalog."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.sql_text import identifier, quoted
from tierline.runtime import scratch_path
from tierline.sources.inputs import create_literal_df

# The Hive metastore cannot filter on a partition column that starts with an underscore.
BATCH_COLUMN = "batch_no"

_PROPERTY_PREFIX = "tierline."
_RUN_LOCK_TABLE = "control.run_lock"
# Snapshots are named <table>__<directory>, where the directory is <version>_<random hex>.
_SNAPSHOT_SUFFIX_PATTERN = r"__(?P<folder>(?P<serial>\d+)_[0-9a-f]{8})"
_LOG_SUFFIX = "_log"


class WarehouseLockedError(RuntimeError):
    """Raised when another run holds the warehouse lock."""


class Warehouse:
    """Reads and writes tables by their ``layer.table`` names.

    Each layer is a database named ``<catalog>_<layer>``, stored under ``location`` if given, so any
    SQL client on the same metastore can query it. Data is stored in external Parquet tables, which
    are not transactional: use a single writer per table, for example by locking with ``exclusive``.

    A table written by ``replace`` is a view over its current snapshot. One created by an append is
    a plain table and cannot be replaced. Old snapshots remain on disk; see ``retire_snapshots``.
    """

    def __init__(self, spark: SparkSession, catalog: str, location: str | None = None):
        self.spark = spark
        self.catalog = identifier(catalog)
        self.location = location
        self._layer_folders: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, for trial runs."""
        return cls(
            spark, f"scratch_{uuid4().hex[:12]}", scratch_path(spark, "warehouse")
        )

    def sql_name(self, name: str) -> str:
        """Return the qualified ``database.table`` name to use in SQL."""
        layer, table = map(identifier, name.split("."))
        return f"{self.catalog}_{layer}.{table}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(name))

    def read(self, name: str) -> DataFrame:
        """Read the table, dropping the batch partition column if present."""
        df = self._stored(name)
        if BATCH_COLUMN not in df.columns:
            return df
        # The filter drops no rows, but makes Spark plan with the actual partition sizes.
        return df.where(f"{BATCH_COLUMN} IS NOT NULL").drop(BATCH_COLUMN)

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        return (
            self.read(name)
            if self.exists(name)
            else create_literal_df(self.spark, [], schema)
        )

    def read_batches(
        self, name: str, first_batch_id: int, last_batch_id: int
    ) -> DataFrame:
        """Read the rows written by ``append_batch`` for an inclusive range of batch IDs."""
        return (
            self._stored(name)
            .where(F.col(BATCH_COLUMN).between(first_batch_id, last_batch_id))
            .drop(BATCH_COLUMN)
        )

    def stored_batches(self, name: str) -> list[int]:
        """Return the sorted IDs of the table's stored batches, using only partition metadata."""
        if not self.exists(name):
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.sql_name(name)}").collect()
        return sorted(
            int(row.partition.removeprefix(f"{BATCH_COLUMN}=")) for row in partitions
        )

    def ensure_layer(self, layer: str) -> str:
        """Create the layer's database if it does not exist, and return its location."""
        database = f"{self.catalog}_{identifier(layer)}"
        if layer not in self._layer_folders:
            location_clause = (
                "LOCATION " + quoted(f"{self.location}/{database}")
                if self.location
                else ""
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database} {location_clause}")
            uri = self.spark.catalog.getDatabase(database).locationUri
            self._layer_folders[layer] = unquote(uri)
        return self._layer_folders[layer]

    def ensure(
        self, name: str, schema: StructType | str, batched: bool = False
    ) -> None:
        """Create an empty table if none exists. ``batched`` partitions it for ``append_batch``."""
        if not self.exists(name):
            # Use a new directory so orphaned files from an old table are never read or overwritten.
            self._create_empty(
                name, schema, f"{self._home(name)}/{uuid4().hex}", batched
            )

    def has_log(self, name: str) -> bool:
        """Return whether ``ensure_log`` has created a change log for the current snapshot."""
        return self.exists(self.storage(name) + _LOG_SUFFIX)

    def ensure_log(self, name: str, schema: StructType) -> str:
        """Create the change log table if it is missing, and return its name.

        The log is partitioned by batch and lives as long as the current snapshot of ``name``.
        """
        snapshot = self.storage(name)
        if snapshot == name:
            raise ValueError(f"{name} has no snapshot of its own to lay changes over")
        log_table = snapshot + _LOG_SUFFIX
        if not self.exists(log_table):
            self._create_empty(
                log_table, schema, self._folder_of(log_table), batched=True
            )
        return log_table

    def replace(
        self, name: str, rows: DataFrame, keep_notes: bool = False
    ) -> DataFrame:
        """Atomically replace the table's data and schema, and return the stored rows.

        The new snapshot is fully written and registered before a single statement repoints the
        view. A failure at any step leaves the old data intact, and readers see either the old or
        the new snapshot. No files are overwritten, so running queries finish on the old snapshot.
        """
        current_table = self.storage(name)
        snapshot = (
            f"{name}__{_parse_snapshot_version(current_table) + 1}_{uuid4().hex[:8]}"
        )
        path = self._folder_of(snapshot)
        if current_table == name:
            self._require_no_log(name)
        properties = self._notes(current_table) if keep_notes else {}
        rows.write.parquet(path)
        self._declare(
            snapshot,
            rows.schema,
            path,
            _format_table_properties(properties) if properties else "",
        )
        self.define(name, f"SELECT * FROM {self.sql_name(snapshot)}")
        return self.read(name)

    def retire_snapshots(self, keep: int = 2) -> list[str]:
        """Drop all but the latest ``keep`` snapshots of each table from the catalog.

        Return their directories, which are no longer referenced and can be deleted.
        """
        if keep < 1:
            raise ValueError("The current snapshot must be kept.")
        expired_paths = []
        for name in self._catalogued():
            match = re.fullmatch(
                f"(?P<table>.+){_SNAPSHOT_SUFFIX_PATTERN}({_LOG_SUFFIX})?", name
            )
            if (
                match
                and int(match["serial"])
                <= _parse_snapshot_version(self.storage(match["table"])) - keep
            ):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
                expired_paths.append(self._folder_of(name))
        return expired_paths

    def define(self, name: str, query: str) -> None:
        """Create or update the view ``name`` over ``query``.

        An existing view is altered, because replacing it would leave it briefly missing.
        """
        self.ensure_layer(name.partition(".")[0])
        command = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.sql_name(name)} AS {query}")

    def storage(self, name: str) -> str:
        """Return the name of the table's current snapshot, or ``name`` if it has none."""
        if not self.exists(name):
            return name
        (ddl,) = self.spark.sql(f"SHOW CREATE TABLE {self.sql_name(name)}").collect()[0]
        match = re.search(
            f"{re.escape(self.sql_name(name))}({_SNAPSHOT_SUFFIX_PATTERN})", ddl, re.I
        )
        return name + match[1] if match else name

    def seed(self, name: str, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, unless it already exists."""
        if not self.exists(name):
            self.replace(name, rows)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it is missing.

        New columns are added to the schema. Existing rows are not rewritten and read them as null.
        """
        self.ensure(name, rows.schema)
        target = self.storage(name)
        existing_columns = {column.lower() for column in self._stored(target).columns}
        new_columns = StructType(
            [
                field
                for field in rows.schema
                if field.name.lower() not in existing_columns
            ]
        )
        if new_columns.fields:
            self._widen(name, target, new_columns)
        self._aligned(target, rows).write.insertInto(self.sql_name(target))

    def append_batch(
        self, name: str, rows: DataFrame, batch_id: int, gather: bool = False
    ) -> None:
        """Write a micro-batch to its own partition, overwriting it so that retries are idempotent.

        ``gather`` rebalances the rows to avoid small files when a batch spans many tasks.
        """
        self.ensure(name, rows.schema, batched=True)
        batch_df = self._aligned(name, rows.withColumn(BATCH_COLUMN, F.lit(batch_id)))
        output_df = batch_df.hint("rebalance") if gather else batch_df
        output_df.write.insertInto(self.sql_name(name), overwrite=True)

    def get_property(self, name: str, key: str) -> str | None:
        """Return a table property, or None if the property or the table is missing."""
        return self._notes(self.storage(name)).get(key) if self.exists(name) else None

    def set_property(self, name: str, key: str, value: str) -> None:
        """Set a ``tierline.``-prefixed table property, which lasts until the table is replaced."""
        target = self.sql_name(self.storage(name))
        self.spark.sql(
            f"ALTER TABLE {target} SET {_format_table_properties({key: value})}"
        )

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Lock the warehouse for one run, or raise ``WarehouseLockedError``.

        The lock is a view, because the metastore lets only one caller create a given name.
        """
        self.ensure_layer("control")
        lock_view = self.sql_name(_RUN_LOCK_TABLE)
        application_id = quoted(self.spark.sparkContext.applicationId)
        try:
            self.spark.sql(
                f"CREATE VIEW {lock_view} AS SELECT {application_id} AS application_id"
            )
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            raise WarehouseLockedError(
                f"Another run holds {self.catalog}; the view {lock_view} names it. "
                "If that run was killed, unlock the warehouse."
            ) from None
        try:
            yield
        finally:
            self.unlock()

    def unlock(self) -> None:
        """Release the run lock. Call this to clear a stale lock left by a killed run."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(_RUN_LOCK_TABLE)}")

    def _stored(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def _home(self, name: str) -> str:
        layer, table = name.split(".")
        return f"{self.ensure_layer(layer)}/{identifier(table)}"

    def _folder_of(self, snapshot_or_log: str) -> str:
        table, _, directory = snapshot_or_log.rpartition("__")
        return f"{self._home(table)}/{directory}"

    def _notes(self, name: str) -> dict[str, str]:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.sql_name(name)}"
        ).collect()
        return {
            key: value for key, value in properties if key.startswith(_PROPERTY_PREFIX)
        }

    def _catalogued(self) -> Iterator[str]:
        """Yield the name of every table in every layer, including snapshots and change logs."""
        for (database,) in self.spark.sql(
            f"SHOW SCHEMAS LIKE '{self.catalog}_*'"
        ).collect():
            layer = database[len(self.catalog) + 1 :]
            # An extra underscore means the database belongs to another warehouse.
            if "_" not in layer:
                tables = self.spark.sql(f"SHOW TABLES IN {database}").collect()
                yield from (f"{layer}.{row.tableName}" for row in tables)

    def _require_no_log(self, name: str) -> None:
        """Raise rather than recreate a table whose view is missing but whose change log remains."""
        database, table = self.sql_name(name).split(".")
        log_tables = self.spark.sql(
            f"SHOW TABLES IN {database} LIKE '{table}__*{_LOG_SUFFIX}'"
        ).collect()
        if log_tables:
            raise RuntimeError(
                f"{name} is missing, but {log_tables[-1].tableName} still has its changes"
            )

    def _create_empty(
        self, name: str, schema: StructType | str, path: str, batched: bool
    ) -> None:
        # A partitioned write of an empty DataFrame creates the directory without any data files.
        empty_df = self.spark.range(0).withColumn(BATCH_COLUMN, F.col("id"))
        empty_df.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)
        partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({BATCH_COLUMN} bigint)"
        self._declare(name, schema, path, partition_clause if batched else "")

    def _declare(
        self, name: str, schema: StructType | str, path: str, clauses: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(name)} ({_columns(schema)}) USING parquet "
            f"LOCATION {quoted(path)} {clauses}"
        )

    def _widen(self, name: str, target: str, new_columns: StructType) -> None:
        if target != name and self.exists(target + _LOG_SUFFIX):
            raise ValueError(
                f"{name} takes keyed changes, and gets new columns only when replaced"
            )
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(target)} ADD COLUMNS ({_columns(new_columns)})"
        )
        if target != name:
            self.define(name, f"SELECT * FROM {self.sql_name(target)}")

    def _aligned(self, name: str, rows: DataFrame) -> DataFrame:
        """Align the rows to the table's column order and bind them to the warehouse's session.

        A micro-batch has its own Spark session, whose writes would not be visible to this one.
        """
        return self._stored(name).limit(0).unionByName(rows, allowMissingColumns=True)


def _parse_snapshot_version(name: str) -> int:
    """Return the version number in a snapshot name, or 0 if the name has no snapshot suffix."""
    match = re.search(f"{_SNAPSHOT_SUFFIX_PATTERN}$", name)
    return int(match["serial"]) if match else 0


def _columns(schema: StructType | str) -> str:
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()


def _format_table_properties(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{quoted(key)} = {quoted(value)}" for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"
