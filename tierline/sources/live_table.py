"""A keyed merge-on-read table whose update cost scales with the changes, not the table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.scale.profile import fits_broadcast, estimate_size_in_bytes
from tierline.sources.inputs import create_literal_df
from tierline.sources.warehouse import BATCH_COLUMN, Warehouse

MAX_LOGGED_BATCHES = 500
MAX_LOG_SHARE = 0.1


class MergeOnReadTable:
    """Exposes the table ``name`` as a view that merges its snapshot with a log of upserts.

    Merging changes directly into Parquet would rewrite most of a large table every time. Instead,
    each batch is appended to the log and is visible immediately. The log is compacted into a new
    snapshot once it reaches ``MAX_LOG_SHARE`` of the snapshot size and is too large to broadcast,
    or holds ``MAX_LOGGED_BATCHES`` batches. Each log is tied to its snapshot, so the single
    statement that switches to the new snapshot also retires the old log.

    If ``schema`` is given and the table does not exist, it is created empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        if schema is not None:
            warehouse.seed(
                name,
                create_literal_df(warehouse.spark, [], schema.toNullable().toDDL()),
            )
        self._warehouse = warehouse
        self._name = name
        self._keys = keys
        self._columns = warehouse.read(name).columns
        self._open_log()

    def before(self, batch_id: int) -> DataFrame:
        """Return the table state before ``batch_id``, even if an earlier attempt committed it."""
        return self._warehouse.spark.sql(self._query(f"{BATCH_COLUMN} < {batch_id}"))

    def merge(self, changes: DataFrame, keep: Column | None = None) -> None:
        """Append the changes to the log as the next batch. This operation is idempotent."""
        batch_id = max(self._warehouse.stored_batches(self._log), default=-1) + 1
        self.fold_if_due(batch_id)
        self.upsert(changes, batch_id, keep)

    def compact(self) -> None:
        """Compact the log now if the next merge would, so reads until then avoid merging it."""
        if batch_ids := self._warehouse.stored_batches(self._log):
            self.fold_if_due(batch_ids[-1] + 1)

    def fold_if_due(self, batch_id: int) -> None:
        """Compact earlier batches into the snapshot if due. Call before any read in a batch."""
        batch_ids = [
            n for n in self._warehouse.stored_batches(self._log) if n < batch_id
        ]
        if not batch_ids:
            return
        log_df = self._warehouse.read_batches(self._log, batch_ids[0], batch_ids[-1])
        max_log_bytes = MAX_LOG_SHARE * estimate_size_in_bytes(
            self._warehouse.read(self._snapshot)
        )
        is_oversized = estimate_size_in_bytes(
            log_df
        ) >= max_log_bytes and not fits_broadcast(log_df)
        if is_oversized or len(batch_ids) >= MAX_LOGGED_BATCHES:
            self._warehouse.replace(self._name, self.before(batch_id), keep_notes=True)
            self._open_log()

    def upsert(
        self, changes: DataFrame, batch_id: int, keep: Column | None = None
    ) -> None:
        """Upsert the changes that satisfy ``keep``, and write tombstones for the rest.

        ``changes`` must have one row per key. Keys are compared with null-safe equality.
        """
        entries = self._entries(changes, F.lit(True) if keep is None else keep)
        self._warehouse.append_batch(self._log, entries, batch_id, gather=True)

    def _entries(self, rows: DataFrame, keep: Column) -> DataFrame:
        value_columns = [column for column in self._columns if column not in self._keys]
        return rows.select(
            *self._keys, F.when(keep, F.struct(*value_columns)).alias("row")
        )

    def _open_log(self) -> None:
        log_schema = self._entries(self._warehouse.read(self._name), F.lit(True)).schema
        self._snapshot = self._warehouse.storage(self._name)
        self._log = self._warehouse.ensure_log(self._name, log_schema)
        self._warehouse.define(self._name, self._query(f"{BATCH_COLUMN} >= 0"))

    def _query(self, batches: str) -> str:
        keys = ", ".join(self._keys)
        columns = ", ".join(self._columns)
        join_condition = " AND ".join(
            f"snapshot.{key} <=> recent.{key}" for key in self._keys
        )
        return f"""
            WITH recent AS (
                SELECT {keys}, max_by(row, {BATCH_COLUMN}) AS row
                FROM {self._warehouse.sql_name(self._log)} WHERE {batches} GROUP BY {keys}
            )
            SELECT {columns} FROM {self._warehouse.sql_name(self._snapshot)} snapshot
            LEFT ANTI JOIN recent ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT {keys}, row.* FROM recent WHERE row IS NOT NULL)
        """
