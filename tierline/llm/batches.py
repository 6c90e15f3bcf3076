"""Helpers for running NumPy code on size-bounded slices of Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.packed import serialize_table, deserialize_table
from tierline.runtime import map_batches, ship_package

Batches = Iterator[pa.RecordBatch]

MAX_SLICE_BYTES = 4 << 20
MAX_SLICE_ROWS = 4096


class BroadcastTable:
    """A size-bounded table that any task in the application can read as Arrow batches.

    It is broadcast one compressed chunk at a time, so it is never collected all at once.
    """

    def __init__(self, rows: DataFrame) -> None:
        def serialize_chunks(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                for row_slice in slice_by_size(
                    np.full(len(batch), batch.nbytes // len(batch))
                ):
                    yield pa.record_batch(
                        {"piece": [serialize_table(batch[row_slice])]}
                    )
            _release_memory()

        chunks = map_batches(rows, serialize_chunks, "piece binary").toLocalIterator()
        self._pieces = [
            rows.sparkSession.sparkContext.broadcast(row.piece) for row in chunks
        ]

    def __iter__(self) -> Batches:
        for chunk in self._pieces:
            yield from deserialize_table(chunk.value).to_batches()


def text_or_empty(name: str = "text") -> Column:
    """Return the column ``name`` as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, the two document columns that operators read."""
    return documents_df.select(F.col("doc_id").cast("bigint"), text_or_empty())


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of the given columns."""
    ship_package(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(columns[0]).to_numpy())
        results = [
            func(*[column[row_slice] for column in columns]) for row_slice in row_slices
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)(
        F.coalesce(text, F.lit("")), *extra_columns
    )


def slice_by_size(
    sizes: np.ndarray, max_size: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices whose total size is within ``max_size``. Oversized rows get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> Batches:
    """Split batches so that each holds a bounded amount of text."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in columns)
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes))
        _release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by numeric ``keys`` to group boundaries, yielding group offsets too."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        pending_group = batch[group_starts[-1] :]
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], group_starts
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_values_and_offsets(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array; inverse of ``to_list_array``."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def _release_memory() -> None:
    """Release unused Arrow memory, which idle workers would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()
