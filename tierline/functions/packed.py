"""Compressed serialization of Arrow tables for shuffles, streaming state and broadcasts."""

import pyarrow as pa


def serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize the rows and their schema as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes) -> pa.Table:
    """Deserialize the output of ``serialize_table``."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
