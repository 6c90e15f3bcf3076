"""Store a tokenized corpus as wavelet-matrix shards, which serve as both storage and index.

A shard is one Zstandard-compressed Parquet file with one record: the bit planes, their rank
directories, and the ids and lengths of its documents. Spark's writer commits the files, so failed
or retried tasks leave no partial or duplicate output.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from tierline.llm.tokenizing import END_OF_DOCUMENT, load_tokenizer, pack_ids
from tierline.llm.wavelet import BitPlane, WaveletMatrix
from tierline.runtime import map_batches

SHARD_TOKENS = 1 << 23

_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, planes array<binary>, rank_directories array<binary>"
)


@dataclass(frozen=True)
class Shard:
    """The tokens of consecutive documents, with each document's offset in the shard."""

    tokens: WaveletMatrix
    doc_ids: pa.Array
    doc_offsets: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Load one shard file without Spark, e.g. from a training job."""
        return cls.from_record(pq.read_table(path))

    @classmethod
    def from_record(cls, record: pa.RecordBatch | pa.Table) -> "Shard":
        bits = record["planes"][0].as_py()
        directories = record["rank_directories"][0].as_py()
        planes = list(map(BitPlane.from_bytes, bits, directories))
        offsets = lengths_to_offsets(record["doc_lengths"][0].values.to_numpy())
        return cls(
            WaveletMatrix(int(offsets[-1]), planes),
            record["doc_ids"][0].values,
            offsets,
        )

    def locate(self, positions: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Map each shard position to its ``doc_id`` and its ``offset`` within that document."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        offsets = positions - self.doc_offsets[doc_indices]
        return {"doc_id": self.doc_ids.take(doc_indices), "offset": offsets}


class TokenShards:
    """Reads the shards in the directory ``path`` as one sequence of token ids."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # Collects only one token count per written partition, without reading the bit planes.
        sizes = dict(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
        starts = lengths_to_offsets(
            [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
        )
        part_start = F.expr(
            f"array({', '.join(f'{start}L' for start in starts)})[part]"
        )
        self.n_tokens = int(starts[-1])
        self._shards = shards.withColumn("start", part_start + F.col("start_in_part"))

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start``, ``n_tokens`` and ``token_ids``.

        The ids are packed as little-endian unsigned 32-bit integers.
        """

        def decode_documents(shard: Shard, start: int) -> Iterator[dict]:
            ids = shard.tokens.decode()
            lengths = np.diff(shard.doc_offsets)
            for rows in slice_by_size(4 * lengths):
                offsets = shard.doc_offsets[rows.start : rows.stop + 1]
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": start + offsets[:-1],
                    "n_tokens": lengths[rows],
                    "token_ids": pack_ids(
                        ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                    ),
                }

        return self._ask(
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank lookups per plane."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            counts = np.array(
                [shard.tokens.count(token) for token in unique_ids], np.int64
            )
            yield {"token_id": np.array(unique_ids, np.int64), "occurrences": counts}

        shard_counts = self._ask(count_tokens, "token_id bigint, occurrences bigint")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every global ``position`` of a token, with its ``doc_id`` and ``offset``."""

        def find_positions(shard: Shard, start: int) -> Iterator[dict]:
            positions = shard.tokens.occurrences(token_id)
            yield {"position": start + positions, **shard.locate(positions)}

        return self._ask(
            find_positions, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id``, ``doc_id`` and ``offset`` at each in-range ``position``."""
        requested = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: Shard, start: int) -> Iterator[dict]:
            in_shard = requested[
                (requested >= start) & (requested < start + shard.tokens.length)
            ]
            tokens = shard.tokens.access(in_shard - start)
            yield {
                "position": in_shard,
                "token_id": tokens,
                **shard.locate(in_shard - start),
            }

        return self._ask(
            read_tokens,
            "position bigint, token_id bigint, doc_id bigint, offset bigint",
        )

    def _ask(
        self, query_fn: Callable[[Shard, int], Iterator[dict]], schema: str
    ) -> DataFrame:
        def query_shards(batches: Batches) -> Batches:
            for batch in batches:
                for row, start in enumerate(batch["start"].to_pylist()):
                    shard = Shard.from_record(batch[row : row + 1])
                    yield from map(pa.record_batch, query_fn(shard, start))

        return map_batches(self._shards, query_shards, schema)


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_OF_DOCUMENT,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize documents, append ``end_id`` to each, and write to the new directory ``path``.

    Documents are sorted by ``doc_id`` (nulls first), then by text; duplicate rows are kept. A null
    or empty text is encoded as just ``end_id``. Documents are never split: a shard holds at most
    ``shard_tokens`` ids, or one longer document. Other columns are ignored, and empty input
    produces no shards.
    """
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    build_fn = partial(_build_shards, tokenizer_file, end_id, shard_tokens)
    shards = map_batches(sorted_docs, build_fn, _SHARD_SCHEMA)
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(path)
    return TokenShards(documents.sparkSession, path)


def _build_shards(
    tokenizer_file: str, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    partition_id = start = size = 0
    doc_ids, doc_tokens = [], []
    for batch in split_text_batches(batches):
        partition_id = batch["part"][0].as_py()
        ids, offsets = load_tokenizer(tokenizer_file).encode(batch["text"], end_id)
        ids = ids.astype(np.min_scalar_type(ids.max()))
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            if doc_tokens and size + len(tokens) > shard_tokens:
                yield _shard_record(partition_id, start, doc_ids, doc_tokens)
                start = start + size
                size = 0
                doc_ids = []
                doc_tokens = []
            doc_ids.append(doc_id)
            doc_tokens.append(tokens)
            size += len(tokens)
    if doc_tokens:
        yield _shard_record(partition_id, start, doc_ids, doc_tokens)


def _shard_record(
    partition_id: int,
    start: int,
    doc_ids: list[int | None],
    doc_tokens: list[np.ndarray],
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(doc_tokens))
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "start_in_part": [start],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [[len(tokens) for tokens in doc_tokens]],
            "planes": [[plane.blocks.tobytes() for plane in matrix.planes]],
            "rank_directories": [
                [plane.ones_before.tobytes() for plane in matrix.planes]
            ],
        }
    )
