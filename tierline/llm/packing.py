"""Pack examples into training sequences under three simultaneous limits.

Each example consumes tokens, one segment, and loss tokens. Sequences are filled using the
dot-product heuristic for vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for
vector bin packing", 2011): among the examples that fit, pick the one whose demand vector has the
largest dot product with the remaining capacity. Each task packs its own partition in batches of a
few thousand rows, so no text or tokens are shuffled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    lengths_to_offsets,
    text_or_empty,
    split_text_batches,
)
from tierline.llm.tokenizing import END_OF_DOCUMENT, load_tokenizer, pack_ids
from tierline.runtime import map_batches

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)
_SEQUENCES_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A contiguous slice of an example whose last ``loss_tokens`` tokens contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and a possibly empty remainder."""
        prompt_tokens = self.length - self.loss_tokens
        length = min(self.length, tokens, prompt_tokens + loss_tokens)
        loss = max(length - prompt_tokens, 0)
        return (
            Piece(self.example, self.start, length, loss),
            Piece(
                self.example,
                self.start + length,
                self.length - length,
                self.loss_tokens - loss,
            ),
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    cut_to_fill: bool = False,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Assign each token of each example to exactly one sequence and return one row per piece.

    An example consists of the optional ``prompt_col`` column, followed by ``text`` and ``end_id``.
    All tokens except the prompt contribute to the loss. An example is split only if it exceeds a
    limit on its own or, with ``cut_to_fill``, if no whole example fits the rest of a sequence.

    A piece covers ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``.
    Its last ``loss_tokens`` tokens contribute to the loss. It is placed at ``offset`` in
    ``sequence_id``, and ``token_ids`` stores its tokens as little-endian unsigned 32-bit integers.
    Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``, and a null prompt is treated as empty.
    Duplicate rows are packed once per occurrence, and ties are broken by input order. Null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    input_df = examples.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty(),
        (text_or_empty(prompt_col) if prompt_col else F.lit("")).alias("prompt"),
    )
    pack = partial(_pack_partition, tokenizer_file, limits, cut_to_fill, end_id)
    unique_id = F.spark_partition_id() * _SEQUENCES_PER_PARTITION + F.col("sequence_id")
    return map_batches(input_df, pack, _PIECE_SCHEMA).withColumn(
        "sequence_id", unique_id
    )


def assemble_sequences(
    pieces: DataFrame, length: int, pad_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``token_ids`` and ``segments``.

    Token ids are padded to ``length`` unless the token count is a power of two.
    """
    piece = F.struct("offset", "length", "loss_tokens", "doc_id", "token_ids")
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_len = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        F.greatest("n_tokens", F.lit(length))
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.call_function("rpad", ids, (4 * padded_len).cast("int"), padding).alias(
            "token_ids"
        ),
        F.transform("pieces", lambda x: x.dropFields("token_ids")).alias("segments"),
    )


def fill_sequences(
    examples: list[Piece], limits: SequenceLimits, cut_to_fill: bool
) -> Iterator[list[Piece]]:
    """Pack examples using the dot-product heuristic and yield the pieces of each sequence."""
    pending = []
    for remainder in examples:
        while remainder.length:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if piece.length == limits.tokens:
                yield [piece]
            else:
                pending.append(piece)
    if not pending:
        return

    capacity = np.array(astuple(limits), float)
    demands = np.array(
        [(piece.length, 1, piece.loss_tokens) for piece in pending], float
    ).T.copy()
    # Normalize demand and remaining space by capacity, and weight scarce resources more heavily.
    weights = demands.mean(axis=1) / capacity**3
    unplaced = np.ones(len(pending), bool)
    while unplaced.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and unplaced.any():
            scores = ((weights * remaining) @ demands) * unplaced
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            best = feasible_scores.argmax()
            if not feasible_scores[best]:
                if not cut_to_fill:
                    break
                best = scores.argmax()
            piece, pending[best] = pending[best].cut(
                int(remaining[0]), int(remaining[2])
            )
            if not piece.length:
                break
            sequence.append(piece)
            remaining -= (piece.length, 1, piece.loss_tokens)
            demands[:, best] -= (piece.length, 0, piece.loss_tokens)
            unplaced[best] = pending[best].length > 0
        yield sequence


def _pack_partition(
    tokenizer_file: str,
    limits: SequenceLimits,
    cut_to_fill: bool,
    end_id: int,
    batches: Batches,
) -> Batches:
    next_id = 0
    for batch in split_text_batches(batches, ("prompt", "text")):
        tokens, examples = _encode_examples(tokenizer_file, end_id, batch)
        sequences = list(fill_sequences(examples, limits, cut_to_fill))
        pieces = [piece for sequence in sequences for piece in sequence]
        example_idx, start, length, loss_tokens = np.array(pieces, np.int64).T
        sizes = [len(sequence) for sequence in sequences]
        sequence_idx = np.repeat(np.arange(len(sizes)), sizes)
        offsets = lengths_to_offsets(length)
        ids = np.concatenate([tokens[p.example][p.start :][: p.length] for p in pieces])
        first_id = next_id
        next_id = next_id + len(sequences)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(example_idx),
                "start": start,
                "length": length,
                "loss_tokens": loss_tokens,
                "doc_tokens": np.array([example.length for example in examples])[
                    example_idx
                ],
                "sequence_id": first_id + sequence_idx,
                "offset": offsets[:-1]
                - offsets[lengths_to_offsets(sizes)[sequence_idx]],
                "token_ids": pack_ids(ids, offsets),
            }
        )


def _encode_examples(
    tokenizer_file: str, end_id: int, batch: pa.RecordBatch
) -> tuple[list[np.ndarray], list[Piece]]:
    tokenizer = load_tokenizer(tokenizer_file)
    prompt_ids, prompt_offsets = tokenizer.encode(batch["prompt"])
    text_ids, text_offsets = tokenizer.encode(batch["text"], end_id)
    texts = np.split(text_ids, text_offsets[1:-1])
    tokens = list(map(np.append, np.split(prompt_ids, prompt_offsets[1:-1]), texts))
    return tokens, [
        Piece(row, 0, len(tokens[row]), len(text)) for row, text in enumerate(texts)
    ]
