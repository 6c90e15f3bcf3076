"""Test that sequence packing preserves all input tokens and respects the sequence limits."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, encoded, generate_text
from tierline.llm.packing import (
    Piece,
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from tierline.llm.tokenizing import default_tokenizer_file
from tierline.sources.inputs import create_literal_df


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def assert_valid_packing(pieces, examples, limits) -> list[list]:
    """Assert that each token is packed exactly once and all limits hold. Return the sequences."""
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(unpack_token_ids(piece.token_ids))
    )
    expected = (
        (doc_id, len(ids), *entry)
        for doc_id, ids in examples
        for entry in enumerate(ids)
    )
    assert actual == Counter(expected)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, size = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert size <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


def test_cut_to_fill_splits_documents_to_avoid_padding(spark):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, generate_text(n, 200)) for n in range(60)]]
    packed = pack_examples(
        documents(spark, rows), default_tokenizer_file(), cut_to_fill=True
    )
    examples = [(doc_id, [*encoded(text), 0]) for doc_id, text in rows]
    sequences = assert_valid_packing(
        packed.coalesce(1).collect(), examples, SequenceLimits()
    )
    unfilled = [seq for seq in sequences if sum(piece.length for piece in seq) < 1024]
    assert len(unfilled) <= packed.rdd.getNumPartitions()


@pytest.mark.parametrize("cut_to_fill", [False, True])
def test_instruction_packing_respects_token_segment_and_loss_limits(spark, cut_to_fill):
    rows = [
        (n, generate_text(n, n * 7 % 23) or None, generate_text(-n, n * 5 % 17))
        for n in range(150)
    ]
    rows.append((150, generate_text(0, 100), generate_text(1, 100)))
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=64)
    df = create_literal_df(spark, rows, "doc_id bigint, question string, text string")
    packed = pack_examples(
        df, default_tokenizer_file(), limits, "question", cut_to_fill
    )
    pieces = packed.collect()
    assert_valid_packing(
        pieces,
        [(n, [*encoded(prompt), *encoded(text), 0]) for n, prompt, text in rows],
        limits,
    )
    loss_tokens_by_doc = Counter()
    for piece in pieces:
        loss_tokens_by_doc[piece.doc_id] += piece.loss_tokens
    assert loss_tokens_by_doc == {n: len(encoded(text)) + 1 for n, _, text in rows}
    assert cut_to_fill or {piece.doc_id for piece in pieces if piece.start} == {150}


def test_dot_product_heuristic_pairs_complementary_examples():
    low_loss, high_loss = (50, 5), (50, 45)
    examples = [
        Piece(n, 0, *sizes)
        for n, sizes in enumerate([low_loss] * 10 + [high_loss] * 10)
    ]
    sequences = list(
        fill_sequences(examples, SequenceLimits(100, 4, 50), cut_to_fill=False)
    )
    assert [[piece.loss_tokens for piece in seq] for seq in sequences] == [[45, 5]] * 10
    assert [piece.example for piece in sequences[0]] == [10, 0]


@pytest.mark.parametrize(("text", "padded"), [("a b c", 4), ("a b c d", 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padded):
    pieces = pack_examples(documents(spark, [(1, text)]), default_tokenizer_file())
    (sequence,) = assemble_sequences(pieces, 16, pad_id=258).collect()
    assert (
        unpack_token_ids(sequence.token_ids)
        == [*encoded(text), 0, *[258] * 16][:padded]
    )


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert pack_examples(documents(spark, []), default_tokenizer_file()).isEmpty()
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)
