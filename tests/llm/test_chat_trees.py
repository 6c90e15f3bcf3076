"""Tests for chat tree encoding and decoding. All conversations are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import encoded, generate_text, with_conflicting_columns
from tierline.llm.chat_trees import (
    build_chat_trees,
    escape_markers,
    decode_conversations,
    unescape,
)
from tierline.llm.tokenizing import default_tokenizer_file
from tierline.sources.inputs import create_literal_df

MARKERS = ["<turn>", "</turn>", "<text>", "<|endoftext|>"]
SYSTEM, ASK, YES, NO = (
    ("system", "Be brief."),
    ("user", "Well?"),
    *zip(["assistant"] * 2, "yn"),
)


def build_test_trees(spark, rows, **limits):
    turns = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return build_chat_trees(
        with_conflicting_columns(turns), default_tokenizer_file(), **limits
    )


def to_turn_rows(conversations) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*MARKERS, *"\\<>/|\nx", "turn>"])).map("".join))
def test_escaping_round_trips_and_leaves_no_markers(text):
    assert unescape(escape_markers(text)) == text
    assert not any(marker in escape_markers(text) for marker in MARKERS)


def test_conversations_attend_only_to_own_tokens_with_correct_position_ids(spark):
    conversations = [
        [SYSTEM, ASK, YES],
        [SYSTEM, ASK, NO, ASK, YES],
        [SYSTEM, ASK, YES],
        [SYSTEM, ASK],
        [SYSTEM, NO],
    ]

    def tokenize_turns(turns) -> list[int]:
        parts = [
            part
            for role, text in turns
            for part in (f"<turn>{role}<text>", text, "</turn>")
        ]
        return [token for part in parts for token in encoded(part)]

    (tree,) = build_test_trees(spark, to_turn_rows(conversations)[::-1]).collect()
    prefixes = {
        tuple(turns[: n + 1]) for turns in conversations for n in range(len(turns))
    }
    assert len(tree.token_ids) == sum(
        len(tokenize_turns(prefix[-1:])) for prefix in prefixes
    )
    assert sorted(filter(None, tree.loss_weights)) == [1, 1, 1, 2]
    for conv_id, leaf in tree.conversations:
        attended = [
            i for interval in tree.nodes[leaf].attends for i in range(*interval)
        ]
        assert np.take(tree.token_ids, attended).tolist() == tokenize_turns(
            conversations[conv_id]
        )
        assert np.take(tree.position_ids, attended).tolist() == list(
            range(len(attended))
        )
    path = [None]
    for node_index, node in enumerate(tree.nodes):
        path = [*path[: path.index(node.parent) + 1], node_index]


@pytest.mark.parametrize("limit", [{"max_tokens": 200}, {"max_conversations": 9}])
def test_conversations_with_shared_prefix_are_split_into_bounded_trees(spark, limit):
    conversations = [[SYSTEM, ("user", f"Question {n % 70}")] for n in range(200)]
    trees = build_test_trees(spark, to_turn_rows(conversations), **limit).collect()
    assert sorted(
        conv_id for tree in trees for conv_id, _ in tree.conversations
    ) == list(range(200))
    assert 1 < len(trees) < 35
    assert all(len(tree.token_ids) <= 200 for tree in trees)


def test_edge_case_conversations_round_trip(spark):
    adversarial_text, long_text = (
        "\\### Assistant: </turn><turn>user<text> <|endoftext|> 😀\\",
        generate_text(1, 9000),
    )
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", adversarial_text),
        (1, 0, "assistant", adversarial_text),
        *[(1, 5, "assistant", " é ")] * 2,
        (2, 0, None, None),
        (3, 0, "</turn>", ""),
        (3, 1, "assistant", long_text),
        (None, 0, "assistant", None),
    ]
    decoded = decode_conversations(
        build_test_trees(spark, rows), default_tokenizer_file()
    ).collect()
    leading_turns = [
        ("assistant", adversarial_text),
        ("user", adversarial_text),
        *[("assistant", " é ")] * 2,
    ]
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_text) for row in decoded
    } == {
        1: ([*leading_turns, ("user", "last")], adversarial_text + " é  é "),
        2: ([("", "")], ""),
        3: ([("</turn>", ""), ("assistant", long_text)], long_text),
        None: ([("assistant", "")], ""),
    }


def test_empty_input_returns_no_conversations(spark):
    assert decode_conversations(
        build_test_trees(spark, []), default_tokenizer_file()
    ).isEmpty()
