"""Format conversations as prefix trees, so that shared leading turns are trained on only once.

Conversations are sorted by their turns, which gives a depth-first order of the prefix tree. Each
conversation then adds only the turns after its common prefix with the previous one. Position ids
and attention intervals restrict every token to its own conversation.

The sort uses range partitioning, so a prefix shared by most conversations is spread over as many
tasks as needed, and is repeated once in each resulting tree.
"""

import re
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.llm.batches import Batches, concat_ranges, slice_by_size, text_or_empty
from tierline.llm.tokenizing import CachingTokenizer, load_tokenizer
from tierline.runtime import map_batches

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 1024

# Each turn is formatted as <turn>role<text>content</turn>.
OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>"
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>|\|)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{OPEN_TURN}(.*?){OPEN_TEXT}(.*?){CLOSE_TURN}", re.DOTALL)

_TREE_SCHEMA = """
    tree_id bigint, token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<
        start: int, end: int, parent: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, leaf: int>>
"""
_CONVERSATION_SCHEMA = """
    conv_id bigint, tree_id bigint, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string
"""
# The range partition key uses one hash for each of this many leading turns, then one for all turns.
_TURNS_IN_RANGE_KEY = 16


def escape_markers(text: str) -> str:
    """Double backslashes, and insert one into each marker or special token such as ``<|...|>``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape_markers``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def build_chat_trees(
    turns: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TREE_TOKENS,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
    loss_role: str = "assistant",
) -> DataFrame:
    """Merge conversation turns (``conv_id``, ``turn``, ``role``, ``text``) into prefix trees.

    A tree holds conversations with the same first turn, and takes the id of its first conversation.
    It has ``token_ids``, their ``position_ids`` within a conversation, and ``loss_weights``: the
    number of conversations sharing the token for text from ``loss_role``, otherwise 0. Each entry
    in ``nodes`` is one turn, which causally ``attends`` to its own interval and those of its
    ancestors. Each entry in ``conversations`` references its ``leaf`` node. Conversations are never
    truncated, so each must fit in a single task, like a document, and one that exceeds
    ``max_tokens`` produces an oversized tree.

    Rows are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated
    as empty, duplicate rows become repeated turns, and all rows with a null id form one
    conversation. Other columns are ignored, and empty input produces no trees.
    """
    turns_df = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    turn_sizes = F.transform(
        "turns", lambda turn: F.octet_length(F.concat(turn["role"], turn["text"]))
    )
    conversations_df = (
        turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
        )
        .repartitionByRange(
            F.slice("path", 1, _TURNS_IN_RANGE_KEY), F.xxhash64("path"), "conv_id"
        )
        .sortWithinPartitions("path", "conv_id")
        .select(
            "conv_id",
            F.col("turns.role").alias("roles"),
            F.col("turns.text").alias("texts"),
            F.aggregate(
                turn_sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ).alias("size"),
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))
    new_tree = partial(_PrefixTree, max_tokens, max_conversations, loss_role)
    build_trees = partial(_build_tree_batches, tokenizer_file, new_tree, schema)
    return map_batches(conversations_df, build_trees, _TREE_SCHEMA)


def decode_conversations(trees_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each conversation from the tokens that its leaf attends to.

    Each output row has the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``, all
    text with a nonzero loss weight. With a lossless tokenizer these match the input exactly.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_SCHEMA))

    def decode_batches(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            for row_slice in slice_by_size(
                4 * batch["token_ids"].value_lengths().to_numpy()
            ):
                trees = [
                    batch[i : i + 1] for i in range(row_slice.start, row_slice.stop)
                ]
                records = [
                    record for tree in trees for record in _decode_tree(tokenizer, tree)
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

    projected_df = trees_df.select(
        "tree_id", "token_ids", "loss_weights", "nodes", "conversations"
    )
    return map_batches(projected_df, decode_batches, _CONVERSATION_SCHEMA)


@dataclass(frozen=True)
class _EncodedTurn:
    """A tokenized turn. ``said`` is the slice of ``tokens`` that encodes its text."""

    role: str
    text: str
    tokens: np.ndarray = field(compare=False)
    said: slice = field(compare=False)


@dataclass
class _Node:
    turn: _EncodedTurn
    parent: int | None
    start: int
    position: int
    attends: list[tuple[int, int]]
    conversations: int = 0


class _PrefixTree:
    """A prefix tree built from conversations added in depth-first order."""

    def __init__(self, max_tokens: int, max_conversations: int, loss_role: str) -> None:
        self._max_tokens = max_tokens
        self._max_conversations = max_conversations
        self._loss_role = loss_role
        self._nodes: list[_Node] = []
        self._path: list[int] = []
        self._size = 0
        self.leaves: list[tuple[int | None, int]] = []

    def has_room_for(self, turns: list[_EncodedTurn]) -> bool:
        prefix_length = self._shared(turns)
        n_new_tokens = sum(len(turn.tokens) for turn in turns[prefix_length:])
        fits_token_limit = (
            not n_new_tokens or self._size + n_new_tokens <= self._max_tokens
        )
        is_full = len(self.leaves) >= self._max_conversations
        return not self.leaves or (
            prefix_length > 0 and fits_token_limit and not is_full
        )

    def add(self, conv_id: int | None, turns: list[_EncodedTurn]) -> None:
        del self._path[self._shared(turns) :]
        for turn in turns[len(self._path) :]:
            self._extend_path(turn)
        for node_id in self._path:
            self._nodes[node_id].conversations += 1
        self.leaves.append((conv_id, self._path[-1]))

    def record(self) -> dict:
        lengths = np.array([len(node.turn.tokens) for node in self._nodes])
        weights = np.zeros(self._size, np.int32)
        for node in self._nodes:
            if node.turn.role == self._loss_role:
                weights[node.start :][node.turn.said] = node.conversations
        tokens = np.concatenate([node.turn.tokens for node in self._nodes])
        positions = concat_ranges(
            np.array([node.position for node in self._nodes]), lengths
        )
        return {
            "tree_id": self.leaves[0][0],
            "token_ids": tokens.astype(np.int32),
            "position_ids": positions.astype(np.int32),
            "loss_weights": weights,
            "nodes": [
                (n.start, n.attends[-1][1], n.parent, n.attends) for n in self._nodes
            ],
            "conversations": self.leaves,
        }

    def _shared(self, turns: list[_EncodedTurn]) -> int:
        matches = [
            self._nodes[node_id].turn == turn
            for node_id, turn in zip(self._path, turns)
        ]
        return [*matches, False].index(False)

    def _extend_path(self, turn: _EncodedTurn) -> None:
        parent = self._path[-1] if self._path else None
        parent_intervals = [] if parent is None else self._nodes[parent].attends
        start = self._size
        end = self._size + len(turn.tokens)
        if parent_intervals and parent_intervals[-1][1] == start:
            intervals = [*parent_intervals[:-1], (parent_intervals[-1][0], end)]
        else:
            intervals = [*parent_intervals, (start, end)]
        self._path.append(len(self._nodes))
        self._nodes.append(
            _Node(
                turn, parent, start, sum(b - a for a, b in parent_intervals), intervals
            )
        )
        self._size = end


def _build_tree_batches(
    tokenizer_file: str, new_tree: partial, schema: pa.Schema, batches: Batches
) -> Batches:
    tree = new_tree()
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy()):
            completed_trees = []
            encoded = _encode_conversations(
                load_tokenizer(tokenizer_file), batch[row_slice]
            )
            for conv_id, turns in zip(
                batch["conv_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                if not tree.has_room_for(turns):
                    completed_trees.append(tree.record())
                    tree = new_tree()
                tree.add(conv_id, turns)
            yield pa.RecordBatch.from_pylist(completed_trees, schema)
    if tree.leaves:
        yield pa.RecordBatch.from_pylist([tree.record()], schema)


def _encode_conversations(
    tokenizer: CachingTokenizer, conversations: pa.RecordBatch
) -> list[list[_EncodedTurn]]:
    """Tokenize markers and text separately, so that no token crosses a loss mask boundary."""
    messages = list(
        zip(*[conversations[name].flatten().to_pylist() for name in ("roles", "texts")])
    )
    parts = [
        part
        for role, text in messages
        for part in (
            OPEN_TURN + escape_markers(role) + OPEN_TEXT,
            escape_markers(text),
            CLOSE_TURN,
        )
    ]
    token_ids, offsets = tokenizer.encode(pa.array(parts, pa.large_string()))
    turns = []
    for i, (role, text) in enumerate(messages):
        start, text_start, text_end, end = offsets[3 * i : 3 * i + 4]
        turns.append(
            _EncodedTurn(
                role,
                text,
                token_ids[start:end],
                slice(text_start - start, text_end - start),
            )
        )
    conv_offsets = conversations["roles"].offsets.to_numpy()
    return [
        turns[start:stop] for start, stop in pairwise(conv_offsets - conv_offsets[0])
    ]


def _decode_tree(tokenizer: CachingTokenizer, tree: pa.RecordBatch) -> list[dict]:
    tokens, weights = (
        tree[name].flatten().to_numpy() for name in ("token_ids", "loss_weights")
    )
    nodes, records = tree["nodes"][0].as_py(), []
    for conversation in tree["conversations"][0].as_py():
        intervals = nodes[conversation["leaf"]]["attends"]
        token_indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        formatted = tokenizer.decode(tokens[token_indices])
        records.append(
            {
                "conv_id": conversation["conv_id"],
                "tree_id": tree["tree_id"][0].as_py(),
                "formatted": formatted,
                "turns": [
                    tuple(map(unescape, turn))
                    for turn in _TURN_PATTERN.findall(formatted)
                ],
                "loss_text": unescape(
                    tokenizer.decode(tokens[token_indices[weights[token_indices] > 0]])
                ),
            }
        )
    return records
