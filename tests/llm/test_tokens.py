"""Test the caching tokenizer, the wavelet matrix and token shard round trips."""

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, encoded, generate_text
from tests.support import collect_by_key, values
from tierline.llm.token_shards import Shard, write_token_shards
from tierline.llm.tokenizing import (
    CachingTokenizer,
    default_tokenizer_file,
    load_tokenizer,
)
from tierline.llm.wavelet import WaveletMatrix

FRAGMENTS = [
    *" \n\t.,'!?aZs1é\u00a0\u2003\u3000\x1c\x85中😀",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_cached_encoding_matches_full_text_encoding(texts):
    ids, offsets = load_tokenizer(default_tokenizer_file()).encode(
        pa.array(texts, pa.string()), 0
    )
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        [*encoded(text), 0] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = generate_text(1, 50)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert CachingTokenizer(path).encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize(
    ("length", "limit"), [(1, 1), (512, 2), (1023, 256), (70_000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, limit):
    rng = np.random.default_rng(length)
    tokens = np.where(rng.random(length) < 0.5, 0, rng.integers(limit, size=length))
    matrix = WaveletMatrix.of(tokens)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (0, int(tokens.max()), limit, 2**40, -1):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        start, stop = length // 3, length // 2
        assert matrix.count(token, start, stop) == (tokens[start:stop] == token).sum()


def test_shards_round_trip_and_support_token_lookups(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "a tie"),
        *[(100 - n, generate_text(n, 300)) for n in range(40)],
    ]
    path = tmp_path / "shards"
    shards = write_token_shards(
        documents(spark, rows), str(path), default_tokenizer_file(), shard_tokens=5000
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    ids_per_doc = [[*encoded(text), 0] for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    assert [
        (start, doc_id, n_tokens, np.frombuffer(packed, "<u4").tolist())
        for doc_id, start, n_tokens, packed in shards.documents()
        .sort("start")
        .collect()
    ] == [
        (start, row[0], len(ids), ids)
        for start, row, ids in zip(starts, rows, ids_per_doc)
    ]

    all_tokens = [
        (token, row[0], offset)
        for row, ids in zip(rows, ids_per_doc)
        for offset, token in enumerate(ids)
    ]
    full_stops = {
        pos: entry[1:] for pos, entry in enumerate(all_tokens) if entry[0] == 13
    }
    assert shards.n_tokens == len(all_tokens)
    assert (
        collect_by_key(shards.occurrences(13), "position", "doc_id", "offset")
        == full_stops
    )
    assert values(shards.counts([0, 13, 99_999])) == [
        (0, sum(entry[0] == 0 for entry in all_tokens)),
        (13, len(full_stops)),
        (99_999, 0),
    ]
    positions = [0, 777, len(all_tokens) - 1]
    tokens_df = shards.tokens_at([-1, *positions, len(all_tokens)])
    assert collect_by_key(tokens_df, *tokens_df.columns) == {
        pos: all_tokens[pos] for pos in positions
    }

    loaded_shards = [Shard.open(str(file)) for file in path.glob("*.parquet")]
    assert (
        sum(shard.tokens.length for shard in loaded_shards) == len(all_tokens)
        and len(loaded_shards) > 5
    )
    assert all(
        shard.tokens.length <= 5000 or len(shard.doc_ids) == 1
        for shard in loaded_shards
    )
    assert sum(file.stat().st_size for file in path.glob("*.parquet")) < 2 * len(
        all_tokens
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path / "s"), default_tokenizer_file()
    )
    assert (
        shards.n_tokens == 0
        and shards.documents().isEmpty()
        and shards.counts([0]).isEmpty()
    )
