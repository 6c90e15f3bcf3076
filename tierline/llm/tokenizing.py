"""Tokenize texts with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
resulting boundaries. Splitting a text where that regex always splits therefore leaves its token ids
unchanged, and lets a worker serve previously seen words from a cache.
"""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierline.llm.batches import (
    to_list_array,
    get_values_and_offsets,
    lengths_to_offsets,
)

END_OF_DOCUMENT = 0
WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 48
_WORD_BATCH_SIZE = 4096


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_lookup_table(b".,;:!?\n")
# The UTF-8 lead bytes of all whitespace characters.
_IS_SPACE_LEAD_BYTE = _byte_lookup_table(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokenizers other than byte-level BPE fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_between_words(self._tokenizer)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        data, text_offsets = _utf8_buffers(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        ids, word_offsets = get_values_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids back into text."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._known_words, value_set=words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(word_indices.is_valid()), new_ids]
        )
        # No eviction: frequent words appear early, so a full cache just stops adding entries.
        if len(self._known_words) < WORD_CACHE_SIZE:
            cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(cacheable)]
            )
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = [self._known_ids[:0]]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                to_list_array(
                    np.array(encoded.ids, np.uint32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> CachingTokenizer:
    """Load the tokenizer at ``path``, cached so that a worker reuses it across tasks."""
    return CachingTokenizer(path)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each ``offsets``-delimited slice of ``ids`` as little-endian uint32 bytes."""
    buffers = [(4 * offsets).astype(np.int32), np.ascontiguousarray(ids, "<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the last space before a word and punctuation right after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[data[1:]]
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    return is_boundary


def _splits_between_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return False
    spans_boundary = any(
        token.lstrip
        or token.rstrip
        or _find_word_boundaries(
            np.frombuffer(f"a{token.content}a".encode(), np.uint8)
        ).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not spans_boundary
    )
