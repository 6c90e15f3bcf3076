"""Dictionary-encode the words in a batch of texts, so that each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tierline.llm.batches import lengths_to_offsets, concat_ranges

_NON_TERM_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Words:
    """All words in order, as ``codes`` into ``distinct``, with their text indices in ``owners``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalizing the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(words := word_lists.flatten(), "")
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )

    def normalized(self) -> "Words":
        """Lowercase the words and split them into alphanumeric terms."""
        term_lists = pc.split_pattern_regex(
            pc.utf8_lower(self.distinct), _NON_TERM_PATTERN
        )
        non_empty = pc.not_equal(terms := term_lists.flatten(), "")
        encoded = terms.filter(non_empty).dictionary_encode()
        source_codes = pc.list_parent_indices(term_lists).filter(non_empty).to_numpy()
        return self.replaced(
            source_codes, encoded.indices.to_numpy(), encoded.dictionary
        )

    def replaced(
        self, old_codes: np.ndarray, new_codes: np.ndarray, dictionary: pa.Array
    ) -> "Words":
        """Remap each word using the one-to-many mapping from ``old_codes`` to ``new_codes``."""
        fan_out = np.bincount(old_codes, minlength=len(self.distinct))
        indices = concat_ranges(
            lengths_to_offsets(fan_out)[self.codes], repeats := fan_out[self.codes]
        )
        codes = new_codes[np.argsort(old_codes, kind="stable")][indices]
        return Words(dictionary, codes, np.repeat(self.owners, repeats), self.n_texts)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct codes, their counts, and the per-text offsets."""
        return count_per_text(self.owners, self.codes, self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def count_per_text(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct 32-bit codes, their counts, and the per-text offsets."""
    keys, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return (
        keys.astype(np.int32),
        counts,
        np.searchsorted(keys, np.arange(n_texts + 1) << 32),
    )
