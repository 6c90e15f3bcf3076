"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index.

All posting lists are split at the same boundaries into blocks of consecutive examples, and store
their maximum weight per block (Ding and Suel, SIGIR 2011). The dot product of the query weights and
those maxima is an upper bound on every score in a block. Blocks are scored in descending order of
upper bound, until no remaining block can change the result.
"""

import numpy as np

from tierline.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 64
_INITIAL_BATCH_SIZE = 4


class BlockMaxIndex:
    """An index of sparse vectors in CSR form: ``terms``, positive ``weights`` and ``offsets``."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        self._block_size = block_size
        self._n_blocks = (len(offsets) - 1) // block_size + 1
        order = np.argsort(terms, kind="stable")
        example_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
        self._slots = (example_ids % block_size).astype(np.int32)
        self._weights = weights[order]
        # A run holds the postings of one term within one block.
        run_keys = (
            terms[order].astype(np.int64) * self._n_blocks + example_ids // block_size
        )
        run_keys, starts, lengths = np.unique(
            run_keys, return_index=True, return_counts=True
        )
        self._run_starts = starts
        self._run_lengths = lengths
        self._run_blocks = run_keys % self._n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_runs = lengths_to_offsets(
            np.bincount(run_keys // self._n_blocks, minlength=n_terms)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` examples with a positive dot product.

        Results are sorted by descending score, with ties broken by the lower example id.
        """
        runs_per_term = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], runs_per_term)
        query_weights = np.repeat(weights, runs_per_term)
        blocks = self._run_blocks[runs]
        # Sum bounds in the same order as scores, so rounding never pushes a score above its bound.
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )
        queue = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(queue):
            batch_blocks = queue[:batch_size]
            queue = queue[batch_size:]
            batch_ids, batch_scores = self._score(
                batch_blocks, runs, blocks, query_weights
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[queue] == scores[-1]) & (
                    queue * self._block_size < top_ids[-1]
                )
                queue = queue[(upper_bounds[queue] > scores[-1]) | can_win_tie]
        return top_ids, scores

    def _score(
        self,
        batch_blocks: np.ndarray,
        runs: np.ndarray,
        blocks: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        block_positions = np.full(self._n_blocks, -1)
        block_positions[batch_blocks] = np.arange(len(batch_blocks))
        in_batch = block_positions[blocks] >= 0
        lengths = self._run_lengths[runs[in_batch]]
        postings = concat_ranges(self._run_starts[runs[in_batch]], lengths)
        slot_offsets = block_positions[blocks[in_batch]] * self._block_size
        slots = np.repeat(slot_offsets, lengths) + self._slots[postings]
        scores = np.bincount(
            slots, np.repeat(query_weights[in_batch], lengths) * self._weights[postings]
        )
        block_position, slot = np.divmod(
            nonzero_slots := np.flatnonzero(scores), self._block_size
        )
        return (
            batch_blocks[block_position] * self._block_size + slot,
            scores[nonzero_slots],
        )
