"""Exact nearest-neighbour search for vectors whose terms overlap too much for block pruning.

Every example is scored. Common terms are stored in a dense matrix, which is multiplied with batches
of queries; rare terms are stored in posting lists.
"""

from collections.abc import Callable, Iterator

import numpy as np

from tierline.llm.batches import lengths_to_offsets, concat_ranges

# Sparse vectors in coordinate (COO) format: example indices, term indices and weights.
Postings = tuple[np.ndarray, np.ndarray, np.ndarray]

_COMMON_TERM_FRACTION = 1 / 16
_QUERY_BATCH_SIZE = 128


class FullScanIndex:
    """A brute-force index of ``size`` vectors with positive weights.

    ``read_postings`` yields chunks of postings in any order. It is called twice, so the build only
    needs memory for the index plus one chunk.
    """

    def __init__(
        self, read_postings: Callable[[], Iterator[Postings]], size: int, n_terms: int
    ) -> None:
        doc_freqs = np.zeros(n_terms, np.int64)
        for _, terms, _ in read_postings():
            doc_freqs += np.bincount(terms, minlength=n_terms)
        is_common = doc_freqs > _COMMON_TERM_FRACTION * size
        self._columns = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        self._matrix = np.zeros((size, np.count_nonzero(is_common)), np.float32)
        self._starts = lengths_to_offsets(np.where(is_common, 0, doc_freqs))
        self._examples = np.zeros(self._starts[-1], np.min_scalar_type(size))
        self._weights = np.zeros(self._starts[-1], np.float32)
        write_offsets = self._starts[:-1].copy()
        for examples, terms, weights in read_postings():
            is_dense = is_common[terms]
            self._matrix[examples[is_dense], self._columns[terms[is_dense]]] = weights[
                is_dense
            ]
            rare_indices = np.flatnonzero(~is_dense)[np.argsort(terms[~is_dense])]
            rare_terms, lengths = np.unique(terms[rare_indices], return_counts=True)
            positions = concat_ranges(write_offsets[rare_terms], lengths)
            self._examples[positions], self._weights[positions] = (
                examples[rare_indices],
                weights[rare_indices],
            )
            write_offsets[rare_terms] += lengths

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and scores of each query's top ``k`` examples by positive dot product.

        Results are sorted by descending score, with ties broken by the lower example index.
        """
        for batch_start in range(0, len(offsets) - 1, _QUERY_BATCH_SIZE):
            bounds = offsets[batch_start : batch_start + _QUERY_BATCH_SIZE + 1]
            spans = list(map(slice, bounds, bounds[1:]))
            queries = np.zeros((len(spans), self._matrix.shape[1]))
            for query, span in zip(queries, spans):
                columns = self._columns[terms[span]]
                query[columns[columns >= 0]] = weights[span][columns >= 0]
            products = queries.astype(np.float32) @ self._matrix.T
            for query, approx_scores, span in zip(queries, products, spans):
                yield self._best(
                    query, approx_scores, self._rare_part(terms[span], weights[span]), k
                )

    def _rare_part(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        lengths = self._starts[terms + 1] - self._starts[terms]
        postings = concat_ranges(self._starts[terms], lengths)
        products = np.repeat(weights.astype(np.float64), lengths)
        products *= self._weights.take(postings)
        return np.bincount(self._examples.take(postings), products, len(self._matrix))

    def _best(
        self,
        query: np.ndarray,
        approx_scores: np.ndarray,
        rare_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the top ``k``, rescoring candidates because matmul rounding varies by batch."""
        approx_scores = approx_scores + rare_scores
        kth_score = (
            np.partition(approx_scores, -k)[-k] if len(approx_scores) > k else 0.0
        )
        rel_tolerance = 2 * (len(query) + 2) * float(np.finfo(np.float32).eps)
        candidates = np.flatnonzero(approx_scores > kth_score * (1 - rel_tolerance))
        scores = rare_scores[candidates] + (self._matrix[candidates] * query).sum(
            axis=1
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]
