"""Exact top-k cosine search over sparse vectors with a block-max inverted index.

See Ding and Suel: Faster top-k document retrieval using block-max indexes, 2011.
"""

from typing import NamedTuple

import numpy as np

from hearthmart.llm.arrays import slices_by_weight, spread

_TERMS_PER_BATCH = 4096


class SparseRows(NamedTuple):
    """Non-empty vectors of positive weights in CSR format. Row i spans entries ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        entries = spread(self.bounds[row_ids], self.bounds[row_ids + 1])
        return SparseRows(
            np.append(0, np.cumsum(self.lengths[row_ids])),
            self.terms[entries],
            self.weights[entries],
        )


class BlockMaxIndex:
    """Posting lists split into row blocks, each with its maximum weight. Prunes best when similar rows are adjacent."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_rows: int = 64):
        row_ids = np.repeat(np.arange(len(vectors.lengths)), vectors.lengths)
        self._block_rows = block_rows
        self._n_blocks = len(vectors.lengths) // block_rows + 1
        term_block_ids = (
            vectors.terms.astype(np.int64) * self._n_blocks + row_ids // block_rows
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._slots = row_ids[order] % block_rows
        self._weights = vectors.weights[order]
        self._bounds = np.searchsorted(
            term_block_ids[order], np.arange(n_terms * self._n_blocks + 1)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.ravel(), term_block_ids, vectors.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows by inner product, and their scores. Ties go to the earlier row.

        If fewer than ``k`` rows share a term with the query, the result is padded with row -1 and score 0.
        """
        query_ids = np.arange(len(queries.lengths))
        top_rows = np.full((len(query_ids), k), -1)
        top_scores = np.zeros((len(query_ids), k))
        for batch in slices_by_weight(queries.lengths, _TERMS_PER_BATCH):
            self._improve(
                queries.take(query_ids[batch]), top_rows[batch], top_scores[batch]
            )
        return top_rows, top_scores

    def _improve(
        self, queries: SparseRows, top_rows: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Update each query's top k in place, scanning blocks by descending upper bound until none can improve it."""
        upper_bounds = np.add.reduceat(
            self._maxima[queries.terms] * queries.weights[:, None], queries.bounds[:-1]
        )
        # Allow for floating-point error from summing in a different order.
        upper_bounds *= 1 + 1e-12
        active = np.arange(len(upper_bounds))
        for blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            active = active[
                upper_bounds[active, blocks[active]] > top_scores[active, -1]
            ]
            if not len(active):
                break
            block_row_ids = blocks[active, None] * self._block_rows + np.arange(
                self._block_rows
            )
            candidates = np.hstack([top_rows[active], block_row_ids])
            scores = np.hstack(
                [top_scores[active], self._score(queries.take(active), blocks[active])]
            )
            best = np.lexsort((candidates, -scores))[:, : top_rows.shape[1]]
            top_rows[active], top_scores[active] = np.take_along_axis(
                candidates, best, 1
            ), np.take_along_axis(scores, best, 1)

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every row in its block."""
        query_ids = np.repeat(np.arange(len(blocks)), queries.lengths)
        term_block_ids = (
            queries.terms.astype(np.int64) * self._n_blocks + blocks[query_ids]
        )
        starts = self._bounds[term_block_ids]
        stops = self._bounds[term_block_ids + 1]
        postings = spread(starts, stops)
        score_indices = (
            np.repeat(query_ids, stops - starts) * self._block_rows
            + self._slots[postings]
        )
        partial_scores = (
            np.repeat(queries.weights, stops - starts) * self._weights[postings]
        )
        return np.bincount(
            score_indices, partial_scores, len(blocks) * self._block_rows
        ).reshape(len(blocks), -1)
