"""Exact nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

import numpy as np

from roadwatch.llm.arrays import list_parent_indices, concat_ranges

BLOCK_SIZE = 32
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Inverted index over sparse vectors with positive weights, passed as flattened arrays.

    Each term's posting list is split into *segments*, one per block of ``block_size`` vectors, and
    each segment stores its maximum weight. This gives an upper bound on a query's dot product with
    any vector in a block, so blocks that cannot enter the current top k are skipped. Similar
    vectors should be adjacent in the input.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        self._block_size = block_size
        self._n_blocks = len(lengths) // block_size + 1
        term_order = np.argsort(terms, kind="stable")
        blocks, self._places = np.divmod(
            list_parent_indices(lengths)[term_order], block_size
        )
        self._weights = weights[term_order]
        keys = terms[term_order].astype(np.int64) * self._n_blocks + blocks
        segments, self._firsts, self._sizes = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._terms, self._blocks = np.divmod(segments, self._n_blocks)
        self._maxima = np.maximum.reduceat(self._weights, self._firsts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of up to ``k`` vectors with the highest dot products.

        Only positive scores are returned. Ties are broken by vector index.
        """
        start, end = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        segments = concat_ranges(start, end - start)
        query_weights = np.repeat(weights, end - start)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._n_blocks
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[blocks]

        neighbours = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_scanned = 0
        n_candidate_blocks = np.count_nonzero(upper_bounds)
        while n_scanned < n_candidate_blocks:
            batch_end = min(n_candidate_blocks, max(_INITIAL_BLOCKS, 4 * n_scanned))
            batch = np.flatnonzero(
                (block_ranks >= n_scanned) & (block_ranks < batch_end)
            )
            sizes = self._sizes[segments[batch]]
            postings = concat_ranges(self._firsts[segments[batch]], sizes)
            bins = (
                np.repeat(block_ranks[batch] * self._block_size, sizes)
                + self._places[postings]
            )
            sums = np.bincount(
                bins, np.repeat(query_weights[batch], sizes) * self._weights[postings]
            )
            rank, offset = np.divmod(np.flatnonzero(sums), self._block_size)
            neighbours = np.append(
                neighbours, block_order[rank] * self._block_size + offset
            )
            scores = np.append(scores, sums[sums > 0])
            top_k = np.lexsort((neighbours, -scores))[:k]
            neighbours = neighbours[top_k]
            scores = scores[top_k]
            n_scanned = batch_end
            if len(neighbours) == k:
                n_candidate_blocks = np.count_nonzero(upper_bounds >= scores[-1])
        return neighbours, scores
