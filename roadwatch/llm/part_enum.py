"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two similar sets are close in size and differ in at most ``k`` shingles. For each size band, the
hash range is partitioned into more than ``k / 2`` groups of three parts. Some group then has at
most one difference, so the sets agree on two of its parts. A set's *signatures* hash its shingles
in each such subset of parts, and similar sets share a signature in the smaller set's band.

More groups are used than required, so similar sets share several signatures and each set can prune
some: its *spare* count. Empty signatures, which unrelated sets would share, are always omitted.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from roadwatch.llm.words import Words

_PARTS = 3
_SUBSETS = tuple(combinations(range(_PARTS), _PARTS - 1))
_GROUPS_PER_DIFFERENCE = 0.6
_EXTRA_GROUPS = 8
_MAX_SET_SIZE = 1 << 31


class ShingleSets(NamedTuple):
    """Flattened shingle sets: set ``n`` is ``hashes[offsets[n]:offsets[n + 1]]``, sorted ascending."""

    hashes: np.ndarray
    offsets: np.ndarray


class Signatures(NamedTuple):
    """Parallel arrays of signature hash, set index, per-set partition scheme id and spare count."""

    values: np.ndarray
    sets: np.ndarray
    schemes: np.ndarray
    spares: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles to 64 bits; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = padded[:-width].copy()
    for step in range(1, width):
        shingles *= GOLDEN_GAMMA
        shingles += padded[step : step - width]

    n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = mix64(shingles[concat_ranges(starts, n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = is_run_start(hashes)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


class PartEnum:
    """Generates signatures such that sets with Jaccard similarity >= ``threshold`` share one.

    The guarantee still holds after each set prunes up to its spare count of a scheme's signatures,
    provided that all sets prune them in the same order.
    """

    def __init__(self, threshold: Fraction):
        if not Fraction(1, 2) < threshold <= 1:
            raise ValueError("The threshold must be above 0.5 and at most 1")
        self._shared = threshold.numerator
        self._whole = threshold.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                int(upper_bounds[-1] * max(threshold**-2, Fraction(3, 2))) + 1
            )
        self._band_tops = np.array(upper_bounds)

    def sign(self, sets: ShingleSets) -> Signatures:
        """Return the non-empty signatures of all sets."""
        sizes = np.diff(sets.offsets)
        size_bands = np.searchsorted(self._band_tops, sizes)
        min_bands = np.searchsorted(
            self._band_tops, -(-sizes * self._shared // self._whole)
        )
        results = []
        for band_offset, is_eligible in enumerate((sizes > 0, min_bands < size_bands)):
            indices = np.flatnonzero(is_eligible)
            # If similar sets agree only on empty signatures, both have a negative spare count, so
            # both get additional signatures from a partitioning with twice as many groups.
            for level in range(32):
                signatures, needs_refinement = self._sign(
                    sets, indices, size_bands[indices], band_offset, level
                )
                results.append(signatures)
                if not (indices := indices[needs_refinement]).size:
                    break
        return Signatures(*map(np.concatenate, zip(*results)))

    def _most_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray | None
    ) -> np.ndarray:
        """Return the maximum Hamming distance to a similar set of ``other_sizes`` (any if None)."""
        other_sizes = (
            sizes * self._whole // self._shared if other_sizes is None else other_sizes
        )
        return (
            (sizes + other_sizes)
            * (self._whole - self._shared)
            // (self._whole + self._shared)
        )

    def _sign(
        self,
        sets: ShingleSets,
        indices: np.ndarray,
        size_bands: np.ndarray,
        band_offset: int,
        level: int,
    ) -> tuple[Signatures, np.ndarray]:
        """Return signatures in each set's band or the one below, and a mask of sets with too few."""
        sizes = np.diff(sets.offsets)[indices]
        band = size_bands - band_offset
        upper_bounds = self._band_tops[band]
        n_groups = (
            _GROUPS_PER_DIFFERENCE * self._most_differences(upper_bounds, None)
        ).astype(np.int64)
        n_groups = (n_groups + _EXTRA_GROUPS) << level
        part_offsets = lengths_to_offsets(_PARTS * n_groups)

        hashes = sets.hashes[concat_ranges(sets.offsets[indices], sizes)]
        part = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            _PARTS * n_groups, sizes
        ) >> 31
        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_sums, part + np.repeat(part_offsets[:-1], sizes), hashes)
        by_subset = [sum(part_sums[i::_PARTS] for i in subset) for subset in _SUBSETS]
        subset_sums = np.stack(by_subset, axis=1).ravel()

        nonempty = np.flatnonzero(subset_sums != 0)
        n_nonempty = np.diff(np.searchsorted(nonempty, part_offsets))
        # A group's first difference changes all but one signature; a second can change the last.
        max_distances = self._most_differences(
            sizes, upper_bounds if band_offset else None
        )
        spares = (
            n_nonempty
            - 1
            - max_distances
            - (_PARTS - 2) * np.minimum(max_distances, n_groups)
        )
        salts = np.repeat((band * 32 + level) * _PARTS, n_nonempty) + nonempty % _PARTS
        signatures = Signatures(
            mix64(subset_sums[nonempty] + salts.view(np.uint64)),
            np.repeat(indices, n_nonempty),
            np.full(len(nonempty), 2 * level + band_offset, np.int8),
            np.repeat(np.maximum(spares, 0), n_nonempty),
        )
        return signatures, spares < 0
