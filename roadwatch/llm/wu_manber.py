"""Wu-Manber (1994) multi-pattern search, using whole words as symbols."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadwatch.llm.arrays import GOLDEN_GAMMA, mix64, is_run_start, concat_ranges
from roadwatch.llm.words import Words

# The search is vectorized over many cursors, each scanning a chunk of this many maximum shifts.
_STRETCH_SHIFTS = 8
_MAX_BLOCK_WORDS = 3
_SLOTS_PER_BLOCK, _MIN_SLOT_BITS = 4, 18


def deduplicate_ngrams(
    symbols: np.ndarray, hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the distinct n-grams and each input n-gram's index into them.

    Different n-grams never share an index. Equal n-grams may get separate indices if their hash
    collides with that of another n-gram.
    """
    order = np.argsort(_hash_ngrams(hashes, starts, width))
    sorted_starts = starts[order]
    is_new = np.zeros(len(starts), bool)
    for offset in range(width):
        is_new |= is_run_start(symbols[sorted_starts + offset])
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_new) - 1
    return sorted_starts[is_new], inverse_indices


class WuManber:
    """Finds all occurrences of a set of patterns, each ``width`` words long.

    Pattern ``n`` begins at word ``starts[n]`` of ``source``, and ``hashes`` has one hash per source
    word. Overlapping patterns share their words, so the tables use about 25 bytes per pattern.
    """

    def __init__(
        self,
        source: pa.DictionaryArray,
        hashes: np.ndarray,
        starts: np.ndarray,
        width: int,
    ):
        self._source = source
        self._firsts = starts.astype(np.int32)
        self.width = width
        self._block = min(_MAX_BLOCK_WORDS, (width + 1) // 2)

        max_shift = width - self._block + 1
        self._stretch = _STRETCH_SHIFTS * max_shift
        n_blocks = min(len(source), max_shift * len(starts))
        n_slots = 1 << max(_MIN_SLOT_BITS, (_SLOTS_PER_BLOCK * n_blocks).bit_length())
        self._shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slot(self._suffixes(hashes, starts - shift))] = shift

        keys = self._bucket_keys(hashes, starts)
        self._bucketed = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._bucketed]

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern ID of every match."""
        starts = self._candidates(hashes)
        keys = self._bucket_keys(hashes, starts)
        lo, hi = (np.searchsorted(self._keys, keys, side) for side in ("left", "right"))
        pattern_ids = self._bucketed[concat_ranges(lo, hi - lo)]
        starts = np.repeat(starts, hi - lo)
        return (
            self._confirmed(words, starts, pattern_ids)
            if starts.size
            else (starts, pattern_ids)
        )

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that the shift table cannot skip."""
        n_windows = len(hashes) - self.width + 1
        cursors = np.arange(0, n_windows, self._stretch)
        stops = np.minimum(cursors + self._stretch, n_windows)
        candidates = [cursors[:0]]
        while cursors.size:
            shifts = self._shifts[self._slot(self._suffixes(hashes, cursors))]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def _confirmed(
        self, words: Words, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the candidates that lie within one text and match their pattern byte for byte."""
        is_match = starts + self.width <= words.offsets[words.text_of(starts) + 1]
        for offset in range(self.width):
            expected = self._source.take(
                self._firsts[pattern_ids] + offset
            ).dictionary_decode()
            is_match &= pc.equal(words.values(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
        return starts[is_match], pattern_ids[is_match]

    def _suffixes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the last block of each given window."""
        return _hash_ngrams(hashes, starts + self.width - self._block, self._block)

    def _slot(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes.view(np.int64) & (len(self._shifts) - 1)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by full-window hash within a bucket.

        Items generated from one template share a suffix, so sorting avoids comparing them all.
        """
        window_hashes = _hash_ngrams(hashes, starts, self.width) >> np.uint64(32)
        return self._suffixes(hashes, starts) << np.uint64(32) | window_hashes


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[starts + offset]
    return mix64(combined)
