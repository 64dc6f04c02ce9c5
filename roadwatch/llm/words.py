"""Tokenize a batch of texts into byte ranges of one buffer, with no Python object per word."""

import numpy as np
import pyarrow as pa

from roadwatch.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LANE = 8
_LANE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE + 1)], np.uint64
)


class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets[t:t + 2]`` is the word index range of
    text ``t``. ``separators`` must be ASCII and include the space. ``lower`` lowercases only A-Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * _LANE])
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(joined.translate(word_byte_table), bool)
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self._text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def values(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the given words, or of all words by default."""
        boundaries = pa.py_buffer(self._edges if len(self) else np.zeros(1, np.int64))
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            max(2 * len(self) - 1, 0),
            [None, boundaries, pa.py_buffer(self.data)],
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def spans(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's start and end offsets within its text, in code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(self._text_starts)[self.text_of(word_indices)]
        return (
            to_char_offsets(self.starts[word_indices]) - text_starts,
            to_char_offsets(self.ends[word_indices]) - text_starts,
        )

    def leading_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return self._lanes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes()) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_word_indices = np.flatnonzero(lengths > _LANE)
        n_lanes = (lengths[long_word_indices] - 1) // _LANE
        word_indices = long_word_indices[list_parent_indices(n_lanes)]
        lane_indices = concat_ranges(1, n_lanes)
        tail_hashes = mix64(
            self._lanes(
                self.starts[word_indices] + _LANE * lane_indices,
                self.ends[word_indices],
            )
        )
        hashes[long_word_indices] += list_sums(
            mix64(tail_hashes + lane_indices.astype(np.uint64)),
            lengths_to_offsets(n_lanes),
        )
        return mix64(hashes)

    def _lanes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,)
        )
        return sliding_view[starts] & _LANE_MASKS[np.minimum(ends - starts, _LANE)]
