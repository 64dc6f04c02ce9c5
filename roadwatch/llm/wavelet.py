"""A wavelet matrix (Claude and Navarro, 2012) in one file, queryable without full decompression.

Tokens are assigned codes by descending frequency, so the high bit planes are mostly zero. Each
plane holds one bit of every code, after a stable sort by the planes above, and is stored in blocks.

The file contains :data:`MAGIC`, a series of zstd frames, the frame offsets and the frame count. The
frames are: the token count and bits per block; the code-to-token table; each plane's count of ones
before each block; an attachment; and the bit plane blocks. Integers are 64-bit little-endian.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from roadwatch.llm.arrays import lengths_to_offsets

MAGIC = b"WAVEMAT1"
BLOCK_BITS = 1 << 16
_INTEGER_DTYPE = np.dtype("<i8")
_SIZES, _ALPHABET, _RANKS, _ATTACHMENT, _FIRST_BLOCK = range(5)


def write_matrix(
    sink: pa.NativeFile,
    tokens: np.ndarray,
    attachment: bytes = b"",
    block_bits: int = BLOCK_BITS,
) -> None:
    """Write non-negative token ids as a wavelet matrix, with an optional binary attachment."""
    blocks = [
        slice(start, start + block_bits)
        for start in range(0, len(tokens) + 1, block_bits)
    ]
    n_ids = int(tokens.max(initial=0)) + 1
    counts = sum(np.bincount(tokens[block], minlength=n_ids) for block in blocks)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(n_ids, np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate([token_to_code.take(tokens[block]) for block in blocks])

    compress = zstandard.ZstdCompressor(level=1).compress
    plane_frames, ranks = [], []
    for bit in reversed(range(_n_planes(alphabet))):
        zeros, ones = [], []
        for block in blocks:
            is_one = codes[block] & (1 << bit) != 0
            plane_frames.append(compress(np.packbits(is_one)))
            zeros.append(codes[block].compress(~is_one))
            ones.append(codes[block].compress(is_one))
        ranks.append(lengths_to_offsets(list(map(len, ones))))
        codes = np.concatenate(zeros + ones)

    tables = (
        np.array(table, _INTEGER_DTYPE)
        for table in ([len(tokens), block_bits], alphabet, ranks)
    )
    frames = [
        *(compress(table.tobytes()) for table in tables),
        compress(attachment),
        *plane_frames,
    ]
    footer = np.append(
        len(MAGIC) + lengths_to_offsets(list(map(len, frames))), len(frames)
    )
    sink.write(b"".join([MAGIC, *frames, footer.astype(_INTEGER_DTYPE).tobytes()]))


def _n_planes(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


class WaveletMatrix:
    """A wavelet matrix file reader that loads only the blocks each query needs."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a wavelet matrix file")
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        offsets_end = file.size() - _INTEGER_DTYPE.itemsize
        n_frames = int.from_bytes(
            file.read_at(_INTEGER_DTYPE.itemsize, offsets_end), "little"
        )
        n_bytes = _INTEGER_DTYPE.itemsize * (n_frames + 1)
        self._offsets = np.frombuffer(
            file.read_at(n_bytes, offsets_end - n_bytes), _INTEGER_DTYPE
        ).tolist()
        self._n_tokens, self._block_bits = self._table(_SIZES).tolist()
        self._alphabet = self._table(_ALPHABET)
        self._ones_before = self._table(_RANKS).reshape(_n_planes(self._alphabet), -1)
        self._n_planes, self._n_blocks = (
            len(self._ones_before),
            self._ones_before.shape[1] - 1,
        )
        self._n_zeros = self._n_tokens - self._ones_before[:, -1]

    def __len__(self) -> int:
        return self._n_tokens

    def attachment(self) -> bytes:
        """Return the binary attachment stored with the tokens."""
        return self._frame(_ATTACHMENT)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._n_planes):
            ranks, next_ranks = np.split(
                self._ones(plane, np.append(positions, positions + 1)), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._n_zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def rank(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences before ``end``, or in the whole sequence by default."""
        start, stop = self._below_planes(token, len(self) if end is None else end)
        return stop - start

    def select(self, token: int, occurrences: np.ndarray | None = None) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of a token (default: all)."""
        positions = np.arange(*self._below_planes(token, len(self)))
        positions = positions if occurrences is None else positions[occurrences]
        for plane, bit in reversed(list(enumerate(self._bits_of(token)))):
            positions = self._nth(plane, bit, positions - bit * self._n_zeros[plane])
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's sort, starting from the last plane."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self._alphabet)))
        for plane in reversed(range(self._n_planes)):
            zeros, ones = np.split(codes, [self._n_zeros[plane]])
            ones |= 1 << (self._n_planes - 1 - plane)
            codes = np.empty_like(codes)
            for block, n_ones in enumerate(self._ones_before[plane, :-1].tolist()):
                is_one = self._bits(plane, block)
                block_start = block * self._block_bits
                for source, mask in (
                    (zeros[block_start - n_ones :], ~is_one),
                    (ones[n_ones:], is_one),
                ):
                    local_positions = np.flatnonzero(mask)
                    codes[block_start:][local_positions] = source[
                        : len(local_positions)
                    ]
        return self._alphabet.astype("<u4")[codes]

    def _bits_of(self, token: int) -> list[int]:
        """Return a token's bit in each plane, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            code >> bit & 1 for code in codes for bit in reversed(range(self._n_planes))
        ]

    def _below_planes(self, token: int, end: int) -> list[int]:
        """Return the range of a token's occurrences before ``end`` in the final sort order."""
        bits = self._bits_of(token)
        bounds = np.array([0, end if bits else 0])
        for plane, bit in enumerate(bits):
            ranks = self._ones(plane, bounds)
            bounds = self._n_zeros[plane] + ranks if bit else bounds - ranks
        return bounds.tolist()

    def _ones(self, plane: int, ends: np.ndarray) -> np.ndarray:
        """Count the ones before each given position in a plane (bit vector rank)."""
        counts = self._ones_before[plane, ends // self._block_bits]
        for block, indices in _group_by_block(ends // self._block_bits):
            counts[indices] += lengths_to_offsets(self._bits(plane, block))[
                ends[indices] % self._block_bits
            ]
        return counts

    def _nth(self, plane: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the positions of the given occurrences of ``bit`` in a plane (bit vector select)."""
        block_starts = np.arange(self._n_blocks) * self._block_bits
        ones = self._ones_before[plane, :-1]
        block_ranks = ones if bit else block_starts - ones
        positions = np.empty_like(ordinals)
        for block, indices in _group_by_block(
            np.searchsorted(block_ranks, ordinals, side="right") - 1
        ):
            local_positions = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                block_starts[block]
                + local_positions[ordinals[indices] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        packed = np.frombuffer(
            self._frame(_FIRST_BLOCK + plane * self._n_blocks + block), np.uint8
        )
        n_bits = min(self._block_bits, len(self) - block * self._block_bits)
        return np.unpackbits(packed)[:n_bits].view(bool)

    def _table(self, frame_index: int) -> np.ndarray:
        return np.frombuffer(self._frame(frame_index), _INTEGER_DTYPE)

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2]
        return self._decompress(self._file.read_at(end - start, start))


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct block number with the indices where it occurs."""
    order = np.argsort(blocks)
    unique_blocks, group_starts = np.unique(blocks[order], return_index=True)
    return zip(unique_blocks.tolist(), np.split(order, group_starts[1:]))
