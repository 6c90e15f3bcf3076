"""The wavelet matrix (Claude, Navarro and Ordóñez, Information Systems 47, 2015) of one shard.

Plane 0 holds the most significant bit of every token. The tokens are then stably partitioned by
that bit, plane 1 holds their next bit, and so on. A rank query maps a position to the next plane,
so access, rank and select each take one step per plane and never decode the sequence.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512
_BLOCK_WORDS = BLOCK_BITS // 64
# Reorder this many tokens at a time, so that the index arrays stay in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into blocks, with a rank directory of the ones before each block."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        n_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        blocks = (
            np.pad(packed, (0, n_bytes - len(packed)))
            .view("<u8")
            .reshape(-1, _BLOCK_WORDS)
        )
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, bits: bytes, rank_directory: bytes) -> "BitPlane":
        blocks = np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS)
        return cls(blocks, np.frombuffer(rank_directory, "<u4"))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            widths == 64, ~np.uint64(0), (np.uint64(1) << (widths % 64)) - 1
        )
        popcounts = np.bitwise_count(self.blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block] + popcounts

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the zero-based ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        bits = np.unpackbits(
            self.blocks[block].view(np.uint8), axis=1, bitorder="little"
        )
        cum_counts = np.cumsum(bits == bit, axis=1, dtype=np.int16)
        return BLOCK_BITS * block + (
            cum_counts <= (ranks - block_ranks[block])[:, None]
        ).sum(axis=1)


class WaveletMatrix:
    """A sequence of fewer than 2**32 token ids, stored as one plane per bit of the largest id."""

    def __init__(self, length: int, planes: list[BitPlane]) -> None:
        self.length = length
        self.planes = planes
        self._zeros = [
            length - int(plane.rank(np.array([length]))[0]) for plane in planes
        ]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        max_id = int(tokens.max(initial=1))
        tokens = tokens.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (tokens & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            chunks = _chunk_slices(len(tokens))
            tokens = np.concatenate(
                [
                    tokens[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in chunks
                ]
            )
        return cls(len(tokens), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        tokens = np.zeros(len(positions), np.int64)
        for plane, n_zeros in zip(self.planes, self._zeros, strict=True):
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            tokens = 2 * tokens + bits
            positions = np.where(bits, n_zeros + ranks, positions - ranks)
        return tokens

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in the half-open range ``[start, stop)``."""
        return len(self._descend(token, start, self.length if stop is None else stop))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        leaf_range = self._descend(token, 0, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for chunk in _chunk_slices(len(positions)):
            for shift, (plane, n_zeros) in enumerate(
                zip(self.planes[::-1], self._zeros[::-1])
            ):
                bit = token >> shift & 1
                positions[chunk] = plane.select(bit, positions[chunk] - bit * n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the whole sequence by inverting each plane's permutation, last plane first."""
        tokens = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bits = np.unpackbits(
                plane.blocks.view(np.uint8), count=self.length, bitorder="little"
            )
            tokens[n_zeros:] |= 1 << shift
            restored, cursor = np.empty_like(tokens), 0
            for mask in (bits == 0, bits == 1):
                for chunk in _chunk_slices(self.length):
                    indices = np.flatnonzero(mask[chunk])
                    restored[chunk][indices] = tokens[cursor : cursor + len(indices)]
                    cursor += len(indices)
            tokens = restored
        return tokens

    def _descend(self, token: int, start: int, stop: int) -> range:
        """Map occurrences of ``token`` in ``[start, stop)`` to their range after the last plane."""
        if token >> len(self.planes):
            return range(0)
        bounds = np.array([start, stop])
        for level, (plane, n_zeros) in enumerate(
            zip(self.planes, self._zeros, strict=True)
        ):
            ranks = plane.rank(bounds)
            bounds = (
                n_zeros + ranks
                if token >> (len(self.planes) - 1 - level) & 1
                else bounds - ranks
            )
        return range(*bounds)


def _chunk_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, max(length, 1), _CHUNK_SIZE)
    ]
