"""Elias-Fano encoding with vectorized queries that run directly on the encoded data.

Given ``n`` sorted integers up to ``u``, the low ``log2(u / n)`` bits of each are bit-packed. The high
bits go into a bit vector, where element ``i`` sets bit ``i + high``. This takes about ``2 + log2(u / n)``
bits per element (Vigna, "Quasi-succinct indices", 2013).
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np

_HEADER = struct.Struct("<qqq")
_WORD_BYTES = 8
_BLOCK_SIZE = 8_192

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).astype(np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of integers from 0 to ``2 ** 56``."""
    values = np.ascontiguousarray(values, "<i8")
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    low_blocks = []
    high_bits = np.zeros(count + (max_value >> low_width) + 1, bool)
    for start in range(0, count, _BLOCK_SIZE):
        block = values[start : start + _BLOCK_SIZE]
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(
            len(block), -1
        )
        low_blocks.append(np.packbits(bits[:, :low_width], bitorder="little").tobytes())
        high_bits[np.arange(start, start + len(block)) + (block >> low_width)] = True
    high_bits = np.packbits(high_bits, bitorder="little").tobytes()
    return b"".join(
        [
            _HEADER.pack(count, low_width, max_value),
            *low_blocks,
            bytes(_WORD_BYTES),
            high_bits,
        ]
    )


class _SelectIndex:
    """Select index that finds the k-th 0 or 1 in a bit vector, using per-byte cumulative popcounts."""

    def __init__(self, bit_vector: np.ndarray, bit: int) -> None:
        self._vector = bit_vector
        self._flip = np.uint8(0 if bit else 0xFF)
        self._before = np.zeros(
            len(bit_vector) + 1, np.min_scalar_type(8 * len(bit_vector))
        )
        np.cumsum(np.bitwise_count(bit_vector ^ self._flip), out=self._before[1:])

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        ranks = ranks.astype(self._before.dtype)
        byte_idx = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[
                self._vector[byte_idx] ^ self._flip, ranks - self._before[byte_idx]
            ]
        )


class EliasFano:
    """A view of an encoded sequence, such as one in a memory-mapped file. It is never fully decoded."""

    def __init__(self, buffer: bytes | np.ndarray) -> None:
        self._count, self._width, self._last = _HEADER.unpack_from(buffer)
        low_bytes = -(-self._count * self._width // 8)
        self._word_at_byte = np.ndarray(
            low_bytes + 1, "<i8", buffer, _HEADER.size, (1,)
        )
        self._high = np.frombuffer(
            buffer, np.uint8, offset=_HEADER.size + low_bytes + _WORD_BYTES
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._one(indices) - indices) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the index of the first element >= it, and whether that element equals it.

        Each zero in the bit vector terminates a bucket of elements with equal high bits, so two
        successive zeros bound a binary search over the low bits.
        """
        high = np.minimum(targets, self._last) >> self._width
        low = targets & (1 << self._width) - 1
        bucket_end = self._zero(high) - high
        start = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        start[targets > self._last] = self._count
        stop = bucket_end
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            lower, upper = start[active], stop[active]
            middle = (lower + upper) >> 1
            diff = self._low(middle) - low[active]
            is_equal[active[diff == 0]] = True
            start[active] = lower = np.where(diff < 0, middle + 1, lower)
            stop[active] = upper = np.where(diff < 0, upper, middle)
            active = active[lower < upper]
        return start, is_equal

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    @cached_property
    def _one(self) -> _SelectIndex:
        return _SelectIndex(self._high, 1)

    @cached_property
    def _zero(self) -> _SelectIndex:
        return _SelectIndex(self._high, 0)
