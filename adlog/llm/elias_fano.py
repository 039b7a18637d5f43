"""Elias-Fano encoding of sorted integers with random access (Vigna, "Quasi-succinct indices", 2013)."""

import struct
from typing import BinaryIO, NamedTuple

import numpy as np

ONES_PER_SAMPLE = 256
HEADER = "<IIII"


class EliasFano(NamedTuple):
    """A sorted sequence of ``count`` values up to u, stored in about ``2 + log2(u / count)`` bits each.

    The ``low_bits`` lowest bits of each value are packed in ``lows``. The high part of value i is encoded by setting
    bit ``high part + i`` in ``highs``. ``samples`` stores the position of every 256th set bit, so any other set bit
    can be located with a few popcounts.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not fall")
        low_bits = (
            max(0, (int(values[-1]) // len(values)).bit_length() - 1)
            if len(values)
            else 0
        )
        lows = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8), 1, bitorder="little"
        )[:, :low_bits]
        bit_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(bit_positions.max(initial=0) + 1, np.uint8)
        highs[bit_positions] = 1
        return cls(
            len(values),
            low_bits,
            _pack_bits(lows.ravel()),
            _pack_bits(highs),
            bit_positions[::ONES_PER_SAMPLE].astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        return (self._position_of_ones(indices) - indices).astype(
            np.uint64
        ) << self.low_bits | self._lows_at(indices)

    def to_bytes(self) -> bytes:
        header = struct.pack(
            HEADER, self.count, self.low_bits, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        count, low_bits, *sizes = struct.unpack(
            HEADER, stream.read(struct.calcsize(HEADER))
        )
        lows, highs = (np.frombuffer(stream.read(8 * size), "<u8") for size in sizes)
        return cls(
            count,
            low_bits,
            lows,
            highs,
            np.frombuffer(stream.read(4 * -(-count // ONES_PER_SAMPLE)), "<u4"),
        )

    def _position_of_ones(self, indices: np.ndarray) -> np.ndarray:
        sample = self.samples[indices // ONES_PER_SAMPLE]
        ones_to_skip = indices % ONES_PER_SAMPLE
        word_index = (sample >> 6).astype(np.int64)
        word = self.highs[word_index] >> (sample & 63) << (sample & 63)
        pending = np.arange(len(indices))
        while len(
            pending := pending[np.bitwise_count(word[pending]) <= ones_to_skip[pending]]
        ):
            ones_to_skip[pending] -= np.bitwise_count(word[pending])
            word_index[pending] += 1
            word[pending] = self.highs[word_index[pending]]

        position = 64 * word_index
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & (1 << half_width) - 1)
            in_upper_half = lower_popcount <= ones_to_skip
            ones_to_skip -= in_upper_half * lower_popcount
            position += in_upper_half * half_width
            word = np.where(in_upper_half, word >> half_width, word)
        return position

    def _lows_at(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = np.divmod((indices * self.low_bits).astype(np.uint64), 64)
        next_word_bits = (
            self.lows[np.minimum(word_index + 1, len(self.lows) - 1)]
            << (63 - shift)
            << 1
        )
        return (self.lows[word_index] >> shift | next_word_bits) & (
            1 << self.low_bits
        ) - 1


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, least significant bit first. Always return at least one word."""
    padded = np.zeros(64 * max(1, -(-len(bits) // 64)), np.uint8)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view("<u8")
