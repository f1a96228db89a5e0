"""Elias-Fano coding of a non-decreasing sequence (Vigna, "Quasi-Succinct Indices", 2013).

n values that span a range of u take about 2 + log2(u / n) bits each. The low bits of each value are
bit-packed verbatim. The high bits h of value i are stored by setting bit h + i of a second bit
array, so finding the i-th set bit ("select") recovers them. The position of every 256th set bit is
sampled as a starting point for that search.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SELECT_STEP = 256

# Number of values, the first value, low bits per value, and bytes of high bits.
_HEADER = struct.Struct("<IqBI")


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return unpacked[start % 8 :][: stop - start]


@dataclass(frozen=True, eq=False)
class EliasFano:
    """A compressed sequence of signed 64-bit values with random access, without full decoding."""

    count: int
    base: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    select_samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.ascontiguousarray(values, "<i8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order")
        if not len(values):
            return cls(
                0,
                0,
                0,
                np.empty(0, np.uint8),
                np.empty(0, np.uint8),
                np.empty(0, "<u4"),
            )

        offsets = (values - values[0]).view("<u8")
        low_width = max(0, (int(offsets[-1]) // len(values)).bit_length() - 1)
        low = np.unpackbits(offsets.view(np.uint8), bitorder="little").reshape(-1, 64)[
            :, :low_width
        ]
        set_bits = (offsets >> low_width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        low, high = (np.packbits(bits, bitorder="little") for bits in (low, high))
        samples = set_bits[::SELECT_STEP].astype("<u4")
        return cls(len(values), int(values[0]), low_width, low, high, samples)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the surrounding bits."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        if start == stop:
            return np.empty(0, np.int64)
        next_sample = (stop - 1) // SELECT_STEP + 1
        samples = self.select_samples
        from_bit = int(samples[start // SELECT_STEP])
        to_bit = (
            int(samples[next_sample])
            if next_sample < len(samples)
            else 8 * len(self.high)
        )
        set_bits = from_bit + np.flatnonzero(_bits(self.high, from_bit, to_bit))
        high = set_bits[start % SELECT_STEP :][: stop - start] - np.arange(start, stop)

        width = self.low_width
        low = np.zeros((stop - start, 64), np.uint8)
        low[:, :width] = _bits(self.low, start * width, stop * width).reshape(
            stop - start, width
        )
        return (
            high << width | np.packbits(low, bitorder="little").view("<i8")
        ) + self.base

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.base, self.low_width, len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.select_samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes`, leaving the stream positioned just after it."""
        count, base, low_width, high_bytes = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read((count * low_width + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-count // SELECT_STEP)), "<u4")
        return cls(count, base, low_width, low, high, samples)
