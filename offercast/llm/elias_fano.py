"""Elias-Fano encoding: stores n sorted integers up to u in about n * (2 + log2(u / n)) bits, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

# Store the position of every Nth set bit so that `select` only has to scan a short range.
SAMPLE_STEP = 256

_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    `lower` packs the low `low_bits` bits of each value. Value i sets bit `i + (value >> low_bits)` in `upper`.
    """

    count: int
    low_bits: int
    samples: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError(
                "expected one or more non-negative values in ascending order"
            )
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        positions = (values >> low_bits) + np.arange(len(values))
        upper = np.zeros(positions[-1] + 1, bool)
        upper[positions] = True
        lower = (values[:, None] >> np.arange(low_bits) & 1).astype(bool).ravel()
        packed = (np.packbits(bits, bitorder="little") for bits in (upper, lower))
        return cls(
            len(values), low_bits, positions[::SAMPLE_STEP].astype("<u4"), *packed
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, upper_bytes, low_bits = struct.unpack_from(_HEADER, data)
        samples = np.frombuffer(data, "<u4", -(-count // SAMPLE_STEP), _HEADER_BYTES)
        bits = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + samples.nbytes)
        return cls(count, low_bits, samples, bits[:upper_bytes], bits[upper_bytes:])

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, len(self.upper), self.low_bits)
        return (
            header
            + self.samples.tobytes()
            + self.upper.tobytes()
            + self.lower.tobytes()
        )

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """Decode `count` values starting at index `first`, scanning only the bits between the nearest samples."""
        end = first + count
        if not 0 <= first < end <= self.count:
            raise IndexError(f"values {first} to {end} of {self.count}")
        sample_idx, offset = divmod(first, SAMPLE_STEP)
        end_sample_idx = -(-end // SAMPLE_STEP)
        start = int(self.samples[sample_idx])
        stop = (
            int(self.samples[end_sample_idx])
            if end_sample_idx < len(self.samples)
            else 8 * len(self.upper)
        )
        positions = (
            start
            + np.flatnonzero(_unpack_bit_range(self.upper, start, stop))[
                offset : offset + count
            ]
        )
        low = _unpack_bit_range(
            self.lower, first * self.low_bits, end * self.low_bits
        ).reshape(count, self.low_bits)
        return (positions - np.arange(first, end)) << self.low_bits | low @ (
            1 << np.arange(self.low_bits)
        )


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
