"""Bit-sliced index arithmetic on a block of integer vectors, stored as one bitmap per attribute and bit."""

from dataclasses import dataclass

import numpy as np


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def from_bitmap(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into booleans. Inverse of `to_bitmap`, except that the padding is kept."""
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").view(bool)


@dataclass(frozen=True)
class BitSlices:
    """Bit-sliced index: `slices[a, b]` marks rows where bit b of attribute a is set after subtracting `floor[a]`."""

    floor: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "BitSlices":
        min_values = vectors.min(axis=0)
        values = (vectors - min_values).T
        bits = range(max(int(values.max()).bit_length(), 1))
        return cls(
            min_values,
            np.stack(
                [to_bitmap((values >> bit & 1).astype(bool)) for bit in bits], axis=1
            ),
        )

    def top(
        self, weights: np.ndarray, row_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and inner product of the top k rows in each query's `row_mask` bitmap.

        Scans the sum slices from most to least significant, tracking rows confirmed in the top k and rows still tied
        with the k-th. Rows tied at the end have equal sums and fill the remaining slots, lowest row index first.
        """
        sums, offsets = self._weighted_sums(weights)
        confirmed = np.zeros_like(row_mask)
        tied = row_mask
        for bitmap in sums[::-1]:
            candidates = confirmed | (tied & bitmap)
            within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
            confirmed = np.where(within_k, candidates, confirmed)
            tied = tied & np.where(within_k, ~bitmap, bitmap)

        confirmed = from_bitmap(confirmed)
        tied = from_bitmap(tied)
        remaining_slots = k - confirmed.sum(axis=1, keepdims=True)
        query, row = np.nonzero(
            confirmed
            | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
        )
        bits = sums[:, query, row // 64].view(np.int64) >> (row % 64) & 1
        return (
            query,
            row,
            (bits << np.arange(len(sums))[:, None]).sum(axis=0) + offsets[query],
        )

    def _weighted_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's inner product as sum slices, indexed by bit and query, and a per-query offset to add.

        Each set bit of a weight adds the attribute's slices, shifted by the bit position. A negative weight adds their
        complements instead, since -x equals the complement of x minus the maximum value the slices can hold.
        """
        n_attributes, n_bits, n_words = self.slices.shape
        magnitudes = np.abs(weights)
        max_value = (1 << n_bits) - 1
        if (magnitudes @ (np.abs(self.floor) + float(max_value))).max() >= 2.0**63:
            raise OverflowError(
                "inner products do not fit into 64 bits; quantise with a smaller scale"
            )
        zero_slices = np.zeros((1, n_bits, n_words), np.uint64)
        addends = np.concatenate([self.slices, ~self.slices, zero_slices])
        addend_idx = np.arange(n_attributes) + n_attributes * (weights < 0)

        idx_by_shift = []
        for shift in range(max(int(magnitudes.max()).bit_length(), 1)):
            is_set = (magnitudes >> shift & 1).astype(bool)
            idx = np.sort(np.where(is_set, addend_idx, 2 * n_attributes), axis=1)
            idx_by_shift.append(idx[:, : max(is_set.sum(axis=1).max(), 1)].T)

        sums, carries = [], []
        while (bit := len(sums)) < n_bits + len(idx_by_shift) - 1 or carries:
            terms = [
                addends[idx, bit - shift]
                for shift, idx in enumerate(idx_by_shift)
                if 0 <= bit - shift < n_bits
            ]
            sum_slice, carries = _add_bitmaps(np.concatenate(terms + carries))
            sums.append(sum_slice)
        return (
            np.stack(sums),
            weights @ self.floor + np.minimum(weights, 0).sum(axis=1) * max_value,
        )


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance in place with carry-save adders, returning the sum slice and carry arrays."""
    carries = []
    while n_adders := len(bitmaps) // 3:
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries
