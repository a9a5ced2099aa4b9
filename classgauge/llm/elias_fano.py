"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor search.

See Vigna, "Quasi-succinct indices" (2013). ``n`` values up to ``u`` take about ``3 + log2(u / n)`` bits each.
"""

from typing import NamedTuple

import numpy as np


def _select_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position, in each 64-bit word, of the set bit with the given zero-based rank."""
    positions = np.zeros(len(words), np.uint8)
    ranks = ranks.astype(np.uint8)
    for half_width in (32, 16, 8, 4, 2, 1):
        lower_popcount = np.bitwise_count(
            words >> positions & np.uint64(2**half_width - 1)
        )
        in_upper_half = ranks >= lower_popcount
        ranks -= lower_popcount * in_upper_half
        positions += np.uint8(half_width) * in_upper_half
    return positions


class EliasFano(NamedTuple):
    """A sequence stored as packed low bits and unary-coded high bits. All four arrays may be memory-mapped.

    ``header`` holds the number of low bits and the maximum value, and ``ones`` counts the set bits before each
    word of ``highs``.
    """

    header: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode sorted, non-negative 64-bit integers."""
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        indices = np.arange(count)
        low_bits = (values & 2**low_width - 1).astype(np.uint64)
        lows = np.zeros(count * low_width // 64 + 2, np.uint64)
        word_index = indices * low_width >> 6
        shift = (indices * low_width & 63).astype(np.uint64)
        np.add.at(lows, word_index, low_bits << shift)
        np.add.at(lows, word_index + 1, low_bits >> 1 >> 63 - shift)
        # A zero bit starts each bucket of equal high bits, up to one past the maximum's; a final zero ends the last.
        bits = np.zeros(64 * ((count + (max_value >> low_width) + 2) // 64 + 1), bool)
        bits[(values >> low_width) + indices + 1] = True
        highs = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(highs), dtype=np.uint32) - np.bitwise_count(
            highs
        )
        return cls(np.array([low_width, max_value]), lows, highs, ones)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word_index = np.searchsorted(self.ones, indices.astype(np.uint32), "right") - 1
        position = 64 * word_index + _select_set_bit(
            self.highs[word_index], indices - self.ones[word_index]
        )
        return position - indices - 1 << self.header[0] | self._low_bits(indices)

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        low_width, max_value = self.header.tolist()
        targets = np.minimum(targets, max_value + 1)
        start = self._bucket_starts(targets >> low_width)
        end = self._bucket_starts((targets >> low_width) + 1)
        target_lows = targets & 2**low_width - 1
        active = np.flatnonzero(start < end)
        while len(active):
            lower, upper = start[active], end[active]
            middle = lower + upper >> 1
            too_small = self._low_bits(middle) < target_lows[active]
            lower = np.where(too_small, middle + 1, lower)
            upper = np.where(too_small, upper, middle)
            start[active], end[active] = lower, upper
            active = active[lower < upper]
        return start

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        low_width = int(self.header[0])
        word_index = indices * low_width >> 6
        shift = (indices * low_width & 63).astype(np.uint8)
        bits = (
            self.lows[word_index] >> shift
            | self.lows[word_index + 1] << 1 << 63 - shift
        )
        return bits.view(np.int64) & 2**low_width - 1

    def _bucket_starts(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's start index, which is the number of values with smaller high bits."""
        zeros = 64 * np.arange(len(self.ones)) - self.ones
        word_index = np.searchsorted(zeros, buckets, "right") - 1
        return (
            64 * word_index
            + _select_set_bit(~self.highs[word_index], buckets - zeros[word_index])
            - buckets
        )
