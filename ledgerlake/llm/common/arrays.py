"""Executor-side NumPy helpers: ragged ranges, rolling hashes, sliding-window minima and bit-flip masks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

# The base must be odd to have an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
LOW_32_MASK = np.uint64(2**32 - 1)
# Number of powers of the base and its inverse cached per process. Longer sequences bypass the cache.
POWER_CACHE_SIZE = 640 * 1024


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys as integers in order of appearance; return the codes and each code's first-occurrence index."""
    codes, _ = pd.factorize(keys)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values in place, so every output bit depends on all input bits."""
    for multiplier in MIX_MULTIPLIERS:
        values ^= values >> np.uint64(31)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """64-bit polynomial rolling hash over bytes or word hashes. Hashes any span in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols) + 1
        self._powers, inverse_powers = (
            _cached_powers()[:, :count] if count <= POWER_CACHE_SIZE else _powers(count)
        )
        terms = np.zeros(count, np.uint64)
        np.multiply(inverse_powers[1:], symbols + np.uint16(1), out=terms[1:])
        self._sums = np.cumsum(terms, out=terms)

    def of_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each half-open span ``[start, end)``."""
        return scramble((self._sums[ends] - self._sums[starts]) * self._powers[ends])

    def of_grams(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` symbols, indexed by start position."""
        return scramble((self._sums[size:] - self._sums[:-size]) * self._powers[size:])


def _powers(count: int) -> np.ndarray:
    """Return the first ``count`` powers of the base (row 0) and of its modular inverse (row 1)."""
    bases = np.array([[HASH_BASE], [pow(HASH_BASE, -1, 2**64)]], np.uint64)
    return np.cumprod(
        np.broadcast_to(bases, (2, count)), axis=1, out=np.empty((2, count), np.uint64)
    )


@cache
def _cached_powers() -> np.ndarray:
    return _powers(POWER_CACHE_SIZE)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the upper 32 bits; rightmost on ties."""
    sort_keys = (hashes | LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_size += step
    return ~sort_keys.astype(np.uint32)


def bit_flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of the given bits set; empty if ``max_flips`` is negative."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
