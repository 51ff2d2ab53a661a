"""Rolling hashes of bytes, words and runs of words, computed on whole arrays.

Hashes are 64-bit and the same on every machine. The hash of a run is a
polynomial in an odd base modulo 2**64, so all runs of a text come from one
prefix sum.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: A random value for each byte; the seed is fixed, so that all executors agree.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64 - 1, 256, dtype=np.uint64)
#: The same with A to Z taken for a to z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Bytes between words: blank, and tab to carriage return.
GAPS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefixes(values: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes takes the hash of any run of these values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs from starts to ends (exclusive)."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of `width` neighbouring values; few low bits are random, so mix them before use."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    sums = prefixes(values)
    return (sums[width:] - sums[:-width]) * powers(len(sums))[1][: len(sums) - width]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of a text given as bytes."""
    edges = np.flatnonzero(np.diff(GAPS[text], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, fold: bool = False) -> np.ndarray:
    """A hash for each word of a UTF-8 text, with or without regard to the case of A to Z."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    return mixed(span_hashes(prefixes((FOLDED_VALUES if fold else BYTE_VALUES)[data]), starts, ends))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values, from running minima within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(left[:count], right[width - 1 : width - 1 + count])
