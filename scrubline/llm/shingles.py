"""Word shingles of many texts at once, as 64-bit hashes, with numpy."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 18
"""Texts are hashed in groups of about so many bytes."""
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finalizer of SplitMix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for every byte, A to Z like a to z, and whether it is white space."""
    values = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return values, space


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _ODD, np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte's place of every white-space separated word of ``data`` (UTF-8 bytes)."""
    values, space = _byte_tables()
    inside = np.concatenate(([False], ~space[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.zeros(0, np.uint64), begins
    # A word's hash is a polynomial in its bytes, read backwards from its end:
    # the difference of two prefix sums over rising powers, divided by the power at its begin.
    size = 1 << int(len(data)).bit_length()
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data] * _powers(size)[: len(data)])))
    hashes = (sums[ends] - sums[begins]) * _inverse_powers(size)[begins]
    return mix(hashes + (ends - begins).astype(np.uint64)), begins


@lru_cache(maxsize=4)
def _inverse_powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, pow(int(_ODD), -1, 1 << 64), np.uint64))


def _word_hashes_in_slices(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, in slices cut at white space, so that a long text takes little more memory than a short one."""
    hashes, begins, start = [], [], 0
    while start < len(data) or not hashes:
        space = _SPACE.search(data, start + BLOCK_BYTES)
        stop = space.start() if space else len(data)
        found, at = word_hashes(np.frombuffer(data, np.uint8, stop - start, start))
        hashes.append(found)
        begins.append(at + start)
        start = stop
    return np.concatenate(hashes), np.concatenate(begins)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words is one shingle, one without words has none.
    """
    sets: list[np.ndarray] = []
    start = 0
    while start < len(texts):
        stop, total = start, 0
        while stop < len(texts) and (stop == start or total + len(texts[stop]) < BLOCK_BYTES):
            total += len(texts[stop]) + 1
            stop += 1
        group = texts[start:stop]
        hashes, begins = _word_hashes_in_slices(b" ".join(group))
        runs = hashes.copy()
        for k in range(1, size):
            runs[: len(runs) - k] = mix(runs[: len(runs) - k] * _ODD + hashes[k:])
        first = np.searchsorted(begins, np.cumsum([0, *[len(t) + 1 for t in group]]))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                sets.append(np.unique(runs[a : b - size + 1]))
            else:
                whole = np.full(int(b > a), b - a, np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole * _ODD + h)
                sets.append(whole)
        start = stop
    return sets
