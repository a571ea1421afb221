"""Distinct word shingles of whole texts as 64-bit hashes, in numpy."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tickwise.llm.batches import flat_bytes

WIDTH = 5
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_MIXERS = np.random.default_rng(9).integers(1, 2**63, WIDTH + 1, dtype=np.uint64) | _U(1)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number per byte, A-Z as a-z; which bytes are white space."""
    values = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return values, space


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    inverse = _U(pow(int(_BASE), -1, 2**64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``WIDTH`` words has one shingle, all its words; a text
    without words has none.
    """
    data, offsets = flat_bytes(texts)
    values, space = _tables()
    up, down = powers(1 << max(18, int(len(data)).bit_length()))
    blank = space[data]
    begins, stops = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)  # beside a blank or a text's edge
    begins[1:], stops[:-1] = blank, blank
    begins[offsets] = stops[offsets] = True
    starts, ends = np.flatnonzero(~blank & begins[:-1]), np.flatnonzero(~blank & stops[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)], dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    runs = sum(words[k : len(words) - WIDTH + 1 + k] * _MIXERS[k] for k in range(WIDTH)) if len(words) >= WIDTH else words[:0]
    runs = mix(runs)
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= WIDTH:
            found.append(np.unique(runs[a : b - WIDTH + 1]))
        elif b > a:
            found.append(mix(np.sum(words[a:b] * _MIXERS[: b - a], dtype=np.uint64, keepdims=True) + _MIXERS[WIDTH:] * _U(b - a)))
        else:
            found.append(words[:0])
    return found
