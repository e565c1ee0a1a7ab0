"""Sets of hashed word shingles, computed on a text's UTF-8 bytes with numpy."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_POWER = 0x100000001B3
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 14)
            for name, base in (("up", _POWER), ("down", pow(_POWER, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word; A-Z are lower-cased, ASCII white space parts words."""
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    if not len(raw):
        return np.zeros(0, dtype=np.uint64)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_BLANK[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, ascending.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words, or none at all, gives an empty set.
    """
    words = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(words):
        return words
    run = min(width, len(words))
    found = np.full(len(words) - run + 1, run, dtype=np.uint64)
    for k in range(run):
        found = mix(found * np.uint64(_STEP) + words[k : len(words) - run + 1 + k])
    return np.unique(found)
