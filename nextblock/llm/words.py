"""Word and shingle hashes of whole texts with numpy, without a Python object per word."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of an odd number modulo 2^64, computed as far as needed."""

    def __init__(self, base: int):
        self._base = np.uint64(base)
        self._known = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = self._known[-1] * self._base
            self._known = np.concatenate([self._known, self._known * step])
        return self._known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None, between: np.ndarray = SPACE) -> np.ndarray:
    """Hashes of the words of ``text``, A-Z lower-cased.  Words are runs of bytes that are not ``between``."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate([[False], ~between[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP.upto(len(data)))])
        return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data))[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words in order; a shorter sequence is one run, no words are none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            out = mix(out * np.uint64(3) + words[i:len(words) - width + 1 + i])
        return mix(out + np.uint64(width))
