"""Vectorised 64-bit hashes of the words and substrings of a text.

The hash of a substring is the difference of two prefix sums, so any number
of substrings of a text cost one pass over its characters.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lower_ascii(chars: np.ndarray) -> np.ndarray:
    return chars + ((chars - np.uint32(65)) < 26).astype(np.uint32) * np.uint32(32)


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, BASE)]))
        _inverse_powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, BASE_INVERSE)]))


class SubstringHashes:
    """Hashes of substrings [start, end) of one sequence of code points."""

    def __init__(self, chars: np.ndarray) -> None:
        _grow(len(chars) + 1)
        value = (chars.astype(np.uint64) + np.uint64(0x5851F42D)) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        self._sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(value * _powers[: len(chars)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _inverse_powers[starts])


#: Substrings that are hashed at a time, which bounds the prefix sums in memory.
HASHED_AT_ONCE = 100_000


def substring_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of substrings that follow each other."""
    out = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), HASHED_AT_ONCE):
        a, b = starts[k : k + HASHED_AT_ONCE], ends[k : k + HASHED_AT_ONCE]
        out[k : k + HASHED_AT_ONCE] = SubstringHashes(chars[a[0] : b[-1]]).of(a - a[0], b - a[0])
    return out


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are runs of characters other than the space
    and the controls 9 to 13, with A-Z read as a-z."""
    chars = lower_ascii(code_points(text))
    gap = np.ones(len(chars) + 2, bool)
    gap[1:-1] = (chars == 32) | ((chars - np.uint32(9)) < 5)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return substring_hashes(chars, edges[0::2], edges[1::2])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. A text with
    fewer words gives its whole word sequence as one; one without words, none."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + count])
    return np.unique(out)
