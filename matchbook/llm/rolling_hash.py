"""Hashes of every substring of a sequence from one prefix sum, and window minima.

The hash of ``values[i:j]`` is ``(prefix[j] - prefix[i]) * BASE**-i`` modulo 2**64, then
scrambled.  ``BASE`` is odd, so its powers have inverses, and one cumulative sum serves
substrings of any length.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
LOW32 = np.uint64(0xFFFFFFFF)
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _SCRAMBLE
    return x ^ (x >> np.uint64(29))


def _power(direction: str, n: int) -> np.ndarray:
    """``BASE`` (or its inverse) to the powers 0 to n-1, kept for later calls."""
    if len(_powers[direction]) < n:
        base = BASE if direction == "up" else pow(BASE, -1, 2**64)
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps, dtype=np.uint64)
    return _powers[direction][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums that ``substring_hashes`` needs, for any integer sequence."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(scramble(values.astype(np.uint64) + np.uint64(1)) * _power("up", len(values)),
              dtype=np.uint64, out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per pair of start and end."""
    return scramble((prefix[ends] - prefix[starts]) * _power("down", len(prefix))[starts])


def gram_hashes(prefix: np.ndarray, k: int) -> np.ndarray:
    """The hash of each k-gram, by start."""
    n = len(prefix) - k
    if n <= 0:
        return np.zeros(0, np.uint64)
    return scramble((prefix[k:] - prefix[:n]) * _power("down", n))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash of each window, the rightmost among equals.

    Hashes compare by their upper 32 bits.  A sequence shorter than the window counts
    as one window.
    """
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.int64)
    least = (hashes & ~LOW32) | (LOW32 - np.arange(n, dtype=np.uint64))
    width, window = 1, min(window, n)
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        step = window - width
        least = np.minimum(least[:-step], least[step:])
    keep = np.ones(len(least), bool)
    keep[1:] = least[1:] != least[:-1]
    return (LOW32 - (least[keep] & LOW32)).astype(np.int64)
