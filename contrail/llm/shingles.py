"""Spans of bytes and word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20)
VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    while len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", INVERSE)):
            known = _powers[name]
            _powers[name] = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class SpanHashes:
    """Hashes of any spans of ``data`` (bytes as ``uint8``), two look-ups each."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _power_table(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes from ``starts`` to before ``ends``; equal spans of equal length agree."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_hashes(text: str) -> np.ndarray:
    """The hashes of a text's words in order, with A-Z lower-cased; ASCII white space divides words."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return SpanHashes(LOWER[data]).of(edges[::2], edges[1::2])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    words = word_hashes(text or "")
    count = max(1, len(words) - size + 1) if len(words) else 0
    total = np.zeros(count, dtype=np.uint64)
    for i in range(min(size, len(words))):
        total = mix(total + words[i : i + count] + np.uint64(i + 1))
    return np.unique(total)
