"""Cuckoo filters over 128-bit keys: sets that may say yes too often, never no, and can forget.

A table is an array of buckets with four 16-bit fingerprints each, 0 for a free place. A key may
lie in two buckets, and either is found from the other and the fingerprint alone. A filter is a
list of tables; when the last one is full, one of twice its size is added.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_MOVES = 200


def _jump(mark, buckets):
    """How far apart the two buckets of a fingerprint lie, as bits to flip."""
    return (mark * np.uint64(40503) + (mark >> np.uint64(3)) * np.uint64(2654435761)) & np.uint64(buckets - 1)


def _places(high: np.ndarray, low: np.ndarray, buckets: int):
    """Fingerprint, first and second bucket of each key; ``buckets`` is a power of two."""
    mark = (low & np.uint64(0xFFFF)) | np.uint64(1)
    first = high & np.uint64(buckets - 1)
    return mark, first, first ^ _jump(mark, buckets)


def new_table(keys: int) -> np.ndarray:
    """An empty table with room for ``keys`` keys."""
    buckets = 4
    while buckets * SLOTS * 0.8 < keys:
        buckets *= 2
    return np.zeros((buckets, SLOTS), dtype=np.uint16)


def _add(table: np.ndarray, mark: int, first: int, second: int) -> bool:
    """Place a fingerprint, moving others to their second bucket; undone if that leads nowhere."""
    for bucket in (first, second):
        free = np.flatnonzero(table[bucket] == 0)
        if len(free):
            table[bucket, free[0]] = mark
            return True
    bucket, moved = first, []
    for move in range(MOST_MOVES):
        slot = (move + mark) % SLOTS
        held = int(table[bucket, slot])
        table[bucket, slot] = mark
        moved.append((bucket, slot, held))
        mark, bucket = held, bucket ^ int(_jump(np.uint64(held), len(table)))
        free = np.flatnonzero(table[bucket] == 0)
        if len(free):
            table[bucket, free[0]] = mark
            return True
    for bucket, slot, held in reversed(moved):
        table[bucket, slot] = held
    return False


def insert(tables: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """The filter with the keys (halves as ``uint64``) added."""
    tables = [t.copy() for t in tables] or [new_table(len(high))]
    at = 0
    while at < len(high):
        for place in zip(*(x.tolist() for x in _places(high[at:], low[at:], len(tables[-1])))):
            if not _add(tables[-1], *place):
                tables.append(new_table(len(tables[-1]) * SLOTS))
                break
            at += 1
    return tables


def remove(tables: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """The filter without the keys, each of which must have been added before."""
    tables = [t.copy() for t in tables]
    for i in range(len(high)):
        for table in reversed(tables):
            mark, *either = (int(x[0]) for x in _places(high[i : i + 1], low[i : i + 1], len(table)))
            place = next(((b, s) for b in either for s in np.flatnonzero(table[b] == mark)), None)
            if place:
                table[place] = 0
                break
    return tables


def contains(tables: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key; about one key in 8,000 is taken for another."""
    found = np.zeros(len(high), dtype=bool)
    for table in tables:
        mark, first, second = _places(high, low, len(table))
        found |= ((table[first] == mark[:, None]) | (table[second] == mark[:, None])).any(axis=1)
    return found
