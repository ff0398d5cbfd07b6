"""Enhanced suffix arrays of byte blocks, and the maximal repeats in them."""

from __future__ import annotations

import numpy as np

WORD = 8
# Common prefixes are measured up to this length; longer repeats are reported in parts.
MOST_SHARED = 504


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes by their first 512 bytes, and for 8, 16, ... 256 bytes the rank of each suffix's start."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(WORD, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(WORD):
        key = key << np.uint64(8) | padded[i:n + i]
    ranks, size = [np.unique(key, return_inverse=True)[1]], WORD
    while size < 512:
        rank = ranks[-1]
        ahead = np.zeros(n, np.int64)
        ahead[:max(0, n - size)] = rank[size:] + 1
        ranks.append(np.unique(rank * (n + 1) + ahead, return_inverse=True)[1])
        size *= 2
    return np.argsort(ranks.pop(), kind="stable"), ranks


def common_prefixes(data: np.ndarray, order: np.ndarray, ranks: list[np.ndarray], room: np.ndarray,
                    least: int) -> np.ndarray:
    """Length of the prefix each suffix shares with the one before it in ``order``.

    ``room`` is how far a suffix may reach. Lengths below ``least`` may be rounded down.
    """
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for rank, size in zip(ranks[::-1], (WORD << i for i in range(len(ranks) - 1, -1, -1))):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < len(data)
        same = np.zeros(len(a), bool)
        same[inside] = rank[x[inside]] == rank[y[inside]]
        shared[same] += size
    long = np.flatnonzero((shared >= least - WORD) & (shared < MOST_SHARED))
    for _ in range(WORD - 1):
        x, y = a[long] + shared[long], b[long] + shared[long]
        inside = np.maximum(x, y) < len(data)
        long, x, y = long[inside], x[inside], y[inside]
        long = long[data[x] == data[y]]
        shared[long] += 1
    return np.concatenate([[0], np.minimum(shared, np.minimum(room[a], room[b]))])


def maximal_repeats(data: np.ndarray, room: np.ndarray, before: np.ndarray, least: int) -> list[tuple[int, np.ndarray]]:
    """``(length, places)`` of every repeat of ``least`` or more bytes that cannot be extended.

    The intervals of the common-prefix tree are found with one scan and a stack; an interval is
    a maximal repeat if the bytes ``before`` its suffixes differ, and all its suffixes are its
    places. A negative ``before`` differs from every other.
    """
    if len(data) < 2:
        return []
    order, ranks = suffix_array(data)
    shared = common_prefixes(data, order, ranks, room, least)
    left = before[order]
    changes = np.cumsum(np.concatenate([[0], (left[1:] != left[:-1]) | (left[1:] < 0)]))
    found, stack, last = [], [], -2

    def close(length, low, high):
        if length >= MOST_SHARED or changes[high] > changes[low]:
            found.append((length, order[low:high + 1]))

    long = np.flatnonzero(shared >= least)
    for i, length in zip(long.tolist(), shared[long].tolist()):
        if i != last + 1:
            while stack:
                close(*stack.pop(), last)
        low = i - 1
        while stack and stack[-1][0] > length:
            top, low = stack.pop()
            close(top, low, i - 1)
        if not stack or stack[-1][0] < length:
            stack.append((length, low))
        last = i
    while stack:
        close(*stack.pop(), last)
    return found


def repeated_parts(texts: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """For each text the (start, end) of parts covered by strings of ``least`` bytes that occur twice."""
    if not texts:
        return []
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # a byte that UTF-8 never holds
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    room = np.repeat(ends - 1, sizes) - np.arange(len(data))
    before = np.concatenate([[-1], data[:-1].astype(np.int16)])
    before[ends[:-1]] = -1
    edge = np.zeros(len(data) + 1, np.int64)
    for length, places in maximal_repeats(data, room, before, least):
        np.add.at(edge, places, 1)
        np.add.at(edge, places + length, -1)
    covered = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
    turns = np.flatnonzero(covered[1:] != covered[:-1])
    parts: list[list[tuple[int, int]]] = [[] for _ in texts]
    for start, end in zip(turns[::2].tolist(), turns[1::2].tolist()):
        owner = int(np.searchsorted(ends, start, "right"))
        offset = int(ends[owner - 1]) if owner else 0
        parts[owner].append((start - offset, end - offset))
    return parts
