"""Counts of three-word windows in a weighted acyclic automaton, built and merged with numpy.

A window is a word with the two that follow it; ``END`` fills it up where a piece of text is over. So
every word starts one window, and a phrase of up to three words occurs as often as the windows that
start with it: its count is a sum over a range of the sorted windows.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END = b""


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the one before in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _spread(starts: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arcs of ``states`` one after another, and for each arc which of the states it leaves."""
    sizes = starts[states + 1] - starts[states]
    source = np.repeat(np.arange(len(states)), sizes)
    return np.arange(len(source)) + np.repeat(starts[states] - np.r_[0, np.cumsum(sizes)[:-1]], sizes), source


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _register(starts: np.ndarray, labels: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Keep one of all states with equal arcs.

    Returns the kept state for each given one, and the kept ``(starts, labels, values)``. Equal sums of
    arc hashes only propose a state; its arcs are then compared.
    """
    ends = np.r_[starts[1:], len(labels)]
    mixed = (labels.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (values.astype(np.uint64) + np.uint64(0x7F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
    _, first, group = np.unique(sums, return_index=True, return_inverse=True)
    proposed, sizes = first[group], ends - starts
    alike = sizes == sizes[proposed]
    offset = np.where(alike, starts[proposed] - starts, 0)
    other = np.arange(len(labels)) + np.repeat(offset, sizes)
    alike &= np.logical_and.reduceat((labels == labels[other]) & (values == values[other]), starts)
    proposed = np.where(alike, proposed, np.arange(len(starts)))
    kept = np.flatnonzero(proposed == np.arange(len(starts)))
    arcs, _ = _spread(np.r_[starts, len(labels)], kept)
    return (np.searchsorted(kept, proposed),
            (np.r_[0, np.cumsum(sizes[kept])], labels[arcs], values[arcs]))


@dataclass
class Windows:
    """Distinct windows in ascending order: ids into the sorted ``words`` (id 0 is ``END``) and counts."""

    words: pa.Array
    ids: tuple[np.ndarray, np.ndarray, np.ndarray]
    counts: np.ndarray

    @classmethod
    def summed(cls, words: pa.Array, ids: tuple[np.ndarray, ...], counts: np.ndarray) -> Windows:
        """Sort windows and add up the counts of equal ones."""
        order = np.lexsort(ids[::-1])
        ids = tuple(column[order] for column in ids)
        starts = _run_starts(*ids)
        return cls(words, tuple(column[starts] for column in ids), np.add.reduceat(counts[order], starts))

    def position(self, window: tuple[bytes, ...], words: list[bytes]) -> int:
        """How many windows come before ``window``; ``words`` are those of this object as a list."""
        low, high = 0, len(self.counts)
        for column, word in zip(self.ids, window):
            at = bisect_left(words, word)
            part = column[low:high]
            low, high = low + int(np.searchsorted(part, at)), low + int(np.searchsorted(part, at, "right"))
            if at == len(words) or words[at] != word:
                break
        return low

    def part(self, start: int, stop: int) -> Windows:
        """A range of the windows with only the words that it uses."""
        ids = [column[start:stop] for column in self.ids]
        used = np.unique(np.concatenate([[0], *ids]))
        return Windows(self.words.take(pa.array(used)), tuple(np.searchsorted(used, column) for column in ids),
                       self.counts[start:stop])

    def phrase_counts(self, least: int) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Phrases of one to three words with number of words and count, if that is ``least`` or more.

        The starts of the first and the last window are always among them, since their counts may go
        on in a neighbouring range.
        """
        phrases, sizes, sums = [], [], []
        for n in (1, 2, 3):
            starts = _run_starts(*self.ids[:n])
            counts = np.add.reduceat(self.counts, starts)
            wanted = counts >= least
            wanted[[0, -1]] = True
            wanted &= self.ids[n - 1][starts] > 0
            words = [self.words.take(pa.array(column[starts[wanted]])).cast(pa.string()) for column in self.ids[:n]]
            phrases += pc.binary_join_element_wise(*words, " ").to_pylist()
            sizes.append(np.full(len(words[0]), n))
            sums.append(counts[wanted])
        return phrases, np.concatenate(sizes), np.concatenate(sums)


@dataclass
class CountTransducer:
    """An acyclic automaton that reads a window word by word and gives its count.

    Each level holds ``(starts, labels, values)``: where the arcs of a state begin, their words, and
    where they lead, or on the last level the count. States with equal arcs are stored once.
    """

    words: pa.Array
    levels: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]

    @classmethod
    def build(cls, windows: Windows) -> CountTransducer:
        """From sorted windows; the states of a level are finished before those that lead to them."""
        values, levels, rows = windows.counts, [], np.arange(len(windows.counts))
        for depth in (2, 1, 0):
            columns = [column[rows] for column in windows.ids[:depth + 1]]
            starts = _run_starts(*columns[:depth]) if depth else np.array([0])
            states, level = _register(starts, columns[depth], values)
            levels.append(tuple(_small(column) for column in level))
            values, rows = states, rows[starts]
        return cls(windows.words, tuple(levels[::-1]))

    def windows(self) -> Windows:
        """All windows with their counts, in ascending order."""
        states, ids = np.array([0]), []
        for starts, labels, values in self.levels:
            arcs, source = _spread(starts.astype(np.int64), states)
            ids = [column[source] for column in ids] + [labels[arcs].astype(np.int32)]
            states = values[arcs].astype(np.int64)
        return Windows(self.words, tuple(ids), states)

    def to_bytes(self) -> bytes:
        raw = pickle.dumps((self.words, self.levels), protocol=5)
        return len(raw).to_bytes(8, "big") + pa.compress(raw, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, stored: bytes) -> CountTransducer:
        return cls(*pickle.loads(pa.decompress(stored[8:], int.from_bytes(stored[:8], "big"), "zstd", asbytes=True)))


def union(transducers: list[CountTransducer]) -> Windows:
    """The windows of all transducers, with the counts of equal ones added up."""
    parts = [t.windows() for t in transducers]
    words, ids = sorted_ids(pa.chunked_array([part.words for part in parts]))
    shifts = np.cumsum([0] + [len(part.words) for part in parts])
    columns = tuple(np.concatenate([ids[part.ids[k] + shift] for part, shift in zip(parts, shifts)]) for k in range(3))
    return Windows.summed(words, columns, np.concatenate([part.counts for part in parts]))


def sorted_ids(tokens: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct tokens in byte order, and the place of each token among them."""
    encoded = tokens.combine_chunks().dictionary_encode()
    encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    return encoded.dictionary.take(pa.array(order)), places[encoded.indices.to_numpy()]
