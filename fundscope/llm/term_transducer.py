"""A minimal acyclic transducer: a set of sorted terms that maps each to its place in the order.

States that accept the same endings are one state, so common endings are stored
once. Every transition carries the number of terms that end before those which
pass it; added up along a term, these numbers are the term's ordinal. Building
and reading work on arrays of all terms at once, one byte of each at a time.
"""

from __future__ import annotations

import numpy as np

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.text_arrays import mixed

ship_by_value(__name__)

_FINAL = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_KINDS = ("<i2", "<i4", "<i2", "<i4", "<i4", "?", "<i4")


class Transducer:
    """Maps byte strings to ordinals. Transitions are looked up by state and symbol; symbols number the bytes that occur."""

    def __init__(self, symbols: np.ndarray, state: np.ndarray, symbol: np.ndarray, target: np.ndarray, before: np.ndarray, final: np.ndarray, root: int):
        self.parts = symbols, state, symbol, target, before, final, root
        self.width = int(symbols.max(initial=0)) + 1
        self.final, self.root = final, root
        self.symbols = symbols
        self.target, self.before = np.append(target, -1).astype(np.int64), np.append(before, 0).astype(np.int64)
        self.edge = np.full(len(final) * self.width, len(target), np.int32)  # the last transition leads nowhere
        self.edge[state.astype(np.int64) * self.width + symbol] = np.arange(len(target))

    def to_bytes(self) -> list[bytes]:
        """Everything but the table of transitions, which is made anew where it is used."""
        return [np.asarray(x, kind).tobytes() for x, kind in zip(self.parts, _KINDS, strict=True)]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> Transducer:
        *arrays, root = [np.frombuffer(x, kind) for x, kind in zip(parts, _KINDS, strict=True)]
        return cls(*arrays, int(root[0]))

    def walk(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, state: np.ndarray | None = None,
             passed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The state after data[start:end] for every pair of bounds, -1 if no term goes on so, and the terms before."""
        state = np.full(len(start), self.root, np.int32) if state is None else state.copy()
        passed = np.zeros(len(start), np.int64) if passed is None else passed.copy()
        live = np.flatnonzero((state >= 0) & (end > start))
        place, last, now, sums = start[live], end[live], state[live].astype(np.int64), passed[live]
        while len(live):
            symbol = self.symbols[data[place]]
            at = now * self.width + symbol
            edge = self.edge[at]
            edge[symbol < 0] = len(self.target) - 1
            now, sums = self.target[edge], sums + self.before[edge]
            place = place + 1
            done = (place == last) | (now < 0)
            state[live[done]], passed[live[done]] = now[done], sums[done]
            left = ~done
            live, place, last, now, sums = live[left], place[left], last[left], now[left], sums[left]
        return state, passed

    def ordinals(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, state: np.ndarray | None = None,
                 passed: np.ndarray | None = None) -> np.ndarray:
        """The ordinal of every term data[start:end], -1 for others. Walks can go on from a ``state``."""
        state, passed = self.walk(data, start, end, state, passed)
        return np.where((state >= 0) & self.final[state], passed, -1)


def build_transducer(data: np.ndarray, offsets: np.ndarray) -> Transducer:
    """The transducer of the different terms data[offsets[i]:offsets[i + 1]], given in rising order of their bytes."""
    lengths, terms = np.diff(offsets), len(offsets) - 1
    node = np.zeros(terms, np.int64)  # of the prefix read so far
    parents, labels, levels, size = [], [], [], 1
    final = [np.array([bool((lengths == 0).any())])]
    live = np.flatnonzero(lengths > 0)
    for depth in range(int(lengths.max(initial=0))):
        live = live[lengths[live] > depth]
        byte, parent = data[offsets[live] + depth], node[live]
        new = np.ones(len(live), bool)
        new[1:] = (byte[1:] != byte[:-1]) | (parent[1:] != parent[:-1])
        ids = np.cumsum(new) - 1
        ends = np.zeros(int(ids[-1]) + 1, bool)
        ends[ids[lengths[live] == depth + 1]] = True
        node[live] = size + ids
        parents.append(parent[new])
        labels.append(byte[new])
        levels.append((size, size + len(ends)))
        final.append(ends)
        size += len(ends)
    accepts = np.concatenate(final)
    shape, count = np.where(accepts, _FINAL, np.uint64(1)), accepts.astype(np.int64)
    before = [np.zeros(0, np.int64)] * len(levels)
    for level in reversed(range(len(levels))):  # children first: equal endings get equal hashes
        low, high = levels[level]
        parent, own = parents[level], count[low:high]
        firsts = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
        total = np.cumsum(own)
        skipped = np.repeat(total[firsts] - own[firsts], np.diff(np.append(firsts, len(parent))))
        before[level] = total - own - skipped + accepts[parent]
        edge = mixed(mixed(shape[low:high]) * _STEP + labels[level].astype(np.uint64) + np.uint64(1))
        shape[parent[firsts]] += np.add.reduceat(edge, firsts)
        count[parent[firsts]] += np.add.reduceat(own, firsts)
    _, kept, state_of = np.unique(shape, return_index=True, return_inverse=True)
    none = np.zeros(0, np.int64)
    parent, label = np.concatenate([none, *parents]), np.concatenate([none.astype(np.uint8), *labels])
    used = np.zeros(size, bool)
    used[kept] = True
    edges = np.flatnonzero(used[parent])  # of one prefix for each state
    symbols = np.full(256, -1, np.int16)
    present = np.unique(label)
    symbols[present] = np.arange(len(present))
    return Transducer(symbols, state_of[parent[edges]].astype(np.int32), symbols[label[edges]], state_of[edges + 1].astype(np.int32),
                      np.concatenate([none, *before])[edges].astype(np.int32), accepts[kept], int(state_of[0]))
