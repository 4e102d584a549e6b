"""Exact similarity join of shingle sets with a signature tree.

A leaf holds a few sets with similar content; a node above holds its children's token
bitmaps combined by OR, and the range of set sizes below. Two nodes can only hold a
similar pair if the bits that they share, plus the tokens that share a bit with another
token of the same set, leave room for the overlap that their sizes call for. The dual
traversal starts with the root paired with itself and follows only such pairs. Sets that
already are in one component are not compared again.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
FAN = 4


class Level:
    """Nodes of one level: a range of sets each, bitmaps, sizes and spare tokens."""

    def __init__(self, begin: np.ndarray, end: np.ndarray, bits: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray):
        self.begin, self.end, self.bits, self.low, self.high, self.spare = begin, end, bits, low, high, spare

    def above(self, fan: int) -> Level:
        cut = np.arange(0, len(self.begin), fan)
        return Level(
            self.begin[cut],
            np.append(self.begin[cut[1:]], self.end[-1]),
            np.bitwise_or.reduceat(self.bits, cut),
            np.minimum.reduceat(self.low, cut),
            np.maximum.reduceat(self.high, cut),
            np.maximum.reduceat(self.spare, cut),
        )

    def may_match(self, a: np.ndarray, b: np.ndarray, share: int, of: int) -> np.ndarray:
        """Whether each pair of nodes can hold two sets with a similarity of share / of."""
        common = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(self.spare[a], self.spare[b]), np.minimum(self.high[a], self.high[b]))
        sizes = (self.high[a] * of >= self.low[b] * share) & (self.high[b] * of >= self.low[a] * share)
        return sizes & ((share + of) * overlap >= share * (self.low[a] + self.low[b]))


def _sets_level(sets: list[np.ndarray]) -> Level:
    size = np.array([len(s) for s in sets])
    log = max(6, int(2 * np.median(size)).bit_length())
    bits = np.zeros((len(sets), (1 << log) // 8), np.uint8)
    for row, tokens in zip(bits, sets, strict=True):
        flags = np.zeros(1 << log, bool)
        flags[tokens >> np.uint64(64 - log)] = True
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64)
    spare = size - np.bitwise_count(bits).sum(1, dtype=np.int64)
    each = np.arange(len(sets))
    return Level(each, each + 1, bits, size, size, spare)


def similar(a: np.ndarray, b: np.ndarray, share: int, of: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is share / of or more."""
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return of * common >= share * (len(a) + len(b) - common)


def links(sets: list[np.ndarray], share: int = 75, of: int = 100) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all sets linked by any chain of similar pairs."""
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))
    sets = [sets[i] for i in order]
    levels = [_sets_level(sets)]
    levels.append(levels[0].above(LEAF))
    while len(levels[-1].begin) > 1:
        levels.append(levels[-1].above(FAN))
    component = np.arange(len(sets))
    found = []
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        depth, a, b = todo.pop()
        level = levels[depth]
        fits = level.may_match(a, b, share, of)
        a, b = a[fits], b[fits]
        if not depth:
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                if component[i] != component[j] and similar(sets[i], sets[j], share, of):
                    component[component == component[j]] = component[i]
                    found.append((order[i], order[j]))
            continue
        fan = LEAF if depth == 1 else FAN
        below = len(levels[depth - 1].begin)
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            own = component[level.begin[i]]
            if (component[level.begin[i] : level.end[i]] == own).all() and (component[level.begin[j] : level.end[j]] == own).all():
                continue
            x, y = np.arange(i * fan, min(below, (i + 1) * fan)), np.arange(j * fan, min(below, (j + 1) * fan))
            x, y = np.repeat(x, len(y)), np.tile(y, len(x))
            keep = x < y if depth == 1 else x <= y
            todo.append((depth - 1, x[keep], y[keep]))
    return found
