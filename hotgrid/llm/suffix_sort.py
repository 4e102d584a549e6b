"""Deep-shallow sorting of many short-range suffixes.

The shallow phase is a multikey quicksort on eight bytes at a time, for all groups of
tied suffixes at once. Groups still tied at ``SHALLOW`` bytes have long common prefixes;
the deep phase orders them with blind tries: the common prefix of a group is skipped, and
only the byte where its members first differ is looked at.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 24


def eight_bytes(data: np.ndarray, room: int) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(room + 8, np.uint8))).astype(np.uint64)
    size = len(data) + room
    out = padded[:size] << np.uint64(56)
    for k in range(1, 8):
        out |= padded[k : k + size] << np.uint64(56 - 8 * k)
    return out


def _split(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort within groups by key; groups are numbered by their first place."""
    by = np.lexsort((key, group))
    order, group, key = order[by], group[by], key[by]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    begin = np.flatnonzero(new)
    first = np.repeat(begin, np.diff(np.append(begin, len(order))))
    start = np.ones(len(order), bool)
    start[1:] = group[1:] != group[:-1]
    base = np.flatnonzero(start)
    return order, group + first - np.repeat(base, np.diff(np.append(base, len(order))))


def _tied(group: np.ndarray) -> np.ndarray:
    """Places whose neighbour is in the same group."""
    same = group[1:] == group[:-1]
    return np.flatnonzero(np.append(same, False) | np.append(False, same))


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Bytes that suffixes a and b share, from ``begin`` that they are known to share up to ``end``."""
    out = np.full(len(a), end)
    left = np.arange(len(a))
    for depth in range(begin, end, 8):
        other = words[a[left] + depth] ^ words[b[left] + depth]
        differ = np.flatnonzero(other)
        x = other[differ]
        same = np.full(len(x), depth)
        for k in range(1, 8):
            same += x < np.uint64(1 << 8 * k)
        out[left[differ]] = np.minimum(same, end)
        left = np.delete(left, differ)
        if not len(left):
            break
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes.

    Returns the positions in ``starts`` in order, and for each a group number that is equal
    for suffixes whose first ``depth`` bytes are equal.
    """
    words = eight_bytes(data, depth)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    for level in range(0, min(SHALLOW, depth), 8):
        key = words[starts[order[active]] + level]
        if level + 8 > depth:
            key &= ~np.uint64((1 << 8 * (level + 8 - depth)) - 1)
        order[active], group[active] = _split(order[active], group[active], key)
        active = active[_tied(group[active])]
    known = min(SHALLOW, depth)
    while len(active):
        member = group[active]
        begin = np.flatnonzero(np.append(True, member[1:] != member[:-1]))
        count = np.diff(np.append(begin, len(active)))
        place = starts[order[active]]
        common = _common(words, place, np.repeat(place[begin], count), known, depth)
        branch = np.minimum.reduceat(common, begin)
        open_ = np.repeat(branch < depth, count)
        active, place, branch = active[open_], place[open_], np.repeat(branch, count)[open_]
        if not len(active):
            break
        order[active], group[active] = _split(order[active], group[active], words[place + branch] >> np.uint64(56))
        active = active[_tied(group[active])]
    return order, group
