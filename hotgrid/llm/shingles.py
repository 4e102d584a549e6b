"""Word shingle sets of texts: the sets themselves, their digests and their MinHash bands."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hotgrid.llm import text as T

WORDS = 5
BANDS = 24
ROWS = 2
_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Sets(NamedTuple):
    """Distinct shingle hashes of each text, sorted within the text; ``first`` has one entry more."""

    hashes: np.ndarray
    first: np.ndarray


def shingle_sets(column: pa.Array, n: int = WORDS) -> Sets:
    """Distinct n-word shingles; a text of fewer words is one shingle, one without words has none."""
    data, at = T.utf8(column)
    starts, ends, first = T.runs(data, at, T.NOT_SPACE[data])
    words = T.hashes(data, starts, ends, T.FOLDED)
    owner, count = T.owners(first), np.diff(first)
    keys = T.windows(words, n)
    inside = np.flatnonzero(owner[: len(keys)] == owner[n - 1 :]) if len(keys) else np.empty(0, np.int64)
    keys, of = [keys[inside]], [owner[inside]]
    for short in range(1, n):
        texts = np.flatnonzero(count == short)
        if len(texts):
            keys.append(T.mix(T.windows(words, short)[first[texts]] + np.uint64(short)))
            of.append(texts)
    keys, of = np.concatenate(keys), np.concatenate(of)
    by = np.argsort(keys)
    # few texts in a slice: small numbers sort by radix
    by = by[np.argsort(of[by].astype(np.uint16 if len(count) < 1 << 16 else np.int64), kind="stable")]
    keys, of = keys[by], of[by]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return Sets(keys[new], np.searchsorted(of[new], np.arange(len(count) + 1)))


def digests(sets: Sets) -> np.ndarray:
    """One number per set, equal for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(T.mix(sets.hashes), dtype=np.uint64)))
    size = np.diff(sets.first).astype(np.uint64)
    return T.mix(total[sets.first[1:]] - total[sets.first[:-1]] + size).view(np.int64)


def bands(sets: Sets) -> np.ndarray:
    """MinHash band keys, one row for each set with members.

    A band joins ``ROWS`` minima. Two sets with a Jaccard similarity of 0.75 share no band
    with a probability of (1 - 0.75 ** 2) ** 24, about one in a billion.
    """
    full = np.flatnonzero(np.diff(sets.first))
    out = np.zeros((len(full), BANDS), np.uint64)
    for k, factor in enumerate(_FACTORS if len(full) else ()):
        least = np.minimum.reduceat(sets.hashes * factor, sets.first[full])
        out[:, k // ROWS] = T.mix(out[:, k // ROWS] * np.uint64(3) + least + np.uint64(k // ROWS))
    return out.view(np.int64)
