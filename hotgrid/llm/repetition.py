"""Quality rules on repetition inside a document.

The words of a slice of documents get one suffix array. Neighbours in it with a common
prefix form the longest-common-prefix intervals, whose prefixes are the repeated
substrings. For each word, the deeper of the two neighbouring prefixes is the longest
repeat that starts there; the union of these spans is what all maximal repeats cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T

WINDOW = 5
MAX_REPEATED_SHARE = 0.2
MAX_REPEAT_WORDS = 100
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling over the groups still tied."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.ones(n, bool)
    new[1:] = symbols[order][1:] != symbols[order][:-1]
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = 1
    while True:
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order
        at = order[tied]
        after = at + depth
        key = rank[at] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[tied], key = at[by], key[by]
        split = np.ones(len(tied), bool)
        split[1:] = key[1:] != key[:-1]
        new[tied] = split
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(split, np.arange(len(tied)), 0))]
        depth *= 2


def common_prefixes(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, by halving over span hashes."""
    n = len(symbols)
    total = T.prefix_sums(symbols)
    length = np.zeros(len(left), np.int64)
    room = n - np.maximum(left, right)
    step = 1 << max(0, int(room.max(initial=0)).bit_length() - 1)
    while step:
        fits = np.flatnonzero(length + step <= room)
        a, b = left[fits] + length[fits], right[fits] + length[fits]
        same = T.span_hash(total, a, a + step) == T.span_hash(total, b, b + step)
        length[fits[same]] += step
        step //= 2
    return length


def repeats(words: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """For each word, the length of the longest repeat in its own text that starts there.

    Repeats of fewer than ``least`` words count as 0.
    """
    out = np.zeros(len(words), np.int64)
    owner = T.owners(first)
    # a text whose windows all differ has no repeat: only the others are sorted
    keys = T.windows(words, least)
    inside = np.flatnonzero(owner[: len(keys)] == owner[least - 1 :]) if len(keys) else np.empty(0, np.int64)
    keys = T.mix(keys[inside] ^ T.mix(owner[inside].astype(np.uint64) + np.uint64(1)))
    by = np.argsort(keys)
    twice = np.flatnonzero(keys[by][1:] == keys[by][:-1])
    texts = np.unique(owner[inside[by[twice]]])
    if not len(texts):
        return out
    places, _ = T.expand(first[texts], first[texts + 1])
    # the same word in two texts is two symbols, so no repeat leaves its text
    symbols = T.mix(words[places] ^ T.mix(owner[places].astype(np.uint64) + np.uint64(1)))
    order = suffix_array(symbols)
    near = np.flatnonzero(symbols[order][1:] == symbols[order][:-1])
    prefix = common_prefixes(symbols, order[near], order[near + 1])
    deepest = np.zeros(len(places), np.int64)
    deepest[order[near]] = prefix
    deepest[order[near + 1]] = np.maximum(deepest[order[near + 1]], prefix)
    out[places] = np.where(deepest >= least, deepest, 0)
    return out


def covered(length: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the spans that start at each word with these lengths."""
    if not len(length):
        return np.zeros(0, bool)
    places = np.arange(len(length))
    return np.maximum.accumulate(np.where(length > 0, places + length, 0)) > places


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, at = T.utf8(batch.column("text"))
    inside = T.NOT_SPACE[data]
    starts, ends, first = T.runs(data, at, inside)
    words = T.hashes(data, starts, ends)
    length = repeats(words, first, WINDOW)
    hit = covered(length)
    points = np.concatenate(([0], np.cumsum(inside & ((data & 0xC0) != 0x80))))
    word_chars = points[ends] - points[starts]
    longest = np.zeros(batch.num_rows, np.int64)
    np.maximum.at(longest, T.owners(first), length)

    line_starts, line_ends, line_first = T.runs(data, at, data != 10)
    n_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    lines = np.flatnonzero(n_words)
    owner = T.owners(line_first)[lines]
    keys = T.mix(T.hashes(data, line_starts, line_ends)[lines] ^ T.mix(owner.astype(np.uint64) + np.uint64(1)))
    _, one = np.unique(keys, return_index=True)
    counts = lambda of: np.bincount(of, minlength=batch.num_rows)

    columns = {
        "row": batch.column("row"),
        "n_words": np.diff(first),
        "word_chars": _sums(word_chars, first),
        "n_symbols": _sums(SYMBOLS[data], at),
        "n_dup_lines": counts(owner) - counts(owner[one]),
        "n_repeat_words": _sums(hit, first),
        "repeat_chars": _sums(word_chars * hit, first),
        "longest_repeat": longest,
    }
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], names=list(columns))


def measure_repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Word, symbol, line and repetition counts of each text, one row per input row.

    Words end at white space. A repeat is a run of 5 words or more found twice or more in
    the text. Returns ``row`` (the kept input columns), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` and ``repeat_chars`` (inside repeats, the first one included) and
    ``longest_repeat`` (words). Null and empty texts give zeros.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_measure, T.slices(batches, limit=T.SLICE_BYTES // 2))

    frame = T.carried(docs, text, keep)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long, longest_repeat long"
    return frame.mapInArrow(run, T.result_schema(frame, counts))


def fails_counts() -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def is_repetitive(share: float = MAX_REPEATED_SHARE, longest: int = MAX_REPEAT_WORDS) -> Column:
    """Repeats cover more than this share of the characters, or one is longer than so many words."""
    return (F.col("repeat_chars") > share * F.col("word_chars")) | (F.col("longest_repeat") > longest)


def remove_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass both rules, with their own columns."""
    return measure_repetition(docs, text).where(~fails_counts() & ~is_repetitive()).select("row.*")
