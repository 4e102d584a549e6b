"""Find and remove documents that hold passages of a test set.

Each slice of documents is a shard with a suffix array over its words. Every suffix of
every test item is looked up there by binary search, which gives the places where a
window of its words occurs; places on one diagonal join to the longest verbatim match.
The suffix array leaves out suffixes that begin with fewer test-set words than the
shortest window, since no test suffix can match them.

The test set reaches the tasks in blocks of bounded size, one broadcast each. A further
block adds a further map over the same rows; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from hotgrid.llm import text as T

WINDOW = 13
BLOCK_BYTES = 32 << 20


class TestSuffixes:
    """Words, windows and window positions of one block of test items."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        data, at = T.utf8(pa.array(texts, pa.string()))
        starts, ends, first = T.runs(data, at, T.ALNUM[data])
        self.ids = ids
        self.vocabulary, number = np.unique(T.hashes(data, starts, ends, T.FOLDED), return_inverse=True)
        words = number * 2 + 1
        count = np.diff(first)
        self.windows: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for length in sorted({min(int(c), window) for c in count if c}):
            items = np.flatnonzero(count == length if length < window else count >= window)
            places, of = T.expand(first[items], first[items + 1] - length + 1)
            distinct, which = np.unique(suffix_keys(words, places, length), return_inverse=True)
            order = np.argsort(which, kind="stable")
            begin = np.searchsorted(which[order], np.arange(len(distinct) + 1))
            self.windows.append((length, distinct, begin, places[order], items[of][order]))

    def number(self, words: np.ndarray) -> np.ndarray:
        """Odd numbers for words of the test items, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        near = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[near] == words, near * 2 + 1, 0)


def suffix_keys(words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words at each place as one sortable byte string.

    Word numbers are odd, so the last byte of a whole key is never zero.
    """
    padded = np.append(words, np.zeros(length, words.dtype)).astype(">u4")
    rows = np.lib.stride_tricks.sliding_window_view(padded, length)[places]
    return np.ascontiguousarray(rows).view(f"S{4 * length}").reshape(len(places))


def occurrences(words: np.ndarray, tests: TestSuffixes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, place in the shard, place in the test set, item) of all windows that occur."""
    if not tests.windows:
        return
    least, most = tests.windows[0][0], tests.windows[-1][0]
    run = np.concatenate(([0], np.cumsum(words > 0)))
    places = np.flatnonzero(run[least:] - run[:-least] == least)
    if not len(places):
        return
    keys = suffix_keys(words, places, most)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = places[order], keys[order]
    for length, distinct, begin, there, items in tests.windows:
        top = np.char.add(distinct, b"\xff" * (4 * (most - length))) if length < most else distinct
        low = np.searchsorted(keys, distinct.astype(keys.dtype))
        high = np.searchsorted(keys, top.astype(keys.dtype), "right")
        found = np.flatnonzero(high > low)
        slot, window = T.expand(low[found], high[found])
        entry, pair = T.expand(begin[found[window]], begin[found[window] + 1])
        yield length, suffixes[slot][pair], there[entry], items[entry]


def _longest(place: np.ndarray, there: np.ndarray, length: int, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words in each document's longest verbatim match: windows in a row on one diagonal."""
    order = np.lexsort((place, place - there))
    at, diagonal, doc = place[order], (place - there)[order], doc[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(diagonal) != 0)
    begin = np.flatnonzero(new)
    out = np.zeros(n_docs, np.int64)
    np.maximum.at(out, doc[begin], np.diff(np.append(begin, len(at))) + length - 1)
    return out


def _search(tests: TestSuffixes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map that adds what one block of test items matches to each row's findings so far."""

    def shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        data, at = T.utf8(batch.column("text"))
        starts, ends, first = T.runs(data, at, T.ALNUM[data])
        # a zero after each document keeps windows from running into the next one
        owner = T.owners(first)
        words = np.zeros(len(starts) + n + 1, np.int64)
        words[np.arange(len(starts)) + owner] = tests.number(T.hashes(data, starts, ends, T.FOLDED))
        begin = first + np.arange(n + 1)
        longest = np.array(batch.column("longest_match"))
        items = batch.column("items").to_pylist()
        masks = batch.column("hit_words").to_pylist()
        hits = np.zeros(len(words) + 1, np.int64)
        for length, place, there, item in occurrences(words, tests):
            if not len(place):
                continue
            doc = np.searchsorted(begin, place, "right") - 1
            np.add.at(hits, place, 1)
            np.add.at(hits, place + length, -1)
            longest = np.maximum(longest, _longest(place, there, length, doc, n))
            for d, i in np.unique(np.stack((doc, item)), axis=1).T:
                items[d].append(tests.ids[i])
        hit = np.cumsum(hits) > 0
        touched = np.add.reduceat(hit[:-1], begin[:-1], dtype=np.int64) if n else np.empty(0, np.int64)
        for d in np.flatnonzero(touched):
            own = np.packbits(hit[begin[d] : begin[d + 1]])
            if masks[d] is not None:
                own |= np.frombuffer(masks[d], np.uint8)
            masks[d] = own.tobytes()
            items[d] = sorted({i for i in items[d] if i is not None})
        n_hit = [0 if m is None else int(np.unpackbits(np.frombuffer(m, np.uint8)).sum()) for m in masks]
        found = {
            "n_words": pa.array(np.diff(first)),
            "n_hit": pa.array(n_hit, pa.int64()),
            "longest_match": pa.array(longest),
            "items": pa.array(items, pa.list_(pa.string())),
            "hit_words": pa.array(masks, pa.binary()),
        }
        return pa.RecordBatch.from_arrays([found.get(f.name, batch.column(f.name)) for f in batch.schema], names=batch.schema.names)

    return lambda batches: map(shard, T.slices(batches))


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[TestSuffixes]:
    """Read the test items in blocks of bounded size; the last may be empty."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(T.column(item_id).cast("string"), T.column(text).cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield TestSuffixes(ids, texts, window)
            ids, texts, size = [], [], 0
    yield TestSuffixes(ids, texts, window)


def find_test_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
) -> DataFrame:
    """What each document shares with the test items, one row per input row.

    Words are runs of digits, letters and characters beyond ASCII, compared without the
    case of A-Z. A window is ``window`` consecutive words of an item, or all words of a
    shorter item. Returns ``row`` (the kept input columns), ``n_words``, ``n_hit`` (words
    inside any occurring window), ``longest_match`` (words), ``items`` (sorted ids of the
    items with occurring windows) and ``hit_words`` (a bit per word; null without hits).

    Null and empty texts have no words and match nothing. Repeated rows each get their
    own result, repeated item ids are listed once, and items without an id count for
    ``n_hit`` but aren't listed. An empty test set matches nothing.
    """
    found = T.carried(docs, text, keep).select(
        "row",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.lit(0).cast("long").alias("longest_match"),
        F.array().cast("array<string>").alias("items"),
        F.lit(None).cast("binary").alias("hit_words"),
    )
    schema = ST.StructType([ST.StructField(f.name, f.dataType) for f in found.schema])
    context = docs.sparkSession.sparkContext
    for tests in _blocks(benchmark, item_id, item_text, window):
        block = context.broadcast(tests)
        found = found.mapInArrow(lambda batches, block=block: _search(block.value)(batches), schema)
    return found.drop("text")


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in so many of a document's words lies in a test passage."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without those that test passages make up to a twentieth or more."""
    return find_test_passages(docs, benchmark, **options).where(~is_contaminated()).select("row.*")
