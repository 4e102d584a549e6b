"""Vectorised text primitives shared by the corpus operators.

Operators that need whole texts run as Arrow maps. Inside a task, a batch is cut into
slices of a few megabytes of text, and each slice is handled as one byte array with
NumPy: word runs, 64-bit hashes of words and hashes of word windows. Memory per task
therefore depends on the slice size (or on one text longer than that), not on the
size of the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as ST

SLICE_BYTES = 4 << 20
_HASH_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WINDOW = np.uint64(0xD6E8FEB86659FD93)

_codes = np.random.default_rng(20090131).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: One random odd number per byte; the second table gives A-Z the codes of a-z.
EXACT = _codes
FOLDED = _codes.copy()
FOLDED[65:91] = _codes[97:123]

#: Bytes of words that end at white space (space, tab to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of digits, ASCII letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def column(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(docs: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Pack the kept columns into one struct ``row`` beside ``text``.

    Result columns added later can't clash with the input's own names.
    """
    kept = F.struct(*[column(c) for c in (docs.columns if keep is None else keep)])
    return docs.select(kept.alias("row"), column(text).cast("string").alias("text"))


def result_schema(frame: DataFrame, more: str) -> ST.StructType:
    """Schema of a map that passes on ``row`` and adds columns, given as DDL."""
    return ST.StructType([frame.schema["row"], *ST.StructType.fromDDL(more).fields])


def utf8(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings as one array, and the offsets of each (null: empty)."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_string())
    if values.null_count:
        values = values.fill_null("")
    _, offsets, data = values.buffers()
    if offsets is None or not len(values):
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        _, at = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def runs(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, and each text's first run (one entry more).

    ``inside`` holds a flag per byte; a run never crosses from one text to the next.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(at), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, at)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, _HASH_BLOCK + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gets the hash of any span of the codes."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the codes from each start up to each end, equal for equal content."""
    return (total[ends] - total[starts]) * powers(len(total))[1][starts]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _HASH_BLOCK, "right")))
        base = starts[i]
        out[i:j] = span_hash(prefix_sums(codes[data[base : ends[j - 1]]]), starts[i:j] - base, ends[i:j] - base)
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive word hashes, by the window's first word."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    size = len(words) - n + 1
    total = words[:size].copy()
    for k in range(1, n):
        total *= _WINDOW
        total += words[k : k + size]
    return mix(total)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, from each text's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of all ranges, and the range each comes from."""
    n = ends - starts
    of = np.repeat(np.arange(len(starts)), n)
    return np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + starts[of], of
