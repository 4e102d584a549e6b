"""Remove lines that occur in an earlier document.

Most lines of a corpus occur once, and those never leave their task. Every line sets two
bits of a Bloom filter for lines seen once; a bit that is set again goes into a second
filter, for lines seen twice. Tasks send the bits in segments of the filter, which merge
apart from each other. Only lines with both bits in the second filter are suspected
repeats: their 128-bit digests are shuffled, counted exactly, and the smallest document id
with each one keeps it.

Both filters have a fixed size. A corpus with more lines than they have bits suspects more
lines and shuffles more digests; what is removed stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from hotgrid.llm import text as T
from hotgrid.llm.storage import stored

LEAST_CHARS = 10
#: Bits of a filter (32 MB), and of a segment, whose places fit 16 bits.
FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 16
#: Places that a task gathers before it sends them on.
PLACES = 1 << 22
#: Share of all suspected lines from which one counts as common.
COMMON = 0.001


def line_digest(line: bytes) -> bytes | None:
    """Digest of a line without its outer white space and the case of A-Z; None if it is short."""
    key = line.strip().lower()
    if len(key) < LEAST_CHARS or len(key) < 4 * LEAST_CHARS and len(key.decode("utf-8", "replace")) < LEAST_CHARS:
        return None
    return blake2b(key, digest_size=16).digest()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _digests(text: bytes) -> set[bytes]:
    return {digest for line in text.split(b"\n") if (digest := line_digest(line))}


def _places(digests: list[bytes]) -> np.ndarray:
    """The two filter bits of each digest."""
    return (np.frombuffer(b"".join(digests), np.uint64) % np.uint64(FILTER_BITS)).astype(np.uint32).reshape(-1, 2)


def _segments(places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Gathered places by segment: all of them, and those that came up more than once."""
    found, count = np.unique(np.concatenate(places), return_counts=True)
    numbers, starts = np.unique(found // SEGMENT_BITS, return_index=True)
    low, repeated = (found % SEGMENT_BITS).astype(np.uint16), count > 1
    cuts = list(pairwise([*starts, len(found)]))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(numbers, pa.int32()),
            pa.array([low[a:b].tobytes() for a, b in cuts], pa.binary()),
            pa.array([low[a:b][repeated[a:b]].tobytes() for a, b in cuts], pa.binary()),
        ],
        names=["segment", "once", "twice"],
    )


def _set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, size = [np.empty(0, np.uint32)], 0
    for batch in T.slices(batches):
        digests = [digest for text in _texts(batch) for digest in _digests(text)]
        places.append(_places(digests).ravel())
        size += len(places[-1])
        if size >= PLACES:
            yield from _segments(places)
            places, size = [np.empty(0, np.uint32)], 0
    yield from _segments(places)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the places of each segment, which come one segment after the other."""

    def merged() -> pa.RecordBatch:
        bits = [np.packbits(twice, bitorder="little").tobytes()] if twice.any() else []
        return pa.RecordBatch.from_arrays([pa.array([number] * len(bits), pa.int32()), pa.array(bits, pa.binary())], names=["segment", "bits"])

    number, once, twice = None, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
    for batch in batches:
        for segment, places, repeated in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if segment != number:
                yield merged()
                number = segment
                once[:] = twice[:] = False
            at = np.frombuffer(places, np.uint16)
            twice[at] |= once[at]
            twice[np.frombuffer(repeated, np.uint16)] = True
            once[at] = True
    yield merged()


def seen_twice(docs: DataFrame) -> np.ndarray:
    """The filter of lines that occur twice, as packed bits: ``FILTER_BITS`` at any input size."""
    segments = docs.select("text").mapInArrow(_set_bits, "segment int, once binary, twice binary")
    merged = segments.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, "segment int, bits binary")
    bits = np.zeros((FILTER_BITS // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for segment, packed in merged.toLocalIterator():
        bits[segment] = np.frombuffer(packed, np.uint8)
    return bits.ravel()


def _suspects(docs: DataFrame) -> DataFrame:
    """Digests of the lines that the second filter holds, each with its document's id."""
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(docs))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            by_text = [list(_digests(text)) for text in _texts(batch)]
            digests = [digest for found in by_text for digest in found]
            of = np.repeat(np.arange(len(by_text)), [len(found) for found in by_text])
            places = _places(digests)
            suspected = np.flatnonzero((twice.value[places >> 3] >> (places & 7) & 1).all(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of[suspected])), pa.array([digests[i] for i in suspected], pa.binary())],
                names=["id", "digest"],
            )

    schema = ST.StructType([docs.schema["id"], ST.StructField("digest", ST.BinaryType())])
    return docs.select("id", "text").mapInArrow(find, schema)


def _repeats(suspects: DataFrame) -> DataFrame:
    """The suspected lines that a smaller id holds too.

    A line that makes up a large share of all is looked up without a shuffle, which would
    send all its rows to one task. There can't be more than ``1 / COMMON`` such lines.
    """
    held = suspects.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("id").alias("n"))
    held = stored(held.where("first < last").drop("last"), "repeated-lines")
    common = F.col("n") >= max(1, int(COMMON * suspects.count()))
    marked = suspects.join(F.broadcast(held.where(common).select("digest", F.col("first").alias("first_of_common"))), "digest", "left")
    rare = marked.where("first_of_common is null").join(held.where(~common), "digest").where("id > first")
    return marked.where("id > first_of_common").select("id", "digest").unionByName(rare.select("id", "digest"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        counts, dropped, kept = [], [], []
        for text, repeated in zip(_texts(batch), batch.column("repeated").to_pylist(), strict=True):
            lines = text.split(b"\n")
            gone = set(repeated or ())
            left = [line for line in lines if line_digest(line) not in gone] if gone else lines
            counts.append(len(lines))
            dropped.append(len(lines) - len(left))
            kept.append(b"\n".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["row", "n_lines", "n_dropped", "kept"],
        )


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Each document without the lines that a document with a smaller id has too.

    Texts are split at line feeds. Lines are compared without white space at both ends and
    without the case of A-Z; those of fewer than 10 characters always stay, and so do
    lines that repeat only inside their own document. Returns ``row`` (the kept input
    columns), ``n_lines`` and ``n_dropped`` (lines before, and removed) and ``kept`` (the
    other lines, joined again).

    Null and empty texts are one empty line, and ``kept`` is never null. Rows with the same
    id count as one document, so repeated rows lose the same lines. Rows without an id
    lose nothing and take nothing from others. One text is handled whole, so a very long
    one needs a few times its size in memory.
    """
    rows = T.carried(docs, text, keep + [doc_id] if keep is not None and doc_id not in keep else keep)
    rows = rows.withColumn("id", F.col("row").getField(doc_id))
    suspects = stored(_suspects(rows.where(F.col("id").isNotNull())), "suspected-lines")
    repeated = _repeats(suspects).groupBy("id").agg(F.collect_list("digest").alias("repeated"))
    found = rows.join(repeated, "id", "left").select("row", "text", "repeated")
    return found.mapInArrow(_cut, T.result_schema(found, "n_lines long, n_dropped long, kept string"))
