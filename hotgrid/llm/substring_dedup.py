"""Remove long passages that occur earlier in the corpus, byte for byte.

A window is ``LENGTH`` bytes. Each window has an anchor: the place of the smallest hash of
its ``GRAM``-byte substrings. Neighbouring windows with one anchor form a fragment, so
equal windows lie in fragments with the same anchor hash. That finds candidates with a few
rows per hundred bytes of text:

1. Of equal fragments, all but the first repeat it as a whole. Repeats within a slice of
   documents are settled there, so a passage in a third of all documents is one row a slice.
2. Different fragments with the same anchor hash may share some windows. The bytes of the
   first of each meet in one task, where a suffix array, built by deep-shallow sorting,
   groups the suffixes that agree for the length of a window.

The repeated windows then go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T
from hotgrid.llm.storage import stored
from hotgrid.llm.suffix_sort import sort_suffixes

LENGTH = 100
GRAM = 28
GROUP_FRAGMENTS = 20_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    least, size = values, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[: len(values) - width + 1], least[width - size :]) if size < width else least


def fragments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, number of windows, anchor hash, content hash) of all fragments."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    total = T.prefix_sums(T.EXACT[data])
    places = np.arange(len(data) - GRAM + 1)
    grams = T.mix(T.span_hash(total, places, places + GRAM))
    anchor = _least(grams, LENGTH - GRAM + 1)
    # a new anchor follows when the smallest hash changes or was the window's first
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (grams[: len(anchor) - 1] == anchor[:-1])
    new[at[at < len(anchor)]] = True
    last = np.maximum(at[1:] - LENGTH + 1, at[:-1])
    new[last[last < len(anchor)]] = True
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(anchor))
    text = np.searchsorted(at, begin, "right") - 1
    whole = end - 1 + LENGTH <= at[text + 1]
    begin, end, text = begin[whole], end[whole], text[whole]
    content = T.mix(T.span_hash(total, begin, end - 1 + LENGTH) + (end - begin).astype(np.uint64))
    return text, begin - at[text], end - begin, anchor[begin].view(np.int64), content.view(np.int64)


def _fragment_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """First fragments of a slice, dealt by anchor, and the runs of windows that repeat them."""
    data, at = T.utf8(batch.column("text"))
    text, start, n, anchor, content = fragments(data, at)
    doc = batch.column("doc").to_numpy()[text]
    place = batch.column("copy").to_numpy()[text] << 32 | start
    by = np.lexsort((place, doc, content))
    same = np.zeros(len(by), bool)
    same[1:] = content[by][1:] == content[by][:-1]
    head = by[np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))]
    again = np.zeros(len(by), bool)
    again[by] = (doc[head] != doc[by]) | (place[head] != place[by])
    # repeats in a row become one run of windows
    runs = np.flatnonzero(again)
    new = np.ones(len(runs), bool)
    new[1:] = (text[runs][1:] != text[runs][:-1]) | (start[runs][1:] != (start + n)[runs][:-1])
    begin = runs[new]
    length = np.add.reduceat(n[runs], np.flatnonzero(new)) if len(runs) else n[runs]
    first = np.flatnonzero(~again)
    join = lambda column, other: pa.array(np.concatenate((column[first], other)))
    flag = pa.array(np.concatenate((np.zeros(len(first), bool), np.ones(len(begin), bool))))
    columns = [join(anchor, T.mix(doc[begin].astype(np.uint64)).view(np.int64)), join(content, 0 * begin), join(doc, doc[begin]), join(place, place[begin]), join(n, length), flag]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "doc", "place", "n", "repeated"])


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by anchor, content and place: repeats of a fragment, and first fragments that share their anchor."""
    last = None  # anchor and content of the last first fragment, its row, and whether it was passed on
    for batch in batches:
        table = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns, strict=True)}
        known = table["repeated"]
        rows = np.flatnonzero(~known)
        parts = [(table["anchor"][known], table["doc"][known], table["place"][known], table["n"][known], np.ones(int(known.sum()), bool))]
        if len(rows):
            anchor, content, doc, place, n = (table[c][rows] for c in ("anchor", "content", "doc", "place", "n"))
            if last:
                anchor, content, doc, place, n = (np.concatenate(([v], c)) for v, c in zip(last[0], (anchor, content, doc, place, n), strict=True))
            same_anchor = np.append(False, anchor[1:] == anchor[:-1])
            first = ~(same_anchor & np.append(False, content[1:] == content[:-1]))
            head = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            repeat = ~first & ((doc != doc[head]) | (place != place[head]))
            firsts = np.flatnonzero(first)
            near = anchor[firsts][1:] == anchor[firsts][:-1]
            shares = np.append(near, False) | np.append(False, near)
            passed = bool(last and last[1])
            shared = firsts[shares]
            if passed:
                shared = shared[shared > 0]
                shares[0] = True
            parts.append((anchor[repeat], doc[repeat], place[repeat], n[repeat], np.ones(int(repeat.sum()), bool)))
            parts.append((anchor[shared], doc[shared], place[shared], n[shared], np.zeros(len(shared), bool)))
            k = firsts[-1]
            last = ((anchor[k], content[k], doc[k], place[k], n[k]), bool(shares[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=["anchor", "doc", "place", "n", "repeated"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted fragments of each text."""
    for batch in T.slices(batches):
        data, at = T.utf8(batch.column("text"))
        wanted = batch.column("marks")
        count = wanted.value_lengths().fill_null(0).to_numpy()
        text = np.repeat(np.arange(batch.num_rows), count)
        anchor, start, n = (wanted.flatten().field(k).to_numpy() for k in range(3))
        begin = at[text] + start
        byte, _ = T.expand(begin, begin + n + LENGTH - 1)
        offsets = np.concatenate(([0], np.cumsum(n + LENGTH - 1))).astype(np.int32)
        cut = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(data[byte])])
        place = batch.column("copy").to_numpy()[text] << 32 | start
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(batch.column("doc").to_numpy()[text]), pa.array(place), pa.array(n), cut], names=["anchor", "doc", "place", "n", "bytes"])


def _repeated_windows(table: pa.Table) -> pa.RecordBatch:
    """Windows of these fragments that occur in them at an earlier place, as runs."""
    table = table.combine_chunks()
    doc, place, n = (table.column(c).to_numpy() for c in ("doc", "place", "n"))
    data, at = _binary(table.column("bytes"))
    start, of = T.expand(at[:-1], at[:-1] + n)
    order, group = sort_suffixes(data, start, LENGTH)
    of, where = of[order], place[of[order]] + start[order] - at[of[order]]
    by = np.lexsort((where, doc[of], group))
    of, where, group = of[by], where[by], group[by]
    new = np.append(True, group[1:] != group[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = (doc[of] != doc[of[head]]) | (where != where[head])
    of, where = of[again], where[again]
    by = np.lexsort((where, of))
    of, where = of[by], where[by]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (where[1:] != where[:-1] + 1)
    begin = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays([pa.array(doc[of[begin]]), pa.array(where[begin]), pa.array(np.diff(np.append(begin, len(of))))], names=["doc", "place", "n"])


def _binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole groups of fragments with one anchor, some thousand fragments at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < GROUP_FRAGMENTS:
            continue
        table = pa.Table.from_batches(held)
        anchor = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut:
            yield _repeated_windows(table.slice(0, cut))
            held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield _repeated_windows(pa.Table.from_batches(held))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, at = T.utf8(batch.column("text"))
        marks = batch.column("marks")
        count = marks.value_lengths().fill_null(0).to_numpy()
        text = np.repeat(np.arange(batch.num_rows), count)
        start, n = (marks.flatten().field(k).to_numpy() for k in range(2))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, at[text] + start, 1)
        np.add.at(change, at[text] + start + n + LENGTH - 1, -1)
        hit = np.cumsum(change[:-1]) > 0
        begin, end, first = T.runs(data, at, hit)
        keep = np.concatenate(([0], np.cumsum(~hit)))[at].astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(keep), pa.py_buffer(data[~hit])]).cast(pa.binary())
        shift = at[T.owners(first)]
        spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["start", "end"])
        removed = pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(at)), kept, removed], names=["row", "n_bytes", "kept", "removed"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Remove each byte inside a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same document; strings
    may overlap and never cross documents, and all are judged on the input as it is. Returns
    ``row`` (the kept input columns), ``n_bytes``, ``kept`` (the remaining bytes) and
    ``removed`` (the spans cut out, as byte offsets).

    One row per input row. Null texts are empty. Ids are whole numbers; null comes before
    all. Rows repeated with id and text count as one document, so they don't remove each
    other; different texts with one id are ordered by a hash of the text.
    """
    columns = docs.columns if keep is None else keep
    least = F.lit(-(2**63)).cast("long")
    body = F.coalesce(T.column(text).cast("string"), F.lit(""))
    keyed = docs.select(
        F.struct(*[T.column(c) for c in columns]).alias("row"),
        F.coalesce(T.column(doc_id).cast("long"), least).alias("doc"),
        F.xxhash64(body).bitwiseAND(F.lit(2**31 - 1)).alias("copy"),
        body.alias("text"),
    )
    texts = keyed.select("doc", "copy", "text")
    rows = texts.mapInArrow(lambda b: map(_fragment_rows, T.slices(b)), "anchor long, content long, doc long, place long, n long, repeated boolean")
    order = ["anchor", "content", "doc", "place"]
    settled = rows.repartition("anchor").sortWithinPartitions(*order).mapInArrow(_settle, "anchor long, doc long, place long, n long, repeated boolean")
    settled = stored(settled, "fragments")
    copy, start = F.shiftright("place", 32).alias("copy"), F.col("place").bitwiseAND(F.lit(2**32 - 1)).alias("start")
    wanted = settled.where("NOT repeated").select("doc", copy, F.struct("anchor", start, "n").alias("mark"))
    wanted = wanted.groupBy("doc", "copy").agg(F.collect_set("mark").alias("marks"))
    cut = texts.join(wanted, ["doc", "copy"]).mapInArrow(_cut, "anchor long, doc long, place long, n long, bytes binary")
    shared = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "doc long, place long, n long")
    repeats = settled.where("repeated").select("doc", "place", "n").union(shared)
    marks = repeats.groupBy("doc", copy).agg(F.collect_set(F.struct(start, "n")).alias("marks"))
    found = keyed.join(marks, ["doc", "copy"], "left").select("row", "text", "marks")
    schema = T.result_schema(found, "n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    return found.mapInArrow(_remove, schema)


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated passages, with their own columns.

    Characters that a cut splits go too, as do documents of which only white space is left.
    Documents without a repeated passage stay as they are.
    """
    found = remove_repeated_passages(docs, doc_id, text)
    old = found["row"].getField(text)
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    broken = F.lit("�")
    new = F.when(F.size("removed") == 0, old).when(F.contains(old, broken), valid).otherwise(F.replace(valid, broken, F.lit("")))
    cut = found.select(F.size("removed").alias("cuts"), F.col("row").withField("`" + text + "`", new).alias("row"))
    return cut.where((F.col("cuts") == 0) | F.col("row").getField(text).rlike(r"\S")).select("row.*")
