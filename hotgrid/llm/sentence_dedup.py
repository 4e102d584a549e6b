"""Remove sentences that repeat in a run from earlier in the corpus.

Every run of ``SENTENCES`` consecutive sentences gets a hash of its words. Of all runs with
one hash the first stays, and every sentence inside any other run goes. Runs that repeat
within a slice of documents are settled there, so a passage in a third of all documents
sends one row a slice through the shuffle, and the rest meet in an aggregation and a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T
from hotgrid.llm.storage import stored

SENTENCES = 3
#: Runs with fewer bytes of words than this ("Yes. No. Thanks.") repeat by chance.
LEAST_BYTES = 40
#: Sentences of more words are split, so that every 50 words hold a full run wherever they start.
LONG_WORDS = 12

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
#: Last two bytes of the full-width full stop, exclamation and question mark.
_WIDE_STOPS = [0x8082, 0xBC81, 0xBC9F]


def _edges(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places where a sentence may start: texts, lines, and after a stop."""
    stops = np.flatnonzero(_STOP[data[:-1]] & ~T.NOT_SPACE[data[1:]]) + 1
    wide = np.flatnonzero((data[:-2] == 0xE3) | (data[:-2] == 0xEF))
    tail = data[wide + 1].astype(np.int64) << 8 | data[wide + 2]
    return np.unique(np.concatenate((at, np.flatnonzero(data == 10), stops, wide[np.isin(tail, _WIDE_STOPS)] + 3)))


def _splits(words: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest hash of some ``LONG_WORDS`` words in a row of its sentence.

    Any so many words have such a word, and the words around them don't change which it is.
    """
    reach = np.ones(len(words), np.int64)
    before, after = np.ones((2, len(words)), bool)
    for k in range(1, min(LONG_WORDS, len(words))):
        same = sentence[k:] == sentence[:-k]
        smaller = words[k:] <= words[:-k]
        before[k:] &= same & smaller
        after[:-k] &= same & ~smaller
        before[:k] = after[-k:] = False
        reach += before
        reach += after
    return reach >= LONG_WORDS


def sentences(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, text, bytes of words, hash) of all sentences; white space before one belongs to it."""
    starts, ends, first = T.runs(data, _edges(data, at), T.NOT_SPACE[data]) if len(data) else (at[:0],) * 3
    if not len(starts):
        return at[:0], at[:0], at[:0], at[:0], np.empty(0, np.uint64)
    count = np.diff(first)
    words = T.hashes(data, starts, ends, T.FOLDED)
    last = np.repeat(count > LONG_WORDS, count)
    last[last] = _splits(words[last], T.owners(first)[last])
    last[first[1:][count > 0] - 1] = True
    stop = np.flatnonzero(last)
    begin = np.append(0, stop[:-1] + 1)
    place = np.arange(len(words)) - np.repeat(begin, stop - begin + 1)
    codes = T.mix(np.add.reduceat(words * T.powers(int(place.max()))[0][place], begin))
    text = np.searchsorted(at, starts[begin], "right") - 1
    start = np.maximum(np.append(0, ends[stop[:-1]]), at[text])
    return start, ends[stop], text, np.add.reduceat(ends - starts, begin), codes


def _runs(text: np.ndarray, size: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence and hash of every run; all sentences of a text with fewer are one run."""
    whole = np.arange(max(len(text) - SENTENCES + 1, 0))
    whole = whole[text[whole] == text[whole + SENTENCES - 1]]
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
    count = np.diff(np.append(first, len(text)))
    few, n = first[count < SENTENCES], count[count < SENTENCES]
    runs = [(whole, np.full(len(whole), SENTENCES), T.windows(codes, SENTENCES)[whole])]
    runs += [(few[n == k], n[n == k], T.windows(codes, k)[few[n == k]]) for k in range(1, SENTENCES)]
    begin, n, run = (np.concatenate(c) for c in zip(*runs, strict=True))
    total = np.append(0, np.cumsum(size))
    enough = total[begin + n] - total[begin] >= LEAST_BYTES
    return begin[enough], run[enough]


def _slice_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first of each run in a slice, and those that repeat it there."""
    _, _, text, size, codes = sentences(*T.utf8(batch.column("text")))
    begin, run = _runs(text, size, codes)
    doc = batch.column("doc").to_numpy()[text[begin]]
    number = begin - np.searchsorted(text, text[begin])
    place = batch.column("copy").to_numpy()[text[begin]] << 32 | number
    by = np.lexsort((place, doc, run))
    run, doc, place = run[by].view(np.int64), doc[by], place[by]
    new = np.append(True, run[1:] != run[:-1])[: len(run)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))
    again = (doc != doc[head]) | (place != place[head])
    out = new | again
    return pa.RecordBatch.from_arrays([pa.array(c[out]) for c in (run, doc, place, again)], names=["run", "doc", "place", "repeated"])


def _remove(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, at = T.utf8(batch.column("text"))
    start, end, text, _, _ = sentences(data, at)
    first = np.searchsorted(text, np.arange(batch.num_rows + 1))
    marks = batch.column("marks")
    owner = np.repeat(np.arange(batch.num_rows), marks.value_lengths().fill_null(0).to_numpy())
    begin = first[owner] + marks.flatten().to_numpy()
    gone = np.zeros(len(text), bool)
    gone[T.expand(begin, np.minimum(begin + SENTENCES, first[owner + 1]))[0]] = True
    stay = np.ones(len(data), bool)
    stay[T.expand(start[gone], end[gone])[0]] = False
    offsets = np.append(0, np.cumsum(stay))[at].astype(np.int64)
    kept = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[stay])]).cast(pa.string())
    kept = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), kept)
    removed = np.diff(np.append(0, np.cumsum(gone))[first])
    return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(first)), pa.array(removed), kept], names=["row", "n_sentences", "n_removed", "kept"])


def remove_repeated_sentences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Remove every sentence inside a run of three that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same document. A sentence
    ends at a line's end or after ``.``, ``!`` or ``?`` before white space (full-width stops:
    anywhere); one of more than 12 words counts as several of at most 12, split after the same
    words wherever they stand, so any 50 words that two texts share hold a run. Case of A-Z and white space make no difference. A text of one or two
    sentences is one run, and runs with under 40 bytes of words never count as repeated.

    Returns ``row`` (the kept input columns), ``n_sentences``, ``n_removed`` and ``kept``, the
    text that is left. One row per input row. Null texts stay null and have no sentences. Ids
    are whole numbers; null comes before all. Rows repeated with id and text count as one
    document, so they don't remove each other; different texts with one id are ordered by a
    hash of the text.
    """
    columns = docs.columns if keep is None else keep
    body = T.column(text).cast("string")
    keyed = docs.select(
        F.struct(*[T.column(c) for c in columns]).alias("row"),
        F.coalesce(T.column(doc_id).cast("long"), F.lit(-(2**63)).cast("long")).alias("doc"),
        F.xxhash64(body).bitwiseAND(F.lit(2**31 - 1)).alias("copy"),
        body.alias("text"),
    )
    runs = keyed.select("doc", "copy", "text").mapInArrow(
        lambda b: map(_slice_runs, T.slices(b)), "run long, doc long, place long, repeated boolean"
    )
    runs = stored(runs, "sentence-runs")
    once = runs.where("NOT repeated").select("run", "doc", "place")
    first = once.groupBy("run").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = once.join(first, "run").where(F.struct("doc", "place") > F.col("first")).select("doc", "place")
    repeats = runs.where("repeated").select("doc", "place").union(later)
    number = F.col("place").bitwiseAND(F.lit(2**32 - 1))
    marks = repeats.groupBy("doc", F.shiftright("place", 32).alias("copy")).agg(F.collect_set(number).alias("marks"))
    found = keyed.join(marks, ["doc", "copy"], "left").select("row", "text", "marks")
    schema = T.result_schema(found, "n_sentences long, n_removed long, kept string")
    return found.mapInArrow(lambda b: map(_remove, T.slices(b)), schema)
