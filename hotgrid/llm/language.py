"""Language identification for whole and mixed-language texts.

A model holds, for each language, log probabilities of three-byte pieces of words and the
scripts that its words use. To label a text, the script of each word narrows the candidate
languages, every word gets a score per candidate, and the Viterbi path over the words pays
a penalty for each change of language. The path labels spans; the language that holds most
of the letters is the text's language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T

UNDETERMINED = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 8.0
MIN_SCRIPT_SHARE = 0.01
OUTSIDE = -1000.0
PATH_BYTES = 16 << 20

#: First code point of each range and its script; 0 stands for ranges without letters.
SCRIPTS = [
    (0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xAA, 1), (0xAB, 0), (0xB5, 1), (0xB6, 0), (0xBA, 1), (0xBB, 0),
    (0xC0, 1), (0xD7, 0), (0xD8, 1), (0xF7, 0), (0xF8, 1), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6),
    (0x700, 7), (0x900, 8), (0x980, 9), (0xA00, 10), (0xB80, 11), (0xC00, 12), (0xC80, 13), (0xD00, 14), (0xD80, 15),
    (0xE00, 16), (0xE80, 17), (0xF00, 18), (0x1000, 19), (0x10A0, 20), (0x1100, 21), (0x1200, 22), (0x13A0, 23),
    (0x1780, 24), (0x1800, 25), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2C00, 26), (0x2E00, 0), (0x3040, 27),
    (0x3100, 28), (0x3130, 21), (0x3190, 0), (0x3400, 29), (0x4DC0, 0), (0x4E00, 29), (0xA000, 30), (0xAC00, 21),
    (0xD800, 0), (0xF900, 29), (0xFB00, 1), (0xFB13, 4), (0xFB1D, 5), (0xFB50, 6), (0xFE00, 0), (0xFE70, 6), (0xFF00, 0),
    (0xFF21, 1), (0xFF5B, 0), (0xFF66, 27), (0xFFA0, 21), (0xFFE0, 0), (0x10000, 31), (0x1F000, 0), (0x20000, 29), (0x323B0, 0),
]
_RANGES = np.array([start for start, _ in SCRIPTS])
N_SCRIPTS = max(script for _, script in SCRIPTS) + 1
#: Script of each code point; digits, punctuation and symbols within a script's range have none.
_LETTERS = np.array([unicodedata.category(chr(point))[0] in "LM" for point in range(_RANGES[-1] + 1)])
_SCRIPT = (np.repeat([script for _, script in SCRIPTS], np.diff(_RANGES, append=len(_LETTERS))) * _LETTERS).astype(np.uint8)


def byte_scripts(data: np.ndarray) -> np.ndarray:
    """The script of the character that each byte belongs to."""
    out = _SCRIPT[data & 127]
    lead = np.flatnonzero(data >= 0xC0)
    out[data >= 0x80] = 0
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x7F >> size)
        for k in range(1, 4):
            more = np.flatnonzero(size > k)
            point[more] = (point[more] << 6) | (data[lead[more] + k] & 0x3F)
        script = _SCRIPT[np.minimum(point, len(_SCRIPT) - 1)]
        for k in range(4):
            more = size > k
            out[lead[more] + k] = script[more]
    return out


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as runs of letters: starts, ends, first word per text, script per word, piece per byte."""
    script = byte_scripts(data)
    starts, ends, first = T.runs(data, at, script > 0)
    letters = np.zeros(len(data) + 2, np.uint32)
    letters[1:-1] = np.where(script > 0, data + ((data >= 65) & (data <= 90)) * np.uint8(32), 32)
    piece = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77) ^ letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return starts, ends, first, script[starts] if len(starts) else np.zeros(0, np.uint8), piece


class Model:
    """Piece log probabilities and scripts of each language."""

    def __init__(self, counts: Iterable[tuple[str, int, int]], smoothing: float = 0.5):
        rows = list(counts)
        self.languages = sorted({r[0] for r in rows})
        number = {name: i for i, name in enumerate(self.languages)}
        table = np.zeros((len(self.languages), BUCKETS + N_SCRIPTS))
        for name, code, n in rows:
            table[number[name], code] = n
        pieces, scripts = table[:, :BUCKETS] + smoothing, table[:, BUCKETS:]
        self.scores = np.log(pieces / pieces.sum(1, keepdims=True)).astype(np.float32)
        allowed = scripts >= MIN_SCRIPT_SHARE * scripts.sum(1, keepdims=True)
        allowed[:, ~allowed.any(0)] = True
        self.outside = np.where(allowed, 0, OUTSIDE).astype(np.float32)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn a model from all texts that have a language.

    Counts are summed by Spark; the driver gets at most ``BUCKETS`` numbers a language.
    Null and empty texts add nothing.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in T.slices(batches):
            data, at = T.utf8(batch.column("text"))
            starts, ends, first, script, piece = features(data, at)
            byte, word = T.expand(starts, ends)
            names = batch.column("lang").dictionary_encode()
            of_word = names.indices.to_numpy(zero_copy_only=False)[T.owners(first)].astype(np.int64)
            for i, name in enumerate(names.dictionary.to_pylist()):
                own = of_word == i
                found = total.setdefault(name, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                found[:BUCKETS] += np.bincount(piece[byte[own[word]]], minlength=BUCKETS)
                found[BUCKETS:] += np.bincount(script[own], minlength=N_SCRIPTS)
        for name, found in total.items():
            code = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(code), pa.string()), pa.array(code), pa.array(found[code])], names=["lang", "code", "n"])

    labelled = docs.select(T.column(text).cast("string").alias("text"), T.column(lang).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    return Model((r.lang, r.code, r.n) for r in counts.toLocalIterator())


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of all texts at once, one step per word position."""
    count = np.diff(first)
    by = np.argsort(-count, kind="stable")
    count = count[by]
    steps = int(count[0]) if len(count) else 0
    active = len(count) - np.searchsorted(count[::-1], np.arange(steps), "right")
    begin = np.concatenate(([0], np.cumsum(active)))
    # words in the order of their position, so that a step reads one block
    slot = np.empty(len(scores), np.int64)
    word, text = T.expand(first[by], first[by] + count)
    slot[word] = begin[word - first[by][text]] + text
    ordered = np.empty_like(scores)
    ordered[slot] = scores
    stays = np.empty(scores.shape, bool)
    best = np.empty(len(scores), np.int16)
    state = np.zeros((len(count), scores.shape[1]), np.float32)
    for t in range(steps):
        n, block = active[t], slice(begin[t], begin[t + 1])
        now = state[:n]
        best[block] = now.argmax(1)
        change = now.max(1, keepdims=True) - np.float32(penalty)
        np.greater_equal(now, change, out=stays[block])
        np.maximum(now, change, out=now)
        now -= now.max(1, keepdims=True)
        now += ordered[block]
    label = state.argmax(1).astype(np.int16)
    out = np.empty(len(scores), np.int16)
    rows = np.arange(len(count))
    for t in range(steps - 1, -1, -1):
        n, block = active[t], slice(begin[t], begin[t + 1])
        now = label[:n]
        out[block] = now
        label[:n] = np.where(stays[block][rows[:n], now], now, best[block])
    return out[slot]


def _word_scores(data: np.ndarray, at: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each word in each language, letters (bytes) per word, first word per text."""
    starts, ends, first, script, piece = features(data, at)
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    for i, table in enumerate(model.scores):
        total = np.concatenate(([0.0], np.cumsum(table[piece], dtype=np.float64)))
        scores[:, i] = total[ends] - total[starts] + model.outside[i, script]
    return scores, ends - starts, first


def _label(batch: pa.RecordBatch, model: Model, penalty: float) -> pa.RecordBatch:
    parts = [_word_scores(*T.utf8(part.column("text")), model) for part in T.slices([batch], limit=T.SLICE_BYTES // 2)]
    scores, size = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))))
    n, k = batch.num_rows, len(model.languages)
    owner = T.owners(first)
    if k:
        path = best_path(scores, first, penalty)
        letters = np.bincount(owner * k + path, weights=size, minlength=n * k).reshape(n, k)
        main, total = letters.argmax(1), letters.sum(1)
    else:
        path, main, letters, total = np.zeros(len(scores), np.int16), np.zeros(n, int), np.zeros((n, 1)), np.zeros(n)
    new = np.ones(len(path), bool)
    new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(path))
    names = np.array([*model.languages, UNDETERMINED], object)
    shift = first[owner[begin]] if len(begin) else begin
    fields = [pa.array(names[path[begin]] if k else [UNDETERMINED] * len(begin), pa.string()), pa.array(begin - shift), pa.array(end - shift)]
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, first), pa.int32()), pa.StructArray.from_arrays(fields, ["lang", "first_word", "end_word"]))
    columns = {
        "row": batch.column("row"),
        "lang_pred": pa.array(names[np.where(total > 0, main, k)], pa.string()),
        "score": pa.array(letters[np.arange(n), main] / np.maximum(total, 1)),
        "spans": spans,
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def identify(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label each text with its languages, one row per input row.

    Returns ``row`` (the kept input columns), ``lang_pred`` (the language of most letters),
    ``score`` (its share of the letters, 0 to 1) and ``spans`` (language, first word and end
    word of each stretch; words are runs of letters). Null texts and texts without letters
    are ``und`` with score 0 and no spans, as is everything if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_label(batch, shared.value, penalty) for batch in T.slices(batches, limit=PATH_BYTES))

    frame = T.carried(docs, text, keep)
    spans = "array<struct<lang: string, first_word: long, end_word: long>>"
    return frame.mapInArrow(run, T.result_schema(frame, f"lang_pred string, score double, spans {spans}"))


def remove_unidentified(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents of which one language holds at least this share, with their own columns."""
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)
    return identify(docs, model, text).where(known).select("row.*")
