"""Write the token ids of a corpus in compressed blocks, and read them back.

Documents are range-partitioned by id. Each partition becomes one part: its ids in blocks of
the range coder, and an index of its documents. Both are Parquet tables under one folder, so
that any store that Spark reaches can hold them.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotgrid.llm import range_coder
from hotgrid.llm import text as T

END = 1
PART_BYTES = 24 << 20
KNOWN_WORDS = 1_500_000
#: A control character; its token stands between words that are tokenized together.
SEPARATOR = 1


#: Marks that end a token of letters before them: . , ! ? ; :
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,!?;:")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


def _word_edges(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Starts of the texts, and places between an ASCII letter and a mark."""
    return np.union1d(at, np.flatnonzero(_LETTERS[data[:-1]] & _MARKS[data[1:]]) + 1)


class WordTokens:
    """Token ids of texts by way of their distinct words.

    For tokenizers that lower-case and whose tokens never reach across white space, nor from a
    letter to a mark after it. Each word is tokenized once, without the marks at its end.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        (self.separator,) = self.tokenizer.encode(chr(SEPARATOR), add_special_tokens=False).ids
        self.words, self.first = np.empty(0, np.uint64), np.zeros(1, np.int64)
        self.ids = np.empty(0, np.int32)
        self.at = np.empty(0, np.int64)

    def _tokenize(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, together: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and the number of each, by texts of some words with separators between."""
        place, _ = T.expand(starts, ends)
        at = np.concatenate(([0], np.cumsum(ends - starts)))
        if together > 1:
            between = np.tile(np.array([32, SEPARATOR, 32], np.uint8), len(starts))
            joined, at = np.insert(data[place], np.repeat(at[1:], 3), between), at + 3 * np.arange(len(at))
        else:
            joined = data[place]
        cuts = np.append(at[:-1:together], at[-1])
        texts = [joined[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        if together == 1:
            return ids, np.array([len(f) for f in found])
        word = ids != self.separator
        return ids[word], np.diff(np.flatnonzero(~word), prepend=-1) - 1

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and the first of each text (one entry more)."""
        data, at = T.utf8(column)
        starts, ends, first = T.runs(data, _word_edges(data, at), T.NOT_SPACE[data])
        first = np.searchsorted(starts, at)
        # names of special tokens are the one thing that upper case changes
        special = np.any((data[:-1] == 60) & (data[1:] == 124))
        codes = T.EXACT if special else T.FOLDED
        keys, one, of = np.unique(T.hashes(data, starts, ends, codes), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.words, assume_unique=True)
        if new.any():
            if len(self.words) > KNOWN_WORDS:
                self.words, self.at, self.ids, self.first = self.words[:0], self.at[:0], self.ids[:0], self.first[:1]
                new[:] = True
            together = 1 if special or np.any(data == SEPARATOR) else 500
            found, size = self._tokenize(data, starts[one[new]], ends[one[new]], together)
            begin = len(self.first) - 1 + np.arange(len(size))
            self.first = np.append(self.first, self.first[-1] + np.cumsum(size))
            self.ids = np.append(self.ids, found)
            words, places = np.append(self.words, keys[new]), np.append(self.at, begin)
            by = np.argsort(words)
            self.words, self.at = words[by], places[by]
        word = self.at[np.searchsorted(self.words, keys)][of]
        size = self.first[word + 1] - self.first[word]
        place, _ = T.expand(self.first[word], self.first[word] + size)
        bound = np.concatenate(([0], np.cumsum(size)))[first]
        return np.insert(self.ids[place], bound[1:], END), bound + np.arange(len(bound))


_workers: dict[int, WordTokens] = {}


def _tokens(tokenizer: str) -> WordTokens:
    """This worker's tokenizer, with the words that it has seen in earlier tasks."""
    key = hash(tokenizer)
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordTokens(tokenizer)
    return _workers[key]


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts in ascending order of the document ids.

    ``tokenizer`` is the file of a tokenizer that drops white space; by default the one in the
    folder ``TOKENIZER_DIR``. Each text ends with id 1; null texts are empty. Null ids come
    first; texts with equal ids are in the order of a hash. ``path`` must not exist.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    frame = docs.select(T.column(doc_id).cast("long").alias("doc_id"), T.column(text).cast("string").alias("text"))
    total = frame.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, counts, ids, part = [], [], [], None
        for batch in T.slices(batches):
            found, first = _tokens(shared.value).encode(batch.column("text"))
            part = batch.column("part")[0].as_py()
            docs.append(batch.column("doc_id"))
            counts.append(np.diff(first))
            ids.append(found)
        if part is None:
            return
        blocks = range_coder.encode(np.concatenate(ids))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0, sum(map(len, docs))], pa.int32()), pa.concat_arrays(docs)),
                pa.ListArray.from_arrays(pa.array([0, sum(map(len, docs))], pa.int32()), pa.array(np.concatenate(counts))),
                pa.array([blocks], pa.list_(pa.binary())),
            ],
            names=["part", "docs", "counts", "blocks"],
        )

    # whole texts as sort keys would reach the driver in the sample that finds the ranges
    order = ["doc_id", F.xxhash64("text")]
    parts = frame.repartitionByRange(total // PART_BYTES + 1, *order).sortWithinPartitions(*order)
    parts = parts.withColumn("part", F.spark_partition_id())
    parts.mapInArrow(run, "part int, docs array<long>, counts array<long>, blocks array<binary>").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids before it) and ``ids`` (4 bytes each, low byte first)."""
    parts = spark.read.parquet(path)
    sizes = parts.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).orderBy("part").collect()
    starts = dict(zip([s[0] for s in sizes], itertools.accumulate((s[1] for s in sizes), initial=0), strict=False))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = range_coder.decode(batch.column("blocks")[k].as_py())
                at = np.concatenate(([0], np.cumsum(batch.column("counts")[k].values.to_numpy())))
                docs = batch.column("docs")[k].values
                for a in range(0, len(docs), 1000):
                    own = at[a : a + 1001]
                    offsets = pa.py_buffer(((own - own[0]) * 4).astype(np.int32))
                    cut = pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, offsets, pa.py_buffer(ids[own[0] : own[-1]].astype("<u4"))])
                    start = pa.array(own[:-1] + starts[batch.column("part")[k].as_py()])
                    yield pa.RecordBatch.from_arrays([docs[a : a + 1000], start, cut], names=["doc_id", "start", "ids"])

    return parts.mapInArrow(run, "doc_id long, start long, ids binary")
