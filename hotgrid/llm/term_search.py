"""Ranked search of documents by the words of many queries.

The documents of a slice are searched term by term, the rarest first. Each term adds to
the scores of the documents that hold it. A document gets an accumulator when a term first
meets it, but only while the terms still to come could lift a new one into the best k;
after that, the scores that exist are completed and no new ones start. Each slice keeps
its best k, and a global ranking joins them.

Queries reach the tasks in blocks of bounded size, each with its own pass over the
documents, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from hotgrid.llm import text as T
from hotgrid.llm.storage import stored

#: Characters of the queries that are searched in one pass.
BLOCK_CHARS = 1 << 20
SLICE_BYTES = 16 << 20
#: Share of a document's weight, in percent, that depends on its length.
LENGTH_SHARE = 75


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word."""
    data, at = T.utf8(texts)
    starts, ends, first = T.runs(data, at, T.ALNUM[data])
    return T.hashes(data, starts, ends, T.FOLDED), first


class Queries:
    """Terms of one block of queries, then their weights once the corpus is counted."""

    def __init__(self, numbers: list[int], texts: list[str | None]):
        words, first = _words(pa.array(texts, pa.string()))
        self.numbers = numbers
        self.vocabulary, words = np.unique(words, return_inverse=True)
        self.terms = [np.unique(words[a:b], return_counts=True) for a, b in zip(first, first[1:])]

    def weigh(self, documents: int, words: int, found_in: np.ndarray) -> None:
        """Set the weight of each term, and put the terms of each query in order, rarest first."""
        self.documents, self.words = documents, words
        self.weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * found_in + 1))).astype(np.int64)
        for i, (terms, repeats) in enumerate(self.terms):
            order = np.argsort(found_in[terms], kind="stable")
            self.terms[i] = terms[order], repeats[order]

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Term, document and frequency of each query term in each text, by term; and the texts' lengths."""
        words, first = _words(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, words), max(len(self.vocabulary) - 1, 0))
        known = np.flatnonzero(self.vocabulary[at] == words) if len(self.vocabulary) else np.empty(0, np.int64)
        size = max(len(texts), 1)
        pairs, frequency = np.unique(at[known] * size + T.owners(first)[known], return_counts=True)
        return pairs // size, pairs % size, frequency, np.diff(first)


def _count(queries: Queries) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each term; then, as two terms more, documents with words and all words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.vocabulary)
        found = np.zeros(size + 2, np.int64)
        for batch in T.slices(batches, limit=SLICE_BYTES):
            terms, _, _, lengths = queries.postings(batch.column("text"))
            found[:size] += np.bincount(terms, minlength=size)
            found[size:] += np.count_nonzero(lengths), lengths.sum()
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], names=["term", "n"])

    return count


def _best(terms: np.ndarray, repeats: np.ndarray, starts: np.ndarray, docs: np.ndarray, gains: np.ndarray, most: np.ndarray, order: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k documents of a slice for one query, and their scores.

    ``starts`` are each term's first posting, ``gains`` what each posting adds to a score
    and ``most`` the largest gain of each term. ``order`` ranks the documents with equal
    scores. Documents below ``least`` aren't wanted.
    """
    scores = np.zeros(len(order), np.int64)
    to_come = np.cumsum((most[terms] * repeats)[::-1])[::-1]
    open_to_new, kth = True, least
    for term, repeat, bound in zip(terms, repeats, to_come, strict=True):
        if open_to_new and bound < scores.max(initial=least):
            if len(scores) > k:
                kth = max(least, np.partition(scores, -k)[-k])
            open_to_new = bound >= kth
        found, gain = docs[starts[term] : starts[term + 1]], gains[starts[term] : starts[term + 1]] * repeat
        if not open_to_new:
            going_on = scores[found] > 0
            found, gain = found[going_on], gain[going_on]
        scores[found] += gain
    found = np.flatnonzero(scores >= max(1, least))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    found = found[np.lexsort((order[found], -scores[found]))[:k]]
    return found, scores[found]


def _search(queries: Queries, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best k documents of each slice for each query."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(queries.numbers), np.int64)
        for batch in T.slices(batches, limit=SLICE_BYTES):
            terms, docs, frequency, lengths = queries.postings(batch.column("text"))
            share = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * queries.documents // max(queries.words, 1)
            gains = queries.weights[terms] * (1_000_000_000 * frequency // (1000 * frequency + 8 * share[docs]))
            starts = np.searchsorted(terms, np.arange(len(queries.vocabulary) + 1))
            most = np.zeros(len(queries.vocabulary), np.int64)
            np.maximum.at(most, terms, gains)
            order = np.empty(len(lengths), np.int64)
            order[pc.sort_indices(batch.column("id"), null_placement="at_end").to_numpy()] = np.arange(len(lengths))
            found = []
            for i, (wanted, repeats) in enumerate(queries.terms):
                found.append(_best(wanted, repeats, starts, docs, gains, most, order, k, least[i]))
                if len(found[-1][1]) == k:
                    least[i] = max(least[i], found[-1][1][-1])
            rows = np.concatenate([np.empty(0, np.int64), *(rows for rows, _ in found)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(queries.numbers, [len(rows) for rows, _ in found]), pa.int64()),
                    batch.column("row").take(pa.array(rows)),
                    batch.column("id").take(pa.array(rows)),
                    pa.array(np.concatenate([np.empty(0, np.int64), *(scores for _, scores in found)])),
                ],
                names=["number", "row", "id", "score"],
            )

    return search


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """Read the numbered queries in blocks of bounded size, one at least."""
    numbers, texts, size, read = [], [], 0, 0
    for number, text in queries.select("number", "text").toLocalIterator():
        numbers.append(number)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield Queries(numbers, texts)
            numbers, texts, size, read = [], [], 0, read + 1
    if numbers or not read:
        yield Queries(numbers, texts)


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    plain = context.broadcast(queries)
    counts = docs.select("text").mapInArrow(lambda batches: _count(plain.value)(batches), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found_in = np.zeros(len(queries.vocabulary) + 2, np.int64)
    found_in[counts["term"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    queries.weigh(int(found_in[-2]), int(found_in[-1]), found_in[:-2])
    weighed = context.broadcast(queries)
    schema = ST.StructType([ST.StructField("number", ST.LongType()), docs.schema["row"], docs.schema["id"], ST.StructField("score", ST.LongType())])
    found = docs.mapInArrow(lambda batches: _search(weighed.value, k)(batches), schema)
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    text: str = "text",
    doc_id: str = "doc_id",
    query_text: str = "text",
    keep: list[str] | None = None,
    keep_query: list[str] | None = None,
) -> DataFrame:
    """The k documents that match each query best, by the words they share.

    Terms are runs of digits, letters and characters beyond ASCII, compared without the case
    of A-Z. A term counts more the fewer documents hold it and the more often the document
    has it, less so in longer documents, and once for each time that the query has it. All
    scores are whole numbers and the same however the documents are split.

    Returns ``query`` and ``row`` (the kept columns of both inputs), ``rank`` from 1 and
    ``score``; equal scores are ranked by document id, rows without an id last. Documents
    that share no term with a query aren't listed for it, so null and empty texts on either
    side give no rows. Repeated documents are each ranked, and repeated queries each get
    their own ranking.
    """
    rows = T.carried(docs, text, keep + [doc_id] if keep is not None and doc_id not in keep else keep)
    rows = rows.withColumn("id", F.col("row").getField(doc_id))
    asked = stored(T.carried(queries, query_text, keep_query).withColumn("number", F.monotonically_increasing_id()), "queries")
    found, *more = [_search_block(rows, block, k) for block in _blocks(asked)]
    found = reduce(DataFrame.unionByName, [stored(part, "found") for part in more], found)
    return found.join(asked, "number").select(asked["row"].alias("query"), "rank", found["row"], "score")
