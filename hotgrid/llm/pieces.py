"""Sampled SentencePiece segmentations, and lossless decoding.

All ways to cut a text into pieces form a lattice. Forward filtering sums the weights of all
ways to reach each place; backward sampling then draws one way from the end. The random
numbers depend on the row's key and the place only, so a row is always cut the same way. No
piece goes past the start of the next word, so equal words share one lattice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T

SPACE = 32
BYTE_WEIGHT = -12.0
#: Text whose lattices are held at once; each byte takes some hundred bytes of memory.
LATTICE_BYTES = 1 << 20


class Pieces:
    """Pieces of a SentencePiece model as a trie over bytes; a space stands for its mark."""

    def __init__(self, model: bytes, sharpness: float = 1.0):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.texts = [b""] * size
        self.bytes = np.full(256, -1)
        children: list[dict[int, int]] = [{}]
        piece = {}
        for i in range(size):
            name = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(name[1:-1], 16)] = i
                self.texts[i] = bytes([int(name[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.texts[i] = name.replace("▁", " ").encode()
                at = 0
                for letter in self.texts[i]:
                    if letter not in children[at]:
                        children[at][letter] = len(children)
                        children.append({})
                    at = children[at][letter]
                piece[at] = i
        self.piece = np.full(len(children), -1)
        self.piece[list(piece)] = list(piece.values())
        inner = np.cumsum([bool(c) for c in children])
        self.row = np.where([bool(c) for c in children], inner, 0)
        self.step = np.zeros((int(inner[-1]) + 1, 256), np.int32)
        for node, following in enumerate(children):
            for letter, to in following.items():
                self.step[self.row[node], letter] = to
        # scores of merges count down from 0: the rank stands for the frequency
        rank = -np.array([processor.get_score(i) for i in range(size)])
        self.weight = -sharpness * np.log(np.clip(rank, 0, size) + 2)

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges of the lattices of all words, sorted by their end: start, end, piece, weight."""
        place, word = T.expand(starts, ends)
        stop = ends[word]
        node, begin, reach = np.zeros(len(place), np.int64), place, place
        found = []
        while len(begin):
            node = self.step[self.row[node], data[reach]]
            reach = reach + 1
            hit = np.flatnonzero(self.piece[node] >= 0)
            found.append((begin[hit], reach[hit], self.piece[node[hit]]))
            on = np.flatnonzero((node > 0) & (self.row[node] > 0) & (reach < stop))
            node, begin, reach, stop = node[on], begin[on], reach[on], stop[on]
        begin, end, piece = (np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found, strict=True) if found else ((), (), ())))
        # characters without a piece of their own are spelled in bytes
        lead = (data & 0xC0) != 0x80
        size = np.diff(np.append(np.flatnonzero(lead), len(data)))
        character = np.cumsum(lead) - 1
        whole = np.zeros(len(size), bool)
        single = end - begin == size[character[begin]]
        whole[character[begin[single & lead[begin]]]] = True
        spelled = place[~whole[character[place]]]
        begin, end = np.append(begin, spelled), np.append(end, spelled + 1)
        piece = np.append(piece, self.bytes[data[spelled]])
        weight = np.append(self.weight[piece[: len(piece) - len(spelled)]], np.full(len(spelled), BYTE_WEIGHT))
        by = np.argsort(end, kind="stable")
        return begin[by], end[by], piece[by], weight[by]

    def filter(self, size: int, starts: np.ndarray, ends: np.ndarray, edges: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """First edge into each place, and the summed probability of the edges up to each."""
        begin, end, _, weight = edges
        first = np.searchsorted(end, np.arange(size + 2))
        total = np.full(size + 1, -np.inf)
        total[starts] = 0.0
        offset = np.zeros(size + 1, np.int64)
        place, word = T.expand(starts + 1, ends + 1)
        offset[place] = place - starts[word]
        # places in a word's interior and its end are never another word's start in this layout
        by = np.argsort(offset[end], kind="stable")
        level = np.searchsorted(offset[end][by], np.arange(int(offset.max(initial=0)) + 2))
        chance = np.empty(len(end))
        for t in range(1, len(level) - 1):
            now = by[level[t] : level[t + 1]]
            if not len(now):
                continue
            value = total[begin[now]] + weight[now]
            new = np.flatnonzero(np.append(True, end[now][1:] != end[now][:-1]))
            count = np.diff(np.append(new, len(now)))
            top = np.maximum.reduceat(value, new)
            part = np.exp(value - np.repeat(top, count))
            whole = np.add.reduceat(part, new)
            total[end[now[new]]] = top + np.log(whole)
            chance[now] = part / np.repeat(whole, count)
        return first, chance

    def encode(self, column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and the first of each text (one entry more)."""
        data, at = T.utf8(column)
        full = np.flatnonzero(np.diff(at))
        data = np.insert(data, at[full], np.uint8(SPACE))
        at = at + np.concatenate(([0], np.cumsum(np.diff(at) > 0)))
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(at), np.int64)
        gap = data == SPACE
        new = gap.copy()
        new[1:] &= ~gap[:-1]
        new[at[full]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        _, one, word = np.unique(T.hashes(data, starts, ends), return_index=True, return_inverse=True)
        # lay out the distinct words with a free byte after each, so that no end is a start
        size = ends[one] - starts[one]
        begin = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
        source, of = T.expand(starts[one], ends[one])
        own = np.full(int((size + 1).sum()), SPACE, np.uint8)
        own[source - starts[one][of] + begin[of]] = data[source]
        edges = self.lattice(own, begin, begin + size)
        first, chance = self.filter(len(own), begin, begin + size, edges)
        text = np.searchsorted(at, starts, "right") - 1
        seed = T.mix(keys[text] + (starts - at[text]).astype(np.uint64))
        left, here, stop = np.arange(len(starts)), (begin + size)[word], begin[word]
        drawn, steps = [], np.zeros(len(starts), np.int64)
        while len(left):
            steps[left] += 1
            luck = (T.mix(seed[left] + np.uint64(len(drawn))) >> np.uint64(11)).astype(np.float64) / 2**53
            edge, last = first[here], first[here + 1] - 1
            more = np.arange(len(left))
            while len(more):
                luck[more] -= chance[edge[more]]
                more = more[(luck[more] >= 0) & (edge[more] < last[more])]
                edge[more] += 1
            drawn.append((left, edges[2][edge]))
            here = edges[0][edge]
            on = here > stop
            left, here, stop = left[on], here[on], stop[on]
        end = np.cumsum(steps)
        ids = np.empty(int(end[-1]), np.int32)
        for k, (occurrence, piece) in enumerate(drawn):
            ids[end[occurrence] - 1 - k] = piece
        return ids, np.concatenate(([0], end))[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts and their offsets."""
        size = np.array([len(t) for t in self.texts])
        table = np.frombuffer(b"".join(self.texts), np.uint8)
        begin = np.cumsum(size) - size
        byte, _ = T.expand(begin[ids], begin[ids] + size[ids])
        at = np.concatenate(([0], np.cumsum(size[ids])))[first]
        keep = np.ones(len(byte), bool)
        keep[at[:-1][np.diff(at) > 0]] = False
        return table[byte[keep]], at - np.concatenate(([0], np.cumsum(np.diff(at) > 0)))


def read_pieces(path: str | None = None) -> Pieces:
    """Pieces of a model file; without a path, of the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Pieces(file.read())


def encode(docs: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Cut each text into pieces, one row per input row.

    Returns ``row`` (the kept input columns), ``piece_ids`` and ``lossless`` (whether the ids
    decode to the text). The cut is drawn anew for each key, and is the same in every run;
    rows with equal key and text get equal pieces. Empty texts have no pieces; null texts have
    null ids, which stand for null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    columns = docs.columns if keep is None else keep
    seed = F.xxhash64(T.column(key)).alias("seed")
    frame = docs.select(F.struct(*[T.column(c) for c in columns]).alias("row"), T.column(text).cast("string").alias("text"), seed)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, limit=LATTICE_BYTES):
            texts = batch.column("text")
            ids, first = shared.value.encode(texts, batch.column("seed").to_numpy().view(np.uint64))
            data, at = T.utf8(texts)
            back, there = shared.value.decode(ids, first)
            wrong = np.concatenate(([0], np.cumsum(back != data))) if len(back) == len(data) else None
            same = (wrong[at[1:]] == wrong[at[:-1]]) & (there[1:] == at[1:]) if wrong is not None else np.diff(there) < 0
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists, pa.array(same)], names=["row", "piece_ids", "lossless"])

    return frame.mapInArrow(run, T.result_schema(frame, "piece_ids array<int>, lossless boolean"))


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids") -> DataFrame:
    """The texts of piece ids, as ``row`` (all input columns) and ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    frame = encoded.select(F.struct(*[T.column(c) for c in encoded.columns]).alias("row"), T.column(ids).alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            first = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
            data, at = shared.value.decode(lists.flatten().to_numpy(), first)
            texts = [None if empty else data[a:b].tobytes().decode() for a, b, empty in zip(at, at[1:], lists.is_null().to_pylist(), strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return frame.mapInArrow(run, T.result_schema(frame, "text string"))
