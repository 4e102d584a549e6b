"""Adaptive range coder for token ids, many blocks at once.

For each id, the two ids before it, the one before it and the block's own frequencies each
predict one id. How often each prediction came true so far, as the mean of a quick and a slow
estimate, is its share of the code range; what is left holds all ids alike. Each block starts
anew, so blocks can be read alone. All blocks of a batch take the same step at the same time,
which makes a step a few array operations.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
MAGIC = b"IDR2"
ONE, TWO, ZERO = 1024, 2048, 1024
#: Bits of the predictions' shares, and the least and greatest share of one.
BITS, RARE, SURE = 15, 256, 30720
_ORDERS = np.arange(3, dtype=np.int32)[:, None]
_FULL = np.uint64(2**64 - 1)
_SHARE, _ID, _WORD, _FIVE = np.uint64(BITS), np.uint64(16), np.uint64(32), np.uint64(5)
_LOW, _TOP = np.uint64(1 << 24), np.uint64(1 << 32)


class Predictor:
    """Predicted ids of order 2, 1 and 0 for each block, and the ranges that they get."""

    def __init__(self, n: int):
        self.lane = np.arange(n)
        self.base = (self.lane * TWO, self.lane * ONE, self.lane * ZERO)
        self.tables = [np.zeros(n * size, np.uint16) for size in (TWO, ONE, ZERO)]
        self.ids, self.own = np.zeros((3, n), np.int32), np.ones((3, n), bool)
        self.most, self.best = np.zeros(n, np.uint16), np.zeros(n, np.int32)
        self.last, self.before = np.zeros(n, np.int32), np.zeros(n, np.int32)
        self.quick, self.slow = np.full((3, n), 1 << 12, np.int32), np.full((3, n), 1 << 12, np.int32)
        self.bounds = np.zeros((5, n), np.int32)
        self.bounds[4] = 1 << BITS

    def predict(self) -> None:
        """Set the bounds of the ranges of the three predictions, from 0; the rest is for any id."""
        ids, own, bounds = self.ids, self.own, self.bounds
        self.two = self.base[0] + ((self.before * 31 + self.last * 7) & (TWO - 1))
        self.one = self.base[1] + (self.last & (ONE - 1))
        ids[0], ids[1], ids[2] = self.tables[0][self.two], self.tables[1][self.one], self.best
        own[1:] = ids[1:] != ids[0]
        own[2] &= ids[2] != ids[1]
        share = ((self.quick + self.slow) >> 1) * own
        bounds[1] = share[0]
        for k in (1, 2):
            bounds[k + 1] = bounds[k] + (((1 << BITS) - bounds[k]) * share[k] >> BITS)

    def part(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of one range of each block."""
        at = which * len(self.lane) + self.lane
        start = self.bounds.ravel()[at]
        return start, self.bounds.ravel()[at + len(self.lane)] - start

    def learn(self, ids: np.ndarray, which: np.ndarray) -> None:
        asked = self.own & (which >= _ORDERS)
        goal = (which == _ORDERS) * np.int32(SURE - RARE) + np.int32(RARE)
        self.quick += (goal - self.quick >> 4) * asked
        self.slow += (goal - self.slow >> 7) * asked
        self.tables[0][self.two] = ids
        self.tables[1][self.one] = ids
        slot = self.base[2] + (ids & (ZERO - 1))
        seen = self.tables[2][slot] + np.uint16(1)
        self.tables[2][slot] = seen
        more = seen > self.most
        np.copyto(self.most, seen, where=more)
        np.copyto(self.best, ids, where=more)
        self.before, self.last = self.last, ids


class Range:
    """The open code range of each block."""

    def __init__(self, n: int):
        self.low, self.size = np.zeros(n, np.uint64), np.full(n, _FULL)

    def narrow(self, start: np.ndarray, width: np.ndarray, bits: np.uint64) -> np.ndarray:
        """Take a part of the range, in units of 2**-bits; tells which blocks are to shift out 32 bits."""
        part = self.size >> bits
        self.low += part * start.astype(np.uint64)
        self.size = part * width.astype(np.uint64)
        settled = (self.low ^ (self.low + self.size)) < _TOP
        out = settled | (self.size < _LOW)
        cut = np.flatnonzero(out > settled)
        if len(cut):
            self.size[cut] = (~self.low[cut] + np.uint64(1)) & (_LOW - np.uint64(1))
        return out

    def shift(self, out: np.ndarray) -> np.ndarray:
        by = out.astype(np.uint64) << _FIVE
        self.low <<= by
        self.size <<= by
        return by


def encode(ids: np.ndarray) -> list[bytes]:
    """Blocks of up to 2048 ids (0 to 65535): a header with count and checksum, then the code."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= 65535:
        raise ValueError("a block holds ids from 0 to 65535 only")
    n = -(-len(ids) // BLOCK)
    padded = np.zeros(n * BLOCK, np.int32)
    padded[: len(ids)] = ids
    rows = np.ascontiguousarray(padded.reshape(n, BLOCK).T)
    words, used, lane = np.zeros((2 * BLOCK + 2, n), np.uint32), np.zeros(n, np.int64), np.arange(n)
    predictor, code = Predictor(n), Range(n)

    def put(start: np.ndarray, width: np.ndarray, bits: np.uint64) -> None:
        nonlocal used
        out = code.narrow(start, width, bits)
        words[used, lane] = code.low >> _WORD
        used += out
        code.shift(out)

    for now in rows[: min(BLOCK, len(ids))]:
        predictor.predict()
        match = (predictor.ids == now) & predictor.own
        which = 3 - (match * (3 - _ORDERS)).sum(0, dtype=np.int32)
        put(*predictor.part(which), _SHARE)
        free = which == 3
        put(now * free, np.where(free, 1, 65536), _ID)
        predictor.learn(now, which)
    for _ in range(2):
        words[used, lane] = code.low >> _WORD
        used += 1
        code.shift(np.ones(n, bool))
    out = []
    for k in range(n):
        own = ids[k * BLOCK : (k + 1) * BLOCK].astype("<u4").tobytes()
        head = MAGIC + (len(own) // 4).to_bytes(4, "big") + zlib.crc32(own).to_bytes(4, "big")
        out.append(head + words[: used[k], k].astype(">u4").tobytes())
    return out


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of blocks in a row; a block that doesn't fit its checksum is an error."""
    n = len(blocks)
    if not n:
        return np.empty(0, np.uint32)
    count = [int.from_bytes(b[4:8], "big") for b in blocks]
    words, lane = np.zeros((2 * BLOCK + 4, n), np.uint32), np.arange(n)
    for row, block in zip(words.T, blocks, strict=True):
        if block[:4] != MAGIC:
            raise ValueError("not a block of token ids")
        row[: len(block) // 4 - 3] = np.frombuffer(block, ">u4", offset=12)
    value, used = words[0].astype(np.uint64) << _WORD | words[1], np.full(n, 2)
    predictor, code = Predictor(n), Range(n)

    def place(bits: np.uint64) -> np.ndarray:
        most = (np.uint64(1) << bits) - np.uint64(1)
        return np.minimum((value - code.low) // (code.size >> bits), most).astype(np.int32)

    def take(start: np.ndarray, width: np.ndarray, bits: np.uint64) -> None:
        nonlocal value, used
        out = code.narrow(start, width, bits)
        value = (value << code.shift(out)) | words[used, lane] * out
        used += out

    rows = np.zeros((max(count), n), np.int32)
    for step in range(len(rows)):
        predictor.predict()
        which = (place(_SHARE) >= predictor.bounds[1:4]).sum(0, dtype=np.int32)
        take(*predictor.part(which), _SHARE)
        free = which == 3
        now = np.where(free, place(_ID), predictor.ids[np.minimum(which, 2), lane])
        take(now * free, np.where(free, 1, 65536), _ID)
        predictor.learn(now, which)
        rows[step] = now
    out = [rows[:c, k].astype("<u4") for k, c in enumerate(count)]
    for ids, block in zip(out, blocks, strict=True):
        if zlib.crc32(ids.tobytes()).to_bytes(4, "big") != block[8:12]:
            raise ValueError("a block of token ids doesn't fit its checksum")
    return np.concatenate(out)
