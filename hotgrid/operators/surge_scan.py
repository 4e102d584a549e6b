"""Scan statistic: the box of cells with the strongest surge over what place and time expect.

All boxes of a grid are judged by their likelihood ratio. Counts of boxes come from
summed-area tables. The days of an area with more pickups than expected bound the ratio of all
its day ranges. Areas are judged from the highest bound down, until the best box found so far
is out of reach for the rest.

The grid has a fixed size, so its counts can go to every task; a task judges one replica.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Ratios that differ by less are equal.
EQUAL = 1e-9
#: numpy draws exactly below this many items; beyond it a normal draw is as good.
EXACT_DRAWS = 10**9
#: Areas whose day ranges are judged at once.
AREAS = 2048
FOUND = pa.schema(
    [(name, pa.int32()) for name in ("replica", "x1", "y1", "z1", "x2", "y2", "z2")] + [("pickups", pa.int64()), ("expected", pa.float64()), ("llr", pa.float64())]
)


def dealt_anew(counts: np.ndarray, seed: int) -> np.ndarray:
    """The same pickups per place and per day, with the days dealt out among them at random."""
    rng = np.random.default_rng(seed)
    places, days = counts.sum(2).ravel(), counts.sum((0, 1))
    out = np.zeros((len(places), len(days)), np.int64)
    for i in np.argsort(-places, kind="stable"):
        wanted, left = int(places[i]), int(days.sum())
        for day in range(len(days)):
            have = int(days[day])
            if wanted in (0, left) or have in (0, left):
                drawn = have if wanted == left else wanted if have == left else 0
            elif left < EXACT_DRAWS:
                drawn = int(rng.hypergeometric(have, left - have, wanted))
            else:
                share = have / left
                drawn = round(rng.normal(wanted * share, (wanted * share * (1 - share) * (left - wanted) / (left - 1)) ** 0.5))
                drawn = min(max(drawn, wanted - (left - have), 0), have, wanted)
            out[i, day] = drawn
            wanted, left = wanted - drawn, left - have
        days = days - out[i]
    return out.reshape(counts.shape)


class Scan:
    """One grid of counts, ready to judge boxes."""

    def __init__(self, counts: np.ndarray):
        self.total, days = int(counts.sum()), counts.sum((0, 1))
        self.share = days / max(self.total, 1)
        self.sums = np.zeros((counts.shape[0] + 1, counts.shape[1] + 1, counts.shape[2]), np.int64)
        self.sums[1:, 1:] = counts.cumsum(0).cumsum(1)
        (x1, x2), (y1, y2) = np.triu_indices(counts.shape[0]), np.triu_indices(counts.shape[1])
        self.columns, self.rows = np.stack([x1, x2], 1), np.stack([y1, y2], 1)
        self.z1, self.z2 = np.triu_indices(counts.shape[2])

    def by_day(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Counts per day of areas, given by their first and last column and row."""
        (x1, x2), (y1, y2) = columns.T, rows.T
        return self.sums[x2 + 1, y2 + 1] - self.sums[x1, y2 + 1] - self.sums[x2 + 1, y1] + self.sums[x1, y1]

    def bounds(self) -> np.ndarray:
        """For each range of columns and each of rows, a ratio that no day range exceeds."""
        out = np.zeros((len(self.columns), len(self.rows)))
        for i in range(len(out)):
            c = self.by_day(self.columns[i : i + 1], self.rows).astype(float)
            here = c.sum(1)
            e = here[:, None] * self.share
            over = np.maximum(c - e, 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                out[i] = np.where(over > 0, c * np.log(c / e) - over, 0).sum(1) + np.where(here > 0, over.sum(1) ** 2 / (2 * (self.total - here)), 0)
        return np.nan_to_num(out, nan=0.0, posinf=np.inf)  # an area with all pickups has no surge

    def ratio(self, c: np.ndarray, e: np.ndarray) -> np.ndarray:
        """Likelihood ratios of boxes with c > e."""
        rest = self.total - c
        with np.errstate(divide="ignore", invalid="ignore"):
            return c * np.log(c / e) + np.where(rest > 0, rest * np.log(rest / (self.total - e)), 0)

    def best(self) -> list[tuple]:
        """All boxes with the highest ratio: (x1, y1, z1, x2, y2, z2, pickups, expected, ratio)."""
        bounds = self.bounds().ravel()
        order, best, out = np.argsort(-bounds), 0.0, []
        upto_share = np.append(0, self.share.cumsum())
        share = upto_share[self.z2 + 1] - upto_share[self.z1]
        for start in range(0, len(order), AREAS):
            areas = order[start : start + AREAS]
            areas = areas[bounds[areas] * (1 + 1e-12) >= best - EQUAL]
            if not len(areas) or not bounds[areas[0]]:
                break
            columns, rows = self.columns[areas // len(self.rows)], self.rows[areas % len(self.rows)]
            upto = np.zeros((len(areas), len(self.share) + 1))
            np.cumsum(self.by_day(columns, rows), axis=1, out=upto[:, 1:])
            c, e = upto[:, self.z2 + 1] - upto[:, self.z1], upto[:, -1:] * share
            over = c - e
            # the ratio is never above over**2 / 2 * (1 / e + 1 / (total - c))
            area, days = np.nonzero((over > 0) & (over * over * (self.total - c + e) >= (2 * best - 1e-6) * e * (self.total - c)))
            c, e = c[area, days], e[area, days]
            found = self.ratio(c, e)
            best = max(best, found.max(initial=0))
            top = np.flatnonzero((found > 0) & (found >= best - EQUAL))
            boxes = np.column_stack([columns[area[top], 0], rows[area[top], 0], self.z1[days[top]], columns[area[top], 1], rows[area[top], 1], self.z2[days[top]]])
            out += [(*box, int(n), x, r) for box, n, x, r in zip(boxes.tolist(), c[top].tolist(), e[top].tolist(), found[top].tolist(), strict=True)]
        return [box for box in out if box[-1] >= best - EQUAL]


def strongest_surges(spark: SparkSession, counts: np.ndarray, replicas: int) -> DataFrame:
    """The best boxes of the grid (replica 0) and of each random replica, ties included.

    Bounds are positions in the grid, inclusive. A replica without any surge has no row.
    """
    shared = spark.sparkContext.broadcast(counts)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica in batch.column("id").to_pylist():
                boxes = Scan(dealt_anew(shared.value, replica) if replica else shared.value).best()
                yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, (replica, *box), strict=True)) for box in boxes], FOUND)

    ddl = ", ".join(f"{f.name} {'double' if f.type == pa.float64() else 'long' if f.type == pa.int64() else 'int'}" for f in FOUND)
    return spark.range(0, replicas + 1, 1, replicas + 1).mapInArrow(judge, ddl)
