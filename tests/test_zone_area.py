"""Covered area of boxes and zone lists, against a grid of all edges."""

import random

import numpy as np
import pytest

from hotgrid.operators.covered_area import covered_area
from hotgrid.plans.zone_area import zone_cover_area


def brute(boxes):
    """Sum of the grid fields between all edges that lie in some box."""
    boxes = np.array(boxes, float)
    xs, ys = np.unique(boxes[:, [0, 2]]), np.unique(boxes[:, [1, 3]])
    inside = np.zeros((len(xs) - 1, len(ys) - 1), bool)
    for x1, y1, x2, y2 in boxes:
        inside[np.searchsorted(xs, x1) : np.searchsorted(xs, x2), np.searchsorted(ys, y1) : np.searchsorted(ys, y2)] = True
    return float(np.diff(xs) @ inside @ np.diff(ys))


@pytest.mark.parametrize("strip_edges", [3, 17, 10_000])
def test_strips_equal_the_grid(spark, strip_edges):
    rng = random.Random(strip_edges)
    parts = {}
    for part, (size, wide) in enumerate([(60, 0.1), (200, 0.5), (1, 0)]):
        for _ in range(size):
            x, y = rng.randint(-50, 50), rng.randint(-50, 50)
            width = 200 if rng.random() < wide else rng.randint(1, 9)
            parts.setdefault(part, []).append((x / 4, y / 4, (x + width) / 4, (y + rng.randint(1, 9)) / 4))
    rows = [(part, *box) for part, boxes in parts.items() for box in boxes]
    got = dict(covered_area(spark.createDataFrame(rows, "part long, min_x double, min_y double, max_x double, max_y double"), strip_edges).collect())
    assert got == pytest.approx({part: brute(boxes) for part, boxes in parts.items()})


def test_boxes_without_area(spark, scratch):
    rows = [("1,1,1,5", None, "a"), ("2,2,2,2", None, "a"), ("0,0,2,1", None, "b"), ("2,1, 0,0", None, "b"), ("x", None, "c")]
    spark.createDataFrame(rows, "rect_text string, zone_name string, zone_set string").write.parquet(f"{scratch}/zone_boxes.parquet")
    got = {tuple(r) for r in zone_cover_area(spark, scratch).collect()}
    assert got == {("a", 2, 0.0, 0.0), ("b", 2, 4.0, 2.0), (None, 4, 4.0, 2.0)}
