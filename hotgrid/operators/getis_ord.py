"""Getis-Ord Gi* scores and rankings.

For a cell with neighbourhood weight W (number of neighbours, itself included, each
with weight 1) and neighbourhood sum L, over a grid of N cells with mean x_bar and
population deviation s:

    Gi* = (L - W * x_bar) / (s * sqrt((N * W - W^2) / (N - 1)))

The default variant counts only occupied cells as neighbours and scores occupied
cells only; pickups outside the grid still count. The score is null unless s > 0 and
W < N, so it is never NaN or infinite, and nulls rank last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.cells import grid_moments
from hotgrid.operators.neighbours import AXES_3D, neighbourhood_sums
from hotgrid.session import materialize


def gi_star(w: Column, l: Column, n: Column, mean: Column, stddev: Column) -> Column:
    """The Gi* expression; null unless stddev > 0 and w < n."""
    n = n.cast("double")
    w = w.cast("double")
    l = l.cast("double")
    denominator = stddev * F.sqrt((n * w - w * w) / (n - F.lit(1.0)))
    return F.when(stddev.isNotNull() & (stddev > 0) & (w < n), (l - w * mean) / denominator)


def attach_moments(sums: DataFrame, moments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Give every cell its group's grid moments.

    Without group keys the moments are a single row, read as scalar subqueries
    (evaluated once, merged into one subquery by the optimizer); per group, the
    moments join on the group keys and AQE broadcasts them when they are small.
    """
    if not keys:
        return sums.withColumns(
            {
                "n_cells": moments.select("n_cells").scalar(),
                "mean": moments.select("mean").scalar(),
                "stddev": moments.select("stddev").scalar(),
            }
        )
    m = moments.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "n_cells", "mean", "stddev")
    cond = [sums[k].eqNullSafe(m[f"_m_{k}"]) for k in keys]
    return sums.join(m, cond, "inner").drop(*[f"_m_{k}" for k in keys])


def score_sums(sums: DataFrame, moments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add getis_ord to rows holding w and l."""
    joined = attach_moments(sums, moments, keys)
    return joined.withColumn(
        "getis_ord", gi_star(F.col("w"), F.col("l"), F.col("n_cells"), F.col("mean"), F.col("stddev"))
    ).drop("n_cells", "mean", "stddev")


def cell_scores(
    counts: DataFrame,
    n_cells: int | Column,
    axes: tuple[str, ...] = AXES_3D,
    keys: tuple[str, ...] = (),
    radius: int = 1,
) -> DataFrame:
    """Gi* of every occupied cell: keys..., axes..., w, l, own, getis_ord.

    The counts feed both the moments and the neighbourhood sums, so they are
    materialized once (they hold one row per occupied cell) and the input behind
    them is read once. Streaming plans pass already-stored counts.
    """
    if not counts.isStreaming:
        counts = materialize(counts)
    moments = grid_moments(counts, n_cells, keys)
    sums = neighbourhood_sums(counts, axes, keys, radius)
    return score_sums(sums, moments, keys)


def rank_order(axes: tuple[str, ...] = AXES_3D, ascending: bool = False) -> list[Column]:
    """Score order (descending by default, nulls last), ties broken by the axes."""
    score = F.col("getis_ord").asc_nulls_last() if ascending else F.col("getis_ord").desc_nulls_last()
    return [score, *[F.col(a).asc() for a in axes]]


def top_cells(scores: DataFrame, k: int = 50, axes: tuple[str, ...] = AXES_3D, ascending: bool = False) -> DataFrame:
    """The k best cells; sort + limit plans as a single TakeOrderedAndProject."""
    return scores.orderBy(*rank_order(axes, ascending)).limit(k)


def top_cells_per_group(
    scores: DataFrame, keys: tuple[str, ...], k: int, axes: tuple[str, ...] = AXES_3D, rank_col: str = "rank"
) -> DataFrame:
    """Rank 1..k within each group.

    A row_number filter lets Spark insert a partial per-group limit before the
    shuffle, so a large group never moves more than k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*rank_order(axes))
    return scores.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
