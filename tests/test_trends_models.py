"""Multi-scale, trend, permutation and model jobs: checked against brute force,
their own definitions, or held-out accuracy."""

import numpy as np
import pandas as pd

from hotgrid.operators import cells as C
from hotgrid.plans import models as M


def test_kmeans_assigns_every_valid_pickup(spark, sf001):
    got = M.pickup_kmeans(spark, sf001).toPandas()
    points = C.valid_points(spark.read.parquet(f"{sf001}/trip_points.parquet"), keep=()).toPandas()
    assert len(got) == 8 and got["size"].sum() == len(points)
    centres = got[["centroid_lon", "centroid_lat"]].to_numpy()
    nearest = np.argmin(((points[["lon", "lat"]].to_numpy()[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
    assert sorted(np.bincount(nearest, minlength=8)) == sorted(got["size"])


def test_forecast_beats_simple_guesses_on_held_out_days(spark, sf001):
    got = M.cell_demand_forecast(spark, sf001).toPandas()
    counts = M.daily_map_counts(spark, sf001).toPandas()
    counts["pickup_date"] = pd.to_datetime(counts.pickup_date)
    cnt = {(r.x, r.y, r.pickup_date): r.cnt for r in counts.itertuples()}
    held = pd.date_range(end=counts.pickup_date.max(), periods=7)
    # Rows depend on the week before only, whatever the date itself brings.
    want = {(x, y, d) for x, y, seen in cnt for d in held if 1 <= (d - seen).days <= 7}
    keys = list(zip(got.x, got.y, pd.to_datetime(got.pickup_date)))
    assert len(keys) == len(want) and set(keys) == want
    assert list(got.actual) == [cnt.get(k, 0) for k in keys]
    error = lambda guess: np.sqrt(((got.actual - guess) ** 2).mean())
    assert error(got.predicted) < min(error(got.previous_day), error(got.actual.mean()))
    print("held-out errors", error(got.predicted), error(got.previous_day), error(got.actual.mean()))


def test_classifier_beats_base_rate_on_held_out_days(spark, sf001):
    got = M.hot_cell_next_day_classifier(spark, sf001).toPandas()
    accuracy = (got.predicted == got.hot_tomorrow).mean()
    base = max(got.hot_tomorrow.mean(), 1 - got.hot_tomorrow.mean())
    assert accuracy >= base
