"""Customer segments, filled measures and model drift, each against NumPy or pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from softcluster.operators.imputation import impute_missing
from softcluster.operators.model import Model
from softcluster.plans import catalog_jobs, meter_jobs
from softcluster.plans import runs as R
from softcluster.sinks import read_models
from tests import numpy_fcm

COLUMNS = ["voltage", "current_a", "power_kw", "temp_c"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_segments(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    found = catalog_jobs.customer_soft_segments(spark, folder, root=scratch).toPandas().sort_values("custkey", ignore_index=True)
    orders = pd.read_parquet(os.path.join(folder, "orders.parquet"))
    orders = orders[np.isfinite(orders.o_totalprice.astype(float))].dropna(subset=["o_custkey", "o_orderdate"])
    days = pd.to_datetime(orders.o_orderdate).dt.normalize()
    by = orders.assign(day=days).groupby(orders.o_custkey.astype("int64"))
    last = by.day.max()
    expected = pd.DataFrame({"recency_days": (last.max() - last).dt.days, "n_orders": by.size(), "spend": by.o_totalprice.sum()})
    assert found.custkey.tolist() == expected.index.tolist()
    assert np.allclose(found[expected.columns].astype(float), expected)
    values = expected.to_numpy(float)
    x = (values - values.mean(axis=0)) / values.std(axis=0)
    seeds = list(dict.fromkeys(map(tuple, x.tolist())))[:5]
    centers, *_ = numpy_fcm.fit(x, seeds, 2.0, 30, 0.001, 0.001)
    assert np.allclose(np.stack(found.membership), numpy_fcm.memberships(x, centers, 2.0, 0.001), atol=1e-6)
    assert found.label.tolist() == numpy_fcm.labels(x, centers).tolist()
    segments = pd.read_parquet(os.path.join(scratch, "segments")).sort_values("cluster_id")
    assert np.allclose(segments[expected.columns], centers * values.std(axis=0) + values.mean(axis=0), rtol=1e-6)
    assert segments.n_customers.tolist() == np.bincount(found.label, minlength=5).tolist()


def test_missing_coordinates_of_single_points(spark):
    model = Model(((0.0, 0.0, 5.0), (10.0, 4.0, 5.0)), 2.0, 0.001)
    rows = [(1, [0.0, None, None]), (2, [None, 4.0, 1.0]), (3, [None] * 3), (4, [1.0, 2.0, 3.0]), (5, [5.0, None, 0.0])]
    found = {r.id: r for r in impute_missing(spark.createDataFrame(rows, "id long, features array<double>"), model).collect()}
    assert [found[i].n_imputed for i in range(1, 6)] == [2, 1, 0, 0, 1]
    assert found[3].features == [None] * 3 and found[4].features == [1.0, 2.0, 3.0]
    assert found[1].features[1] < 0.001 and found[1].features[2] == 5.0
    assert found[5].features == pytest.approx([5.0, 2.0, 0.0])


def _first_readings(folder, columns):
    """One reading per id: the earliest arrival, then the smallest coordinates with nulls first, then read_at."""
    readings = pd.read_parquet(os.path.join(folder, "meter_readings.parquet"))
    order = readings[["reading_id", "received_at", *columns, "read_at"]].sort_values(
        ["reading_id", "received_at", *columns, "read_at"], na_position="first"
    )
    return order.drop_duplicates("reading_id").reset_index(drop=True)


def _run(spark, folder):
    run = next(r for r in R.load_runs(spark, folder) if r.run_id == 509)
    return run.params, R._given_centers(spark, folder, [509])[509]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_imputed_measures(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = meter_jobs.impute_missing_measures(spark, folder).toPandas().sort_values("reading_id", ignore_index=True)
    p, start = _run(spark, folder)
    first = _first_readings(folder, COLUMNS)
    x = first[COLUMNS].to_numpy(float)
    known = np.isfinite(x)
    centers, *_ = numpy_fcm.fit(x[known.all(axis=1)], start, p.fuzzifier, p.max_iter, p.tol, p.smoothing)
    assert found.reading_id.tolist() == first.reading_id.tolist()
    got = found[COLUMNS].to_numpy(float)
    assert np.array_equal(got[known], x[known])
    for i in np.flatnonzero(~known.all(axis=1)):
        k = known[i]
        assert found.n_imputed[i] == (~k).sum() * k.any()
        if not k.any():
            assert np.isnan(got[i]).all()
            continue
        d = np.sqrt(4 / k.sum() * ((x[i, k] - centers[:, k]) ** 2).sum(axis=1)) + p.smoothing
        w = (d ** (-2 / (p.fuzzifier - 1)) / (d ** (-2 / (p.fuzzifier - 1))).sum()) ** p.fuzzifier
        assert np.allclose(got[i, ~k], (w @ centers / w.sum())[~k], rtol=1e-6)
        assert (got[i] >= np.where(k, got[i], centers.min(axis=0)) - 1e-6).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_of_later_weeks(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    found = {(r.week_start, r.cluster_id): r for r in meter_jobs.meter_model_drift(spark, folder, root=scratch).collect()}
    p, start = _run(spark, folder)
    first = _first_readings(folder, COLUMNS)
    x = np.nan_to_num(first[COLUMNS].to_numpy(float), posinf=np.inf, neginf=-np.inf)
    at = first.read_at.dt.tz_convert("UTC").dt.tz_localize(None)
    early = (at < pd.Timestamp("2026-10-05")).to_numpy()
    centers, *_ = numpy_fcm.fit(x[early], start, p.fuzzifier, p.max_iter, p.tol, p.smoothing)
    assert np.allclose(read_models(spark, os.path.join(scratch, "model")).models[509].centers, centers, rtol=1e-7)
    labels = numpy_fcm.labels(x, centers)
    distance = np.sqrt(((x - centers[labels]) ** 2).sum(axis=1))
    weeks = (at.dt.normalize() - pd.to_timedelta(at.dt.weekday, unit="D")).to_numpy()
    expected = set()
    for week in np.unique(weeks[~early]):
        for j in range(p.k):
            key = pd.Timestamp(week).to_pydatetime(), j
            expected.add(key)
            own, base = (weeks == week) & ~early & (labels == j), early & (labels == j)
            r = found[key]
            assert r.n_readings == own.sum()
            assert np.allclose([r.share, r.baseline_share], [own.sum() / ((weeks == week) & ~early).sum(), base.sum() / early.sum()])
            assert (r.mean_distance is None) == (not own.any())
            assert not own.any() or np.isclose(r.mean_distance, distance[own].mean(), rtol=1e-6)
            assert not base.any() or np.isclose(r.baseline_distance, distance[base].mean(), rtol=1e-6)
    assert set(found) == expected
