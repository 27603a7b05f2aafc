"""The k sweep over every dataset against a NumPy fit per dataset and k."""

import numpy as np
import pytest

from softcluster.plans import runs as R
from softcluster.plans import sweep_jobs
from tests import numpy_fcm


def _by_dataset(spark, folder):
    rows = R.line_points(spark, folder).select("dataset_id", "point_id", "features").collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.dataset_id, r.point_id)):
        out.setdefault(r.dataset_id, []).append(tuple(r.features))
    return out


def _seeds(vectors, n):
    seen, picks = set(), []
    for v in vectors:
        if v not in seen:
            seen.add(v)
            picks.append(v)
        if len(picks) == n:
            break
    return picks


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_k_sweep_by_dataset_matches_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.dataset_id, r.k): r for r in sweep_jobs.k_sweep_by_dataset(spark, folder).collect()}
    expected_keys = set()
    for dataset_id, vectors in _by_dataset(spark, folder).items():
        seeds = _seeds(vectors, 8)
        x = np.array(vectors, dtype=float)
        for k in range(2, min(8, len(seeds)) + 1):
            expected_keys.add((dataset_id, k))
            row = got[(dataset_id, k)]
            centers, iterations, converged, _ = numpy_fcm.fit(x, seeds[:k], 2.0, 30, 0.001, 0.001)
            u = numpy_fcm.memberships(x, centers, 2.0, 0.001)
            sq = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
            assert (row.iterations, row.converged, row.n_points) == (iterations, converged, len(x))
            assert row.objective == pytest.approx(float((u**2 * sq).sum()), rel=1e-6, abs=1e-9)
            assert row.partition_coefficient == pytest.approx(float((u**2).sum(axis=1).mean()), rel=1e-9)
    assert set(got) == expected_keys


def test_k_sweep_by_dataset_agrees_with_single_dataset_sweep(spark, sf01):
    single = {r.k: r for r in sweep_jobs.k_sweep_validity(spark, sf01).collect()}
    every = {r.k: r for r in sweep_jobs.k_sweep_by_dataset(spark, sf01).collect() if r.dataset_id == sweep_jobs.HOT_DATASET}
    assert set(single) == set(every) and single
    for k, r in single.items():
        e = every[k]
        assert (r.iterations, r.converged) == (e.iterations, e.converged)
        assert r.objective == pytest.approx(e.objective, rel=1e-9)
        assert r.xie_beni == pytest.approx(e.xie_beni, rel=1e-9)


def test_fuzzifier_sweep_matches_numpy(spark, sf01):
    prepared = R.prepare(spark, sf01, R.only(502))
    p = prepared.runs[502].params
    rows = prepared.points.filter("run_id = 502").orderBy("point_id").collect()
    x = np.array([r.features for r in rows], dtype=float)
    got = {r.m: r for r in sweep_jobs.fuzzifier_sweep(spark, sf01).collect()}
    assert set(got) == {1.5, 2.0, 3.0, 5.0, 10.0}
    for m, row in got.items():
        centers, iterations, converged, _ = numpy_fcm.fit(x, prepared.initial[502], m, p.max_iter, p.tol, p.smoothing)
        u = numpy_fcm.memberships(x, centers, m, p.smoothing)
        sq = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assert (row.iterations, row.converged) == (iterations, converged)
        assert row.objective == pytest.approx(float((u**m * sq).sum()), rel=1e-6, abs=1e-9)
        assert row.partition_coefficient == pytest.approx(float((u**2).sum(axis=1).mean()), rel=1e-9)
