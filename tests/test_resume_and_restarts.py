"""Stopping and resuming many runs, each after its own last pass, and choosing among random starts."""

import os

import numpy as np
import pytest

from softcluster.operators.fit import FitParams, fit_groups
from softcluster.operators.model import Model, ModelSet
from softcluster.sinks import FitOutputs

PARAMS = {1: FitParams(k=2, fuzzifier=2.0, max_iter=6, tol=0.01), 2: FitParams(k=3, fuzzifier=3.0, max_iter=9, tol=1e-6)}


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(5)
    rows = [(1, i, [float(v) for v in rng.normal(i % 3 * 4, 1, 2)]) for i in range(300)]
    return spark.createDataFrame(rows, "run_id long, point_id long, features array<double>")


@pytest.fixture(scope="module")
def start(points):
    first = [tuple(r.features) for r in points.orderBy("point_id").limit(3).collect()]
    # Both runs use the same points.
    return ModelSet({1: Model(tuple(first[:2]), 2.0), 2: Model(tuple(first), 3.0)}, {2: 1})


def _rows(spark, root, kind):
    found = spark.read.parquet(os.path.join(root, kind))
    return sorted(tuple(map(str, r)) for r in found.select(sorted(found.columns)).collect())


@pytest.mark.parametrize("stops, every", [((1, 4), 1), ((2,), 5), ((3, 3), 2), ((50,), 1)])
def test_resumed_runs_leave_the_files_of_an_uninterrupted_fit(spark, points, start, scratch, stops, every):
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    expected = fit_groups(points, start, PARAMS, observer=FitOutputs(points, whole))
    for i, stop in enumerate(stops):
        fit_groups(points, start, PARAMS, observer=FitOutputs(points, parts, resume=i > 0, every=every), stop_after=stop)
    resumed = fit_groups(points, start, PARAMS, observer=FitOutputs(points, parts, resume=True, every=every))
    assert resumed.difference(expected) is None
    assert [resumed.passes(g) for g in PARAMS] == [expected.passes(g) for g in PARAMS]
    for kind in ("memberships", "centers", "clusters"):
        a, b = _rows(spark, whole, kind), _rows(spark, parts, kind)
        assert len(a) == len(b) and [r[-3:] for r in a] == [r[-3:] for r in b]


def test_a_pass_left_unfinished_is_replaced_and_others_stay(spark, points, start, scratch):
    root = os.path.join(scratch, "out")
    fit_groups(points, start, PARAMS, observer=FitOutputs(points, root), stop_after=2)
    kept = os.path.join(root, "memberships", "iteration=1", "run_id=1")
    before = {f: os.stat(os.path.join(kept, f)).st_mtime_ns for f in os.listdir(kept)}
    # As if a fit had died between writing memberships and history of its third pass.
    left = os.path.join(root, "memberships", "iteration=2", "run_id=1")
    points.limit(3).select("point_id").write.parquet(left)
    fit_groups(points, start, PARAMS, observer=FitOutputs(points, root, resume=True))
    assert {f: os.stat(os.path.join(kept, f)).st_mtime_ns for f in os.listdir(kept)} == before
    assert spark.read.parquet(left).count() == 300
