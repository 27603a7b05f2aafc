"""Hand-computed fuzzy c-means cases: two blobs and a midpoint, held and twin centers."""

import pytest

from softcluster.operators.fit import FitParams, fit
from softcluster.operators.model import Model, single
from softcluster.operators.scoring import assign_clusters, memberships

BLOBS = [(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 2.0, 0.0), (3, 10.0, 10.0), (4, 10.0, 12.0), (5, 12.0, 10.0), (6, 5.0, 5.0)]


@pytest.fixture()
def blobs(spark):
    return spark.createDataFrame([(i, [x, y]) for i, x, y in BLOBS], "point_id long, features array<double>")


@pytest.mark.parametrize(
    "m, expected",
    [
        (2.0, [0.999999995, 0.976170861, 0.976170861, 0.000000005, 0.016142871, 0.016142871, 0.5]),
        (10.0, [0.893192538, 0.601693264, 0.601693264, 0.106807462, 0.387776824, 0.387776824, 0.5]),
    ],
)
def test_memberships_against_two_centers(spark, blobs, m, expected):
    model = single(Model(((0.0, 0.0), (10.0, 10.0)), m, 0.001))
    rows = {r.point_id: r for r in memberships(blobs, model, key=None).collect()}
    for pid, u0 in enumerate(expected):
        assert rows[pid].membership[0] == pytest.approx(u0, abs=1e-9)
        assert sum(rows[pid].membership) == pytest.approx(1.0, abs=1e-12)
    assert [rows[i].label for i in range(7)] == [0, 0, 0, 1, 1, 1, 0]


def test_assign_ties_go_to_lowest_cluster(spark, blobs):
    model = single(Model(((0.0, 0.0), (10.0, 10.0), (10.0, 10.0)), 2.0, 0.001))
    rows = {r.point_id: r.cluster_id for r in assign_clusters(blobs, model, key=None).collect()}
    assert rows == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 0}


def test_fit_m2_moves_then_converges(spark, blobs):
    result = fit(blobs, [[0, 0], [10, 10]], FitParams(k=2, fuzzifier=2.0, max_iter=5))
    first = [r for r in result.history if r[1] == 0]
    assert first[0][4] == pytest.approx(1.416548760, abs=1e-6)
    assert first[1][4] == pytest.approx(0.299842874, abs=1e-6)
    assert [sum(r[5] for r in result.history if r[1] == t) for t in range(3)] == [1, 1, 0]
    c0, c1 = result.final.models[0].centers
    assert c0[0] == pytest.approx(1.001651234, abs=1e-6)
    assert c1[0] == pytest.approx(10.376726660, abs=1e-6)
    assert result.iterations[0] == 2 and result.converged[0]


def test_fit_m10_does_not_move(spark, blobs):
    result = fit(blobs, [[0, 0], [10, 10]], FitParams(k=2, fuzzifier=10.0))
    assert result.iterations[0] == 0 and result.converged[0]
    assert result.final.models[0].centers == ((0.0, 0.0), (10.0, 10.0))


def test_fit_long_run(spark, blobs):
    result = fit(blobs, [[0, 0], [10, 10]], FitParams(k=2, fuzzifier=2.0, max_iter=200, tol=1e-9))
    c0, c1 = result.final.models[0].centers
    assert c0[0] == pytest.approx(1.263188101, abs=1e-6)
    assert c1[0] == pytest.approx(10.472289724, abs=1e-6)


def test_held_center(spark, blobs):
    capped = fit(blobs, [[0.9, 0.9], [8, 8]], FitParams(k=2, fuzzifier=2.0, max_iter=1))
    c0, c1 = capped.final.models[0].centers
    assert c0 == (0.9, 0.9)
    assert c1[0] == pytest.approx(9.843898484, abs=1e-6)
    assert not capped.converged[0] and capped.iterations[0] == 1
    full = fit(blobs, [[0.9, 0.9], [8, 8]], FitParams(k=2, fuzzifier=2.0, max_iter=5))
    c0, c1 = full.final.models[0].centers
    assert c0 == (0.9, 0.9)
    assert c1[0] == pytest.approx(10.336168633, abs=1e-6)
    assert full.converged[0] and full.iterations[0] == 2


def test_twin_centers_stay_equal(spark, blobs):
    result = fit(blobs, [[0, 0], [0, 0], [10, 10]], FitParams(k=3, fuzzifier=2.0))
    c0, c1, c2 = result.final.models[0].centers
    assert c0 == c1
    assert c0[0] == pytest.approx(1.234798600, abs=1e-6)
    assert c2[0] == pytest.approx(10.440927523, abs=1e-6)


def test_near_one_fuzzifier_stays_finite(spark, blobs):
    model = single(Model(((0.0, 0.0), (10.0, 10.0), (1e6, 1e6)), 1.01, 0.001))
    for r in memberships(blobs, model, key=None).collect():
        assert all(v == v and abs(v) != float("inf") for v in r.membership)
    result = fit(blobs, [[0, 0], [10, 10], [1e6, 1e6]], FitParams(k=3, fuzzifier=1.01))
    assert result.final.models[0].centers[2] == (1e6, 1e6)


def test_bad_parameters_raise():
    for p in [FitParams(fuzzifier=1.0), FitParams(k=0), FitParams(tol=-1), FitParams(smoothing=0.0)]:
        with pytest.raises(ValueError):
            p.check()
