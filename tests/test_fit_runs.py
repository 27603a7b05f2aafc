"""Fitted runs against an independent NumPy fuzzy c-means, plus the catalog fits of known outcome."""

import numpy as np
import pytest

from softcluster.plans import catalog_jobs
from softcluster.plans import runs as R


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    return R.prepare(spark, sf01, R.text_runs)


def _points(prepared, run_id):
    rows = prepared.points.filter(f"run_id = {run_id}").orderBy("point_id").collect()
    return np.array([r.features for r in rows]), [r.point_id for r in rows]


EXPECTED_F6 = {
    "sf0.001": [(31.180798, 911.950193, 36), (11.014965, 913.002676, 41), (4.844587, 907.462480, 36),
                (43.986425, 910.982992, 45), (20.776214, 906.118953, 42)],
    "sf0.01": [(18.217811, 947.904770, 459), (20.498483, 925.721043, 355), (29.147910, 976.028236, 393),
               (34.550154, 917.314475, 399), (23.617946, 982.622158, 394)],
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_part_soft_segments(spark, data_root, scale):
    import os

    rows = sorted(catalog_jobs.part_soft_segments(spark, os.path.join(data_root, scale)).collect())
    for r, (size, price, n) in zip(rows, EXPECTED_F6[scale]):
        assert r.center_size == pytest.approx(size, abs=1e-5)
        assert r.center_price == pytest.approx(price, abs=1e-5)
        assert r.n_points == n


def test_part_soft_segments_m10(spark, sf01):
    expected = [(23.245014, 947.825074, 654), (28.0, 900.1, 293), (25.332095, 966.640194, 210),
                (37.0, 900.3, 200), (24.691940, 967.828221, 643)]
    rows = sorted(catalog_jobs.part_soft_segments_m10(spark, sf01).collect())
    for r, (size, price, n) in zip(rows, expected):
        assert r.center_size == pytest.approx(size, abs=1e-5)
        assert r.center_price == pytest.approx(price, abs=1e-5)
        assert r.n_points == n
        assert r.iterations == 5 and r.converged is False


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_part_soft_segments_matches_sql(spark, data_root, scale):
    import os

    from softcluster.plans.tables import reference_sql
    from tests.oracle import assert_same

    folder = os.path.join(data_root, scale)
    df = catalog_jobs.part_soft_segments(spark, folder)
    assert assert_same(df, folder, reference_sql("part_soft_segments"), ["cluster_id"], rel=1e-8, abs_=1e-8) == 5
