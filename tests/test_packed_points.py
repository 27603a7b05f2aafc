"""Points packed in blocks for the passes of a fit, and indexes added up in the tasks."""

import pytest
from softcluster.operators.fit import FitParams, fit_groups
from softcluster.operators.kernels import block_sums, fuzzy_sums_arrow, pack_points
from softcluster.operators.model import Model, ModelSet

MODELS = ModelSet(
    {1: Model(((0.0, 0.0), (4.0, 4.0)), 2.0), 2: Model(((1.0, 0.0), (3.0, 5.0), (9.0, 9.0)), 3.0), 3: Model(((1.0,), (2.0,)), 10.0)},
    {2: 1},
)


def _points(spark):
    rows = [(1, i, [i % 7 / 3, i % 11 / 2]) for i in range(300)] + [(3, i, [i % 5 / 4]) for i in range(40)]
    return spark.createDataFrame(rows, "run_id long, point_id long, features array<double>").repartition(3)


def test_blocks_give_the_sums_of_their_points_in_fewer_rows(spark):
    points = _points(spark)
    blocks = pack_points(points, MODELS)
    assert blocks.count() <= 6
    packed, single = ({(r.run_id, r.cluster_id): [r.weight_sum, *r.vector_sum] for r in f(p, MODELS).collect()} for f, p in ((block_sums, blocks), (fuzzy_sums_arrow, points)))
    assert packed.keys() == single.keys() and len(packed) == 7
    assert all(packed[k] == pytest.approx(single[k]) for k in single)


def test_a_fit_over_points_of_another_width_is_an_error(spark):
    with pytest.raises(Exception, match="other widths"):
        fit_groups(_points(spark), ModelSet({1: Model(((0.0,), (1.0,)))}), {1: FitParams(k=2)})
