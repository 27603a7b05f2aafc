"""Validity indexes and agreement measures against brute-force computations."""

import itertools
import math

import numpy as np
from softcluster.operators import multiset
from softcluster.operators.centers import fuzzy_sums, sample_centers
from softcluster.operators.kernels import fuzzy_sums_arrow
from softcluster.operators.model import Model, ModelSet

# Made-up labelings, with repeated labels and one singleton group.
A = [0, 0, 0, 1, 1, 2, 2, 2, 2, 3]
B = [1, 1, 0, 0, 0, 2, 2, 2, 1, 1]


def brute_rand(a, b):
    agree = sum((a[i] == a[j]) == (b[i] == b[j]) for i, j in itertools.combinations(range(len(a)), 2))
    return agree / math.comb(len(a), 2)


def brute_ari(a, b):
    n = len(a)
    cont = {}
    for x, y in zip(a, b):
        cont[(x, y)] = cont.get((x, y), 0) + 1
    s_ij = sum(math.comb(v, 2) for v in cont.values())
    s_a = sum(math.comb(a.count(x), 2) for x in set(a))
    s_b = sum(math.comb(b.count(y), 2) for y in set(b))
    exp = s_a * s_b / math.comb(n, 2)
    return (s_ij - exp) / ((s_a + s_b) / 2 - exp)


def test_arrow_kernel_equals_expressions(spark):
    rng = np.random.default_rng(9)
    rows = [(g, i, rng.normal(size=d).tolist()) for g, d in ((1, 2), (2, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "run_id long, point_id long, features array<double>").repartition(3)
    models = ModelSet(
        {
            1: Model(tuple(tuple(r[2]) for r in rows[:3]), 2.0, 0.001),
            2: Model(tuple(tuple(r[2]) for r in rows[300:302]), 1.3, 0.01),
        }
    )
    a = {(r.run_id, r.cluster_id): r for r in fuzzy_sums(df, models).collect()}
    b = {(r.run_id, r.cluster_id): r for r in fuzzy_sums_arrow(df, models).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(a[k].weight_sum, b[k].weight_sum, rel_tol=1e-12)
        assert np.allclose(a[k].vector_sum, b[k].vector_sum, rtol=1e-12)


def test_sampling_is_reproducible_across_partitionings(spark):
    rows = [(1, i, [float(i), float(i % 7)]) for i in range(500)]
    df = spark.createDataFrame(rows, "run_id long, point_id long, features array<double>")
    one = sorted(sample_centers(df.repartition(1), 5, 42).collect())
    many = sorted(sample_centers(df.repartition(13), 5, 42).collect())
    assert one == many and len(one) == 5


def test_smallest_distinct_vectors_brute_force(spark):
    from softcluster.operators.kernels import smallest_distinct_vectors

    rng = np.random.default_rng(11)
    # Made-up vectors with many repeats, negative zeros and ties in the first coordinate.
    vecs = [[float(rng.integers(0, 4)), float(rng.integers(-2, 3))] for _ in range(400)] + [[-0.0, -2.0]] * 50
    df = spark.createDataFrame([(v,) for v in vecs], "features array<double>").repartition(7)
    expected = sorted({(a + 0.0, b + 0.0) for a, b in vecs})[:5]
    assert [tuple(v) for v in smallest_distinct_vectors(df, "features", 5)] == expected


def test_label_moves_match_numpy(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 2)).round(1)
    df = spark.createDataFrame([(1, i, row.tolist()) for i, row in enumerate(x)], "run_id long, point_id long, features array<double>")
    # Equal centers in one set: the lower one has all their points.
    sets = {1: [x[:3], x[3:6], x[[6, 7, 7, 8]]], 2: [x[9:11], x[11:12]], 3: [x[:2]]}
    sets = {g: [tuple(tuple(c) for c in s.tolist()) for s in ss] for g, ss in sets.items()}
    expected = {}
    for g, ss in sets.items():
        labels = [np.sqrt(((x[:, None] - np.array(s)) ** 2).sum(axis=2)).argmin(axis=1).tolist() for s in ss]
        for t in range(1, len(ss)):
            for pair in zip(labels[t - 1], labels[t]):
                expected[g, t, *pair] = expected.get((g, t, *pair), 0) + 1
    shares = {2: 1, 3: 1}

    moves = multiset.label_moves(df.repartition(4), sets, shares)
    assert {tuple(r)[:4]: r.n_points for r in moves.collect()} == expected

    monkeypatch.setattr(multiset, "BROADCAST_LIMIT_BYTES", 0)
    assert {tuple(r)[:4]: r.n_points for r in multiset.label_moves(df, sets, shares).collect()} == expected
