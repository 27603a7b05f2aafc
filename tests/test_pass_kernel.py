"""Limits of the pass kernel, and number tokens that end in a line break."""

import pytest
from pyspark.sql import functions as F

from softcluster.functions import tokens
from softcluster.operators import kernels, model
from softcluster.operators.model import Model, ModelSet

MODELS = ModelSet({1: Model([[0.0, 0.0], [4.0, 4.0]], 2.0)})


def sums(points):
    return {(r.run_id, r.cluster_id): (r.weight_sum, r.vector_sum) for r in kernels.fuzzy_sums_arrow(points, MODELS).collect()}


def test_a_model_over_the_limit_gives_the_same_sums(spark, monkeypatch):
    rows = [(1, [float(i), i / 3]) for i in range(20)]
    points = spark.createDataFrame(rows, "run_id long, features array<double>")
    shipped = sums(points)
    monkeypatch.setattr(kernels, "BROADCAST_LIMIT_BYTES", 8)
    monkeypatch.setattr(model, "BROADCAST_LIMIT_BYTES", 8)
    joined = sums(points)
    assert shipped.keys() == joined.keys()
    for key, (weight, vector) in shipped.items():
        assert [weight, *vector] == pytest.approx([joined[key][0], *joined[key][1]])


def test_points_of_another_width_are_an_error(spark):
    points = spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0])], "run_id long, features array<double>").coalesce(1)
    with pytest.raises(Exception, match="other widths"):
        sums(points)


def test_letters_before_a_line_break_are_not_zero(spark):
    values = spark.createDataFrame([("NA",), ("NA\r",), ("NaN\r",), ("1.5 ",), ("1.5\r",)], "t string")
    letters = F.col("t").rlike(tokens.LETTERS_PATTERN)
    valid = tokens.token_is_valid(F.col("t"))
    got = [tuple(r) for r in values.select(letters, valid).collect()]
    assert [r[0] for r in got] == [True, False, False, False, False]
    assert [r[1] for r in got] == [True, False, True, False, True]


def test_plain_numbers_are_cast_whole(spark):
    # Made-up lines: only those of digits, points, signs and exponents may skip the reading token by token.
    lines = ["1 2.5e3", "1e5 -0.0 +7", "1e999", "e 1", "1.5f 2", "1.2.3", "- 1", "", "1 inf"]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    split = F.split("line", " ")
    whole, single = tokens.parse_tokens(split)[0], F.transform(split, tokens.token_value)
    assert all(r[0] == r[1] for r in frame.select(whole, single).collect())
