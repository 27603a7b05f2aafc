"""Column assembly, token columns, raw text files, random tables and input checks."""

import os

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from softcluster.ml import FuzzyCMeans
from softcluster.operators.profile import profile_points, require_fit_ready
from softcluster.sources.columns import assemble_points, parse_features
from softcluster.sources.lines import read_points
from softcluster.sources.synthetic import random_points


def test_assemble_from_columns_arrays_and_vectors(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("a", T.IntegerType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("arr", T.ArrayType(T.DoubleType())),
            T.StructField("v", VectorUDT()),
        ]
    )
    df = spark.createDataFrame([(1, 2, None, [1.0, None], Vectors.dense([3.0, 4.0]))], schema)
    assert assemble_points(df, ["a", "b"], "id").first().features == [2.0, 0.0]
    assert assemble_points(df, "arr", "id").first().features == [1.0, 0.0]
    assert assemble_points(df, "v", "id").first().features == [3.0, 4.0]


def test_parse_features_modes(spark):
    df = spark.createDataFrame([(["1", "NA"],), (["N/A", "2"],)], "t array<string>")
    assert [r.features for r in parse_features(df, "t", "drop").collect()] == [[1.0, 0.0]]
    assert sorted(str(r.features) for r in parse_features(df, "t", "null").collect()) == ["None", "[1.0, 0.0]"]
    with pytest.raises(Exception, match="N/A"):
        parse_features(df, "t", "fail").collect()


def test_read_points_text_round_trip(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    # Made-up point files: one with a header line, blank tokens and a trailing separator.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("x,y\n1,2\n3,,\n,4\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("x,y\n5.5f,6\n")
    rows = read_points(spark, folder, ",", header=True).collect()
    assert sorted(r.features for r in rows) == [[0.0, 4.0], [1.0, 2.0], [3.0], [5.5, 6.0]]
    with pytest.raises(Exception, match="invalid number"):
        read_points(spark, os.path.join(folder, "a.csv"), ";", header=False).filter("features is null").collect()


def test_random_points_reproducible(spark):
    a = sorted(random_points(spark, 200, 3, -1.0, 1.0, seed=4, partitions=1).collect())
    b = sorted(random_points(spark, 200, 3, -1.0, 1.0, seed=4, partitions=7).collect())
    assert a == b
    assert all(-1.0 <= v < 1.0 for r in a for v in r.features)
    assert sorted(random_points(spark, 200, 3, seed=5).collect()) != a


def test_fit_input_checks(spark):
    empty = spark.createDataFrame([], "features array<double>")
    with pytest.raises(ValueError, match="no points"):
        require_fit_ready(profile_points(empty))
    mixed = spark.createDataFrame([([1.0, 2.0],), ([1.0],)], "features array<double>")
    with pytest.raises(ValueError, match="mixed"):
        FuzzyCMeans(k=1).fit(mixed)
    bad = spark.createDataFrame([([1.0, float("-inf")],), ([1.0, 2.0],)], "features array<double>")
    with pytest.raises(ValueError, match="infinite"):
        FuzzyCMeans(k=1).fit(bad)
    ok = spark.createDataFrame([([1.0, 2.0],), ([3.0, 2.0],)], "features array<double>")
    with pytest.raises(ValueError, match="width"):
        FuzzyCMeans(k=1).setInitialCenters([[1.0]]).fit(ok)
    model = FuzzyCMeans(k=1, fuzzifier=2.0).setInitialCenters([[0.0, 0.0]]).fit(ok)
    assert model.centers == [[2.0, 2.0]]
    assert all(r.membership == [1.0] for r in model.transform(ok).collect())
