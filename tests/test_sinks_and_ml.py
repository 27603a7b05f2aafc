"""Per-pass outputs, resuming a stopped fit, and the ML estimator's persistence."""

import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from softcluster.ml import FuzzyCMeans, FuzzyCMeansModel
from softcluster.operators.fit import FitParams, fit_groups
from softcluster.operators.model import Model, ModelSet
from softcluster.sinks import FitOutputs

BLOBS = [(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 2.0, 0.0), (3, 10.0, 10.0), (4, 10.0, 12.0), (5, 12.0, 10.0), (6, 5.0, 5.0)]


@pytest.fixture()
def points(spark):
    rows = [(7, i, [x, y]) for i, x, y in BLOBS]
    return spark.createDataFrame(rows, "run_id long, point_id long, features array<double>")


def _fit(points, root, resume=False):
    model = ModelSet({7: Model(((0.0, 0.0), (10.0, 10.0)), 2.0, 0.001)})
    outputs = FitOutputs(points, root, resume=resume)
    return fit_groups(points, model, {7: FitParams(k=2, fuzzifier=2.0)}, observer=outputs)


def _iterations(root, kind):
    path = os.path.join(root, kind)
    return sorted(int(d.split("=")[1]) for d in os.listdir(path) if d.startswith("iteration=")) if os.path.exists(path) else []


def test_outputs_per_pass(spark, points, scratch):
    root = os.path.join(scratch, "out")
    result = _fit(points, root)
    assert result.iterations[7] == 2 and result.converged[7]
    assert _iterations(root, "memberships") == [0, 1, 2]
    assert _iterations(root, "centers") == [0, 1]
    assert _iterations(root, "clusters") == [0, 1]
    mem = spark.read.parquet(os.path.join(root, "memberships"))
    assert mem.filter("iteration = 0").count() == 7
    clusters = spark.read.parquet(os.path.join(root, "clusters"))
    assert {r.cluster_id for r in clusters.filter("iteration = 1").collect()} == {0, 1}
    with pytest.raises(FileExistsError):
        _fit(points, root)


def test_resume_gives_same_result(spark, points, scratch):
    full_root = os.path.join(scratch, "full")
    full = _fit(points, full_root)
    partial_root = os.path.join(scratch, "partial")
    model = ModelSet({7: Model(((0.0, 0.0), (10.0, 10.0)), 2.0, 0.001)})
    stopped = fit_groups(points, model, {7: FitParams(k=2, fuzzifier=2.0, max_iter=1)}, observer=FitOutputs(points, partial_root))
    assert stopped.iterations[7] == 1
    resumed = _fit(points, partial_root, resume=True)
    assert resumed.final.models[7].centers == full.final.models[7].centers
    assert resumed.iterations[7] == full.iterations[7] and resumed.converged[7]
    assert _iterations(partial_root, "memberships") == [0, 1, 2]


def test_estimator_save_load_and_pipeline(spark, scratch):
    df = spark.createDataFrame([(i, [x, y]) for i, x, y in BLOBS], "point_id long, features array<double>")
    est = FuzzyCMeans(k=2, fuzzifier=2.0).setInitialCenters([[0, 0], [10, 10]])
    model = est.fit(df)
    assert model.iterations == 2 and model.converged
    path = os.path.join(scratch, "model")
    model.save(path)
    loaded = FuzzyCMeansModel.load(path)
    assert loaded.centers == model.centers
    a = sorted(model.transform(df).select("point_id", "prediction", "membership").collect())
    b = sorted(loaded.transform(df).select("point_id", "prediction", "membership").collect())
    assert a == b
    pipe = Pipeline(stages=[est]).fit(df)
    ppath = os.path.join(scratch, "pipeline")
    pipe.save(ppath)
    reloaded = PipelineModel.load(ppath)
    c = sorted(reloaded.transform(df).select("point_id", "prediction", "membership").collect())
    assert c == a


def test_estimator_with_ml_vectors_and_sampling(spark):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame(BLOBS, "id long, x double, y double")
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)
    model = FuzzyCMeans(k=2, fuzzifier=2.0, seed=3).fit(vec)
    again = FuzzyCMeans(k=2, fuzzifier=2.0, seed=3).fit(vec)
    assert model.centers == again.centers
    out = model.transform(vec)
    assert out.filter(F.abs(F.aggregate("membership", F.lit(0.0), lambda a, v: a + v) - 1) > 1e-9).count() == 0
