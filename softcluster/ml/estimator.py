"""Fuzzy c-means as a Spark ML ``Estimator`` / ``Model`` pair.

``FuzzyCMeans().fit(df)`` runs the distributed fit of
:mod:`softcluster.operators.fit` on ``featuresCol`` (an ``array<double>`` or
an ML vector column).  The model adds ``membershipCol`` (the ``k`` degrees)
and ``predictionCol`` (nearest center) to any DataFrame, works as a pipeline
stage, and saves its centers and parameters with ``save`` / ``load``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasPredictionCol, HasSeed, HasTol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.operators import fit as fitting
from softcluster.operators.centers import sample_centers
from softcluster.operators.model import Model as CenterModel
from softcluster.operators.profile import profile_points, require_fit_ready
from softcluster.operators.model import ModelSet
from softcluster.operators.scoring import memberships


class _FuzzyParams(HasFeaturesCol, HasPredictionCol, HasMaxIter, HasTol, HasSeed):
    k = Param(Params._dummy(), "k", "number of clusters", typeConverter=TypeConverters.toInt)
    fuzzifier = Param(Params._dummy(), "fuzzifier", "fuzzifier m > 1", typeConverter=TypeConverters.toFloat)
    smoothing = Param(
        Params._dummy(), "smoothing", "added to every point-to-center distance", typeConverter=TypeConverters.toFloat
    )
    membershipCol = Param(
        Params._dummy(), "membershipCol", "output column of memberships", typeConverter=TypeConverters.toString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            k=5,
            fuzzifier=10.0,
            smoothing=fitting.DEFAULT_SMOOTHING,
            maxIter=5,
            tol=fitting.DEFAULT_TOL,
            seed=0,
            featuresCol="features",
            predictionCol="prediction",
            membershipCol="membership",
        )


def _as_array(df: DataFrame, column: str) -> DataFrame:
    if isinstance(df.schema[column].dataType, VectorUDT):
        return df.withColumn(column, vector_to_array(F.col(column)))
    return df.withColumn(column, F.col(column).cast("array<double>"))


class FuzzyCMeans(Estimator, _FuzzyParams, MLWritable, MLReadable):
    """Estimator: fits ``k`` fuzzy c-means centers."""

    @keyword_only
    def __init__(self, *, k=5, fuzzifier=10.0, smoothing=0.001, maxIter=5, tol=0.49, seed=0,
                 featuresCol="features", predictionCol="prediction", membershipCol="membership",
                 initialCenters=None):
        super().__init__()
        self.initialCenters = initialCenters
        kwargs = dict(self._input_kwargs)
        kwargs.pop("initialCenters", None)
        self._set(**kwargs)

    def setInitialCenters(self, centers):
        self.initialCenters = [list(map(float, c)) for c in centers]
        return self

    def params_(self) -> fitting.FitParams:
        return fitting.FitParams(
            k=self.getOrDefault("k"),
            fuzzifier=self.getOrDefault("fuzzifier"),
            max_iter=self.getOrDefault("maxIter"),
            tol=self.getOrDefault("tol"),
            smoothing=self.getOrDefault("smoothing"),
        )

    def _fit(self, dataset: DataFrame) -> "FuzzyCMeansModel":
        params = self.params_()
        params.check()
        col = self.getOrDefault("featuresCol")
        points = _as_array(dataset, col).select(F.col(col).alias("features"))
        width = require_fit_ready(profile_points(points))
        centers = self.initialCenters
        if centers is not None and (len(centers) != params.k or any(len(c) != width for c in centers)):
            raise ValueError(f"initial centers must be {params.k} vectors of width {width}")
        if centers is None:
            keyed = points.select(
                F.lit(0).cast("long").alias("run_id"),
                F.monotonically_increasing_id().alias("point_id"),
                "features",
            )
            drawn = sample_centers(keyed, params.k, self.getOrDefault("seed")).collect()
            by_id = {int(r.cluster_id): list(r.center) for r in drawn}
            centers = [by_id[j] for j in range(params.k)]
        result = fitting.fit(points, centers, params)
        model = FuzzyCMeansModel(
            centers=[list(c) for c in result.final.models[0].centers],
            iterations=result.iterations[0],
            converged=result.converged[0],
        )
        return self._copyValues(model)

    def write(self) -> MLWriter:
        return _ParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ParamsReader(cls)


class FuzzyCMeansModel(Model, _FuzzyParams, MLWritable, MLReadable):
    """Fitted centers; ``transform`` adds memberships and the nearest cluster."""

    def __init__(self, centers=None, iterations: int = 0, converged: bool = False):
        super().__init__()
        self.centers = [list(map(float, c)) for c in (centers or [])]
        self.iterations = int(iterations)
        self.converged = bool(converged)

    def center_model(self) -> CenterModel:
        return CenterModel(
            tuple(tuple(c) for c in self.centers), self.getOrDefault("fuzzifier"), self.getOrDefault("smoothing")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault("featuresCol")
        tmp = "_features_array"
        arr = _as_array(dataset.withColumn(tmp, F.col(col)), tmp)
        scored = memberships(arr, ModelSet({0: self.center_model()}), key=None, features=tmp)
        return (
            scored.drop(tmp)
            .withColumnRenamed("membership", self.getOrDefault("membershipCol"))
            .withColumnRenamed("label", self.getOrDefault("predictionCol"))
        )

    def write(self) -> MLWriter:
        return _ParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ParamsReader(cls)


class _ParamsWriter(MLWriter):
    """Saves params, plus centers and status for a model, in Spark ML's metadata format."""

    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        inst = self.instance
        if isinstance(inst, FuzzyCMeansModel):
            extra = {"centers": inst.centers, "iterations": inst.iterations, "converged": inst.converged}
        else:
            extra = {"initialCenters": inst.initialCenters}
        DefaultParamsWriter.saveMetadata(inst, path, self.sc, extraMetadata=extra)


class _ParamsReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = DefaultParamsReader.loadMetadata(path, self.sc)
        if self.cls is FuzzyCMeansModel:
            inst = FuzzyCMeansModel(meta["centers"], meta["iterations"], meta["converged"])
        else:
            inst = FuzzyCMeans(initialCenters=meta.get("initialCenters"))
        inst._resetUid(meta["uid"])
        DefaultParamsReader.getAndSetParams(inst, meta)
        return inst
