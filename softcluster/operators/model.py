"""Driver-side models and how they are attached to points.

A model is ``k`` centers plus the fuzzifier ``m`` and the distance smoothing.
A :class:`ModelSet` holds one model per group key (a run, a sweep member, ...).
Its size is ``sum(k * d)`` doubles, known on the driver, so the decision to
broadcast it is made against a checked size: below the limit the model table is
broadcast (no shuffle of the points); above it the join is a plain equi-join on
the group key that adaptive execution can split when one key is hot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest model table, in bytes of center coordinates, that is broadcast.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("_points_key", T.LongType(), False),
        T.StructField("_model_key", T.LongType(), False),
        T.StructField("_centers", T.ArrayType(T.ArrayType(T.DoubleType(), False), False), False),
        T.StructField("_m", T.DoubleType(), False),
        T.StructField("_smoothing", T.DoubleType(), False),
    ]
)


@dataclass(frozen=True)
class Model:
    """Centers in cluster order with the parameters that score against them."""

    centers: tuple[tuple[float, ...], ...]
    fuzzifier: float = 10.0
    smoothing: float = 0.001

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def width(self) -> int:
        return len(self.centers[0]) if self.centers else 0

    def with_centers(self, centers) -> "Model":
        return Model(tuple(tuple(float(v) for v in c) for c in centers), self.fuzzifier, self.smoothing)


@dataclass
class ModelSet:
    """One :class:`Model` per group key.

    A group in ``shares`` uses the points of the key given there, so that many
    models (runs, values of ``k``, restarts) need only one copy of their points.
    """

    models: dict[int, Model] = field(default_factory=dict)
    shares: dict[int, int] = field(default_factory=dict)

    def points_key(self, group: int) -> int:
        return self.shares.get(group, group)

    def n_doubles(self) -> int:
        return sum(m.k * m.width for m in self.models.values())

    def keys(self) -> list[int]:
        return sorted(self.models)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (int(self.points_key(key)), int(key), [[float(v) for v in c] for c in model.centers], float(model.fuzzifier), float(model.smoothing))
            for key, model in sorted(self.models.items())
        ]
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    def centers_frame(self, spark: SparkSession, key: str = "run_id") -> DataFrame:
        """Long form ``(key, cluster_id, center)``."""
        rows = [
            (int(k), j, [float(v) for v in c]) for k, model in sorted(self.models.items()) for j, c in enumerate(model.centers)
        ]
        schema = T.StructType(
            [
                T.StructField(key, T.LongType(), False),
                T.StructField("cluster_id", T.IntegerType(), False),
                T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
            ]
        )
        return spark.createDataFrame(rows, schema)


def single(model: Model, key: int = 0) -> ModelSet:
    return ModelSet({key: model})


def attach(points: DataFrame, models: ModelSet, key: str | None = "run_id") -> DataFrame:
    """Add ``_centers``, ``_m`` and ``_smoothing`` to every point of a model's group.

    Points that several groups share come out once per group, under its key.
    With ``key=None`` every point gets the one model of the set as literals,
    which Catalyst folds into the projection.
    """
    if key is None:
        if len(models.models) != 1:
            raise ValueError("scoring without a group key needs exactly one model")
        model = next(iter(models.models.values()))
        centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.centers])
        return points.select(
            "*",
            centers.alias("_centers"),
            F.lit(float(model.fuzzifier)).alias("_m"),
            F.lit(float(model.smoothing)).alias("_smoothing"),
        )
    spark = points.sparkSession
    table = models.to_frame(spark)
    if models.n_doubles() * 8 <= BROADCAST_LIMIT_BYTES:
        table = F.broadcast(table)
    joined = points.join(table, points[key] == table["_points_key"], "inner")
    return joined.withColumn(key, F.col("_model_key")).drop("_points_key", "_model_key")


MODEL_COLUMNS = ["_centers", "_m", "_smoothing"]
