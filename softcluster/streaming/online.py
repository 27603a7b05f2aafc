"""Online fuzzy c-means: one center update per micro-batch of readings.

Each batch is scored against the current centers and contributes its fuzzy
sums ``sum(u^m)`` and ``sum(u^m x)`` per cluster; the centers become the
weighted mean of the decayed past and the batch:

``W_j <- a * W_j + w_j``,  ``c_j <- (a * W_j_old * c_j + s_j) / W_j``

with decay ``a`` in ``[0, 1]`` (``a = 1`` weighs all history equally).  The
state after each batch is written as that batch's row set, so a restart
resumes from the last committed centers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.operators.centers import fuzzy_sums
from softcluster.operators.model import Model, ModelSet
from softcluster.sources import meters
from softcluster.streaming.tables import BatchTable

CENTER_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("weight", T.DoubleType()),
        T.StructField("batch_weight", T.DoubleType()),
        T.StructField("n_readings", T.LongType()),
    ]
)


class OnlineCenters:
    """Centers refined per batch, stored under ``out``."""

    def __init__(self, spark: SparkSession, out: str, initial: Model, feature_cols: list[str], decay: float = 1.0):
        self.spark = spark
        self.initial = initial
        self.feature_cols = list(feature_cols)
        self.decay = float(decay)
        self.table = BatchTable(spark, out, CENTER_SCHEMA)

    def _state(self, before: int):
        rows = self.table.read(before=before).collect()
        if not rows:
            return [list(c) for c in self.initial.centers], [0.0] * self.initial.k
        last = max(r.batch_id for r in rows)
        cur = sorted((r for r in rows if r.batch_id == last), key=lambda r: r.cluster_id)
        return [list(r.center) for r in cur], [r.weight for r in cur]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        centers, weights = self._state(batch_id)
        model = Model(tuple(tuple(c) for c in centers), self.initial.fuzzifier, self.initial.smoothing)
        firsts = meters.first_deliveries(batch, self.feature_cols)
        points = firsts.select(F.lit(0).cast("long").alias("run_id"), meters.coordinates(self.feature_cols).alias("features"))
        sums = {int(r.cluster_id): r for r in fuzzy_sums(points, ModelSet({0: model})).collect()}
        n = firsts.count()
        rows = []
        for j, c in enumerate(centers):
            r = sums.get(j)
            w_batch = float(r.weight_sum) if r is not None and r.weight_sum else 0.0
            past = self.decay * weights[j]
            total = past + w_batch
            if total > 0 and w_batch > 0:
                new = [(past * cv + sv) / total for cv, sv in zip(c, r.vector_sum)]
            else:
                new = c
            rows.append((j, new, total, w_batch, n))
        self.table.write(self.spark.createDataFrame(rows, CENTER_SCHEMA), batch_id)

    def history(self) -> DataFrame:
        return self.table.read().select("batch_id", "cluster_id", "center", "weight", "batch_weight", "n_readings")


def start_online_centers(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    initial: Model,
    feature_cols: list[str],
    out: str,
    checkpoint: str,
    decay: float = 1.0,
    files_per_batch: int = 1,
):
    """Start refining ``initial`` from readings arriving in ``source``; returns ``(query, tables)``."""
    tables = OnlineCenters(spark, out, initial, feature_cols, decay)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(tables.handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, tables
