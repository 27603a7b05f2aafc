"""Per-pass outputs of a fit: memberships, centers, cluster members and history.

Layout under an output root, which serves many runs:

* ``memberships/iteration=t/run_id=r``: every pass, scored against ``C(t)``;
* ``centers/iteration=t/run_id=r``: passes that moved a center, ``C(t+1)`` in cluster order;
* ``clusters/iteration=t/run_id=r/cluster_id=j``: the same passes, points by
  nearest center of ``C(t+1)`` (empty clusters get no folder);
* ``history``: a small file per write, put in place last; a pass of a run is complete once it is in there.

Each output is written to a fresh side folder and renamed into place, so an
output either exists whole or not at all.  An existing output is an error,
except when resuming: every run then goes on after its own last complete pass,
whose outputs stay as they are.  What a stopped fit left of a pass without
history is moved to ``_replaced`` and written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softcluster.functions.format import java_vector_text
from softcluster.operators.fit import HISTORY_SCHEMA, PassObserver
from softcluster.operators.kernels import score_points, vector_lines
from softcluster.operators.model import Model, ModelSet


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_once(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None = None, resume: bool = False) -> bool:
    """Write ``df`` to ``path`` via a side folder and a rename; ``False`` if it was already there on resume."""
    spark = df.sparkSession
    if path_exists(spark, path):
        if resume:
            return False
        raise FileExistsError(f"output already exists: {path}")
    side = f"{path.rstrip('/')}._writing-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "text":
        writer.text(side)
    else:
        writer.parquet(side)
    fs, src = _fs(spark, side)
    _, dst = _fs(spark, path)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {side} to {path}")
    return True


KINDS = ("memberships", "centers", "clusters", "history")


def write_models(models: ModelSet, spark: SparkSession, path: str) -> str:
    """Save fitted models as one small table, a row per group and cluster; an existing one is an error."""
    rows = [
        (int(g), j, [float(v) for v in c], float(m.fuzzifier), float(m.smoothing))
        for g, m in sorted(models.models.items())
        for j, c in enumerate(m.centers)
    ]
    schema = "run_id long, cluster_id int, center array<double>, fuzzifier double, smoothing double"
    write_once(spark.createDataFrame(rows, schema).coalesce(1), path, "parquet")
    return path


def read_models(spark: SparkSession, path: str) -> ModelSet:
    """The models that :func:`write_models` has saved."""
    found: dict[int, list] = {}
    for r in spark.read.parquet(path).orderBy("run_id", "cluster_id").collect():
        found.setdefault(int(r.run_id), []).append(r)
    return ModelSet({g: Model(tuple(tuple(r.center) for r in rs), rs[0].fuzzifier, rs[0].smoothing) for g, rs in found.items()})


def _gathered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the same ``keys`` brought together, so that the number of files follows the size of the data.

    Adaptive execution splits the rows of a key that is too large for one file and joins small ones.
    """
    return df.hint("rebalance", *keys)


def write_memberships(scored: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Memberships (iteration, run_id, point_id, membership); text lines look like ``[u0, u1, ...]``."""
    keys = ["iteration", "run_id"]
    rows = _gathered(scored, keys)
    if fmt == "text":
        vector_lines(rows, keys, "membership", ", ", "[]").write.partitionBy(*keys).text(path)
    else:
        rows.write.partitionBy(*keys).parquet(path)


def write_centers(centers: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Centers (iteration, run_id, cluster_id, center), in cluster order; text lines are comma-joined."""
    keys = ["iteration", "run_id"]
    ordered = centers.coalesce(1).sortWithinPartitions(*keys, "cluster_id")
    if fmt == "text":
        ordered.select(*keys, java_vector_text(F.col("center")).alias("value")).write.partitionBy(*keys).text(path)
    else:
        ordered.write.partitionBy(*keys).parquet(path)


def write_clusters(assigned: DataFrame, path: str, fmt: str = "parquet") -> None:
    """The points of each cluster (iteration, run_id, cluster_id, point_id, features) in a folder of their own."""
    keys = ["iteration", "run_id", "cluster_id"]
    rows = _gathered(assigned, keys)
    if fmt == "text":
        vector_lines(rows, keys, "features").write.partitionBy(*keys).text(path)
    else:
        rows.write.partitionBy(*keys).parquet(path)


class FitOutputs(PassObserver):
    """Writes the passes of a fit under ``root``; ``points`` is ``(run_id, point_id, features)``.

    The outputs of ``every`` passes are written together, in one scan of the
    points for each kind; a stopped fit repeats at most that many passes.
    ``kinds`` limits what is written; ``history`` always is.
    """

    def __init__(
        self, points: DataFrame, root: str, fmt: str = "parquet", resume: bool = False, every: int = 5, kinds: tuple[str, ...] = KINDS
    ):
        self.points = points
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.resume = resume
        self.every = every
        self.kinds = kinds
        self.spark = points.sparkSession
        self.waiting: list[tuple] = []
        self.calls = 0

    def completed(self) -> dict[int, list[tuple]]:
        if not self.resume:
            for kind in KINDS:
                if path_exists(self.spark, f"{self.root}/{kind}"):
                    raise FileExistsError(f"output already exists: {self.root}/{kind}")
            return {}
        if not path_exists(self.spark, f"{self.root}/history"):
            return {}
        out: dict[int, list[tuple]] = {}
        for r in self.history().collect():
            out.setdefault(r.run_id, []).append((r.run_id, r.iteration, r.cluster_id, list(r.center), r.shift, r.moved))
        return out

    def history(self) -> DataFrame:
        """The history table as written so far."""
        if not path_exists(self.spark, f"{self.root}/history"):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.root}/history").select(HISTORY_SCHEMA.names)

    def on_pass(self, iteration, before: ModelSet, after: ModelSet, moved, history) -> None:
        for run in before.keys():
            rows = [r for r in history if r[0] == run]
            self.waiting.append((run, iteration, before.points_key(run), before.models[run], after.models[run] if moved[run] else None, rows))
        self.calls += 1
        if self.calls % self.every == 0:
            self.finish()

    def finish(self) -> None:
        if not self.waiting:
            return
        waiting, self.waiting = self.waiting, []
        # Each run and pass is a model of its own over the run's points.
        shares = {i: w[2] for i, w in enumerate(waiting)}
        before = ModelSet({i: w[3] for i, w in enumerate(waiting)}, shares)
        after = ModelSet({i: w[4] for i, w in enumerate(waiting) if w[4]}, shares)
        names = self.spark.createDataFrame([(i, w[0], w[1]) for i, w in enumerate(waiting)], "_pass long, run_id long, iteration int")
        points = self.points.withColumnRenamed("run_id", "_pass")

        def named(df: DataFrame, *columns: str) -> DataFrame:
            return df.join(F.broadcast(names), "_pass").select("iteration", "run_id", *columns)

        if "memberships" in self.kinds:
            scored = named(score_points(points, before, ("membership",), "_pass"), "point_id", "membership")
            self._place("memberships", write_memberships, scored, waiting)
        if after.models and "centers" in self.kinds:
            centers = named(after.centers_frame(self.spark, "_pass"), "cluster_id", "center")
            self._place("centers", write_centers, centers, waiting)
        if after.models and "clusters" in self.kinds:
            assigned = score_points(points, after, ("label", "features"), "_pass").withColumnRenamed("label", "cluster_id")
            self._place("clusters", write_clusters, named(assigned, "cluster_id", "point_id", "features"), waiting)
        rows = self.spark.createDataFrame([r for w in waiting for r in w[5]], HISTORY_SCHEMA)
        side = f"{self.root}/_writing-{uuid.uuid4().hex}"
        rows.coalesce(1).write.parquet(side)
        fs, made = _fs(self.spark, side)
        self._move(fs, made, _fs(self.spark, f"{self.root}/history/part={uuid.uuid4().hex}")[1])

    def _place(self, kind: str, write: Callable[[DataFrame, str, str], None], df: DataFrame, waiting: list) -> None:
        """Writes one kind of output of all waiting passes to a side folder, then moves each run's pass into place."""
        unique = uuid.uuid4().hex
        side = f"{self.root}/_writing-{unique}"
        write(df, side, self.fmt)
        fs, side_path = _fs(self.spark, side)
        for run, iteration, *_ in waiting:
            part = f"iteration={iteration}/run_id={run}"
            made, place = (_fs(self.spark, f"{top}/{part}")[1] for top in (side, f"{self.root}/{kind}"))
            if fs.exists(place):
                if not self.resume:
                    raise FileExistsError(f"output already exists: {place}")
                self._move(fs, place, _fs(self.spark, f"{self.root}/_replaced/{unique}/{kind}/{part}")[1])
            if fs.exists(made):
                self._move(fs, made, place)
        fs.delete(side_path, True)

    @staticmethod
    def _move(fs, source, target) -> None:
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
