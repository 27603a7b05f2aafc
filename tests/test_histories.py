"""Recovered lines, meter timelines and load curves, and moves of points between clusters, by brute force."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from softcluster.functions.tokens import token_value
from softcluster.plans import change_jobs, meter_jobs
from softcluster.plans import runs as R
from softcluster.sources.recovery import repaired_token
from tests import numpy_fcm

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
COLUMNS = ["voltage", "current_a", "power_kw", "temp_c"]


def test_repaired_tokens(spark):
    # Damaged numbers made up for this test.
    rows = [("\ufeff1.5", 1.5), ('"2"', 2.0), ("\u00a0\u22123e1 ", -30.0), ("n/A", 0.0), ('" 4 "', 4.0), ("a1", None), (" ", 0.0), ('"', None), ('""5""', None)]
    frame = spark.createDataFrame([(t,) for t, _ in rows], "token string")
    assert [r[0] for r in frame.select(token_value(repaired_token(F.col("token")))).collect()] == [v for _, v in rows]


def _first(folder, order):
    readings = pd.read_parquet(os.path.join(folder, "meter_readings.parquet"))
    return readings.sort_values(["reading_id", *order], na_position="first").drop_duplicates("reading_id")


@SCALES
def test_state_episodes(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = {r.first_reading_id: tuple(r)[:1] + tuple(r)[2:] for r in meter_jobs.meter_state_episodes(spark, folder).collect()}
    run = next(r for r in R.load_runs(spark, folder) if r.run_id == 509)
    p = run.params
    first = _first(folder, ["received_at", *COLUMNS, "device_id", "read_at"]).sort_values(["device_id", "read_at", "reading_id"])
    x = np.nan_to_num(first[COLUMNS].to_numpy(float))
    centers, *_ = numpy_fcm.fit(x, R._given_centers(spark, folder, [509])[509], p.fuzzifier, p.max_iter, p.tol, p.smoothing)
    at = first.read_at.dt.tz_convert("UTC").dt.tz_localize(None)
    episodes = []
    for device, reading, cluster, start in zip(first.device_id, first.reading_id, numpy_fcm.labels(x, centers), at):
        if episodes and episodes[-1][1:3] == [device, cluster]:
            episodes[-1][5] += 1
            continue
        if episodes and episodes[-1][1] == device:
            episodes[-1][4] = start.to_pydatetime()
        episodes.append([reading, device, cluster, start.to_pydatetime(), None, 1])
    assert found == {e[0]: tuple(e[1:]) for e in episodes}


@SCALES
def test_load_shapes(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    found = {r.device_id: r for r in meter_jobs.meter_load_shapes(spark, folder, root=scratch).collect()}
    first = _first(folder, ["received_at", "read_at", "device_id", "power_kw"])
    first = first[np.isfinite(first.power_kw.astype(float))]
    curves = {}
    for device, own in first.groupby("device_id"):
        means = own.power_kw.groupby(own.read_at.dt.tz_convert("UTC").dt.hour).mean()
        if means.mean() > 0:
            curves[device] = [means.get(h, means.mean()) / means.mean() for h in range(24)]
            assert found[device].n_readings == len(own) and np.allclose(found[device].curve, curves[device])
    assert set(found) == set(curves)
    x = np.array([found[d].curve for d in sorted(found)])
    seeds = list(dict.fromkeys(map(tuple, x.tolist())))[:5]
    centers, *_ = numpy_fcm.fit(x, seeds, 1.5, 30, 0.001, 0.001)
    assert np.allclose([found[d].membership for d in sorted(found)], numpy_fcm.memberships(x, centers, 1.5, 0.001), atol=1e-6)
    assert sum(r.n_devices for r in spark.read.parquet(f"{scratch}/shapes").collect()) == len(found)


@SCALES
def test_cluster_moves(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = {tuple(r)[:4]: r.n_points for r in change_jobs.point_cluster_moves(spark, folder).collect()}
    prepared = R.prepare(spark, folder, R.change_runs)
    final = R.fit_prepared(prepared).final.models
    feed = pd.read_parquet(os.path.join(folder, "point_changes.parquet")).sort_values(["changed_at", "change_id"])
    at = feed.changed_at.dt.tz_convert("UTC").dt.tz_localize(None)
    feed["week"] = at.dt.normalize() - pd.to_timedelta(at.dt.weekday, unit="D")
    expected = Counter()
    for run in prepared.ok():
        dataset, centers = prepared.runs[run].dataset_id, np.array(final[run].centers)
        weeks = feed.week[feed.dataset_id == dataset]
        now = {}
        for week in pd.date_range(weeks.min(), weeks.max(), freq="7D"):
            before = dict(now)
            for c in feed[feed.week == week].itertuples() if week != weeks.min() else feed[feed.week <= week].itertuples():
                x = None if c.features is None else np.array(c.features, dtype=float)
                if c.op == "delete":
                    now.pop(c.point_id, None)
                elif x is not None and len(x) and np.isfinite(x).all():
                    now.pop(c.point_id, None)
                    if c.dataset_id == dataset and len(x) == prepared.widths[run]:
                        now[c.point_id] = int(((x - centers) ** 2).sum(axis=1).argmin())
            for point in before.keys() | now.keys():
                expected[run, week.to_pydatetime(), before.get(point), now.get(point)] += 1
    assert found == dict(expected)
