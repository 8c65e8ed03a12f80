"""Incremental refresh and the quick estimates, against the exact jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from veloscope.operators import aggregates as A
from veloscope.plans import jobs as J
from veloscope.plans import network as N
from veloscope.plans import run as RUN
from veloscope.schemas import AREAS

RUN_TS = dt.datetime(2026, 12, 1, 10, 30)


def _killed(*args, **kwargs):
    raise KeyboardInterrupt


def test_roads_are_worked_out_once(spark, monkeypatch):
    """Made-up roads that an aggregation yields come to the clipping stored."""
    square = [[[(0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.0, 0.1), (0.0, 0.0)]]]
    areas = spark.createDataFrame([tuple({"area_id": "a", "country": "Made-up", "geometry": square}.get(c)
                                         for c in AREAS.fieldNames())], AREAS)
    rows = spark.createDataFrame([(1, [[(0.01, 0.05), (0.02, 0.05)]])] * 2,
                                 "way_id long, geometry array<array<struct<x:double,y:double>>>")
    roads = rows.groupBy("way_id").agg(F.first("geometry").alias("geometry"))
    given = []

    def clip(areas, roads, settings):
        given.append(roads)
        _killed()

    monkeypatch.setattr(N, "highway_network", clip)
    with pytest.raises(KeyboardInterrupt):
        RUN.run_measurement(RUN.Store(spark, tempfile.mkdtemp(prefix="veloscope-roads-")), areas, roads, RUN_TS)
    assert given[0].count() == 1
    assert "Aggregate" not in given[0]._jdf.queryExecution().optimizedPlan().toString()


def test_quick_road_km_within_one_percent(spark, sf001):
    areas, roads = J._areas(spark, sf001, RUN_TS), J._roads(spark, sf001)
    exact = {r.area_id: r for r in A.road_stats(N.highway_network(areas, roads)).collect()}
    quick = {r.area_id: r for r in N.approx_road_km(areas, roads).collect()}
    assert set(quick) == set(exact)
    for a, r in exact.items():
        for c in ("main_km", "local_km"):
            if r[c] == 0:
                assert quick[a][c] == 0
            else:
                assert quick[a][c] == pytest.approx(r[c], rel=0.01)


def test_surface_cardinality_close_to_exact(spark, sf001):
    fac = J._facilities(spark, sf001)
    exact = {r.area_id: r.n for r in
             fac.where(F.col("infra_type").isin("track", "shared_pedestrians"))
             .groupBy("area_id").agg(F.countDistinct("infra_type", F.coalesce("surface", F.lit("unknown")))
                                     .alias("n")).collect()}
    est = {r.area_id: r.n_surfaces for r in A.surface_cardinality(fac).collect()}
    assert set(est) == set(exact)
    for a, n in exact.items():
        assert est[a] == n if n < 20 else est[a] == pytest.approx(n, rel=0.1)
