"""Reports of a country and of all: stored outcomes of places, counts, coordinates, and resumed runs."""

from __future__ import annotations

import pytest

from helpers import spark_rows
from veloscope.operators.spatial import roads_in_areas
from veloscope.plans import jobs as J
from veloscope.plans import run as RUN


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    failed = {(r.country, r.name): r.reason for r in J.geocode_failures(spark, sf001).collect()}
    return {(r.country, r.name): failed.get((r.country, r.name)) for r in J.place_catalog(spark, sf001).collect()}


def test_reports_store_every_place_and_resume(spark, sf001, tmp_path, catalog):
    folder = str(tmp_path / "store")
    store = RUN.Store(spark, folder)
    country = J.first_country(spark, sf001)
    own = {place: reason for place, reason in catalog.items() if place[0] == country}
    first = spark_rows(J.country_report(spark, sf001, folder=folder))
    statuses = {(r.country, r.name): (r.status, r.reason) for r in store.recorded("place_status").collect()}
    assert statuses == {p: ("failed", reason) if reason else ("downloaded", None) for p, reason in own.items()}
    csv = spark.read.option("header", True).csv(store.path("coordinates_csv"))
    assert csv.columns[:5] == ["country", "name", "area", "lat", "lon"] and {r.country for r in csv.collect()} == {country}

    every = J.all_countries_report(spark, sf001, folder=folder)
    assert [r for r in spark_rows(every) if r[2] == country] == first and every.count() > len(first)
    statuses = {(r.country, r.name): (r.status, r.reason) for r in store.recorded("place_status").collect()}
    assert statuses == {p: ("failed", reason) if reason else ("skipped" if p in own else "downloaded", None)
                        for p, reason in catalog.items()}
    assert "failed" in {status for status, _ in statuses.values()}
    counts = {(r.country, r.stage, r.status): r.n for r in store.recorded("status_counts").collect()}
    for (place_country, stage, status), n in counts.items():
        if stage == "boundary":
            assert n == sum(c == place_country and s == status for (c, _), (s, _) in statuses.items())
    network = {status: sum(n for (_, stage, s), n in counts.items() if (stage, s) == ("network", status))
               for status in ("processed", "empty", "skipped", "failed")}
    assert network["processed"] == every.count() - len(first) and network["skipped"] >= len(first)


def test_boundary_layer_keeps_stored_areas(spark, sf001, tmp_path, catalog):
    folder = str(tmp_path / "store")
    first = spark_rows(J.boundary_layer(spark, sf001, folder))
    spark.conf.set("veloscope.run_ts", "2027-02-03T10:30:00")
    try:
        assert spark_rows(J.boundary_layer(spark, sf001, folder)) == first
    finally:
        spark.conf.set("veloscope.run_ts", "2026-12-01T10:30:00")
    found = RUN.Store(spark, folder).recorded("place_status").groupBy("status").count().collect()
    failed = sum(reason is not None for reason in catalog.values())
    assert {r.status: r["count"] for r in found} == {"failed": failed, "skipped": len(catalog) - failed}


def test_roads_of_one_point_lie_in_areas(spark):
    square = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)], [(0.4, 0.4), (0.6, 0.4), (0.6, 0.6), (0.4, 0.4)]]]
    points = {1: (0.5078125, 0.2), 2: (0.0, 0.3), 3: (1.0, 1.0), 4: (0.55, 0.45), 5: (1.5, 0.5), 6: (0.5, 0.25), 7: (0.5, 0.4)}
    polygons, lines = "array<array<array<struct<x:double,y:double>>>>", "array<array<struct<x:double,y:double>>>"
    areas = spark.createDataFrame([("a", square)], f"area_id string, geometry {polygons}")
    roads = spark.createDataFrame([(w, [[p] * 3]) for w, p in points.items()], f"way_id long, geometry {lines}")
    assert {r.way_id for r in roads_in_areas(areas, roads).collect()} == {1, 2, 3, 6, 7}
