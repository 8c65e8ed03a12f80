"""Countries, town and country, changes and history on a made-up street grid with known lengths."""

from __future__ import annotations

import datetime as dt

import pytest

from veloscope.plans import comparisons as C
from veloscope.session import Scratch
from veloscope.sources import osm

#: On the equator, a hundredth of a degree of longitude in kilometres.
UNIT = 6378.137 * 3.141592653589793 / 180 / 100
TRACK = {"highway": "primary", "cycleway:both": "track"}  # two one-way tracks: as many km as the road has
LANE = {"highway": "primary", "cycleway:both": "lane"}


def _box(x0, x1, y=0.005):
    points = [(x0, -y), (x1, -y), (x1, y), (x0, y), (x0, -y)]
    return [[[(a / 100, b) for a, b in points]]]


AREAS = "area_id string, country string, geometry array<array<array<struct<x:double,y:double>>>>"


@pytest.fixture(scope="module")
def nodes(spark):
    """Node n lies n hundredths of a degree east of the meridian, on the equator."""
    return spark.createDataFrame([(n, True, n / 100, 0.0) for n in range(30)],
                                 "node_id long, visible boolean, lon double, lat double")


def _ways(spark, rows):
    return spark.createDataFrame(rows, "way_id long, tags map<string,string>, refs array<long>")


def _km(value):
    return pytest.approx(value * UNIT, abs=1e-7)


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame([
        ("overlap1", "A", _box(0, 4)), ("overlap2", "A", _box(3, 6)), ("nested", "A", _box(1, 2)),
        ("beside", "A", _box(6, 8)), ("apart", "A", _box(10, 11)), ("faulty", "A", [[[(0.0, 0.0)]]]),
        ("other", "B", _box(7, 9)), ("empty", "C", _box(20, 21))], AREAS)


def test_countries_count_each_stretch_once(spark, nodes, cities):
    roads = osm.keep_linestrings(osm.scan_highways(_ways(spark, [(1, TRACK, list(range(13)))]), nodes))
    found = {r.country: r for r in C.country_totals(cities, roads, Scratch(spark, "test")).collect()}
    assert set(found) == {"A", "B"}
    assert (found["A"].n_areas, found["A"].main_km, found["A"].track_km, found["A"].total_km) == (6, *[_km(9)] * 3)
    assert (found["B"].n_areas, found["B"].main_km, found["B"].lane_km) == (1, _km(2), 0)


def test_town_and_country_add_up_to_the_region(spark, nodes, cities):
    regions = spark.createDataFrame([("r1", "X", _box(0.5, 9.5)), ("r2", "X", _box(12, 14)), ("r3", "X", _box(25, 26))], AREAS)
    roads = osm.keep_linestrings(osm.scan_highways(
        _ways(spark, [(1, TRACK, list(range(15))), (2, {"highway": "cycleway"}, [12, 13])]), nodes))
    found = {r.area_id: tuple(r)[1:] for r in C.urban_rural_split(regions, cities, roads, Scratch(spark, "test")).collect()}
    assert found == {"r1": (_km(8.5), _km(8.5), pytest.approx(1), _km(0.5), _km(0.5), pytest.approx(1)),
                     "r2": (0, 0, None, _km(2), _km(3), pytest.approx(1.5))}


def test_changes_are_gains_and_losses_of_single_ways(spark, nodes):
    areas = spark.createDataFrame([("a", "A", _box(0, 10)), ("b", "A", _box(10, 20))], AREAS)
    before = _ways(spark, [(1, TRACK, [0, 1]), (2, LANE, [1, 3]), (3, LANE, [4, 5]), (5, TRACK, [8, 12])])
    after = _ways(spark, [(1, TRACK, [0, 1]), (2, TRACK, [1, 3]), (4, TRACK, [6, 7]), (5, TRACK, [8, 11])])
    changed = spark.createDataFrame([(2,), (2,), (3,), (4,), (5,), (99,)], "way_id long")
    rows = C.network_changes(areas, before, after, changed, nodes, Scratch(spark, "test")).collect()
    assert {(r.area_id, r.infra_type): tuple(r)[2:] for r in rows} == {
        ("a", "track"): (_km(3), _km(6), _km(3), 0), ("a", "lane"): (_km(3), 0, 0, _km(3)),
        ("b", "track"): (_km(2), _km(1), 0, _km(1))}


def test_history_follows_the_versions(spark, nodes):
    def version(way, number, year, tags, refs, month=6, visible=True):
        return way, number, dt.datetime(year, month, 30, 23, 59), visible, tags, refs

    rows = [version(1, 1, 2005, LANE, [0, 1]), version(1, 2, 2012, TRACK, [0, 1]), version(1, 2, 2012, TRACK, [0, 1]),
            version(1, 3, 2012, TRACK, [0, 2], month=12), version(1, 4, 2014, {}, [], visible=False),
            version(2, 1, 2013, TRACK, [4, 5]), version(3, 2, 2010, {"highway": "steps"}, [0, 1]),
            version(4, 2, 2011, TRACK, [5, 6]), version(4, 1, 2013, LANE, [5, 6]), version(5, 1, 2016, LANE, [0, 9])]
    ways = spark.createDataFrame(
        rows, "way_id long, version int, ts timestamp, visible boolean, tags map<string,string>, refs array<long>")
    areas = spark.createDataFrame([("a", "A", _box(0, 10))], AREAS)
    found = C.infrastructure_history(areas, ways, nodes, Scratch(spark, "test"), 2009, 2015).collect()
    lane, track = "lane", "track"
    assert {(r.year, r.infra_type): r.km for r in found} == {
        (2009, lane): _km(1), (2010, lane): _km(1), (2011, lane): _km(1), (2011, track): _km(1), (2012, track): _km(3),
        (2013, track): _km(4), (2014, track): _km(2), (2015, track): _km(2)} and len(found) == 8
