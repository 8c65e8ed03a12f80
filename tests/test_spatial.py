"""Spatial join and clipping: hand-made cases and a brute-force comparison on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from veloscope.config import GridSpec
from veloscope.functions.geodesy import line_length_km
from veloscope.operators import cutting
from veloscope.operators import spatial as SP
from veloscope.plans import jobs as J

from brute import clip

POINTS = "array<struct<x:double,y:double>>"


def _areas(spark, rows):
    return spark.createDataFrame(rows, f"area_id string, geometry array<array<{POINTS}>>")


def _roads(spark, rows):
    return spark.createDataFrame(rows, f"way_id long, geometry array<{POINTS}>")


def _sq(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# Made-up geometry: a square with a square hole, and a second square that shares an edge.
AREAS = [
    ("A", [[_sq(0.0, 0.0, 1.0, 1.0), _sq(0.4, 0.4, 0.6, 0.6)]]),
    ("B", [[_sq(1.0, 0.0, 2.0, 1.0)]]),
]
ROADS = [
    (1, [[(-0.5, 0.5), (0.2, 0.5)]]),                 # enters A, ends inside
    (2, [[(0.45, 0.45), (0.55, 0.55)]]),              # wholly inside the hole: meets nothing
    (3, [[(0.5, 0.2), (0.5, 0.8)]]),                  # crosses the hole: two pieces
    (4, [[(1.0, 0.2), (1.0, 0.8)]]),                  # runs along the shared edge: in both
    (5, [[(-0.5, 1.5), (0.0, 1.0), (-0.5, 0.5)]]),    # touches A's corner only
    (6, [[(3.0, 3.0), (4.0, 4.0)]]),                  # far away
    (7, [[(0.5, 0.1), (1.5, 0.1)]]),                  # crosses from A into B
]


@pytest.mark.parametrize("cells", [1, 4, 64])
def test_hand_made_cases(spark, cells):
    areas = _areas(spark, AREAS)
    roads = _roads(spark, ROADS)
    grid = GridSpec(cells)
    pairs = {(r.area_id, r.way_id) for r in SP.roads_in_areas(areas, roads, grid).collect()}
    assert pairs == {("A", 1), ("A", 3), ("A", 4), ("B", 4), ("A", 5), ("A", 7), ("B", 7)}
    clipped = {(r.area_id, r.way_id): r.geometry for r in SP.clip_roads(areas, roads, grid).collect()}
    assert set(clipped) == {("A", 1), ("A", 3), ("A", 4), ("B", 4), ("A", 7), ("B", 7)}
    assert [[(p.x, p.y) for p in part] for part in clipped[("A", 1)]] == [[(0.0, 0.5), (0.2, 0.5)]]
    hole = [[(p.x, p.y) for p in part] for part in clipped[("A", 3)]]
    assert hole == [[(0.5, 0.2), (0.5, 0.4)], [(0.5, 0.6), (0.5, 0.8)]]
    assert [[(p.x, p.y) for p in part] for part in clipped[("B", 7)]] == [[(1.0, 0.1), (1.5, 0.1)]]


def test_clipping_keeps_vertices_and_direction(spark):
    areas = _areas(spark, [("A", [[_sq(0.0, 0.0, 1.0, 1.0)]])])
    roads = _roads(spark, [(1, [[(1.5, 0.5), (0.5, 0.5), (0.5, 0.7), (1.5, 0.7)]])])
    got = SP.clip_roads(areas, roads, GridSpec(8)).collect()
    assert [[(p.x, p.y) for p in part] for part in got[0].geometry] == [
        [(1.0, 0.5), (0.5, 0.5), (0.5, 0.7), (1.0, 0.7)]]


def test_only_roads_at_an_edge_are_cut(spark):
    """A road that is off all edges is placed whole, in a cell with an edge too."""
    areas = _areas(spark, [("A", [[_sq(0.003, 0.003, 1.0, 1.0)]])])
    roads = _roads(spark, [
        (1, [[(0.5, 0.5), (0.6, 0.6)]]),              # in inner cells
        (2, [[(0.005, 0.005), (0.006, 0.007)]]),      # in a cell with edges, inside
        (3, [[(0.001, 0.001), (0.002, 0.001)]]),      # in the same cell, outside
        (4, [[(0.001, 0.005), (0.006, 0.005)]]),      # across an edge
    ])
    near = {r.way_id: r.cells for r in SP.roads_near_areas(areas, roads, GridSpec(64)).collect()}
    assert set(near) == {1, 2, 4}
    assert near[1] is None and near[2] is None and near[4]
    clipped = {r.way_id: r.geometry for r in SP.clip_roads(areas, roads, GridSpec(64)).collect()}
    assert [(p.x, p.y) for p in clipped[4][0]] == [(0.003, 0.005), (0.006, 0.005)]
    assert [(p.x, p.y) for p in clipped[1][0]] == [(0.5, 0.5), (0.6, 0.6)]


def test_road_that_lacks_a_coordinate_keeps_its_other_segments(spark):
    areas = _areas(spark, [("A", [[_sq(0.0, 0.0, 1.0, 1.0)]])])
    # Made up for the test: the last vertex has no latitude.
    roads = _roads(spark, [(1, [[(0.2, 0.2), (0.3, 0.2), (0.4, None)]])])
    clipped = SP.clip_roads(areas, roads, GridSpec(64)).collect()
    assert [[(p.x, p.y) for p in part] for part in clipped[0].geometry] == [[(0.2, 0.2), (0.3, 0.2)]]


def test_short_roads_take_their_lines_along(spark):
    """A road in one cell is matched with areas as it is; only the others are put together from several cells."""
    batch = _roads(spark, ROADS + [(8, [[(0.1, 0.1), (0.2, 0.2)]])]).toArrow().combine_chunks().to_batches()
    short = [way for b in cutting.short_roads(iter(batch), 1) for way in b.column("way_id").to_pylist()]
    long = {way for b in cutting.road_cells(iter(batch), 1) for way in b.column("way_id").to_pylist()}
    assert short == [2, 3, 4, 8] and long == {1, 5, 6, 7}


def test_roads_are_cut_alike_in_small_and_large_batches(spark, monkeypatch):
    near = SP.roads_near_areas(_areas(spark, AREAS), _roads(spark, ROADS), GridSpec(4)).where("cells is not null")
    batches = near.orderBy("area_id", "way_id").toArrow().combine_chunks().to_batches()
    together = [row for b in cutting.cut_roads(iter(batches), 4) for row in b.to_pylist()]
    monkeypatch.setattr(cutting, "CHUNK", 1)
    alone = [row for b in cutting.cut_roads(iter(batches), 4) for row in b.to_pylist()]
    assert alone == together and {(r["area_id"], r["way_id"]) for r in alone} >= {("A", 1), ("A", 3), ("B", 7)}


@pytest.fixture(scope="module")
def brute_force(spark, sf001):
    """Pairs and clipped lengths of the sf0.001 roads and areas, by the quadratic method."""
    areas = J._areas(spark, sf001).select("area_id", "geometry")
    roads = J._roads(spark, sf001).select("way_id", "geometry")
    area_rows = [(r.area_id, [[[(p.x, p.y) for p in ring] for ring in poly] for poly in r.geometry])
                 for r in areas.collect()]
    boxes = {a: (min(p[0] for poly in g for p in poly[0]), min(p[1] for poly in g for p in poly[0]),
                 max(p[0] for poly in g for p in poly[0]), max(p[1] for poly in g for p in poly[0]))
             for a, g in area_rows}
    pairs, lengths = set(), {}
    for r in roads.collect():
        line = [(p.x, p.y) for p in r.geometry[0]]
        lx0, ly0 = min(p[0] for p in line), min(p[1] for p in line)
        lx1, ly1 = max(p[0] for p in line), max(p[1] for p in line)
        for area_id, polys in area_rows:
            bx0, by0, bx1, by1 = boxes[area_id]
            if lx1 < bx0 or lx0 > bx1 or ly1 < by0 or ly0 > by1:
                continue
            meets, km = clip(line, polys)
            if meets:
                pairs.add((area_id, r.way_id))
            if km > 0:
                lengths[(area_id, r.way_id)] = km
    return areas, roads, pairs, lengths


@pytest.mark.parametrize("cells", [16, 64, 256])
def test_matches_brute_force_on_tables(brute_force, cells):
    areas, roads, want_pairs, want_len = brute_force
    grid = GridSpec(cells)
    clipped = SP.clip_roads(areas, roads, grid)
    got_len = {(r.area_id, r.way_id): r.km for r in
               clipped.select("area_id", "way_id", line_length_km(F.col("geometry")).alias("km")).collect()}
    got_pairs = {(r.area_id, r.way_id) for r in SP.roads_in_areas(areas, roads, grid).collect()}
    assert got_pairs == want_pairs
    assert set(got_len) == set(want_len)
    for key, km in want_len.items():
        assert got_len[key] == pytest.approx(km, rel=1e-6, abs=1e-9)


def _box(x0, y0, x1, y1):
    return [[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def test_area_is_the_union_of_its_polygons(spark):
    """Overlapping, nested and edge-sharing polygons, with the pieces written down by hand."""
    areas = spark.createDataFrame(
        [("overlap", [_box(0.0, 0.0, 0.06, 0.04), _box(0.04, 0.0, 0.1, 0.04)]),
         ("nested", [_box(0.0, 1.0, 0.1, 1.04), _box(0.03, 1.01, 0.07, 1.03)]),
         ("shared", [_box(0.0, 2.0, 0.05, 2.04), _box(0.05, 2.0, 0.1, 2.04)])],
        "area_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    roads = spark.createDataFrame(
        [(1, [[(0.045, 0.02), (0.055, 0.02)]]), (2, [[(-0.02, 0.02), (0.12, 0.02)]]),
         (3, [[(0.04, 1.02), (0.06, 1.02)]]), (4, [[(-0.02, 1.02), (0.12, 1.02)]]),
         (5, [[(-0.02, 2.02), (0.12, 2.02)]])],
        "way_id long, geometry array<array<struct<x:double,y:double>>>")
    whole = {("overlap", 1): (0.045, 0.055), ("overlap", 2): (0.0, 0.1), ("nested", 3): (0.04, 0.06),
             ("nested", 4): (0.0, 0.1), ("shared", 5): (0.0, 0.1)}
    for cells in (16, 64, 150):
        pieces = {(r.area_id, r.way_id): r.geometry
                  for r in SP.clip_roads(areas, roads, SP.GridSpec(cells_per_degree=cells)).collect()}
        assert set(pieces) == set(whole)
        for key, (left, right) in whole.items():
            assert len(pieces[key]) == 1, key
            assert pieces[key][0][0].x == pytest.approx(left) and pieces[key][0][-1].x == pytest.approx(right)
