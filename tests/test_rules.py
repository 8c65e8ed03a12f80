"""Facility rules and the per-area summary on a hand-made table of twelve 2 km roads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from veloscope.operators import aggregates as A
from veloscope.operators import facilities as FAC
from veloscope.plans import summary as S
from veloscope.schemas import HIGHWAYS, TAG_COLUMNS

# Made-up roads: (highway, other tags) per road, every road 2 km long.
ROADS = [
    ("cycleway", {"surface": "asphalt"}),
    ("cycleway", {"oneway:bicycle": "yes"}),
    ("path", {"bicycle": "designated", "surface": "gravel"}),
    ("footway", {"bicycle": "yes"}),
    ("residential", {"cyclestreet": "yes", "cycleway": "lane"}),
    ("primary", {"cycleway:both": "lane", "oneway": "yes"}),
    ("secondary", {"cycleway": "track", "surface": "asphalt"}),
    ("residential", {"cycleway": "opposite_lane", "oneway": "yes", "oneway:bicycle": "no"}),
    ("tertiary", {"cycleway:both": "no", "cycleway:left": "track", "cycleway:left:oneway": "no",
                  "cycleway:right": "share_busway"}),
    ("living_street", {"oneway": "yes"}),
    ("residential", {"oneway": "-1", "cycleway": "shared_lane"}),
    ("pedestrian", {"bicycle": "designated"}),
]


def _highways(spark, roads, area="A"):
    rows = []
    for i, (highway, tags) in enumerate(roads, start=1):
        values = {c: None for c in TAG_COLUMNS}
        values["highway"] = highway
        for k, v in tags.items():
            values[k.replace(":", "_")] = v
        rows.append((area, i, *[values[c] for c in TAG_COLUMNS], 2.0, None))
    return spark.createDataFrame(rows, HIGHWAYS)


EXPECTED = {
    1: [("track", True, 2.0)], 2: [("track", False, 1.0)], 3: [("shared_pedestrians", True, 2.0)],
    4: [("pedestrian", True, 2.0)], 5: [("street", True, 2.0)], 6: [("lane", False, 1.0)] * 2,
    7: [("track", False, 1.0)] * 2, 8: [("lane", False, 1.0)],
    9: [("track", True, 2.0), ("busway", False, 1.0)], 10: [], 11: [], 12: [],
}


def test_rule_table(spark):
    fac = FAC.extract_facilities(_highways(spark, ROADS)).collect()
    got = {i: [] for i in EXPECTED}
    for r in sorted(fac, key=lambda r: (r.way_id, r.seq)):
        got[r.way_id].append((r.infra_type, r.bidirectional, r.scaled_length_km))
    assert got == EXPECTED
    # Side facilities take the side's surface, never the road's.
    assert {r.surface for r in fac if r.way_id == 7} == {None}
    assert {r.surface for r in fac if r.way_id == 1} == {"asphalt"}
    assert len(fac) == 12


def test_golden_summary(spark):
    hw = _highways(spark, ROADS)
    fac = FAC.extract_facilities(hw)
    row = S.attach_breakdowns(A.road_stats(hw), A.facility_stats(fac)).first().asDict()
    assert row["main_km"] == 6 and row["local_km"] == 8
    assert (row["local_contra_km"], row["local_oneway_km"], row["local_twoway_km"]) == (2, 2, 4)
    assert row["ratio_contraflow"] == 0.5
    assert (row["track_km"], row["lane_km"], row["shared_pedestrians_km"], row["total_km"]) == (7, 3, 2, 12)
    assert (row["busway_km"], row["street_km"], row["extended_km"]) == (1, 2, 15)
    assert row["ratio_tracks_main"] == pytest.approx(7 / 6)
    assert row["ratio_infra_main"] == 2
    breakdown = {r.metric: r.km for r in A.summary_breakdown(fac).collect()}
    assert breakdown == {
        "type-track-bidirectional": 4, "type-track-unidirectional": 3, "type-lane-unidirectional": 3,
        "type-shared_pedestrians-bidirectional": 2, "type-pedestrian-bidirectional": 2,
        "type-street-bidirectional": 2, "type-busway-unidirectional": 1,
        "surface-track-asphalt": 2, "surface-track-unknown": 5, "surface-shared_pedestrians-gravel": 2,
    }
    # Law: type metrics add up to extended km plus pedestrian km.
    assert sum(v for k, v in breakdown.items() if k.startswith("type-")) == 15 + 2


def test_areas_without_facilities_or_main_roads(spark):
    only_street = _highways(spark, [ROADS[9]], "S")
    only_footway = _highways(spark, [ROADS[3]], "F")
    hw = only_street.unionByName(only_footway)
    fac = FAC.extract_facilities(hw)
    rows = {r.area_id: r.asDict() for r in S.attach_breakdowns(A.road_stats(hw), A.facility_stats(fac)).collect()}
    assert rows["S"]["track_km"] is None and rows["S"]["ratio_infra_main"] is None
    assert rows["F"]["total_km"] == 0 and rows["F"]["extended_km"] == 0
    assert rows["F"]["ratio_tracks_main"] is None and rows["F"]["ratio_infra_main"] is None


def test_summary_row_and_run_date(spark):
    hw = _highways(spark, ROADS)
    areas = spark.createDataFrame(
        [("A", "city", "Kavelmoa", "Nážikaţa", None, 12.5, 50.0, 0.0001, None)],
        "area_id string, area_kind string, country string, name string, downloaded timestamp, "
        "area_km2 double, lat double, lon double, geometry array<array<array<struct<x:double,y:double>>>>")
    row = S.area_summary(areas, hw, FAC.extract_facilities(hw), dt.datetime(2026, 12, 1, 10, 30, 59)).first()
    assert row.lat_lon == "50.0, 0.0001"
    assert row.run_date == "2026-12-01 10:30"
    assert row.city == "Nážikaţa"


def test_cycleway_values_match_exactly(spark):
    df = spark.createDataFrame([(v,) for v in ["track", "opposite_track", "lane", "Lane", " lane",
                                               "share_busway", "opposite_share_busway", "no", None]], "v string")
    from veloscope.functions.tags import cycleway_type
    got = [r.t for r in df.select(cycleway_type(F.col("v")).alias("t")).collect()]
    assert got == ["track", "track", "lane", None, None, "busway", "busway", None, None]


TAG_VALUES = {
    "highway": ["cycleway", "path", "footway", "residential", "living_street", "primary", "service", "Residential"],
    "bicycle": ["designated", "yes", "no"],
    "oneway": ["yes", "no", "-1", "Yes"],
    "oneway:bicycle": ["yes", "no"],
    "cyclestreet": ["yes"],
    "bicycle_road": ["yes", "no"],
    "cycleway": ["track", "lane", "opposite_lane", "share_busway", "no", "separate", " lane"],
    "cycleway:both": ["track", "lane", "no"],
    "cycleway:left": ["track", "opposite_track", "lane", "no"],
    "cycleway:right": ["lane", "share_busway", "shared_lane"],
    "cycleway:left:oneway": ["no", "yes"],
    "cycleway:both:oneway": ["no"],
}


def test_facility_laws_on_generated_roads(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    road = st.fixed_dictionaries({}, optional={k: st.sampled_from(v) for k, v in TAG_VALUES.items()})
    lengths = st.floats(min_value=0.001, max_value=5.0)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(road, lengths), min_size=1, max_size=60))
    def check(roads):
        rows = []
        for i, (tags, km) in enumerate(roads, start=1):
            values = {c: None for c in TAG_COLUMNS}
            for k, v in tags.items():
                values[k.replace(":", "_")] = v
            rows.append(("A", i, *[values[c] for c in TAG_COLUMNS], km, None))
        hw = spark.createDataFrame(rows, HIGHWAYS)
        fac = FAC.extract_facilities(hw).collect()
        per_road = {}
        for f in fac:
            per_road.setdefault(f.way_id, []).append(f)
            assert f.scaled_length_km <= f.length_km
        assert all(len(v) <= 2 for v in per_road.values())
        assert all(sorted(f.seq for f in v) == list(range(len(v))) for v in per_road.values())
        stats = A.road_stats(hw).first()
        assert stats.local_contra_km + stats.local_oneway_km + stats.local_twoway_km == pytest.approx(stats.local_km)
        assert 0 <= stats.ratio_contraflow <= 1

    check()
