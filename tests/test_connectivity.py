"""Groups of the cycling network and missing links against a search, on made-up roads."""

from __future__ import annotations

import random

import pytest

from veloscope.operators.connectivity import connectivity, cycle_roads, missing_links, road_groups
from veloscope.session import Scratch


def _components(refs):
    """Sets of ways that hang together by common nodes."""
    groups: list[tuple[set, set]] = []
    for way, nodes in refs.items():
        meet = [g for g in groups if g[1] & set(nodes)]
        groups = [g for g in groups if g not in meet]
        groups.append(({way}.union(*(w for w, _ in meet)), set(nodes).union(*(n for _, n in meet))))
    return groups


def _network():
    rng = random.Random(6)
    refs = {w: rng.sample(range(220), rng.randint(2, 4)) for w in range(90)}
    refs |= {100 + i: [1000 + i, 1001 + i] for i in range(70)}  # a long chain
    refs |= {200: [2000, 2001, 2000], 201: [2001], 202: [2002, 2002]}  # a loop, a common middle node, a lone road
    areas = {"a": {w: 1.0 + w / 7 for w in refs}, "b": {w: 0.5 + w for w in refs if w % 3}}
    built = {(a, w) for a in areas for w in areas[a] if w >= 100 and w != 135 or rng.random() < 0.4}
    return refs, areas, built


@pytest.fixture(scope="module")
def network(spark):
    refs, areas, built = _network()
    ways = spark.createDataFrame([(w, r[::-1] if w % 2 else r) for w, r in refs.items()], "way_id long, refs array<long>")
    highways = spark.createDataFrame([(a, w, "path", km) for a, found in areas.items() for w, km in found.items()],
                                     "area_id string, way_id long, highway string, length_km double")
    roads = highways.join(spark.createDataFrame(sorted(built), "area_id string, way_id long"), ["area_id", "way_id"])
    groups = road_groups(roads.drop("highway"), ways, Scratch(spark, "test"))
    expected = {a: [(w, n, sum(found[x] for x in w))
                    for w, n in _components({w: refs[w] for w in found if (a, w) in built})]
                for a, found in areas.items()}
    return highways, ways, groups, refs, areas, built, expected


def test_groups_match_a_search(network):
    *_, groups, _, _, _, expected = network
    found = {r.area_id: r for r in connectivity(groups).collect()}
    for area, sets in expected.items():
        total, largest = sum(km for *_, km in sets), max(km for *_, km in sets)
        row = found[area]
        assert row.n_groups == len(sets)
        assert (row.network_km, row.largest_km, row.largest_share) == pytest.approx((total, largest, largest / total))
    assert set(found) == set(expected)


def test_missing_links_match_a_search(network):
    highways, ways, groups, refs, areas, built, expected = network
    want = {}
    for area, found in areas.items():
        for way in found:
            touched = [km for _, nodes, km in expected[area] if nodes & set(refs[way])]
            if (area, way) not in built and len(touched) > 1:
                want[area, way] = (len(touched), pytest.approx(sum(touched) - max(touched)))
    rows = missing_links(highways, groups, ways).collect()
    assert {(r.area_id, r.way_id): (r.n_groups, r.gain_km) for r in rows} == want and len(rows) == len(want) > 5
    assert ("a", 135) in want  # the road that would close the chain


def test_pedestrian_ways_are_no_cycling_network(spark):
    rows = [("a", 1, "pedestrian", 1.0), ("a", 2, "lane", 2.0), ("a", 2, "lane", 2.0)]
    facilities = spark.createDataFrame(rows, "area_id string, way_id long, infra_type string, length_km double")
    assert [tuple(r) for r in cycle_roads(facilities).collect()] == [("a", 2, 2.0)]


def test_no_roads_have_no_groups(spark):
    roads = spark.createDataFrame([], "area_id string, way_id long, length_km double")
    ways = spark.createDataFrame([], "way_id long, refs array<long>")
    assert connectivity(road_groups(roads, ways, Scratch(spark, "test"))).collect() == []
