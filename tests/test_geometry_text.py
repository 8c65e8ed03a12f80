"""Measures, interior points and text builders against known values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from veloscope.functions import geodesy as G
from veloscope.functions.text import ascii_slug, ascii_slug_py, fold_name, lat_lon_label
from veloscope.operators.spatial import representative_point

POINTS = "array<struct<x:double,y:double>>"


def _line_km(spark, pts):
    df = spark.createDataFrame([([pts],)], f"g array<{POINTS}>")
    return df.select(G.line_length_km(F.col("g")).alias("km")).first().km


@pytest.mark.parametrize("pts,km", [
    ([(0.0, 0.0), (1.0, 0.0)], 111.319491),
    ([(0.0, 0.0), (0.0, 1.0)], 110.574389),
    ([(0.0, 50.0), (0.0, 51.0)], 111.238681),
])
def test_geodesic_lengths(spark, pts, km):
    assert _line_km(spark, pts) == pytest.approx(km, abs=1e-6)


def test_short_and_long_forms(spark):
    # Expected values: Vincenty's inverse formula iterated to convergence, per segment.
    # One 0.1 degree segment takes the long form; the same path as 100 pieces the short one.
    one = _line_km(spark, [(4.0, 50.0), (4.1, 50.05)])
    many = _line_km(spark, [(4.0 + i * 0.001, 50.0 + i * 0.0005) for i in range(101)])
    assert one == pytest.approx(9.070805315107, abs=1e-9)
    assert many == pytest.approx(9.070806600785, abs=1e-9)


def test_repeated_vertices_add_nothing(spark):
    assert _line_km(spark, [(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)]) == pytest.approx(111.319491, abs=1e-6)


def test_length_takes_shared_terms_once(spark):
    """Expressions inside arrays are evaluated as often as they are written."""
    written = str(G.line_length_km(F.col("g"))).lower()
    assert written.count("sin(") + written.count("sqrt(") < 20


def _sq(x0, y0, x1, y1, reverse=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ring[::-1] if reverse else ring


@pytest.mark.parametrize("polys,km2", [
    ([[_sq(0, 0, 1, 1)]], 12308.463894),
    ([[_sq(0, 50, 1, 51, reverse=True)]], 7892.218858),
    ([[_sq(0, 0, 1, 1)], [_sq(0, 50, 1, 51)]], 12308.463894 + 7892.218858),
])
def test_equal_area(spark, polys, km2):
    df = spark.createDataFrame([([[[(float(x), float(y)) for x, y in r] for r in p] for p in polys],)],
                               f"g array<array<{POINTS}>>")
    assert df.select(G.polygons_area_km2(F.col("g")).alias("a")).first().a == pytest.approx(km2, abs=1e-5)


def test_hole_is_subtracted(spark):
    def area(polygons):
        df = spark.createDataFrame([(polygons,)], f"g array<array<{POINTS}>>")
        return df.select(G.polygons_area_km2(F.col("g")).alias("a")).first().a

    with_hole = area([[_sq(0.0, 0.0, 1.0, 1.0), _sq(0.25, 0.25, 0.75, 0.75)]])
    full = area([[_sq(0.0, 0.0, 1.0, 1.0)]])
    hole = area([[_sq(0.25, 0.25, 0.75, 0.75)]])
    assert with_hole == pytest.approx(full - hole, rel=1e-12)


def _inside(pt, rings):
    inside = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a[1] > pt[1]) != (b[1] > pt[1]):
                if a[0] + (pt[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) > pt[0]:
                    inside = not inside
    return inside


def test_interior_point_avoids_hole(spark):
    rings = [_sq(0.0, 0.0, 4.0, 4.0), _sq(1.0, 1.0, 3.0, 3.0)]
    df = spark.createDataFrame([([rings],)], f"g array<array<{POINTS}>>")
    p = df.select(representative_point(F.col("g")).alias("p")).first().p
    assert _inside((p.x, p.y), rings)
    assert (p.x, p.y) != (2.0, 2.0)


def test_interior_points_of_regions(spark, sf01):
    from veloscope.plans import jobs as J
    regions = {r.NUTS_ID: r.geometry for r in J.scan_boundaries(spark, sf01).collect()}
    for r in J.representative_point(spark, sf01).collect():
        polys = [[[(p.x, p.y) for p in ring] for ring in poly] for poly in regions[r.NUTS_ID]]
        assert any(_inside((r.lon, r.lat), poly) for poly in polys)


@pytest.mark.parametrize("text,slug", [
    ("Łódź", "Lodz"), ("Gießen", "Giessen"), ("Sankt Pölten", "Sankt_Polten"), ("A/B", "A_B"),
    ("Tromsø", "Troms"), ("Önßešeland", "Onsseseland"), ("Ţalo", "Talo"), ("Genøži", "Genzi"),
])
def test_ascii_slug(spark, text, slug):
    got = spark.createDataFrame([(text,)], "t string").select(ascii_slug(F.col("t")).alias("s")).first().s
    assert got == slug == ascii_slug_py(text)


def test_slug_agrees_with_python_on_catalog(spark, sf01):
    from veloscope.plans import jobs as J
    for r in J.ascii_slug_texts(spark, sf01).collect():
        assert r.slug == ascii_slug_py(r.text)


def test_fold_and_label(spark):
    df = spark.createDataFrame([("  HEMLINEVTE\t SSEGOR ", 50.0, 1e-4)], "n string, lat double, lon double")
    r = df.select(fold_name(F.col("n")).alias("f"), lat_lon_label(F.col("lat"), F.col("lon")).alias("l")).first()
    assert r.f == "hemlinevte ssegor"
    assert r.l == "50.0, 0.0001"


def _plain_repr(x: float) -> str:
    import numpy as np
    return np.format_float_positional(x, unique=True, trim="0")


def test_plain_decimal_is_shortest_round_trip(spark):
    import random
    from veloscope.functions.text import plain_decimal
    rng = random.Random(7)
    values = [50.0, -7.371266550955403, 0.0001, 1e-7, 0.30000000000000004, 123456.789, -0.5, 0.0, 180.0]
    values += [rng.uniform(-180, 180) for _ in range(300)] + [rng.uniform(-1e-3, 1e-3) for _ in range(100)]
    values += [round(rng.uniform(-90, 90), rng.randint(0, 9)) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(plain_decimal(F.col("v")).alias("s")).collect()]
    assert got == [_plain_repr(v) for v in values]
