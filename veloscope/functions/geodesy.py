"""WGS84 measurements as Spark column expressions.

* Distances are ellipsoidal geodesics. Short segments (up to 0.01 degree in both directions,
  which is nearly every road segment) use the mid-latitude form ``hypot(M·Δφ, N·cos φm·Δλ)``,
  which differs there from the exact length by at most 4e-9 of it (at 85 degrees north, 2e-9 at
  50); longer ones use Vincenty's inverse formula, iterated a fixed number of times inside one
  ``aggregate``, which costs many times as much.
* Areas use the cylindrical equal-area projection on the authalic latitude
  (x = a·λ, y = a·q(φ)/2, Snyder 1987), and a shoelace sum per ring.

Everything is a JVM-side expression over array columns; no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_E = math.sqrt(WGS84_E2)

SHORT_SEGMENT_DEG = 0.01
VINCENTY_ITERATIONS = 6
_RAD = math.pi / 180.0


def _midlat_m(dlon: Column, dlat: Column, sine: Column, cosine: Column) -> Column:
    """The mid-latitude form, given the differences in degrees and the sine and cosine of the middle latitude."""
    w2 = F.lit(1.0) - F.lit(WGS84_E2) * sine * sine
    return F.lit(WGS84_A * _RAD) / F.sqrt(w2) * F.hypot(F.lit(1.0 - WGS84_E2) * dlat / w2, cosine * dlon)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.

    Expressions inside arrays are evaluated as often as they are written, so what is used again needs a name.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _vincenty_distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    f = WGS84_F
    u1 = F.atan(F.lit(1.0 - f) * F.tan(lat1 * F.lit(_RAD)))
    u2 = F.atan(F.lit(1.0 - f) * F.tan(lat2 * F.lit(_RAD)))

    def between(e: Column) -> Column:
        su1, cu1, su2, cu2, big_l = (e[c] for c in ("su1", "cu1", "su2", "cu2", "big_l"))

        def angles(lam: Column, body: Callable[[Column], Column]) -> Column:
            def sigma(v: Column) -> Column:
                return F.struct(
                    v["sl"].alias("sl"),
                    F.sqrt((cu2 * v["sl"]) ** 2 + (cu1 * su2 - su1 * cu2 * v["cl"]) ** 2).alias("sin_sigma"),
                    (su1 * su2 + cu1 * cu2 * v["cl"]).alias("cos_sigma"))

            def alpha(v: Column) -> Column:
                return F.struct(
                    v["sin_sigma"].alias("sin_sigma"), v["cos_sigma"].alias("cos_sigma"),
                    F.atan2(v["sin_sigma"], v["cos_sigma"]).alias("sigma"),
                    F.when(v["sin_sigma"] == 0, F.lit(0.0)).otherwise(cu1 * cu2 * v["sl"] / v["sin_sigma"])
                    .alias("sin_alpha"))

            def middle(v: Column) -> Column:
                cos2_alpha = F.lit(1.0) - v["sin_alpha"] * v["sin_alpha"]
                return F.struct(
                    *[v[c].alias(c) for c in ("sin_sigma", "cos_sigma", "sigma", "sin_alpha")],
                    cos2_alpha.alias("cos2_alpha"),
                    F.when(cos2_alpha == 0, F.lit(0.0))
                    .otherwise(v["cos_sigma"] - F.lit(2.0) * su1 * su2 / cos2_alpha).alias("cos_2sm"))

            start = F.struct(F.sin(lam).alias("sl"), F.cos(lam).alias("cl"))
            return _let(start, lambda v: _let(sigma(v), lambda v: _let(alpha(v), lambda v: _let(middle(v), body))))

        def step(lam: Column, _i: Column) -> Column:
            def longitude(v: Column) -> Column:
                c = F.lit(f / 16.0) * v["cos2_alpha"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * v["cos2_alpha"]))
                return big_l + (F.lit(1.0) - c) * F.lit(f) * v["sin_alpha"] * (
                    v["sigma"] + c * v["sin_sigma"] * (
                        v["cos_2sm"] + c * v["cos_sigma"] * (F.lit(-1.0) + F.lit(2.0) * v["cos_2sm"] * v["cos_2sm"])))

            return angles(lam, longitude)

        def length(v: Column) -> Column:
            u_sq = v["cos2_alpha"] * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
            a_coef = F.lit(1.0) + u_sq / 16384.0 * (
                F.lit(4096.0) + u_sq * (F.lit(-768.0) + u_sq * (F.lit(320.0) - F.lit(175.0) * u_sq)))
            b_coef = u_sq / 1024.0 * (F.lit(256.0) + u_sq * (F.lit(-128.0) + u_sq * (F.lit(74.0) - F.lit(47.0) * u_sq)))
            cos_2sm, sin_sigma = v["cos_2sm"], v["sin_sigma"]
            d_sigma = b_coef * sin_sigma * (cos_2sm + b_coef / 4.0 * (
                v["cos_sigma"] * (F.lit(-1.0) + F.lit(2.0) * cos_2sm * cos_2sm)
                - b_coef / 6.0 * cos_2sm * (F.lit(-3.0) + F.lit(4.0) * sin_sigma * sin_sigma)
                * (F.lit(-3.0) + F.lit(4.0) * cos_2sm * cos_2sm)))
            return F.when(sin_sigma == 0, F.lit(0.0)).otherwise(F.lit(WGS84_B) * a_coef * (v["sigma"] - d_sigma))

        return F.aggregate(F.sequence(F.lit(1), F.lit(VINCENTY_ITERATIONS)), big_l, step, lambda lam: angles(lam, length))

    return _let(F.struct(F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"), F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"),
                         ((lon2 - lon1) * F.lit(_RAD)).alias("big_l")), between)


def planar_distance_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Mid-latitude distance in km: the short-segment form, for quick estimates."""
    middle = (y1 + y2) * F.lit(_RAD / 2.0)
    return _midlat_m(x2 - x1, y2 - y1, F.sin(middle), F.cos(middle)) / F.lit(1000.0)


def path_length_km(points: Column) -> Column:
    """Length of one line part: the sum of the geodesic distances of consecutive vertices (x = lon, y = lat)."""
    def step(p: Column, q: Column) -> Column:
        middle = (p["y"] + q["y"]) * F.lit(_RAD / 2.0)
        return F.struct(p.alias("p"), q.alias("q"), (q["x"] - p["x"]).alias("dlon"), (q["y"] - p["y"]).alias("dlat"),
                        F.sin(middle).alias("sine"), F.cos(middle).alias("cosine"))

    def distance_m(s: Column) -> Column:
        short = (F.abs(s["dlon"]) <= SHORT_SEGMENT_DEG) & (F.abs(s["dlat"]) <= SHORT_SEGMENT_DEG)
        return (F.when(short, _midlat_m(s["dlon"], s["dlat"], s["sine"], s["cosine"]))
                .otherwise(_vincenty_distance_m(s["p"]["x"], s["p"]["y"], s["q"]["x"], s["q"]["y"])))

    n = F.greatest(F.size(points) - 1, F.lit(0))
    steps = F.zip_with(F.slice(points, 1, n), F.slice(points, 2, n), step)
    return F.aggregate(steps, F.lit(0.0), lambda acc, s: acc + distance_m(s) / F.lit(1000.0))


def line_length_km(lines: Column) -> Column:
    """Length in km of a (multi)line: parts summed."""
    return F.aggregate(lines, F.lit(0.0), lambda acc, part: acc + path_length_km(part))


def _authalic_y(lat: Column) -> Column:
    s = F.sin(lat * F.lit(_RAD))
    e = F.lit(WGS84_E)
    q = F.lit(1.0 - WGS84_E2) * (
        s / (F.lit(1.0) - F.lit(WGS84_E2) * s * s)
        - F.lit(1.0 / (2.0 * WGS84_E)) * F.log((F.lit(1.0) - e * s) / (F.lit(1.0) + e * s)))
    return F.lit(WGS84_A / 2.0) * q


def ring_area_m2(ring: Column) -> Column:
    """Unsigned area of one closed ring on the authalic cylindrical equal-area projection."""
    pts = F.transform(ring, lambda p: F.struct((p["x"] * F.lit(WGS84_A * _RAD)).alias("x"),
                                               _authalic_y(p["y"]).alias("y")))
    x0 = F.get(pts, 0)["x"]
    y0 = F.get(pts, 0)["y"]
    n = F.greatest(F.size(pts) - 1, F.lit(0))
    cross = F.zip_with(
        F.slice(pts, 1, n), F.slice(pts, 2, n),
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))
    return F.abs(F.aggregate(cross, F.lit(0.0), lambda acc, v: acc + v)) / F.lit(2.0)


def polygons_area_km2(polygons: Column) -> Column:
    """Area in km² of a (multi)polygon: each shell minus its holes, polygons added.

    A polygon without rings has no area, so the whole gets null.
    """
    def polygon_area(rings: Column) -> Column:
        holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
        return ring_area_m2(F.get(rings, 0)) - F.aggregate(holes, F.lit(0.0), lambda acc, r: acc + ring_area_m2(r))
    return F.aggregate(polygons, F.lit(0.0), lambda acc, rings: acc + polygon_area(rings)) / F.lit(1e6)
