"""Plain-Python planar clipping of lines by (multi)polygons, for checking the Spark plan.

Quadratic and single-threaded on purpose: every segment is tested against every edge.
"""

from __future__ import annotations

import math

A = 6378137.0
F_ = 1 / 298.257223563
E2 = F_ * (2 - F_)


def midlat_km(p, q) -> float:
    """Mid-latitude WGS84 distance, the short-segment form."""
    phi = math.radians((p[1] + q[1]) / 2)
    w = math.sqrt(1 - E2 * math.sin(phi) ** 2)
    m = A * (1 - E2) / w ** 3
    n = A / w
    return math.hypot(m * math.radians(q[1] - p[1]), n * math.cos(phi) * math.radians(q[0] - p[0])) / 1000


def _params(p, q, a, b):
    rx, ry = q[0] - p[0], q[1] - p[1]
    ex, ey = b[0] - a[0], b[1] - a[1]
    qx, qy = a[0] - p[0], a[1] - p[1]
    den = rx * ey - ry * ex
    if den != 0:
        t = (qx * ey - qy * ex) / den
        u = (qx * ry - qy * rx) / den
        return [t] if 0 <= t <= 1 and 0 <= u <= 1 else []
    if qx * ry - qy * rx != 0:
        return []
    rr = rx * rx + ry * ry
    ta = (qx * rx + qy * ry) / rr
    tb = ((b[0] - p[0]) * rx + (b[1] - p[1]) * ry) / rr
    lo, hi = max(0.0, min(ta, tb)), min(1.0, max(ta, tb))
    return [lo, hi] if lo <= hi else []


def _on_edge(m, a, b, eps=1e-11) -> bool:
    ex, ey = b[0] - a[0], b[1] - a[1]
    wx, wy = m[0] - a[0], m[1] - a[1]
    l2 = ex * ex + ey * ey
    cross = ex * wy - ey * wx
    dot = ex * wx + ey * wy
    return cross * cross <= eps * eps * l2 and 0 <= dot <= l2


def _inside_polygon(m, rings) -> bool:
    inside = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a[1] > m[1]) != (b[1] > m[1]):
                x = a[0] + (m[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                if x > m[0]:
                    inside = not inside
    return inside


def clip(line, polygons):
    """(meets, inside_km): whether the line meets the area, and the length of its inside part."""
    edges = [(a, b) for rings in polygons for ring in rings for a, b in zip(ring, ring[1:])]
    meets, km = False, 0.0
    for p, q in zip(line, line[1:]):
        if p == q:
            continue
        ts = {0.0, 1.0}
        for a, b in edges:
            hit = _params(p, q, a, b)
            if hit:
                meets = True
            ts.update(hit)
        ts = sorted(ts)
        for lo, hi in zip(ts, ts[1:]):
            if hi <= lo:
                continue
            tm = (lo + hi) / 2
            m = (p[0] + tm * (q[0] - p[0]), p[1] + tm * (q[1] - p[1]))
            if any(_on_edge(m, a, b) for a, b in edges) or any(_inside_polygon(m, rings) for rings in polygons):
                meets = True
                a_ = (p[0] + lo * (q[0] - p[0]), p[1] + lo * (q[1] - p[1]))
                b_ = (p[0] + hi * (q[0] - p[0]), p[1] + hi * (q[1] - p[1]))
                km += midlat_km(a_, b_)
    if not meets and line:
        # A line wholly inside without crossing is caught by the midpoint test; a single vertex
        # contact is an edge hit above.
        pass
    return meets, km
