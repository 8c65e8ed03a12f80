"""Faults of area boundaries that make an area impossible to measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bad_point(p: Column) -> Column:
    inside = p["x"].between(-180, 180) & p["y"].between(-90, 90)
    return ~F.coalesce(inside, F.lit(False))


def _bad_ring(ring: Column) -> Column:
    closed = F.get(ring, F.lit(0)) == F.get(ring, F.size(ring) - 1)
    return ~F.coalesce((F.size(ring) >= 4) & closed, F.lit(False))


def boundary_fault(polygons: Column) -> Column:
    """The first fault of a (multi)polygon, or null for a sound one.

    'no_polygon': null or empty; 'no_ring': a polygon without rings; 'bad_coordinate': a vertex
    that is missing, not a number or off the globe; 'bad_ring': a ring that is missing, has fewer
    than four vertices or is not closed.
    """
    def any_ring(test) -> Column:
        return F.exists(polygons, lambda rings: F.exists(rings, test))

    return (
        F.when(F.coalesce(F.size(polygons), F.lit(0)) <= 0, "no_polygon")
        .when(F.exists(polygons, lambda rings: F.coalesce(F.size(rings), F.lit(0)) <= 0), "no_ring")
        .when(any_ring(lambda ring: F.coalesce(F.exists(ring, _bad_point), F.lit(False))), "bad_coordinate")
        .when(any_ring(_bad_ring), "bad_ring")
    )


def sound_boundary(polygons: Column) -> Column:
    """The (multi)polygon, or null if it has a fault."""
    return F.when(boundary_fault(polygons).isNull(), polygons)
