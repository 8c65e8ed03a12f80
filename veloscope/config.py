"""Vocabularies and tunables shared by every job.

The road classes, kept tags and surface-statistics types are the values the measurement is
defined by; they are held in one frozen object so a caller can pass a variant explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Road classes of the highway tag.
MAIN_ROADS = (
    "motorway", "trunk", "primary", "secondary", "tertiary",
    "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
)
LOCAL_ROADS = ("residential", "living_street")
ACTIVE_ROADS = ("cycleway", "footway", "path", "pedestrian", "track", "service")
SCANNED_ROADS = MAIN_ROADS + LOCAL_ROADS + ACTIVE_ROADS

# The road tags kept on the highway layer, in the order of the layer's columns.
KEPT_TAGS = (
    "highway", "bicycle", "oneway", "oneway:bicycle", "surface", "smoothness",
    "cyclestreet", "bicycle_road", "access", "vehicle",
    "cycleway", "cycleway:oneway", "cycleway:surface", "cycleway:smoothness",
    "cycleway:left", "cycleway:left:oneway", "cycleway:left:surface", "cycleway:left:smoothness",
    "cycleway:right", "cycleway:right:oneway", "cycleway:right:surface", "cycleway:right:smoothness",
    "cycleway:both", "cycleway:both:oneway", "cycleway:both:surface", "cycleway:both:smoothness",
)

# Facility types whose surface values are broken down.
SURFACE_STAT_TYPES = ("track", "shared_pedestrians")

# Facility types in the order of the summary's km columns.
FACILITY_TYPES = ("track", "lane", "shared_pedestrians", "busway", "street")

# Time format of the summary's Date column.
RUN_DATE_FORMAT = "yyyy-MM-dd HH:mm"


def column_name(tag: str) -> str:
    """Column name of a kept tag: ':' becomes '_'."""
    return tag.replace(":", "_")


@dataclass(frozen=True)
class Vocabulary:
    """Road classes and tag lists used by the measurement."""

    main: tuple[str, ...] = MAIN_ROADS
    local: tuple[str, ...] = LOCAL_ROADS
    active: tuple[str, ...] = ACTIVE_ROADS
    kept_tags: tuple[str, ...] = KEPT_TAGS
    surface_types: tuple[str, ...] = SURFACE_STAT_TYPES

    @property
    def scanned(self) -> tuple[str, ...]:
        return self.main + self.local + self.active


@dataclass(frozen=True)
class GridSpec:
    """Spatial grid used to pair roads with areas.

    ``cells_per_degree`` is a power of two so that cell borders are exact binary fractions:
    ``floor(x * cells_per_degree)`` is then computed without rounding error.
    """

    cells_per_degree: int = 64


@dataclass(frozen=True)
class Settings:
    vocabulary: Vocabulary = field(default_factory=Vocabulary)
    grid: GridSpec = field(default_factory=GridSpec)


DEFAULT = Settings()
