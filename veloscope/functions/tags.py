"""Tag rules as column expressions.

Tags are compared exactly (case-sensitive, untrimmed). A missing tag is NULL and never equals
'yes', so comparisons use null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LOCAL_ROADS, MAIN_ROADS, ACTIVE_ROADS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_(col: Column | str, value: str) -> Column:
    """Null-safe ``col == value``: a missing tag is false, never NULL."""
    return _c(col).eqNullSafe(F.lit(value))


def road_class(highway: Column | str, main=MAIN_ROADS, local=LOCAL_ROADS, active=ACTIVE_ROADS) -> Column:
    """'main', 'local' or 'active' for a scanned highway value, else NULL."""
    h = _c(highway)
    return (F.when(h.isin(*main), F.lit("main"))
            .when(h.isin(*local), F.lit("local"))
            .when(h.isin(*active), F.lit("active")))


def oneway_status(oneway: Column | str, oneway_bicycle: Column | str) -> Column:
    """'twoway' unless oneway is exactly 'yes'; then 'contra' if oneway:bicycle is 'no', else 'oneway'."""
    return (F.when(~is_(oneway, "yes"), F.lit("twoway"))
            .when(is_(oneway_bicycle, "no"), F.lit("contra"))
            .otherwise(F.lit("oneway")))


def cycleway_type(value: Column | str) -> Column:
    """track / lane / busway for the recognised cycleway values (and their opposite_ forms), else NULL."""
    v = _c(value)
    return (F.when(v.isin("track", "opposite_track"), F.lit("track"))
            .when(v.isin("lane", "opposite_lane"), F.lit("lane"))
            .when(v.isin("share_busway", "opposite_share_busway"), F.lit("busway")))


def standalone_bidirectional(oneway: Column | str, oneway_bicycle: Column | str) -> Column:
    """A standalone facility is two-way unless oneway or oneway:bicycle is exactly 'yes'."""
    return ~is_(oneway, "yes") & ~is_(oneway_bicycle, "yes")


def side_bidirectional(side_oneway: Column | str) -> Column:
    """A facility on a side of a road is one-way unless ``<prefix>oneway`` is exactly 'no'."""
    return is_(side_oneway, "no")
