"""Cycle facilities derived from road tags: 0, 1 or 2 per road, first matching rule wins.

Rules, in order:

1. highway=cycleway: one track.
2. highway path or footway with bicycle=designated: one shared_pedestrians.
3. the same highways with bicycle=yes: one pedestrian.
4. cyclestreet=yes or bicycle_road=yes: one street.
5. a recognised cycleway:both value: two identical facilities (one per side), prefix cycleway:both:.
6. a recognised cycleway value: prefix cycleway:, one facility on a one-way road, else two.
7. otherwise cycleway:left and cycleway:right independently, one facility per recognised side.

Standalone facilities (rules 1–4) are two-way unless oneway or oneway:bicycle is 'yes', and
take the road's surface and smoothness. A facility on a side of a road is one-way unless
``<prefix>oneway`` is 'no', and takes ``<prefix>surface`` and ``<prefix>smoothness`` with no
fallback to the road's own tags. All rules are one ``CASE`` expression followed by a
``posexplode``: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import column_name
from ..functions.tags import (cycleway_type, is_, road_class, side_bidirectional,
                              standalone_bidirectional)

PREFIXES = ("", "cycleway:", "cycleway:both:", "cycleway:left:", "cycleway:right:")
CYCLEWAY_KEYS = ("cycleway", "cycleway:both", "cycleway:left", "cycleway:right")


def _col(tag: str) -> Column:
    return F.col(column_name(tag))


def attributes(prefix: str) -> Column:
    """struct(bidirectional, surface, smoothness) of a facility with the given side prefix."""
    if prefix == "":
        bidirectional = standalone_bidirectional(_col("oneway"), _col("oneway:bicycle"))
        return F.struct(bidirectional.alias("bidirectional"), _col("surface").alias("surface"),
                        _col("smoothness").alias("smoothness"))
    return F.struct(side_bidirectional(_col(prefix + "oneway")).alias("bidirectional"),
                    _col(prefix + "surface").alias("surface"),
                    _col(prefix + "smoothness").alias("smoothness"))


def _facility(infra: Column | str, prefix: str) -> Column:
    a = attributes(prefix)
    infra_col = F.lit(infra) if isinstance(infra, str) else infra
    return F.struct(infra_col.alias("infra_type"), a["bidirectional"].alias("bidirectional"),
                    a["surface"].alias("surface"), a["smoothness"].alias("smoothness"))


def facility_array(tags_present: bool = True) -> Column:
    """Array of facility structs for one road row carrying the kept tag columns."""
    highway = _col("highway")
    path_like = highway.isin("path", "footway")
    t_both = cycleway_type(_col("cycleway:both"))
    t_cw = cycleway_type(_col("cycleway"))
    t_left = cycleway_type(_col("cycleway:left"))
    t_right = cycleway_type(_col("cycleway:right"))
    empty = F.array().cast("array<struct<infra_type:string,bidirectional:boolean,surface:string,smoothness:string>>")
    both = _facility(t_both, "cycleway:both:")
    cw = _facility(t_cw, "cycleway:")
    sides = F.concat(
        F.when(t_left.isNotNull(), F.array(_facility(t_left, "cycleway:left:"))).otherwise(empty),
        F.when(t_right.isNotNull(), F.array(_facility(t_right, "cycleway:right:"))).otherwise(empty))
    return (F.when(is_(highway, "cycleway"), F.array(_facility("track", "")))
            .when(path_like & is_(_col("bicycle"), "designated"), F.array(_facility("shared_pedestrians", "")))
            .when(path_like & is_(_col("bicycle"), "yes"), F.array(_facility("pedestrian", "")))
            .when(is_(_col("cyclestreet"), "yes") | is_(_col("bicycle_road"), "yes"),
                  F.array(_facility("street", "")))
            .when(t_both.isNotNull(), F.array(both, both))
            .when(t_cw.isNotNull(),
                  F.when(is_(_col("oneway"), "yes"), F.array(cw)).otherwise(F.array(cw, cw)))
            .otherwise(sides))


def scaled_length(length_km: Column, bidirectional: Column) -> Column:
    """Full length for two-way infrastructure, half for one-way."""
    return F.when(bidirectional, length_km).otherwise(length_km / 2)


def extract_facilities(highways: DataFrame, with_geometry: bool = False) -> DataFrame:
    """Facilities of every (area, road): area_id, way_id, seq, infra_type, bidirectional, surface,
    smoothness, length_km, scaled_length_km (and geometry when asked).

    Duplicate rows (both sides, rules 5 and 6) are meaningful and numbered by seq.
    """
    keep = ["area_id", "way_id", "length_km"] + (["geometry"] if with_geometry else [])
    rows = highways.select(*keep, F.posexplode(facility_array()).alias("seq", "f"))
    out = [
        "area_id", "way_id", F.col("seq").cast("int").alias("seq"),
        F.col("f.infra_type").alias("infra_type"), F.col("f.bidirectional").alias("bidirectional"),
        F.col("f.surface").alias("surface"), F.col("f.smoothness").alias("smoothness"), "length_km",
        scaled_length(F.col("length_km"), F.col("f.bidirectional")).alias("scaled_length_km"),
    ]
    if with_geometry:
        out.append("geometry")
    return rows.select(*out)


def facility_attributes(roads: DataFrame) -> DataFrame:
    """Five rows per road, one per prefix: way_id, prefix, bidirectional, surface, smoothness."""
    per_prefix = F.array(*[F.struct(F.lit(p).alias("prefix"), attributes(p).alias("a")) for p in PREFIXES])
    return (roads.select("way_id", F.explode(per_prefix).alias("r"))
            .select("way_id", F.col("r.prefix").alias("prefix"), F.col("r.a.bidirectional").alias("bidirectional"),
                    F.col("r.a.surface").alias("surface"), F.col("r.a.smoothness").alias("smoothness")))


def cycleway_types(roads: DataFrame) -> DataFrame:
    """One row per road and present cycleway key: way_id, tag_key, tag_value, infra_type."""
    entries = F.array(*[F.struct(F.lit(k).alias("tag_key"), _col(k).alias("tag_value")) for k in CYCLEWAY_KEYS])
    return (roads.select("way_id", F.explode(entries).alias("e"))
            .where(F.col("e.tag_value").isNotNull())
            .select("way_id", F.col("e.tag_key").alias("tag_key"), F.col("e.tag_value").alias("tag_value"),
                    cycleway_type(F.col("e.tag_value")).alias("infra_type")))


def road_classes(roads: DataFrame) -> DataFrame:
    """way_id, highway, road_class ('main', 'local' or 'active')."""
    return roads.select("way_id", "highway", road_class(F.col("highway")).alias("road_class"))


def metric_labels(facilities: DataFrame) -> DataFrame:
    """Distinct (infra_type, bidirectional) with their breakdown metric name."""
    return (facilities.select("infra_type", "bidirectional").distinct()
            .select("infra_type", "bidirectional", type_metric(F.col("infra_type"), F.col("bidirectional")).alias("metric")))


def type_metric(infra_type: Column, bidirectional: Column) -> Column:
    """'type-<infra_type>-bidirectional' or '-unidirectional'."""
    return F.concat_ws("-", F.lit("type"), infra_type,
                       F.when(bidirectional, F.lit("bidirectional")).otherwise(F.lit("unidirectional")))


# Reference SQL (DuckDB) of the per-road tag jobs, over the LineString roads of the extract.
def _roads_sql(select: str) -> str:
    from ..sources.osm import _LINES_CTES
    return f"WITH {_LINES_CTES} {select}"


CYCLEWAY_TYPE_SQL = _roads_sql("""
SELECT way_id, k AS tag_key, tags[k] AS tag_value,
       CASE WHEN tags[k] IN ('track', 'opposite_track') THEN 'track'
            WHEN tags[k] IN ('lane', 'opposite_lane') THEN 'lane'
            WHEN tags[k] IN ('share_busway', 'opposite_share_busway') THEN 'busway' END AS infra_type
FROM roads, unnest(['cycleway', 'cycleway:both', 'cycleway:left', 'cycleway:right']) AS u(k)
WHERE tags[k] IS NOT NULL
""")

FACILITY_ATTRIBUTES_SQL = _roads_sql("""
SELECT way_id, p AS prefix,
       CASE WHEN p = '' THEN tags['oneway'] IS DISTINCT FROM 'yes' AND tags['oneway:bicycle'] IS DISTINCT FROM 'yes'
            ELSE tags[p || 'oneway'] IS NOT DISTINCT FROM 'no' END AS bidirectional,
       tags[p || 'surface'] AS surface, tags[p || 'smoothness'] AS smoothness
FROM roads, unnest(['', 'cycleway:', 'cycleway:both:', 'cycleway:left:', 'cycleway:right:']) AS u(p)
""")
