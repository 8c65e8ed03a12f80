"""The OSM extract: current node and way states, line assembly, road scan and validation.

Raw extracts hold every version of every element, with exact repeats and late rows. The
current state of an element is its highest version; a current state that is a deletion
removes the element. Reductions are single ``groupBy`` aggregations, so repeats collapse in
the map-side partial aggregate before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import KEPT_TAGS, SCANNED_ROADS, column_name

_WAY_FIELDS = ("version", "changeset", "ts", "tags", "refs")


def node_states(osm_nodes: DataFrame) -> DataFrame:
    """Latest version of every node, deleted ones included: node_id, version, changeset, ts, visible, lon, lat.

    Each column is a separate ``max_by`` over fixed-width values, which keeps the
    aggregation in Spark's hash aggregate (rows of equal node_id and version are copies).
    """
    v = F.col("version")
    return osm_nodes.groupBy("node_id").agg(
        F.max(v).alias("version"),
        F.max_by("changeset", v).alias("changeset"),
        F.max_by("ts", v).alias("ts"),
        F.max_by("visible", v).alias("visible"),
        F.max_by("lon", v).alias("lon"),
        F.max_by("lat", v).alias("lat"),
    )


def current_nodes(osm_nodes: DataFrame) -> DataFrame:
    """One row per live node: node_id, version, changeset, ts, lon, lat of its latest version."""
    return (node_states(osm_nodes)
            .where(F.col("visible"))
            .select("node_id", "version", "changeset", "ts", "lon", "lat"))


def current_ways(osm_ways: DataFrame) -> DataFrame:
    """One row per live way: its latest version's columns; a way whose latest version is a deletion is gone."""
    latest = osm_ways.groupBy("way_id").agg(
        F.max_by(F.struct("visible", *_WAY_FIELDS), "version").alias("w"))
    return (latest.where(F.col("w.visible"))
            .select("way_id", *[F.col(f"w.{c}").alias(c) for c in _WAY_FIELDS]))


def _closed_area(refs, tags):
    """A closed way (first ref = last, at least four refs) tagged as an area is a polygon feature."""
    closed = (F.size(refs) >= 4) & (F.element_at(refs, 1) == F.element_at(refs, -1))
    area_tagged = (tags.getItem("area").eqNullSafe("yes")
                   | F.array_contains(F.map_keys(tags), "building")
                   | F.array_contains(F.map_keys(tags), "landuse"))
    return closed & area_tagged


def assemble_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each way's node references, in order, to current node coordinates.

    ``ways`` has way_id, tags, refs (current ways); ``nodes`` has node_id, visible, lon, lat
    (see :func:`node_states`). Returns way_id, geom_type, tags, geometry (one part) and
    missing_refs, the number of refs without a live node. A way with a missing ref gets no
    geometry rather than a bridged one; under two refs there is no line either.
    """
    refs = ways.select("way_id", F.posexplode_outer("refs").alias("pos", "node_id"))
    points = nodes.select(
        "node_id",
        F.when(F.col("visible"), F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"))).alias("pt"))
    resolved = refs.join(points, "node_id", "left")
    lines = resolved.groupBy("way_id").agg(
        F.sum(F.when(F.col("node_id").isNotNull() & F.col("pt").isNull(), 1).otherwise(0))
        .cast("int").alias("missing_refs"),
        F.array_sort(F.collect_list(F.when(F.col("node_id").isNotNull(), F.struct("pos", "pt"))))
        .alias("pts"))
    out = ways.select("way_id", "tags", "refs").join(lines, "way_id", "left")
    n = F.size("refs")
    ok = (F.col("missing_refs") == 0) & (n >= 2)
    geom_type = (F.when(~ok, F.lit(None).cast("string"))
                 .when(_closed_area(F.col("refs"), F.col("tags")), F.lit("Polygon"))
                 .otherwise(F.lit("LineString")))
    geometry = F.when(ok, F.array(F.transform("pts", lambda s: s["pt"])))
    return out.select(
        "way_id", geom_type.alias("geom_type"), "tags", geometry.alias("geometry"),
        F.coalesce(F.col("missing_refs"), F.lit(0)).alias("missing_refs"))


def scan_highways(ways: DataFrame, nodes: DataFrame, classes=SCANNED_ROADS) -> DataFrame:
    """Road features of the scanned highway classes that have a line, any geometry type.

    The class filter runs on the current ways before assembly, so only roads reach the
    node join. Returns way_id, highway, geom_type, tags, geometry.
    """
    roads = ways.where(F.col("tags").getItem("highway").isin(*classes))
    return (assemble_ways(roads, nodes)
            .where(F.col("geometry").isNotNull())
            .select("way_id", F.col("tags").getItem("highway").alias("highway"),
                    "geom_type", "tags", "geometry"))


def keep_linestrings(features: DataFrame) -> DataFrame:
    """Only LineString features; closed area features are dropped before clipping."""
    return features.where(F.col("geom_type") == "LineString")


def tag_columns(kept=KEPT_TAGS) -> list[Column]:
    """One nullable string column per kept tag of ``tags`` (':' becomes '_'), values unchanged."""
    return [F.col("tags").getItem(t).alias(column_name(t)) for t in kept]


def project_tags(roads: DataFrame, kept=KEPT_TAGS) -> DataFrame:
    """way_id plus the columns of :func:`tag_columns`."""
    return roads.select("way_id", *tag_columns(kept))


def quarantine_bad_ways(ways: DataFrame, osm_nodes_states: DataFrame) -> DataFrame:
    """Current ways that cannot form a line, with the first reason that applies.

    Reasons in priority order: 'too_few_refs' (under two refs), 'missing_node' (a ref with no
    row at all in the node extract), 'deleted_node' (a ref whose latest node version is a
    deletion). bad_ref is the first such ref in refs order (NULL for too_few_refs).
    """
    refs = ways.select("way_id", F.size("refs").alias("n_refs"),
                       F.col("tags").getItem("highway").alias("highway"),
                       F.posexplode_outer("refs").alias("pos", "node_id"))
    states = osm_nodes_states.select("node_id", "visible")
    j = refs.join(states, "node_id", "left")
    missing = F.col("node_id").isNotNull() & F.col("visible").isNull()
    deleted = F.col("visible") == F.lit(False)
    per_way = j.groupBy("way_id").agg(
        F.first("n_refs").alias("n_refs"),
        F.first("highway").alias("highway"),
        F.min_by("node_id", F.when(missing, F.col("pos"))).alias("missing_ref"),
        F.min_by("node_id", F.when(deleted, F.col("pos"))).alias("deleted_ref"))
    reason = (F.when(F.col("n_refs") < 2, F.lit("too_few_refs"))
              .when(F.col("missing_ref").isNotNull(), F.lit("missing_node"))
              .when(F.col("deleted_ref").isNotNull(), F.lit("deleted_node")))
    bad_ref = (F.when(F.col("n_refs") < 2, F.lit(None).cast("bigint"))
               .when(F.col("missing_ref").isNotNull(), F.col("missing_ref"))
               .otherwise(F.col("deleted_ref")))
    return (per_way.select("way_id", reason.alias("reason"), bad_ref.alias("bad_ref"), "highway")
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB) for the current-state reductions, over the raw tables as views.
CURRENT_WAYS_SQL = """
SELECT way_id, version, changeset, ts, tags, refs
FROM (SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY version DESC) AS rn FROM osm_ways)
WHERE rn = 1 AND visible
"""

CURRENT_NODES_SQL = """
SELECT node_id, version, changeset, ts, lon, lat
FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY version DESC) AS rn FROM osm_nodes)
WHERE rn = 1 AND visible
"""

QUARANTINE_BAD_WAYS_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY version DESC) AS rn FROM osm_ways)
  WHERE rn = 1 AND visible),
n AS (
  SELECT node_id, visible FROM (
    SELECT node_id, visible, row_number() OVER (PARTITION BY node_id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1),
r AS (
  SELECT w.way_id, u.pos, u.ref, n.node_id IS NULL AS missing, coalesce(NOT n.visible, false) AS deleted
  FROM w, unnest(w.refs) WITH ORDINALITY AS u(ref, pos)
  LEFT JOIN n ON n.node_id = u.ref),
f AS (
  SELECT way_id,
         arg_min(ref, pos) FILTER (WHERE missing) AS missing_ref,
         arg_min(ref, pos) FILTER (WHERE deleted) AS deleted_ref
  FROM r GROUP BY way_id)
SELECT w.way_id,
       CASE WHEN len(w.refs) < 2 THEN 'too_few_refs'
            WHEN f.missing_ref IS NOT NULL THEN 'missing_node'
            ELSE 'deleted_node' END AS reason,
       CASE WHEN len(w.refs) < 2 THEN NULL
            WHEN f.missing_ref IS NOT NULL THEN f.missing_ref
            ELSE f.deleted_ref END AS bad_ref,
       w.tags['highway'] AS highway
FROM w LEFT JOIN f ON f.way_id = w.way_id
WHERE len(w.refs) < 2 OR f.missing_ref IS NOT NULL OR f.deleted_ref IS NOT NULL
"""

# Current ways (cw), latest node states (ns) and assembled lines (lines), shared by the
# statements below.
_LINES_CTES = """
cw AS (
  SELECT way_id, version, changeset, ts, tags, refs FROM (
    SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY version DESC) AS rn FROM osm_ways)
  WHERE rn = 1 AND visible),
ns AS (
  SELECT node_id, visible, lon, lat FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1),
pts AS (
  SELECT cw.way_id,
         count(*) FILTER (WHERE ns.visible IS NULL OR NOT ns.visible) AS missing,
         list(struct_pack(x := ns.lon, y := ns.lat) ORDER BY u.pos) AS line
  FROM cw, unnest(cw.refs) WITH ORDINALITY AS u(ref, pos)
  LEFT JOIN ns ON ns.node_id = u.ref
  GROUP BY cw.way_id),
lines AS (
  SELECT cw.way_id, cw.tags, cw.refs,
         coalesce(pts.missing, 0) AS missing_refs,
         coalesce(pts.missing, 0) = 0 AND len(cw.refs) >= 2 AS ok,
         pts.line
  FROM cw LEFT JOIN pts USING (way_id)),
assembled AS (
  SELECT way_id, tags,
         CASE WHEN NOT ok THEN NULL
              WHEN len(refs) >= 4 AND refs[1] = refs[-1]
                   AND (tags['area'] IS NOT DISTINCT FROM 'yes' OR map_contains(tags, 'building')
                        OR map_contains(tags, 'landuse')) THEN 'Polygon'
              ELSE 'LineString' END AS geom_type,
         CASE WHEN ok THEN [line] END AS geometry,
         CAST(missing_refs AS INTEGER) AS missing_refs
  FROM lines),
scanned AS (
  SELECT way_id, tags['highway'] AS highway, geom_type, tags, geometry FROM assembled
  WHERE geometry IS NOT NULL AND tags['highway'] IN (
    'motorway', 'trunk', 'primary', 'secondary', 'tertiary', 'motorway_link', 'trunk_link',
    'primary_link', 'secondary_link', 'tertiary_link', 'residential', 'living_street',
    'cycleway', 'footway', 'path', 'pedestrian', 'track', 'service')),
roads AS (SELECT * FROM scanned WHERE geom_type = 'LineString')
"""

ASSEMBLE_WAYS_SQL = f"WITH {_LINES_CTES} SELECT way_id, geom_type, tags, geometry, missing_refs FROM assembled"

SCAN_HIGHWAYS_SQL = f"WITH {_LINES_CTES} SELECT * FROM scanned"

KEEP_LINESTRINGS_SQL = f"WITH {_LINES_CTES} SELECT * FROM roads"

PROJECT_TAGS_SQL = f"""WITH {_LINES_CTES}
SELECT way_id, {", ".join(f"tags['{t}'] AS {column_name(t)}" for t in KEPT_TAGS)} FROM roads
"""

ROAD_CLASS_SQL = f"""WITH {_LINES_CTES}
SELECT way_id, highway,
       CASE WHEN highway IN ('motorway', 'trunk', 'primary', 'secondary', 'tertiary', 'motorway_link',
                             'trunk_link', 'primary_link', 'secondary_link', 'tertiary_link') THEN 'main'
            WHEN highway IN ('residential', 'living_street') THEN 'local'
            ELSE 'active' END AS road_class
FROM roads
"""

ONEWAY_STATUS_SQL = f"""WITH {_LINES_CTES}
SELECT way_id, tags['oneway'] AS oneway, tags['oneway:bicycle'] AS oneway_bicycle,
       CASE WHEN tags['oneway'] IS DISTINCT FROM 'yes' THEN 'twoway'
            WHEN tags['oneway:bicycle'] IS NOT DISTINCT FROM 'no' THEN 'contra'
            ELSE 'oneway' END AS direction
FROM roads
"""
