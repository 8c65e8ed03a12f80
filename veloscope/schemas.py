"""Spark types of geometries and of the stored layers."""

from __future__ import annotations

from pyspark.sql import types as T

from .config import KEPT_TAGS, column_name

# A point: x = longitude, y = latitude, WGS84 degrees.
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# A (multi)line: parts, then vertices.
LINES = T.ArrayType(T.ArrayType(POINT))
# A (multi)polygon: polygons, then rings (ring 0 is the shell), then vertices.
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

TAGS = T.MapType(T.StringType(), T.StringType())

TAG_COLUMNS = tuple(column_name(t) for t in KEPT_TAGS)

HIGHWAYS = T.StructType(
    [T.StructField("area_id", T.StringType()), T.StructField("way_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TAG_COLUMNS]
    + [T.StructField("length_km", T.DoubleType()), T.StructField("geometry", LINES)]
)

FACILITIES = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("way_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("infra_type", T.StringType()),
    T.StructField("bidirectional", T.BooleanType()),
    T.StructField("surface", T.StringType()),
    T.StructField("smoothness", T.StringType()),
    T.StructField("length_km", T.DoubleType()),
    T.StructField("scaled_length_km", T.DoubleType()),
    T.StructField("geometry", LINES),
])

AREAS = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("area_kind", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("downloaded", T.TimestampType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("geometry", POLYGONS),
])

NUTS = T.StructType([
    T.StructField("NUTS_ID", T.StringType()),
    T.StructField("CNTR_CODE", T.StringType()),
    T.StructField("NAME_LATN", T.StringType()),
    T.StructField("geometry", POLYGONS),
])

WAYS = T.StructType([
    T.StructField("way_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tags", TAGS),
    T.StructField("refs", T.ArrayType(T.LongType())),
])

SUMMARY_COLUMNS = (
    "area_id", "area_kind", "country", "city", "lat_lon", "area_km2", "run_date",
    "main_km", "local_km", "local_contra_km", "local_oneway_km", "local_twoway_km",
    "ratio_contraflow", "track_km", "lane_km", "shared_pedestrians_km", "total_km",
    "busway_km", "street_km", "extended_km", "ratio_tracks_main", "ratio_infra_main",
)

SUMMARY = T.StructType(
    [T.StructField(c, T.StringType()) for c in SUMMARY_COLUMNS[:5]]
    + [T.StructField("area_km2", T.DoubleType()), T.StructField("run_date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SUMMARY_COLUMNS[7:]]
)
