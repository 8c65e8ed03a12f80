"""Statistical regions (NUTS) as areas, and the measured boundary layers."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.boundaries import sound_boundary
from ..functions.geodesy import polygons_area_km2
from ..operators.spatial import representative_point
from ..schemas import NUTS
from . import places as P

log = logging.getLogger(__name__)

AREA_COLUMNS = ("area_id", "area_kind", "country", "name", "downloaded", "area_km2", "lat", "lon", "geometry")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def scan_boundaries(spark: SparkSession, path: str, codes=None) -> DataFrame:
    """Regions of the given CNTR_CODE values read with a fixed schema.

    A missing source yields zero rows and a logged notice, never an error; ``codes=None``
    reads every code. Geometries are already multipolygons (a single polygon is a
    one-element list).
    """
    if not _exists(spark, path):
        log.info("Boundary file %s not found.", path)
        return spark.createDataFrame([], NUTS)
    regions = spark.read.schema(NUTS).parquet(path)
    if codes is not None:
        _note_absent(regions, codes, path)
        regions = regions.where(F.col("CNTR_CODE").isin(*codes))
    return regions


def _note_absent(regions: DataFrame, codes, path: str) -> None:
    found = regions.where(F.col("CNTR_CODE").isin(*codes)).select("CNTR_CODE").distinct().collect()
    for code in sorted(set(codes) - {r["CNTR_CODE"] for r in found}):
        log.info("Boundary file %s has no regions of %s.", path, code)


_FEATURE = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("NUTS_ID", T.StringType()), T.StructField("CNTR_CODE", T.StringType()),
        T.StructField("NAME_LATN", T.StringType())])),
    # Coordinates are kept as JSON text here and parsed by geometry type below.
    T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                            T.StructField("coordinates", T.StringType())])),
])


def _points(rings):
    return F.transform(rings, lambda ring: F.transform(
        ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))))


def scan_boundaries_geojson(spark: SparkSession, path: str, codes=None) -> DataFrame:
    """Regions stored as GeoJSON lines (one Feature per line), read into the fixed schema.

    Polygon features become one-element multipolygons; a missing source yields zero rows.
    """
    if not _exists(spark, path):
        log.info("Boundary file %s not found.", path)
        return spark.createDataFrame([], NUTS)
    f = F.from_json(F.col("value"), _FEATURE)
    rows = spark.read.text(path).select(f.alias("f"))
    coords = F.col("f.geometry.coordinates")
    polygon = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    geometry = F.when(F.col("f.geometry.type") == "Polygon", F.array(_points(polygon))).otherwise(
        F.transform(multi, _points))
    out = rows.select(F.col("f.properties.NUTS_ID").alias("NUTS_ID"), F.col("f.properties.CNTR_CODE").alias("CNTR_CODE"),
                      F.col("f.properties.NAME_LATN").alias("NAME_LATN"), geometry.alias("geometry"))
    if codes is not None:
        out = out.where(F.col("CNTR_CODE").isin(*codes))
    return out


def rename_nuts(regions: DataFrame) -> DataFrame:
    """NUTS_ID, country (= CNTR_CODE), name (= NAME_LATN), geometry."""
    return regions.select("NUTS_ID", F.col("CNTR_CODE").alias("country"),
                          F.col("NAME_LATN").alias("name"), "geometry")


def nuts_areas(renamed: DataFrame) -> DataFrame:
    """Regions as areas: area_kind 'nuts', no download date, surface and an interior label point.

    A region with a faulty boundary has neither surface nor label point.
    """
    p = representative_point(F.col("sound"))
    return renamed.withColumn("sound", sound_boundary(F.col("geometry"))).select(
        F.col("NUTS_ID").alias("area_id"), F.lit("nuts").alias("area_kind"), "country", "name",
        F.lit(None).cast("timestamp").alias("downloaded"),
        polygons_area_km2(F.col("sound")).alias("area_km2"),
        p["y"].alias("lat"), p["x"].alias("lon"), "geometry")


def representative_points(regions: DataFrame) -> DataFrame:
    """NUTS_ID, lon, lat of a point strictly inside each region."""
    p = representative_point(F.col("geometry"))
    return regions.select("NUTS_ID", p["x"].alias("lon"), p["y"].alias("lat"))


def area_km2(gazetteer: DataFrame, regions: DataFrame) -> DataFrame:
    """source_id, area_km2 for every gazetteer polygon and every region."""
    g = (gazetteer.where(F.col("geom_type").isin(*P.POLYGON_TYPES))
         .select(F.col("osm_id").alias("source_id"), polygons_area_km2(F.col("geometry")).alias("area_km2")))
    r = regions.select(F.col("NUTS_ID").alias("source_id"), polygons_area_km2(F.col("geometry")).alias("area_km2"))
    return g.unionByName(r)


def city_areas(boundaries: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Resolved city boundaries as areas: download date is the run's day at 00:00.

    A city with a faulty boundary has no surface.
    """
    return boundaries.withColumn("sound", sound_boundary(F.col("geometry"))).select(
        "area_id", F.lit("city").alias("area_kind"), "country", "name",
        F.lit(run_ts.date().isoformat()).cast("timestamp").alias("downloaded"),
        polygons_area_km2(F.col("sound")).alias("area_km2"), "lat", "lon", "geometry")


# Reference SQL (DuckDB) over the regions table as a view.
SCAN_BOUNDARIES_SQL = "SELECT NUTS_ID, CNTR_CODE, NAME_LATN, geometry FROM nuts_regions"
RENAME_NUTS_SQL = "SELECT NUTS_ID, CNTR_CODE AS country, NAME_LATN AS name, geometry FROM nuts_regions"
