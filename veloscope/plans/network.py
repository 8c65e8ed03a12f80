"""The clipped, measured highway network of every area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.boundaries import boundary_fault
from ..functions.geodesy import line_length_km
from ..operators import spatial as S
from ..schemas import TAG_COLUMNS
from ..sources import osm


def highway_network(areas: DataFrame, roads: DataFrame, settings: Settings = DEFAULT,
                    known_cells: DataFrame | None = None) -> DataFrame:
    """One row per (area, road) that keeps length after clipping.

    Columns: area_id, way_id, the 26 kept tag columns, length_km (WGS84) and geometry
    (the clipped pieces). A road meeting two areas appears in both. Areas with a faulty boundary
    are left out, and so are faulty rows of an area that comes in several (``territories``).
    ``known_cells`` holds the area cells of the sound areas where they are stored already.
    """
    sound = areas.where(boundary_fault(F.col("geometry")).isNull())
    shape = [c for c in ("area_id", "geometry", "first_poly") if c in areas.columns]
    pieces = S.road_pieces(sound.select(*shape), roads.select("way_id", "geometry"), settings.grid, known_cells)
    # A road that lies in several areas whole is measured once.
    lines = roads.select("way_id", "geometry", line_length_km(F.col("geometry")).alias("road_km"),
                         *osm.tag_columns(settings.vocabulary.kept_tags))
    length = F.when(F.col("pieces").isNull(), F.col("road_km")).otherwise(line_length_km(F.col("pieces")))
    return (pieces.join(lines, "way_id")
            .select("area_id", "way_id", *TAG_COLUMNS, length.alias("length_km"),
                    F.coalesce("pieces", "geometry").alias("geometry"))
            .where(F.col("length_km") > 0))


def approx_road_km(areas: DataFrame, roads: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Quick main and local road km per area: area_id, main_km, local_km.

    All lengths are taken with the mid-latitude formula. The result is within a few parts per million of
    the exact lengths.
    """
    from ..config import LOCAL_ROADS, MAIN_ROADS
    from ..functions.geodesy import planar_distance_km
    pieces = S.road_pieces(areas.select("area_id", "geometry"), roads, settings.grid)
    seg_km = planar_distance_km(*[F.col(c) for c in ("x1", "y1", "x2", "y2")])
    cut = pieces.where("pieces is not null").select("area_id", "way_id", F.col("pieces").alias("geometry"))
    crossing = S.road_segments(cut, ("area_id",)).groupBy("area_id", "way_id").agg(F.sum(seg_km).alias("km"))
    road_km = S.road_segments(roads).groupBy("way_id").agg(F.sum(seg_km).alias("km"))
    inside = pieces.where("pieces is null").join(road_km, "way_id").select("area_id", "way_id", "km")
    km = (crossing.unionByName(inside).join(roads.select("way_id", "highway"), "way_id")
          .groupBy("area_id").agg(
              F.sum(F.when(F.col("highway").isin(*MAIN_ROADS), F.col("km")).otherwise(0.0)).alias("main_km"),
              F.sum(F.when(F.col("highway").isin(*LOCAL_ROADS), F.col("km")).otherwise(0.0)).alias("local_km"),
              F.sum("km").alias("all_km")))
    return km.where(F.col("all_km") > 0).select("area_id", "main_km", "local_km")
