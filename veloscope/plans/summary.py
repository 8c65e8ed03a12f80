"""The per-area indicator row: metadata, road network, contraflow and cycling infrastructure."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RUN_DATE_FORMAT
from ..functions.text import lat_lon_label
from ..operators import aggregates as A
from ..schemas import SUMMARY_COLUMNS

ROAD_COLUMNS = ("main_km", "local_km", "local_contra_km", "local_oneway_km", "local_twoway_km", "ratio_contraflow")
FACILITY_COLUMNS = ("track_km", "lane_km", "shared_pedestrians_km", "total_km", "busway_km", "street_km",
                    "extended_km", "ratio_tracks_main", "ratio_infra_main")


def attach_breakdowns(road_rows: DataFrame, facility_rows: DataFrame) -> DataFrame:
    """Road statistics left-joined with facility statistics on area_id, one row per area with roads.

    Facility columns stay NULL for an area without facilities; with any facility, missing
    types are 0. Coverage ratios are NULL when the area has no main roads.
    """
    j = road_rows.join(facility_rows, "area_id", "left")
    has_fac = F.col("track_km").isNotNull()
    return j.select(
        "area_id", *ROAD_COLUMNS,
        "track_km", "lane_km", "shared_pedestrians_km", "total_km", "busway_km", "street_km", "extended_km",
        F.when(has_fac, A.coverage_ratio(F.col("track_km"), F.col("main_km"))).alias("ratio_tracks_main"),
        F.when(has_fac, A.coverage_ratio(F.col("total_km"), F.col("main_km"))).alias("ratio_infra_main"))


def coverage_ratios(attached: DataFrame) -> DataFrame:
    """area_id, ratio_tracks_main, ratio_infra_main for areas with facilities."""
    return (attached.where(F.col("track_km").isNotNull())
            .select("area_id", "ratio_tracks_main", "ratio_infra_main"))


def area_summary(areas: DataFrame, highways: DataFrame, facilities: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One indicator row per area with at least one highway row (see ``schemas.SUMMARY_COLUMNS``)."""
    stats = attach_breakdowns(A.road_stats(highways), A.facility_stats(facilities))
    meta = areas.select("area_id", "area_kind", "country", F.col("name").alias("city"),
                        lat_lon_label(F.col("lat"), F.col("lon")).alias("lat_lon"), "area_km2")
    run_date = F.date_format(F.lit(run_ts.isoformat(" ")).cast("timestamp"), RUN_DATE_FORMAT)
    return (stats.join(meta, "area_id")
            .select("area_id", "area_kind", "country", "city", "lat_lon", "area_km2",
                    run_date.alias("run_date"), *SUMMARY_COLUMNS[7:]))


def sort_summaries(summary: DataFrame) -> DataFrame:
    """Summary rows ordered by country, then city (code-point order), then area_id."""
    return summary.orderBy("country", "city", "area_id")


def summary_positions(summary: DataFrame) -> DataFrame:
    """area_id, country, city and the 1-based position in (country, city, area_id) order.

    A global row number needs one ordered pass; the input is one row per area, which the
    catalog bounds, so the single sorted partition stays small.
    """
    from pyspark.sql import Window
    w = Window.orderBy("country", "city", "area_id")
    return summary.select("area_id", "country", "city", F.row_number().over(w).cast("int").alias("position"))
