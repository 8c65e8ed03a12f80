"""Per-area statistics: one hash aggregation per input, keyed by area_id.

An empty sum is NULL in Spark and 0 in the measurement, so every conditional sum is
coalesced inside the aggregate; areas without rows get no row at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import FACILITY_TYPES, LOCAL_ROADS, MAIN_ROADS, SURFACE_STAT_TYPES
from ..functions.tags import oneway_status
from .facilities import type_metric


def _ksum(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0.0))


def road_stats(highways: DataFrame, main=MAIN_ROADS, local=LOCAL_ROADS) -> DataFrame:
    """area_id, main_km, local_km, local_contra_km, local_oneway_km, local_twoway_km, ratio_contraflow.

    Unscaled clipped lengths; active roads count in neither total. One pass over the highways.
    """
    h = F.col("highway")
    is_local = h.isin(*local)
    direction = oneway_status(F.col("oneway"), F.col("oneway_bicycle"))
    length = F.col("length_km")
    agg = highways.groupBy("area_id").agg(
        _ksum(h.isin(*main), length).alias("main_km"),
        _ksum(is_local, length).alias("local_km"),
        _ksum(is_local & (direction == "contra"), length).alias("local_contra_km"),
        _ksum(is_local & (direction == "oneway"), length).alias("local_oneway_km"),
        _ksum(is_local & (direction == "twoway"), length).alias("local_twoway_km"))
    return agg.withColumn("ratio_contraflow", contraflow_ratio(F.col("local_contra_km"), F.col("local_oneway_km")))


def contraflow_ratio(contra: Column, oneway: Column) -> Column:
    """contra / (contra + oneway) when contra > 0, else exactly 0."""
    return F.when(contra > 0, contra / (contra + oneway)).otherwise(F.lit(0.0))


def facility_stats(facilities: DataFrame) -> DataFrame:
    """area_id, track_km, lane_km, shared_pedestrians_km, busway_km, street_km, total_km, extended_km.

    Scaled lengths; every facility row counts (both sides); pedestrian rows count in none.
    """
    t = F.col("infra_type")
    s = F.col("scaled_length_km")
    agg = facilities.groupBy("area_id").agg(*[_ksum(t == kind, s).alias(f"{kind}_km") for kind in FACILITY_TYPES])
    return facility_totals(agg)


def facility_totals(stats: DataFrame) -> DataFrame:
    """Adds total_km = track + lane + shared_pedestrians and extended_km = total + busway + street."""
    total = F.col("track_km") + F.col("lane_km") + F.col("shared_pedestrians_km")
    return (stats.withColumn("total_km", total)
            .withColumn("extended_km", F.col("total_km") + F.col("busway_km") + F.col("street_km")))


def coverage_ratio(km: Column, main_km: Column) -> Column:
    """km / main_km, NULL when there are no main roads (never infinite or NaN)."""
    return F.when(main_km != 0, km / main_km)


def type_direction_breakdown(facilities: DataFrame) -> DataFrame:
    """area_id, metric 'type-<type>-<bidirectional|unidirectional>', km (scaled)."""
    return (facilities.groupBy("area_id", "infra_type", "bidirectional")
            .agg(F.sum("scaled_length_km").alias("km"))
            .select("area_id", type_metric(F.col("infra_type"), F.col("bidirectional")).alias("metric"), "km"))


def surface_breakdown(facilities: DataFrame, types=SURFACE_STAT_TYPES) -> DataFrame:
    """area_id, metric 'surface-<type>-<raw surface or unknown>', km (scaled); values are not cleaned."""
    surface = F.coalesce(F.col("surface"), F.lit("unknown"))
    return (facilities.where(F.col("infra_type").isin(*types))
            .groupBy("area_id", "infra_type", surface.alias("surface"))
            .agg(F.sum("scaled_length_km").alias("km"))
            .select("area_id", F.concat_ws("-", F.lit("surface"), "infra_type", "surface").alias("metric"), "km"))


def smoothness_breakdown(facilities: DataFrame) -> DataFrame:
    """area_id, metric 'smoothness-<type>-<raw smoothness or unknown>', km (scaled), for every type."""
    smoothness = F.coalesce(F.col("smoothness"), F.lit("unknown"))
    return (facilities.groupBy("area_id", "infra_type", smoothness.alias("smoothness"))
            .agg(F.sum("scaled_length_km").alias("km"))
            .select("area_id", F.concat_ws("-", F.lit("smoothness"), "infra_type", "smoothness").alias("metric"), "km"))


def summary_breakdown(facilities: DataFrame) -> DataFrame:
    """Long table of both breakdowns: area_id, metric, km."""
    return type_direction_breakdown(facilities).unionByName(surface_breakdown(facilities))


def surface_cardinality(facilities: DataFrame, types=SURFACE_STAT_TYPES, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct (infra_type, surface) values per area: area_id, n_surfaces.

    A DataSketches HLL sketch per area: exact while small (the sketch keeps a list of
    coupons), about 1.6% relative standard error beyond, and mergeable across partitions.
    """
    key = F.concat_ws("\u0000", F.col("infra_type"), F.coalesce(F.col("surface"), F.lit("unknown")))
    return (facilities.where(F.col("infra_type").isin(*types))
            .groupBy("area_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias("n_surfaces")))
