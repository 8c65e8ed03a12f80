"""Networks compared: countries as wholes, cities with the land around them, and one time with another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FACILITY_TYPES, MAIN_ROADS, SCANNED_ROADS
from ..functions.boundaries import boundary_fault
from ..functions.geodesy import line_length_km
from ..operators import aggregates as A
from ..operators import facilities as FAC
from ..operators import spatial as S
from ..session import Scratch
from ..sources import osm
from . import network as N
from .summary import attach_breakdowns

#: Kilometres under which a stretch is taken for rounding at a border.
LEAST_KM = 1e-6
TOTAL_TYPES = FACILITY_TYPES[:3]


def country_totals(cities: DataFrame, roads: DataFrame, scratch: Scratch) -> DataFrame:
    """Road and facility statistics of all cities of a country together: country, n_areas, statistics.

    ``cities`` has area_id, country and geometry. What lies in several cities counts once. Countries
    without roads in their cities have no row.
    """
    sound = cities.where(boundary_fault(F.col("geometry")).isNull())
    highways = scratch.save(N.highway_network(S.territories(sound, F.col("country")), roads))
    stats = attach_breakdowns(A.road_stats(highways), A.facility_stats(FAC.extract_facilities(highways)))
    return (cities.groupBy("country").agg(F.count("*").alias("n_areas"))
            .join(stats.withColumnRenamed("area_id", "country"), "country"))


def urban_rural_split(regions: DataFrame, cities: DataFrame, roads: DataFrame, scratch: Scratch) -> DataFrame:
    """Main roads and cycling infrastructure of every region inside and outside of all ``cities``.

    Returns area_id and, for ``urban_`` and ``rural_``, main_km, infra_km and their ratio. Facilities run
    along a whole road, so a stretch has its share of them by length. Regions without roads have no row.
    """
    highways = scratch.save(N.highway_network(regions, roads).withColumn("stretch", F.monotonically_increasing_id()))
    sound = cities.where(boundary_fault(F.col("geometry")).isNull())
    urban = S.clip_roads(S.territories(sound, F.lit("urban")),
                         highways.select(F.col("stretch").alias("way_id"), "geometry"))
    urban_km = urban.select(F.col("way_id").alias("stretch"), line_length_km(F.col("geometry")).alias("urban_km"))
    infra = FAC.extract_facilities(highways).where(F.col("infra_type").isin(*TOTAL_TYPES))
    infra_km = infra.groupBy("area_id", "way_id").agg(F.sum("scaled_length_km").alias("infra_km"))
    split = (highways.select("area_id", "way_id", "highway", "length_km", "stretch")
             .join(urban_km, "stretch", "left").join(infra_km, ["area_id", "way_id"], "left")
             .withColumn("share", F.least(F.coalesce("urban_km", F.lit(0.0)) / F.col("length_km"), F.lit(1.0))))
    main = F.when(F.col("highway").isin(*MAIN_ROADS), F.col("length_km")).otherwise(0.0)
    infra = F.coalesce("infra_km", F.lit(0.0))
    sums = split.groupBy("area_id").agg(*[
        F.sum(km * share).alias(f"{place}_{what}_km")
        for place, share in (("urban", F.col("share")), ("rural", 1 - F.col("share")))
        for what, km in (("main", main), ("infra", infra))])

    def columns(place: str) -> list:
        main_km, infra_km = (F.when(F.col(f"{place}_{w}_km") >= LEAST_KM, F.col(f"{place}_{w}_km")).otherwise(0.0)
                             for w in ("main", "infra"))
        return [main_km.alias(f"{place}_main_km"), infra_km.alias(f"{place}_infra_km"),
                A.coverage_ratio(infra_km, main_km).alias(f"{place}_ratio")]

    return sums.select("area_id", *columns("urban"), *columns("rural"))


def _way_km(areas: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """(area_id, way_id, infra_type, km): scaled kilometres of the facilities of the given ways."""
    roads = Scratch(areas.sparkSession, "compared-roads").save(osm.keep_linestrings(osm.scan_highways(ways, nodes)))
    facilities = FAC.extract_facilities(N.highway_network(areas, roads))
    return facilities.groupBy("area_id", "way_id", "infra_type").agg(F.sum("scaled_length_km").alias("km"))


def network_changes(areas: DataFrame, before: DataFrame, after: DataFrame, changed: DataFrame, nodes: DataFrame,
                    scratch: Scratch) -> DataFrame:
    """Facility kilometres that changes of ways added to and removed from every area, by type.

    ``before`` and ``after`` are the current ways at both times and may differ in the ways of ``changed``
    (way_id) only; just those are clipped and measured a second time. Returns area_id, infra_type,
    km_before, km_after, km_added and km_removed. Gains and losses are those of single ways, so a lane
    that becomes a track counts as both.
    """
    ids = scratch.save(changed.select("way_id").distinct())
    then = scratch.save(_way_km(areas, before, nodes))
    now = _way_km(areas, scratch.save(after.join(ids, "way_id", "left_semi")), nodes)
    kept = then.join(ids, "way_id", "left_anti").withColumn("after", F.col("km"))
    key = ["area_id", "way_id", "infra_type"]
    touched = then.join(ids, "way_id", "left_semi").join(now.withColumnRenamed("km", "after"), key, "full").na.fill(0.0)
    gain = F.col("after") - F.col("km")
    return (kept.unionByName(touched).groupBy("area_id", "infra_type")
            .agg(F.sum("km").alias("km_before"), F.sum("after").alias("km_after"),
                 F.sum(F.greatest(gain, F.lit(0.0))).alias("km_added"),
                 F.sum(F.greatest(-gain, F.lit(0.0))).alias("km_removed")))


def standing_ways(osm_ways: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The ways that stood at the end of each year: way_id, tags, refs, from_year, to_year.

    A year's way is the highest version made before the year was over, in UTC; a deleted one is gone. A
    version that stood for several years is one row.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")))
    yearly = (osm_ways.where(year <= last_year)
              .groupBy("way_id", F.greatest(year, F.lit(first_year)).alias("from_year"))
              .agg(F.max_by(F.struct("version", "visible", "tags", "refs"), "version").alias("w"))
              .select("way_id", "from_year", "w.*"))
    by_year = Window.partitionBy("way_id").orderBy("from_year")
    earlier = F.max("version").over(by_year.rowsBetween(Window.unboundedPreceding, -1))
    newer = yearly.withColumn("earlier", earlier).where("earlier is null or version > earlier")
    until = F.coalesce(F.lead("from_year").over(by_year) - 1, F.lit(last_year))
    return (newer.withColumn("to_year", until).where("visible").select("way_id", "tags", "refs", "from_year", "to_year"))


def infrastructure_history(areas: DataFrame, osm_ways: DataFrame, nodes: DataFrame, scratch: Scratch,
                           first_year: int = 2009, last_year: int = 2026) -> DataFrame:
    """Facility kilometres of every area by year and type: area_id, year, infra_type, km.

    Areas and nodes are those of today. Each version of a way is clipped and measured once, for all the
    years in which it stood.
    """
    standing = standing_ways(osm_ways, first_year, last_year)
    states = scratch.save(standing.where(F.col("tags").getItem("highway").isin(*SCANNED_ROADS))
                          .withColumn("state", F.monotonically_increasing_id()))
    km = _way_km(areas, states.select(F.col("state").alias("way_id"), "tags", "refs"), nodes)
    years = states.select(F.col("state").alias("way_id"), "from_year", "to_year")
    spans = (km.join(years, "way_id").groupBy("area_id", "infra_type", "from_year", "to_year")
             .agg(F.sum("km").alias("km")))
    return (spans.withColumn("year", F.explode(F.sequence("from_year", "to_year")))
            .groupBy("area_id", "year", "infra_type").agg(F.sum("km").alias("km")))
