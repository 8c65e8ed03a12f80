"""How the cycling infrastructure of an area hangs together: groups of roads joined by common nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .components import connected_components


def cycle_roads(facilities: DataFrame) -> DataFrame:
    """(area_id, way_id, length_km) of every road with cycling infrastructure, pedestrian ways aside."""
    return (facilities.where("infra_type <> 'pedestrian'")
            .groupBy("area_id", "way_id").agg(F.max("length_km").alias("length_km")))


def road_groups(roads: DataFrame, ways: DataFrame, scratch: Scratch) -> DataFrame:
    """The connected group of every road of an area: area_id, way_id, length_km, refs, road, group_id.

    ``roads`` has area_id, way_id and length_km, one row per road and area; ``ways`` has way_id and refs.
    Two roads of an area are linked if their refs share a node anywhere. Links lead from each road of a
    node to the first one there, so a node of many roads adds as many links, not as many pairs.
    """
    # Stored, so that the numbers of the roads stay the same however often they are read.
    numbered = scratch.save(roads.join(ways.select("way_id", "refs"), "way_id")
                            .withColumn("road", F.monotonically_increasing_id()))
    met = numbered.select("area_id", "road", F.explode(F.array_distinct("refs")).alias("node_id"))
    first = met.groupBy("area_id", "node_id").agg(F.min("road").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = met.join(first, ["area_id", "node_id"]).select(F.col("road").alias("a"), F.col("first").alias("b"))
    tied = connected_components(links, scratch).withColumnsRenamed({"node": "road", "component": "tied_to"})
    return scratch.save(numbered.join(tied, "road", "left").select(
        "area_id", "way_id", "length_km", "refs", "road", F.coalesce("tied_to", "road").alias("group_id")))


def group_lengths(groups: DataFrame) -> DataFrame:
    """(area_id, group_id, group_km) of every group."""
    return groups.groupBy("area_id", "group_id").agg(F.sum("length_km").alias("group_km"))


def connectivity(groups: DataFrame) -> DataFrame:
    """One row per area: n_groups, network_km, largest_km and largest_share of its cycling network."""
    return (group_lengths(groups).groupBy("area_id")
            .agg(F.count("*").alias("n_groups"), F.sum("group_km").alias("network_km"),
                 F.max("group_km").alias("largest_km"))
            .withColumn("largest_share", F.col("largest_km") / F.col("network_km")))


def missing_links(highways: DataFrame, groups: DataFrame, ways: DataFrame) -> DataFrame:
    """Roads without cycling infrastructure that touch two groups of their area or more.

    Returns area_id, way_id, highway, length_km, n_groups (groups touched) and gain_km: what joins the
    longest of them, were the road built. A node belongs to one group per area, so each road is
    compared with the groups at its own nodes only.
    """
    nodes = (groups.select("area_id", "group_id", F.explode("refs").alias("node_id")).distinct()
             .join(group_lengths(groups), ["area_id", "group_id"]))
    others = highways.join(groups.select("area_id", "way_id"), ["area_id", "way_id"], "left_anti")
    touched = (others.select("area_id", "way_id").join(ways.select("way_id", "refs"), "way_id")
               .select("area_id", "way_id", F.explode(F.array_distinct("refs")).alias("node_id"))
               .join(nodes, ["area_id", "node_id"]).select("area_id", "way_id", "group_id", "group_km").distinct())
    joined = (touched.groupBy("area_id", "way_id")
              .agg(F.count("*").alias("n_groups"), (F.sum("group_km") - F.max("group_km")).alias("gain_km"))
              .where("n_groups > 1"))
    return (others.select("area_id", "way_id", "highway", "length_km").join(joined, ["area_id", "way_id"])
            .select("area_id", "way_id", "highway", "length_km", "n_groups", "gain_km"))
