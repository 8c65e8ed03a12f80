"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables (``<root>/<name>.parquet``:
place_list, gazetteer, nuts_regions, osm_nodes, osm_ways, way_changes) and returns a DataFrame.
Jobs that store results write them under the session's storage root (see
:mod:`veloscope.session`), in a folder of their own, and return what they stored read back.

The run time stamped on outputs is the session setting ``veloscope.run_ts`` when present,
else the current minute.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SCANNED_ROADS
from ..functions import geodesy as G
from ..functions import text as T
from ..functions.text import ascii_slug
from ..operators import aggregates as A
from ..operators import connectivity as CON
from ..operators import facilities as FAC
from ..operators import spatial as SP
from ..schemas import AREAS, FACILITIES, SUMMARY_COLUMNS
from ..session import Scratch, materialize, new_run_dir, read_table, run_timestamp
from ..sources import layers as L
from ..sources import osm
from ..sources import places as P
from ..sources import regions as R
from . import comparisons as C
from . import export as X
from . import network as N
from . import run as RUN
from . import summary as S

# -- shared inputs ------------------------------------------------------------------------------


def _freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder: several consumers read it, and the long
    spatial lineage is cut so a lost executor does not replay it."""
    return materialize(df, "frozen")


def _current_ways(spark: SparkSession, root: str, reused: bool = True) -> DataFrame:
    """The current ways; materialised once when ``reused`` (line assembly reads them twice)."""
    ways = osm.current_ways(read_table(spark, root, "osm_ways"))
    return _freeze(ways) if reused else ways


def _node_states(spark: SparkSession, root: str) -> DataFrame:
    return osm.node_states(read_table(spark, root, "osm_nodes"))


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    ways = osm.current_ways(read_table(spark, root, "osm_ways"))
    scanned = ways.where(F.col("tags").getItem("highway").isin(*SCANNED_ROADS))
    return osm.scan_highways(_freeze(scanned), _node_states(spark, root))


def _roads(spark: SparkSession, root: str) -> DataFrame:
    # Materialised once: clipping, tag projection and every run stage read the roads.
    return _freeze(osm.keep_linestrings(_scanned(spark, root)))


def _catalog(spark: SparkSession, root: str, country: str | None = None) -> DataFrame:
    return P.place_catalog(read_table(spark, root, "place_list"), "eu", country)


def _regions(spark: SparkSession, root: str, codes=None) -> DataFrame:
    return R.scan_boundaries(spark, f"{root}/nuts_regions.parquet", codes)


def _city_areas(spark: SparkSession, root: str, run_ts: _dt.datetime, country: str | None = None) -> DataFrame:
    bounds = P.union_boundaries(_catalog(spark, root, country), read_table(spark, root, "gazetteer"))
    return _freeze(R.city_areas(bounds, run_ts).select(*R.AREA_COLUMNS))


def _nuts_areas(spark: SparkSession, root: str, codes=None) -> DataFrame:
    return R.nuts_areas(R.rename_nuts(_regions(spark, root, codes))).select(*R.AREA_COLUMNS)


def _areas(spark: SparkSession, root: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Every area measured: the catalog's cities and all statistical regions."""
    ts = run_ts or run_timestamp(spark)
    # Small (bounded by the catalog and the regions) and read by several branches of the
    # spatial join, so it is materialised once.
    return _freeze(_city_areas(spark, root, ts).unionByName(_nuts_areas(spark, root)))


def _highways(spark: SparkSession, root: str) -> DataFrame:
    """The clipped, measured roads. Not materialised, so that a job computes the columns it reads only."""
    return N.highway_network(_areas(spark, root), _roads(spark, root))


def _facilities(spark: SparkSession, root: str, with_geometry: bool = False) -> DataFrame:
    return FAC.extract_facilities(_highways(spark, root), with_geometry=with_geometry)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -- the OSM extract ----------------------------------------------------------------------------


def current_ways(spark: SparkSession, root: str) -> DataFrame:
    """One live row per way (latest version, deletions removed), stored as the current ways table."""
    return _stored(_current_ways(spark, root, reused=False), f"{new_run_dir(spark, 'current-ways')}/current_ways")


def current_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One live row per node with coordinates (latest version, deletions removed)."""
    return osm.current_nodes(read_table(spark, root, "osm_nodes"))


def assemble_ways(spark: SparkSession, root: str) -> DataFrame:
    """Current ways as ordered coordinate lines, with the count of refs lacking a live node."""
    return osm.assemble_ways(_current_ways(spark, root), _node_states(spark, root))


def scan_highways(spark: SparkSession, root: str) -> DataFrame:
    """Road features of the 18 scanned highway classes that have a line, any geometry type."""
    return _scanned(spark, root)


def keep_linestrings(spark: SparkSession, root: str) -> DataFrame:
    """Scanned roads whose geometry is a LineString (closed area features dropped)."""
    return _roads(spark, root)


def project_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 26 kept road tags of every LineString road as nullable string columns."""
    return osm.project_tags(_roads(spark, root))


def quarantine_bad_ways(spark: SparkSession, root: str) -> DataFrame:
    """Current ways that cannot form a line, with the first reason; stores them and the clean rest."""
    ways = _current_ways(spark, root)
    bad = osm.quarantine_bad_ways(ways, _node_states(spark, root))
    out = new_run_dir(spark, "quarantine")
    stored = _stored(bad, f"{out}/quarantined_ways")
    ways.join(stored.select("way_id"), "way_id", "left_anti").write.mode("overwrite").parquet(f"{out}/clean_ways")
    return stored


def apply_way_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current ways after upserting every change of the feed, merged into a stored table."""
    from ..streaming import changes as CH
    base = _current_ways(spark, root, reused=False)
    changes = read_table(spark, root, "way_changes")
    table = CH.WayTable(spark, f"{new_run_dir(spark, 'way-upserts')}/ways")
    table.initialize(base)
    table.merge(changes)
    return table.current()


def road_class(spark: SparkSession, root: str) -> DataFrame:
    """main / local / active class of every LineString road."""
    return FAC.road_classes(_roads(spark, root))


def oneway_status(spark: SparkSession, root: str) -> DataFrame:
    """twoway / oneway / contra direction status of every LineString road."""
    from ..functions.tags import oneway_status as status
    roads = osm.project_tags(_roads(spark, root))
    return roads.select("way_id", "oneway", "oneway_bicycle",
                        status(F.col("oneway"), F.col("oneway_bicycle")).alias("direction"))


def cycleway_type(spark: SparkSession, root: str) -> DataFrame:
    """Facility type of each present cycleway, cycleway:both, :left and :right tag of every road."""
    return FAC.cycleway_types(osm.project_tags(_roads(spark, root)))


def facility_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Direction, surface and smoothness of a potential facility, per road and side prefix."""
    return FAC.facility_attributes(osm.project_tags(_roads(spark, root)))


# -- facilities --------------------------------------------------------------------------------


def extract_facilities(spark: SparkSession, root: str) -> DataFrame:
    """0, 1 or 2 cycle facilities per clipped road and area, first matching tag rule wins."""
    return _facilities(spark, root)


def scaled_length(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's length weighted by direction: full if bidirectional, else half."""
    return _facilities(spark, root).select("area_id", "way_id", "seq", "bidirectional", "length_km",
                                           "scaled_length_km")


def cycle_network(spark: SparkSession, root: str) -> DataFrame:
    """The cycle network layer of every area, stored per country; returns the stored rows."""
    store = RUN.Store(spark, new_run_dir(spark, "cycle-network"))
    RUN.run_measurement(store, _areas(spark, root), _roads(spark, root), run_timestamp(spark),
                        stop_after="facilities")
    return store.layer("cycle_network").select(*FACILITIES.fieldNames())


# -- spatial -----------------------------------------------------------------------------------


def roads_in_areas(spark: SparkSession, root: str) -> DataFrame:
    """Every (area, road) pair whose line meets the area's polygon."""
    return SP.roads_in_areas(_areas(spark, root).select("area_id", "geometry"),
                             _roads(spark, root).select("way_id", "geometry"))


def clip_roads(spark: SparkSession, root: str) -> DataFrame:
    """Each road cut to its pieces inside each area it meets; point contacts dropped."""
    return SP.clip_roads(_areas(spark, root).select("area_id", "geometry"),
                         _roads(spark, root).select("way_id", "geometry"))


def road_length_km(spark: SparkSession, root: str) -> DataFrame:
    """WGS84 geodesic length in km of every clipped road."""
    clipped = clip_roads(spark, root)
    return clipped.select("area_id", "way_id", G.line_length_km(F.col("geometry")).alias("length_km"))


def area_km2(spark: SparkSession, root: str) -> DataFrame:
    """Equal-area surface in km² of every gazetteer polygon and statistical region."""
    return R.area_km2(read_table(spark, root, "gazetteer"), _regions(spark, root))


def representative_point(spark: SparkSession, root: str) -> DataFrame:
    """A label point strictly inside every statistical region."""
    return R.representative_points(_regions(spark, root))


# -- places and boundaries ---------------------------------------------------------------------


def place_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct places of the 'eu' catalog, with their lookup method (id or name)."""
    return _catalog(spark, root)


def boundary_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Best-ranked same-name polygon of every name-lookup place (NULL osm_id when none)."""
    return P.boundary_by_name(_catalog(spark, root), read_table(spark, root, "gazetteer"))


def boundary_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The pinned gazetteer polygon of every id-lookup place (NULL osm_id when not a polygon)."""
    return P.boundary_by_id(_catalog(spark, root), read_table(spark, root, "gazetteer"))


def union_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """One boundary per distinct resolved polygon of the catalog; failures omitted."""
    return P.union_boundaries(_catalog(spark, root), read_table(spark, root, "gazetteer"))


def boundary_layer(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The stored city boundary layer (with surface and download date), coordinates CSV and place statuses.

    ``folder`` names a store, whose areas keep their boundary and download date.
    """
    store = RUN.Store(spark, folder or new_run_dir(spark, "boundaries"))
    run_ts = run_timestamp(spark)
    result = RUN.run_measurement(store, _city_areas(spark, root, run_ts), None, run_ts, stop_after="boundary")
    layer = store.layer("boundaries").select(*AREAS.fieldNames())
    X.write_coordinates_csv(layer, store.path("coordinates_csv"))
    store.record("place_status", _place_statuses(spark, root, _catalog(spark, root), result))
    return layer


def scan_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Statistical regions read with the fixed schema (every code present)."""
    return _regions(spark, root)


def rename_nuts(spark: SparkSession, root: str) -> DataFrame:
    """Regions with country and name columns."""
    return R.rename_nuts(_regions(spark, root))


def nuts_areas(spark: SparkSession, root: str) -> DataFrame:
    """Statistical regions as areas with surface and an interior label point."""
    return _nuts_areas(spark, root)


def ascii_slug_texts(spark: SparkSession, root: str) -> DataFrame:
    """File-safe slug of every distinct country and place name and region name."""
    pl = read_table(spark, root, "place_list")
    texts = (pl.select(F.col("country").alias("text"))
             .unionByName(pl.select(F.col("name").alias("text")))
             .unionByName(read_table(spark, root, "nuts_regions").select(F.col("NAME_LATN").alias("text")))
             .distinct())
    return texts.select("text", ascii_slug(F.col("text")).alias("slug"))


def coordinates_csv(spark: SparkSession, root: str) -> DataFrame:
    """country, name, area, lat, lon of every city, also written as one CSV per country."""
    areas = _city_areas(spark, root, run_timestamp(spark))
    X.write_coordinates_csv(areas, f"{new_run_dir(spark, 'coordinates')}/coordinates_csv")
    return X.coordinates_rows(areas)


def slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog places whose country and name slugs collide."""
    return P.slug_collisions(_catalog(spark, root))


def geocode_failures(spark: SparkSession, root: str) -> DataFrame:
    """Catalog places that resolve to no boundary polygon, with the reason."""
    return P.geocode_failures(_catalog(spark, root), read_table(spark, root, "gazetteer"))


def lat_lon_label(spark: SparkSession, root: str) -> DataFrame:
    """'lat, lon' label of every city area."""
    areas = _city_areas(spark, root, run_timestamp(spark))
    return areas.select("area_id", T.lat_lon_label(F.col("lat"), F.col("lon")).alias("lat_lon"))


# -- per-area statistics -----------------------------------------------------------------------


def road_network_km(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled km of main and of local roads per area."""
    return A.road_stats(_highways(spark, root)).select("area_id", "main_km", "local_km")


def local_direction_km(spark: SparkSession, root: str) -> DataFrame:
    """Local-street km per area split into contraflow, one-way and two-way streets."""
    return A.road_stats(_highways(spark, root)).select("area_id", "local_contra_km", "local_oneway_km",
                                                       "local_twoway_km")


def contraflow_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of one-way local streets allowing contraflow cycling, per area."""
    return A.road_stats(_highways(spark, root)).select("area_id", "ratio_contraflow")


def facility_km(spark: SparkSession, root: str) -> DataFrame:
    """Scaled km of tracks, lanes, shared paths, busways and cycle streets per area."""
    return A.facility_stats(_facilities(spark, root)).select(
        "area_id", "track_km", "lane_km", "shared_pedestrians_km", "busway_km", "street_km")


def facility_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total and extended cycling infrastructure km per area."""
    return A.facility_stats(_facilities(spark, root)).select("area_id", "total_km", "extended_km")


def _attached(spark: SparkSession, root: str) -> DataFrame:
    hw = _freeze(_highways(spark, root).drop("geometry"))
    return S.attach_breakdowns(A.road_stats(hw), A.facility_stats(FAC.extract_facilities(hw)))


def coverage_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Track km and total infrastructure km per km of main road, per area with facilities."""
    return S.coverage_ratios(_attached(spark, root))


def type_direction_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Scaled facility km per area by type and direction (long form)."""
    return A.type_direction_breakdown(_facilities(spark, root))


def surface_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Scaled track and shared-path km per area by raw surface value (long form)."""
    return A.surface_breakdown(_facilities(spark, root))


def summary_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """All per-area breakdown metrics in one long table."""
    return A.summary_breakdown(_freeze(_facilities(spark, root)))


def smoothness_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Scaled facility km of every area by type and raw smoothness."""
    return A.smoothness_breakdown(_facilities(spark, root))


def attach_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Road and facility statistics side by side, one row per area with roads."""
    return _attached(spark, root)


def metric_label(spark: SparkSession, root: str) -> DataFrame:
    """Breakdown metric name of every (type, direction) of the facilities."""
    return FAC.metric_labels(_facilities(spark, root))


def approx_surface_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of the distinct (type, surface) values of tracks and shared paths per area."""
    return A.surface_cardinality(_facilities(spark, root))


def approx_area_road_km(spark: SparkSession, root: str) -> DataFrame:
    """Quick main and local road km per area: the cell join without stitching clipped pieces."""
    return N.approx_road_km(_areas(spark, root), _roads(spark, root))


# -- networks as wholes and in comparison --------------------------------------------------------


def _groups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The highways of all areas, the current ways, and the connected groups of cycling infrastructure."""
    ways = _freeze(osm.current_ways(read_table(spark, root, "osm_ways"))
                   .where(F.col("tags").getItem("highway").isin(*SCANNED_ROADS)))
    roads = _freeze(osm.keep_linestrings(osm.scan_highways(ways, _node_states(spark, root))))
    highways = _freeze(N.highway_network(_areas(spark, root), roads))
    cycle_roads = CON.cycle_roads(FAC.extract_facilities(highways))
    return highways, ways, CON.road_groups(cycle_roads, ways, Scratch(spark, "road-groups"))


def cycle_network_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """Number of connected groups of every area's cycling network, and the share of the largest."""
    return CON.connectivity(_groups(spark, root)[2])


def missing_links(spark: SparkSession, root: str) -> DataFrame:
    """Roads without cycling infrastructure that would join groups of their area's cycling network."""
    highways, ways, groups = _groups(spark, root)
    return CON.missing_links(highways, groups, ways)


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Roads and facilities of all cities of each country, overlapping cities counted once."""
    return C.country_totals(_city_areas(spark, root, run_timestamp(spark)), _roads(spark, root),
                            Scratch(spark, "country-totals"))


def urban_rural_split(spark: SparkSession, root: str) -> DataFrame:
    """Cycling infrastructure per km of main road, inside and outside the cities of each region."""
    return C.urban_rural_split(_freeze(_nuts_areas(spark, root)), _city_areas(spark, root, run_timestamp(spark)),
                               _roads(spark, root), Scratch(spark, "urban-rural"))


def network_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Facility kilometres that the change feed added to and removed from every area, by type."""
    from ..streaming.changes import apply_changes
    before = _current_ways(spark, root)
    changes = read_table(spark, root, "way_changes")
    return C.network_changes(_areas(spark, root), before, apply_changes(before, changes), changes,
                             _freeze(_node_states(spark, root)), Scratch(spark, "network-changes"))


def infrastructure_history(spark: SparkSession, root: str, first_year: int = 2009,
                           last_year: int = 2026) -> DataFrame:
    """Facility kilometres of every area at the end of each year, by type."""
    return C.infrastructure_history(_areas(spark, root), read_table(spark, root, "osm_ways"),
                                    _node_states(spark, root), Scratch(spark, "history"), first_year, last_year)


# -- summaries ---------------------------------------------------------------------------------


def area_summary(spark: SparkSession, root: str) -> DataFrame:
    """One indicator row per area with roads; per-area CSVs and the cycle layer are stored."""
    store = RUN.Store(spark, new_run_dir(spark, "summary"))
    return RUN.run_measurement(store, _areas(spark, root), _roads(spark, root), run_timestamp(spark)).summary


def highway_network(spark: SparkSession, root: str) -> DataFrame:
    """The clipped, measured highway layer of every area, stored per country with area statuses."""
    store = RUN.Store(spark, new_run_dir(spark, "highways"))
    RUN.run_measurement(store, _areas(spark, root), _roads(spark, root), run_timestamp(spark),
                        stop_after="highways")
    return store.layer("highways").drop("country_slug", "batch")


def _place_statuses(spark: SparkSession, root: str, catalog: DataFrame, result: RUN.RunResult) -> DataFrame:
    gazetteer = read_table(spark, root, "gazetteer")
    return RUN.place_statuses(P.resolved_places(catalog, gazetteer), P.geocode_failures(catalog, gazetteer),
                              result.statuses)


def _report(spark: SparkSession, root: str, areas: DataFrame, label: str, overall: bool,
            folder: str | None, catalog: DataFrame | None = None) -> DataFrame:
    """Measure ``areas`` in the store ``folder``; areas that it already holds are not done again.

    For the places of a ``catalog``, their coordinates, the outcome of every place and the counts of
    outcomes per country and stage are stored too.
    """
    store = RUN.Store(spark, folder or new_run_dir(spark, label))
    result = RUN.run_measurement(store, areas, _roads(spark, root), run_timestamp(spark))
    if catalog is not None:
        boundaries = store.layer("boundaries").join(areas.select("area_id"), "area_id", "left_semi")
        X.write_coordinates_csv(boundaries, store.path("coordinates_csv"))
        store.record("place_status", _place_statuses(spark, root, catalog, result))
        store.record("status_counts", RUN.status_counts(
            store.recorded("place_status"), result.statuses.where("stage = 'highways'")))
    X.write_sorted_csv(result.summary, result.breakdown, store.path("country_csv"))
    if overall:
        X.write_overall_csv(result.summary, result.breakdown, store.path("overall_csv"))
    return S.sort_summaries(result.summary.select(*SUMMARY_COLUMNS))


def first_country(spark: SparkSession, root: str) -> str | None:
    """The first 'eu' country of the catalog in code-point order (one small value to the driver)."""
    row = _catalog(spark, root).agg(F.min("country").alias("c")).first()
    return row["c"] if row else None


def country_report(spark: SparkSession, root: str, country: str | None = None,
                   folder: str | None = None) -> DataFrame:
    """The whole measurement for one catalog country (default: the first), sorted summary rows.

    ``folder`` names a store, so that a second run skips the areas which the first one finished.
    """
    country = country if country is not None else first_country(spark, root)
    areas = _city_areas(spark, root, run_timestamp(spark), country)
    return _report(spark, root, areas, "country", False, folder, _catalog(spark, root, country))


def all_countries_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The whole measurement for every catalog country, merged and sorted; resumes in ``folder``."""
    areas = _city_areas(spark, root, run_timestamp(spark))
    return _report(spark, root, areas, "all-countries", True, folder, _catalog(spark, root))


def nuts_report(spark: SparkSession, root: str, codes=None, folder: str | None = None) -> DataFrame:
    """The measurement for the regions of ``codes`` (all present by default); resumes in ``folder``."""
    return _report(spark, root, _nuts_areas(spark, root, codes), "nuts", False, folder)


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of a fresh run over the catalog: boundaries per place, networks per area."""
    run_ts = run_timestamp(spark)
    catalog = _catalog(spark, root)
    gaz = read_table(spark, root, "gazetteer")
    areas = R.city_areas(P.union_boundaries(catalog, gaz), run_ts).select(*R.AREA_COLUMNS)
    store = RUN.Store(spark, new_run_dir(spark, "status"))
    result = RUN.run_measurement(store, areas, _roads(spark, root), run_ts, stop_after="highways")
    return RUN.status_counts(_place_statuses(spark, root, catalog, result),
                             result.statuses.where("stage = 'highways'"))


def area_status_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the measurement of every area ended, and why where it failed; resumes in ``folder``."""
    store = RUN.Store(spark, folder or new_run_dir(spark, "area-status"))
    areas = _areas(spark, root)
    RUN.run_measurement(store, areas, _roads(spark, root), run_timestamp(spark))
    return RUN.area_statuses(store, areas)


def sort_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Position of every area in the merged summary order (country, city, area_id)."""
    rows = all_countries_report(spark, root)
    return S.summary_positions(rows)


def overall_summary(spark: SparkSession, root: str) -> DataFrame:
    """City and region summaries in one table marked by kind, sorted, written as one CSV."""
    run_ts = run_timestamp(spark)
    store = RUN.Store(spark, new_run_dir(spark, "overall"))
    result = RUN.run_measurement(store, _areas(spark, root, run_ts), _roads(spark, root), run_ts)
    X.write_overall_csv(result.summary, result.breakdown, store.path("overall_csv"))
    return S.sort_summaries(result.summary.select(*SUMMARY_COLUMNS))


def summary_csv(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows as CSV text with the published headers, floats at three decimals."""
    run_ts = run_timestamp(spark)
    store = RUN.Store(spark, new_run_dir(spark, "summary-csv"))
    result = RUN.run_measurement(store, _areas(spark, root, run_ts), _roads(spark, root), run_ts)
    X.write_sorted_csv(result.summary, result.breakdown, store.path("country_csv"))
    return X.summary_lines(result.summary, result.breakdown)


def summary_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per area: summary columns plus one column per breakdown metric present."""
    run_ts = run_timestamp(spark)
    store = RUN.Store(spark, new_run_dir(spark, "wide"))
    result = RUN.run_measurement(store, _areas(spark, root, run_ts), _roads(spark, root), run_ts)
    breakdown = result.breakdown
    metrics = X.metric_names(breakdown)
    return X.wide_summary(result.summary.select(*SUMMARY_COLUMNS), breakdown, metrics)


# -- storage -----------------------------------------------------------------------------------


def write_layer(spark: SparkSession, root: str) -> DataFrame:
    """Store the boundary, highway and cycle layers per country slug; rows written per layer and slug.

    The layers are also exported as GeoJSON lines.
    """
    run_ts = run_timestamp(spark)
    store = RUN.Store(spark, new_run_dir(spark, "layers"))
    RUN.run_measurement(store, _areas(spark, root, run_ts), _roads(spark, root), run_ts, stop_after="facilities")
    counts = None
    for name, geometry_type in (("boundaries", "MultiPolygon"), ("highways", "MultiLineString"),
                                ("cycle_network", "MultiLineString")):
        layer = store.layer(name).drop("batch")
        if name == "boundaries":
            # The boundary layer is that of the catalog's cities; regions come from their own file.
            layer = layer.where(F.col("area_kind") == "city")
        L.write_geojson_lines(layer, store.path(f"geojson/{name}"), geometry_type)
        c = L.layer_counts(layer, name)
        counts = c if counts is None else counts.unionByName(c)
    return counts


def split_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Regions written to one output per distinct CNTR_CODE; rows per value."""
    return L.split_by_attribute(read_table(spark, root, "nuts_regions"),
                                f"{new_run_dir(spark, 'split')}/regions", "CNTR_CODE")


def distinct_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CNTR_CODE values of the regions."""
    return L.distinct_attribute(read_table(spark, root, "nuts_regions"), "CNTR_CODE")


def late_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived more than a day after they were made, stored as a side table."""
    from ..streaming import changes as CH
    late = CH.late_changes(read_table(spark, root, "way_changes"))
    return _stored(late, f"{new_run_dir(spark, 'late-changes')}/late_changes")


def stream_way_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The current ways table kept up to date from the change feed read as a stream."""
    from ..streaming import changes as CH
    return CH.stream_way_upserts(spark, root, new_run_dir(spark, "stream-upserts"))


def stream_late_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the four arrival files once, by its first delivery within seven days."""
    from ..streaming.arrivals import take_arrivals
    return take_arrivals(spark, root, [f"way_arrivals_{part}.parquet" for part in "abcd"],
                         new_run_dir(spark, "stream-arrivals"))


def stream_affected_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas whose measurements the streamed changes can alter, with the number of changes."""
    from ..streaming import changes as CH
    return CH.stream_affected_areas(spark, root, _areas(spark, root), new_run_dir(spark, "stream-affected"))


def stream_area_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Area summaries refreshed as way changes stream in, recomputing only affected areas."""
    from ..streaming import changes as CH
    return CH.stream_area_summary_refresh(spark, root, _areas(spark, root), new_run_dir(spark, "stream-refresh"))
