"""Place catalog and gazetteer: resolving listed places to boundary polygons.

A catalog entry with a pinned id is looked up by id; any other entry by its folded name
among polygon results of the same country (or of unknown country), best rank first. Both
lookups are equi-joins against the gazetteer, whose size grows with the number of places,
not with the road data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_slug, fold_name, trim_space

POLYGON_TYPES = ("Polygon", "MultiPolygon")


def place_list_from_json(spark, path: str) -> DataFrame:
    """Place lists kept as JSON, as rows of (catalog, country, name, osm_id).

    Each file holds one object: catalog name to an object of country to a list whose entries
    are a place name, or a two-element list [name, pinned id].
    """
    text = spark.read.text(path, wholetext=True)
    parsed = F.from_json(F.col("value"), "map<string, map<string, array<string>>>")
    countries = text.select(F.explode(parsed).alias("catalog", "countries"))
    entries = (countries.select("catalog", F.explode("countries").alias("country", "entries"))
               .select("catalog", "country", F.explode("entries").alias("entry")))
    # A [name, id] pair arrives as its JSON text in the string-typed entry.
    pair = F.from_json(F.col("entry"), "array<string>")
    is_pair = F.trim(F.col("entry")).startswith("[")
    return entries.select(
        "catalog", "country",
        F.when(is_pair, F.get(pair, 0)).otherwise(F.col("entry")).alias("name"),
        F.when(is_pair, F.get(pair, 1)).alias("osm_id"))


def place_catalog(place_list: DataFrame, catalog: str = "eu", country: str | None = None) -> DataFrame:
    """One row per distinct (catalog, country, trimmed name) of the chosen catalog.

    osm_id is the smallest trimmed non-null pinned id among the entry's rows; lookup is 'id'
    when there is one, else 'name'. Exact repeats collapse.
    """
    rows = place_list.where(F.col("catalog") == catalog)
    if country is not None:
        rows = rows.where(F.col("country") == country)
    trimmed_id = trim_space("osm_id")
    return (rows.select("catalog", "country", trim_space("name").alias("name"),
                        F.when(trimmed_id != "", trimmed_id).alias("osm_id"))
            .groupBy("catalog", "country", "name")
            .agg(F.min("osm_id").alias("osm_id"))
            .select("catalog", "country", "name", "osm_id",
                    F.when(F.col("osm_id").isNotNull(), F.lit("id")).otherwise(F.lit("name")).alias("lookup")))


def _polygons(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.where(F.col("geom_type").isin(*POLYGON_TYPES))


def boundary_by_name(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Best polygon for each name-lookup entry: country, name, osm_id (NULL when nothing matches).

    Candidates share the folded name and have the entry's country or none; the lowest rank
    wins, ties broken by the smallest osm_id.
    """
    todo = entries.where(F.col("lookup") == "name").select("country", "name", fold_name("name").alias("key"))
    cands = _polygons(gazetteer).select(
        fold_name("name").alias("key"), F.col("country").alias("g_country"), "rank", "osm_id")
    matched = todo.join(cands, "key", "left").where(
        F.col("g_country").isNull() | (F.col("g_country") == F.col("country")) | F.col("osm_id").isNull())
    best = (matched.groupBy("country", "name")
            .agg(F.min(F.when(F.col("osm_id").isNotNull(), F.struct("rank", "osm_id"))).alias("b")))
    return (todo.select("country", "name").distinct()
            .join(best, ["country", "name"], "left")
            .select("country", "name", F.col("b.osm_id").alias("osm_id")))


def boundary_by_id(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Pinned-id entries: country, name (the catalog's), requested_id, osm_id (NULL unless a polygon)."""
    todo = entries.where(F.col("lookup") == "id").select("country", "name", F.col("osm_id").alias("requested_id"))
    polys = _polygons(gazetteer).select(F.col("osm_id").alias("requested_id"), F.col("osm_id"))
    return todo.join(polys, "requested_id", "left").select("country", "name", "requested_id", "osm_id")


def resolved_places(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every entry with the osm_id it resolves to (NULL if it fails): country, name, osm_id, lookup."""
    by_id = boundary_by_id(entries, gazetteer).select("country", "name", "osm_id", F.lit("id").alias("lookup"))
    by_name = boundary_by_name(entries, gazetteer).select("country", "name", "osm_id", F.lit("name").alias("lookup"))
    return by_id.unionByName(by_name)


def union_boundaries(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One city boundary per distinct resolved osm_id: area_id, country, name, lat, lon, geometry.

    When several entries resolve to the same polygon the smallest (country, name) labels it.
    Failed entries are omitted.
    """
    resolved = resolved_places(entries, gazetteer).where(F.col("osm_id").isNotNull())
    labels = (resolved.groupBy("osm_id")
              .agg(F.min(F.struct("country", "name")).alias("l"))
              .select("osm_id", "l.country", "l.name"))
    geo = gazetteer.select("osm_id", "lat", "lon", "geometry")
    return (labels.join(geo, "osm_id")
            .select(F.col("osm_id").alias("area_id"), "country", "name", "lat", "lon", "geometry"))


def geocode_failures(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Entries that resolve to no polygon: country, name, osm_id, reason.

    'id_not_found' (pinned id absent), 'id_not_polygon' (present but not a polygon),
    'name_not_found' (no polygon of that folded name in that country or of unknown country).
    """
    ids = entries.where(F.col("lookup") == "id").select("country", "name", "osm_id")
    known = gazetteer.select(F.col("osm_id"), F.col("geom_type"))
    id_fail = (ids.join(known, "osm_id", "left")
               .where(F.col("geom_type").isNull() | ~F.col("geom_type").isin(*POLYGON_TYPES))
               .select("country", "name", "osm_id",
                       F.when(F.col("geom_type").isNull(), F.lit("id_not_found"))
                       .otherwise(F.lit("id_not_polygon")).alias("reason")))
    name_fail = (boundary_by_name(entries, gazetteer).where(F.col("osm_id").isNull())
                 .select("country", "name", F.lit(None).cast("string").alias("osm_id"),
                         F.lit("name_not_found").alias("reason")))
    return id_fail.unionByName(name_fail)


def slug_collisions(entries: DataFrame) -> DataFrame:
    """(country_slug, name_slug) pairs shared by two or more distinct (country, name) entries."""
    places = entries.select("country", "name").distinct()
    return (places.groupBy(ascii_slug("country").alias("country_slug"), ascii_slug("name").alias("name_slug"))
            .agg(F.count(F.lit(1)).alias("n_places"), F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("n_places") >= 2))


# Reference SQL (DuckDB) over the raw tables as views; the folding of names is
# regexp-based there as here: trim, collapse white space, lower-case.
PLACE_CATALOG_SQL = """
SELECT catalog, country, trim(name) AS name, min(nullif(trim(osm_id), '')) AS osm_id,
       CASE WHEN min(nullif(trim(osm_id), '')) IS NULL THEN 'name' ELSE 'id' END AS lookup
FROM place_list WHERE catalog = 'eu'
GROUP BY catalog, country, trim(name)
"""

BOUNDARY_BY_ID_SQL = """
WITH e AS (SELECT country, trim(name) AS name, min(nullif(trim(osm_id), '')) AS requested_id
           FROM place_list WHERE catalog = 'eu' GROUP BY country, trim(name))
SELECT e.country, e.name, e.requested_id, g.osm_id
FROM e LEFT JOIN gazetteer g
  ON g.osm_id = e.requested_id AND g.geom_type IN ('Polygon', 'MultiPolygon')
WHERE e.requested_id IS NOT NULL
"""

BOUNDARY_BY_NAME_SQL = """
WITH e AS (SELECT country, trim(name) AS name, min(nullif(trim(osm_id), '')) AS requested_id
           FROM place_list WHERE catalog = 'eu' GROUP BY country, trim(name)),
n AS (SELECT * FROM e WHERE requested_id IS NULL),
c AS (SELECT n.country, n.name, g.osm_id, g.rank
      FROM n JOIN gazetteer g
        ON lower(regexp_replace(trim(g.name), '\\s+', ' ', 'g')) = lower(regexp_replace(n.name, '\\s+', ' ', 'g'))
       AND g.geom_type IN ('Polygon', 'MultiPolygon')
       AND (g.country IS NULL OR g.country = n.country))
SELECT n.country, n.name,
       (SELECT osm_id FROM c WHERE c.country = n.country AND c.name = n.name
        ORDER BY rank, osm_id LIMIT 1) AS osm_id
FROM n
"""

_RESOLVED_CTES = """
e AS (SELECT country, trim(name) AS name, min(nullif(trim(osm_id), '')) AS pinned
      FROM place_list WHERE catalog = 'eu' GROUP BY country, trim(name)),
poly AS (SELECT * FROM gazetteer WHERE geom_type IN ('Polygon', 'MultiPolygon')),
by_id AS (SELECT e.country, e.name, p.osm_id FROM e LEFT JOIN poly p ON p.osm_id = e.pinned
          WHERE e.pinned IS NOT NULL),
cand AS (SELECT e.country, e.name, p.osm_id, p.rank
         FROM e JOIN poly p
           ON lower(regexp_replace(trim(p.name), '\\s+', ' ', 'g')) = lower(regexp_replace(e.name, '\\s+', ' ', 'g'))
          AND (p.country IS NULL OR p.country = e.country)
         WHERE e.pinned IS NULL),
by_name AS (SELECT e.country, e.name, arg_min(c.osm_id, (c.rank, c.osm_id)) AS osm_id
            FROM e LEFT JOIN cand c ON c.country = e.country AND c.name = e.name
            WHERE e.pinned IS NULL GROUP BY e.country, e.name),
resolved AS (SELECT * FROM by_id UNION ALL SELECT * FROM by_name)
"""

UNION_BOUNDARIES_SQL = f"""WITH {_RESOLVED_CTES}
SELECT g.osm_id AS area_id, l.country, l.name, g.lat, g.lon, g.geometry
FROM (SELECT osm_id, arg_min(country, (country, name)) AS country, arg_min(name, (country, name)) AS name
      FROM resolved WHERE osm_id IS NOT NULL GROUP BY osm_id) l
JOIN gazetteer g USING (osm_id)
"""

GEOCODE_FAILURES_SQL = f"""WITH {_RESOLVED_CTES}
SELECT e.country, e.name, e.pinned AS osm_id,
       CASE WHEN e.pinned IS NULL THEN 'name_not_found'
            WHEN g.osm_id IS NULL THEN 'id_not_found'
            ELSE 'id_not_polygon' END AS reason
FROM e JOIN resolved r ON r.country = e.country AND r.name = e.name AND r.osm_id IS NULL
LEFT JOIN gazetteer g ON g.osm_id = e.pinned
"""
