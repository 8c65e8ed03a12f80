"""Spatial join and clipping of roads against area polygons, planar in lon/lat.

Plan, all DataFrame operations:

1. **Area cells** (small: bounded by the areas, not by the roads). The plane is cut into square
   cells of ``1 / cells_per_degree`` degrees. Every polygon edge is listed in the cells it
   passes through; these are the *boundary* cells. A sweep along the centre line of every
   cell row gives the sorted x of the edge crossings, so the inside/outside status of every
   cell centre is a parity count; cells without edges whose centre is inside are *interior*
   cells, of which complete squares are put together. Cells fully outside are never materialised.
2. **Roads** are listed with the cells they pass through and equi-joined with the area cells on
   the cell; only ids and cells take part, no lines. The join is broadcast only when the area-cell
   table is measured to be small; otherwise it is a shuffle join on the cell key (adaptive
   execution splits skewed cells). A road all of whose cells are interior cells of an area lies
   inside it whole, and is not looked at any further.
3. **Per (area, road)** of the other roads, with the cells on the road: a road that is off all edges
   is placed by its first point. The rest is cut: each segment is clipped to the cell rectangle
   (Liang–Barsky), cut at its intersections with the cell's edges, and each sub-interval is
   classified by its midpoint: on an edge counts as inside (the area is closed); otherwise
   the status of the cell centre is flipped by the number of edges crossing the path from the
   centre to the midpoint (half-open rule, so passing through a vertex is counted right).
   Contiguous inside intervals are merged into pieces with the road vertices in between.

Steps 2 and 3 compare coordinates in arrays, a batch of joined rows at a time (see :mod:`.cutting`).

No pair of roads and areas is ever formed outside a shared cell, so there is no Cartesian
product, and the per-row work is proportional to the edges in one cell rather than to the
whole polygon.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from ..config import DEFAULT, GridSpec
from ..session import materialize
from . import cutting

# Area-cell tables up to this many estimated bytes are broadcast to the road segments.
BROADCAST_CELLS_BYTES = 64 * 1024 * 1024
# Sizes of the cells that fill the inside of areas: their sides are 2 ** level grid cells.
LEVELS = (0, 2, 4)


def _ascending(start: Column, stop: Column) -> Column:
    """``sequence(start, stop)``, or an empty array when stop < start (sequence would count down)."""
    return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<bigint>"))


def _cells_of_segment(x1: Column, y1: Column, x2: Column, y2: Column, k: int) -> Column:
    """Array of struct(cx, cy): the cells the segment (x1,y1)-(x2,y2) passes through."""
    kk = F.lit(float(k))
    minx, maxx = F.least(x1, x2), F.greatest(x1, x2)
    c0 = F.floor(minx * kk)
    c1 = F.floor(maxx * kk)
    vertical = x1 == x2

    def y_at(x: Column) -> Column:
        return y1 + (x - x1) * (y2 - y1) / F.when(vertical, F.lit(1.0)).otherwise(x2 - x1)

    def rows_of_column(c: Column) -> Column:
        xa = F.greatest(minx, c / kk)
        xb = F.least(maxx, (c + 1) / kk)
        ya = F.when(vertical, F.least(y1, y2)).otherwise(y_at(xa))
        yb = F.when(vertical, F.greatest(y1, y2)).otherwise(y_at(xb))
        r0 = F.floor((F.least(ya, yb) - F.lit(cutting.PAD)) * kk)
        r1 = F.floor((F.greatest(ya, yb) + F.lit(cutting.PAD)) * kk)
        return F.transform(F.sequence(r0, r1), lambda r: F.struct(c.alias("cx"), r.alias("cy")))

    # Most segments are short and lie in one cell, which needs no lists of columns and rows.
    low = F.floor((F.least(y1, y2) - F.lit(cutting.PAD)) * kk)
    high = F.floor((F.greatest(y1, y2) + F.lit(cutting.PAD)) * kk)
    return (F.when((c0 == c1) & (low == high), F.array(F.struct(c0.alias("cx"), low.alias("cy"))))
            .otherwise(F.flatten(F.transform(F.sequence(c0, c1), rows_of_column))))


def polygon_edges(areas: DataFrame) -> DataFrame:
    """One row per non-degenerate polygon edge: area_id, poly (its polygon's place), ax, ay, bx, by.

    An area may come in several rows, when ``first_poly`` numbers the first polygon of each (see
    :func:`territories`).
    """
    first = F.col("first_poly") if "first_poly" in areas.columns else F.lit(0)
    rings = (areas.select("area_id", first.alias("first"), F.posexplode("geometry").alias("place", "rings"))
             .select("area_id", (F.col("first") + F.col("place")).cast("int").alias("poly"),
                     F.explode("rings").alias("ring")))
    n = F.greatest(F.size("ring") - 1, F.lit(0))
    edges = F.zip_with(F.slice("ring", 1, n), F.slice("ring", 2, n),
                       lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"),
                                             b["x"].alias("bx"), b["y"].alias("by")))
    return (rings.select("area_id", "poly", F.explode(edges).alias("e"))
            .select("area_id", "poly", "e.*")
            .where(~((F.col("ax") == F.col("bx")) & (F.col("ay") == F.col("by")))))


def area_cells(areas: DataFrame, grid: GridSpec = DEFAULT.grid) -> DataFrame:
    """Interior and boundary cells of every area: area_id, level, cx, cy, edges, around.

    Boundary cells are single cells of the grid, on level 0. Interior ones are put together to squares
    of up to 16 by 16, so that the inside of a large region takes few rows; ``cx`` and ``cy`` count in
    cells of the row's level.
    ``edges`` lists struct(poly, ax, ay, bx, by) of the polygon edges passing through the cell
    (empty for interior cells); ``around`` lists the polygons that hold the cell's centre.
    An area is the union of its polygons, which may overlap, so each is followed on its own.
    """
    k = grid.cells_per_degree
    kk = F.lit(float(k))
    edges = polygon_edges(areas)
    edge = F.struct("poly", "ax", "ay", "bx", "by")

    boundary = (edges
                .select("area_id", edge.alias("e"),
                        F.explode(_cells_of_segment(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), k))
                        .alias("cell"))
                .groupBy("area_id", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"))
                .agg(F.collect_list("e").alias("edges")))

    # Crossings of each cell row's centre line y = (cy + 0.5) / k, half-open in y.
    lo_y, hi_y = F.least("ay", "by"), F.greatest("ay", "by")
    rows = _ascending(F.ceil(lo_y * kk - F.lit(0.5)), F.floor(hi_y * kk - F.lit(0.5)))
    crossings = (edges
                 .select("area_id", "poly", "ax", "ay", "bx", "by", F.explode(rows).alias("cy"))
                 .withColumn("yc", (F.col("cy") + F.lit(0.5)) / kk)
                 .where((F.col("ay") > F.col("yc")) != (F.col("by") > F.col("yc")))
                 .select("area_id", "poly", "cy",
                         (F.col("ax") + (F.col("yc") - F.col("ay")) * (F.col("bx") - F.col("ax"))
                          / (F.col("by") - F.col("ay"))).alias("xi")))
    row_xs = crossings.groupBy("area_id", "cy", "poly").agg(F.array_sort(F.collect_list("xi")).alias("xs"))

    # Interior cells: centres strictly between crossing pairs (x0, x1), (x2, x3), ...
    pairs = F.transform(_ascending(F.lit(0), (F.size("xs") / 2).cast("int") - 1),
                        lambda i: F.struct(F.get("xs", i * 2).alias("xa"), F.get("xs", i * 2 + 1).alias("xb")))
    first_cx = F.floor(F.col("p.xa") * kk - F.lit(0.5)) + 1
    last_cx = F.ceil(F.col("p.xb") * kk - F.lit(0.5)) - 1
    interior = (row_xs
                .select("area_id", "cy", F.explode(pairs).alias("p"))
                .select("area_id", "cy", F.explode(_ascending(first_cx, last_cx)).alias("cx"))
                .select("area_id", "cx", "cy").distinct())

    center_x = (F.col("cx") + F.lit(0.5)) / kk
    rows_of_polygons = row_xs.groupBy("area_id", "cy").agg(F.collect_list(F.struct("poly", "xs")).alias("rows"))
    right_of_center = F.filter("rows", lambda row: F.size(F.filter(row["xs"], lambda x: x > center_x)) % 2 == 1)
    no_polygons = F.array().cast("array<int>")
    boundary_status = (boundary.join(rows_of_polygons, ["area_id", "cy"], "left")
                       .select("area_id", F.lit(LEVELS[0]).alias("level"), "cx", "cy", "edges",
                               F.coalesce(F.transform(right_of_center, lambda row: row["poly"]), no_polygons)
                               .alias("around")))
    inner = interior.join(boundary.select("area_id", "cx", "cy"), ["area_id", "cx", "cy"], "left_anti")
    interior_only = (_larger_cells(inner)
                     .select("area_id", "level", "cx", "cy",
                             F.array().cast("array<struct<poly:int,ax:double,ay:double,bx:double,by:double>>")
                             .alias("edges"),
                             no_polygons.alias("around")))
    return boundary_status.unionByName(interior_only)


def _larger_cells(cells: DataFrame) -> DataFrame:
    """Cells (area_id, cx, cy) with every complete square of them replaced by one cell of the next level."""
    cells = cells.withColumn("level", F.lit(LEVELS[0]))
    for lower, upper in zip(LEVELS, LEVELS[1:]):
        def parent(c: str) -> Column:
            return F.shiftright(c, upper - lower)

        here = F.col("level") == lower
        squares = (cells.where(here).groupBy("area_id", parent("cx").alias("px"), parent("cy").alias("py"))
                   .agg(F.collect_list(F.struct(F.lit(lower).alias("level"), "cx", "cy")).alias("parts")))
        whole = F.array(F.struct(F.lit(upper).alias("level"), F.col("px").alias("cx"), F.col("py").alias("cy")))
        complete = F.size("parts") == 4 ** (upper - lower)
        merged = squares.select("area_id", F.explode(F.when(complete, whole).otherwise(F.col("parts"))).alias("c"))
        merged = merged.select("area_id", "c.cx", "c.cy", "c.level")
        cells = merged if lower == LEVELS[0] else merged.unionByName(cells.where(~here))
    return cells


def territories(areas: DataFrame, name: Column) -> DataFrame:
    """The areas of each ``name`` as one area: area_id (the name), geometry and first_poly.

    A territory keeps a row per area, so that its polygons are never gathered in one place. Where its
    areas overlap or touch, a stretch of road lies in it once.
    """
    before = Window.partitionBy("name").orderBy("area_id").rowsBetween(Window.unboundedPreceding, -1)
    light = areas.select("area_id", name.alias("name"), F.size("geometry").alias("n"))
    numbered = light.select("area_id", "name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_poly"))
    return (areas.select("area_id", "geometry").join(numbered, "area_id")
            .select(F.col("name").alias("area_id"), "geometry", "first_poly"))


def _with_extent(parts: Column) -> Column:
    """Road parts whose points all coincide get a tenth of a micrometre of length, so that they have a segment."""
    def extended(points: Column) -> Column:
        first = F.get(points, 0)
        end = F.struct((first["x"] + F.lit(1e-12)).alias("x"), first["y"].alias("y"))
        return F.when(F.exists(points, lambda p: p != first), points).otherwise(F.array(first, end))

    return F.transform(parts, extended)


def _segments(points: Column) -> Column:
    """Array of struct(x1, y1, x2, y2): the non-degenerate segments of a line."""
    n = F.greatest(F.size(points) - 1, F.lit(0))
    return F.filter(
        F.zip_with(F.slice(points, 1, n), F.slice(points, 2, n),
                   lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"),
                                         b["x"].alias("x2"), b["y"].alias("y2"))),
        lambda s: ~((s["x1"] == s["x2"]) & (s["y1"] == s["y2"])))


def road_segments(roads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Non-degenerate segments of every road: way_id, part, j (contiguous), x1, y1, x2, y2."""
    parts = roads.select("way_id", *extra, F.posexplode("geometry").alias("part", "pts"))
    return (parts.select("way_id", *extra, "part", F.posexplode(_segments(F.col("pts"))).alias("j", "s"))
            .select("way_id", *extra, "part", "j", "s.*"))


def _in_arrays(df: DataFrame, step: Callable, grid: GridSpec, schema: StructType) -> DataFrame:
    """``df`` put through a function of :mod:`.cutting`."""
    k = grid.cells_per_degree
    return df.mapInArrow(lambda batches: step(batches, k), schema)


def roads_near_areas(areas: DataFrame, roads: DataFrame, grid: GridSpec = DEFAULT.grid,
                     broadcast_bytes: int = BROADCAST_CELLS_BYTES, known_cells: DataFrame | None = None) -> DataFrame:
    """Every (area_id, way_id) whose road lies inside the area or comes close to its edge, stored.

    ``cells`` lists the area's cells on the road, as struct(side, cx, cy, edges, around) with the side
    counted in grid cells, and ``geometry`` is the road's line. Both are null where the whole road lies
    inside the area. ``roads`` is read three times. ``known_cells`` holds the :func:`area_cells` of the
    areas where they are stored already; ``areas`` is not read then.
    """
    cells = materialize(area_cells(areas, grid), "area-cells") if known_cells is None else known_cells
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("edges")).alias("m")).first()
    est_bytes = int(stats["n"] or 0) * 96 + int(stats["m"] or 0) * 48
    if est_bytes <= broadcast_bytes:
        cells = F.broadcast(cells)

    # A cell of the road is looked up in area cells of every size; an area holds it in one at most.
    keys = F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright("cx", level).alias("cx"),
                              F.shiftright("cy", level).alias("cy")) for level in LEVELS])
    cell = F.struct(F.pow(F.lit(2), "level").cast("int").alias("side"), "cx", "cy", "edges", "around")

    def met(step: Callable, *columns: StructField) -> DataFrame:
        place = [StructField("cx", LongType()), StructField("cy", LongType())]
        names = [c.name for c in columns]
        passed = _in_arrays(lines, step, grid, StructType([*columns, *place]))
        return passed.select(*names, F.explode(keys).alias("key")).select(*names, "key.*").join(cells, ["level", "cx", "cy"])

    lines = roads.select("way_id", "geometry")
    way_id, geometry = lines.schema["way_id"], lines.schema["geometry"]
    # Short roads take their lines along, so that nothing about them has to be brought together.
    short = (met(cutting.short_roads, way_id, geometry, StructField("proper", BooleanType()))
             .select("area_id", "way_id", (F.col("proper") & (F.size("edges") == 0)).alias("inside"),
                     F.array(cell).alias("cells"), "geometry"))
    inside = F.coalesce((F.count("*") == F.max("n_cells")) & ~F.bool_or(F.size("edges") > 0), F.lit(False))
    long = (met(cutting.road_cells, way_id, StructField("n_cells", IntegerType()))
            .groupBy("way_id", "area_id").agg(inside.alias("inside"), F.collect_set(cell).alias("cells"))
            .join(lines, "way_id").select(*short.columns))
    candidates = short.unionByName(long).select("area_id", "way_id", *[
        F.when(~F.col("inside"), F.col(c)).alias(c) for c in ("cells", "geometry")])
    return materialize(_in_arrays(candidates, cutting.place_roads, grid, candidates.schema), "roads-near-areas")


def _cut_roads(near: DataFrame, grid: GridSpec) -> DataFrame:
    """area_id, way_id and ``pieces`` inside the area of the roads of ``near`` at its edge that meet it, stored."""
    schema = StructType([near.schema["area_id"], near.schema["way_id"],
                         StructField("pieces", near.schema["geometry"].dataType)])
    return materialize(_in_arrays(near.where("cells is not null"), cutting.cut_roads, grid, schema), "cut-roads")


def roads_in_areas(areas: DataFrame, roads: DataFrame, grid: GridSpec = DEFAULT.grid,
                   known_cells: DataFrame | None = None) -> DataFrame:
    """Every (area_id, way_id) whose line shares at least one point with the area (closed, holes excluded).

    ``roads`` is read three times. For ``known_cells`` see :func:`roads_near_areas`.
    """
    lines = roads.select("way_id", _with_extent(F.col("geometry")).alias("geometry"))
    near = roads_near_areas(areas, lines, grid, known_cells=known_cells)
    return (near.where("cells is null").select("area_id", "way_id")
            .unionByName(_cut_roads(near, grid).select("area_id", "way_id")))


def road_pieces(areas: DataFrame, roads: DataFrame, grid: GridSpec = DEFAULT.grid,
                known_cells: DataFrame | None = None) -> DataFrame:
    """The part of each road inside each area it meets: area_id, way_id, pieces; point contacts dropped.

    ``pieces`` are in order along the road, and null where the whole road lies inside. ``roads`` is read three times.
    For ``known_cells`` see :func:`roads_near_areas`.
    """
    near = roads_near_areas(areas, roads, grid, known_cells=known_cells)
    cut = _cut_roads(near, grid).where(F.size("pieces") > 0)
    whole = near.where("cells is null").select("area_id", "way_id", F.col("geometry").alias("pieces"))
    return cut.unionByName(whole)


def clip_roads(areas: DataFrame, roads: DataFrame, grid: GridSpec = DEFAULT.grid) -> DataFrame:
    """Each road cut to its part inside each area it meets: area_id, way_id, geometry (see road_pieces)."""
    return (road_pieces(areas, roads, grid).join(roads.select("way_id", "geometry"), "way_id")
            .select("area_id", "way_id", F.coalesce("pieces", "geometry").alias("geometry")))


def representative_point(polygons: Column) -> Column:
    """A point strictly inside a (multi)polygon: struct(x, y).

    On the largest polygon, a horizontal line is drawn between the two middle distinct vertex
    latitudes (so it passes through no vertex); the midpoint of the widest inside interval
    between consecutive crossings (even-odd over all rings) is returned.
    """
    def shell_area(rings: Column) -> Column:
        ring = rings[0]
        n = F.greatest(F.size(ring) - 1, F.lit(0))
        cross = F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n),
                           lambda a, b: a["x"] * b["y"] - b["x"] * a["y"])
        return F.abs(F.aggregate(cross, F.lit(0.0), lambda acc, v: acc + v))

    indexed = F.transform(polygons, lambda rings, i: F.struct(shell_area(rings).alias("a"), i.alias("i")))
    best = F.get(polygons, F.array_max(indexed)["i"])
    ys = F.array_sort(F.array_distinct(F.flatten(F.transform(best, lambda r: F.transform(r, lambda p: p["y"])))))
    mid = F.size(ys) / 2
    k = (F.floor(mid) - 1).cast("int")
    y0 = (F.get(ys, k) + F.get(ys, k + 1)) / 2

    def ring_xs(ring: Column) -> Column:
        n = F.greatest(F.size(ring) - 1, F.lit(0))
        hits = F.zip_with(
            F.slice(ring, 1, n), F.slice(ring, 2, n),
            lambda a, b: F.when((a["y"] > y0) != (b["y"] > y0),
                                a["x"] + (y0 - a["y"]) * (b["x"] - a["x"])
                                / F.when(b["y"] == a["y"], F.lit(1.0)).otherwise(b["y"] - a["y"])))
        return F.filter(hits, lambda v: v.isNotNull())

    xs = F.array_sort(F.flatten(F.transform(best, ring_xs)))
    spans = F.transform(_ascending(F.lit(0), (F.size(xs) / 2).cast("int") - 1),
                        lambda i: F.struct((F.get(xs, i * 2 + 1) - F.get(xs, i * 2)).alias("w"),
                                           ((F.get(xs, i * 2 + 1) + F.get(xs, i * 2)) / 2).alias("x")))
    widest = F.array_max(spans)
    return F.struct(widest["x"].alias("x"), y0.alias("y"))
