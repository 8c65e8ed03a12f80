"""Array code for the spatial join: cells of roads, their place next to area edges, and cutting.

Each function takes Arrow batches of rows that Spark has joined and partitioned, and works on all roads
of a batch at once. Nothing is kept from one batch to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Padding (degrees) added to the y-range of a segment within a cell column, so rounding in
# the interpolation never drops a cell the segment passes through.
PAD = 1e-9
# Distance (degrees) under which a point counts as lying on a polygon edge (about 1 µm).
ON_EDGE = 1e-11
# Tolerance on segment parameters when stitching consecutive intervals.
T_TOL = 1e-12
# Rows are worked on together until their points times their edges come to this many.
CHUNK = 1_000_000


def _unpack(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists one after another, and the size of each list (null: 0)."""
    return lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _fields(structs: pa.Array, *names: str) -> list[np.ndarray]:
    return [pc.struct_field(structs, name).to_numpy(zero_copy_only=False) for name in names]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every i together with each of the ``sizes[i]`` numbers from ``starts[i]`` on."""
    i = np.repeat(np.arange(len(sizes)), sizes)
    return i, np.arange(len(i)) + np.repeat(starts - _starts(sizes), sizes)


class _Lines:
    """Points and non-degenerate segments of the lines of a batch; ``row`` and ``part`` tell whose they are."""

    def __init__(self, geometry: pa.Array):
        parts, self.n_parts = _unpack(geometry)
        points, n_points = _unpack(parts)
        self.x, self.y = _fields(points, "x", "y")
        row_of_part = np.repeat(np.arange(len(geometry)), self.n_parts)
        part = np.repeat(np.arange(len(parts)), n_points)
        self.point_row = row_of_part[part]
        self.n_points = np.bincount(self.point_row, minlength=len(geometry))
        a = np.flatnonzero(part[:-1] == part[1:])
        moved = (self.x[a] != self.x[a + 1]) | (self.y[a] != self.y[a + 1])
        # A line with a repeated vertex, or with one that lacks a coordinate, is not kept as it is.
        flaws = [row_of_part[n_points < 2], self.point_row[a[~moved]],
                 self.point_row[np.isnan(self.x) | np.isnan(self.y)]]
        self.proper = np.bincount(np.concatenate(flaws), minlength=len(geometry)) == 0
        a = a[moved]
        self.row, self.part = self.point_row[a], part[a]
        self.x1, self.y1, self.x2, self.y2 = self.x[a], self.y[a], self.x[a + 1], self.y[a + 1]

    def extent(self) -> tuple[np.ndarray, ...]:
        """Least and greatest x and y of every line; not a number for lines without any."""
        some = np.flatnonzero(self.n_points)
        starts = _starts(self.n_points)[some]
        found = []
        for values, least in ((self.x, np.fmin), (self.x, np.fmax), (self.y, np.fmin), (self.y, np.fmax)):
            ends = np.full(len(self.n_points), np.nan)
            if len(some):
                ends[some] = least.reduceat(values, starts)
            found.append(ends)
        return tuple(found)


class _Cells:
    """The area cells on the roads of a batch, with their edges and the polygons around their centres."""

    def __init__(self, cells: pa.Array, k: int):
        structs, self.n = _unpack(cells)
        self.row = np.repeat(np.arange(len(cells)), self.n)
        self.side, self.cx, self.cy = _fields(structs, "side", "cx", "cy")
        edges, self.n_edges = _unpack(pc.struct_field(structs, "edges"))
        self.poly, self.ax, self.ay, self.bx, self.by = _fields(edges, "poly", "ax", "ay", "bx", "by")
        around, self.n_around = _unpack(pc.struct_field(structs, "around"))
        self.around = around.to_numpy(zero_copy_only=False)
        self.first_edge, self.first_around = _starts(self.n_edges), _starts(self.n_around)
        self.middle_x, self.middle_y = (self.cx + 0.5) / k, (self.cy + 0.5) / k

    def hold(self, cell: np.ndarray, mx: np.ndarray, my: np.ndarray) -> np.ndarray:
        """Whether the area holds each point m, which lies in ``cell`` and on no edge.

        A polygon holds m if it holds the centre c of the cell and an even number of its edges cross the
        path from c to m, or if it does not and the number is odd (half-open rule at vertices).
        """
        i, e = _spread(self.first_edge[cell], self.n_edges[cell])
        cx, cy = self.middle_x[cell][i], self.middle_y[cell][i]
        dx, dy = mx[i] - cx, my[i] - cy
        ax, ay, bx, by = self.ax[e], self.ay[e], self.bx[e], self.by[e]
        straddle = (dx * (ay - cy) - dy * (ax - cx) > 0) != (dx * (by - cy) - dy * (bx - cx) > 0)
        ex, ey = bx - ax, by - ay
        denom = dx * ey - dy * ex
        s = ((ax - cx) * ey - (ay - cy) * ex) / np.where(denom == 0, 1.0, denom)
        crossed = straddle & (denom != 0) & (s > 0) & (s < 1)
        j, a = _spread(self.first_around[cell], self.n_around[cell])
        point = np.concatenate([i[crossed], j]).astype(np.int64)
        poly = np.concatenate([self.poly[e[crossed]], self.around[a]]).astype(np.int64)
        span = int(poly.max(initial=0)) + 1
        keys, times = np.unique(point * span + poly, return_counts=True)
        held = self.n_edges[cell] == 0
        held[keys[times % 2 == 1] // span] = True
        return held


def _lone_cells(lines: _Lines, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The column and row of the first cell of every line, and whether the line has no other."""
    left, right, low, high = lines.extent()
    column, row = np.floor(left * k), np.floor((low - PAD) * k)
    return column, row, (column == np.floor(right * k)) & (row == np.floor((high + PAD) * k))


def short_roads(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Roads that lie in one cell, as most do: way_id, geometry, proper, cx, cy."""
    for batch in batches:
        lines = _Lines(batch.column("geometry"))
        column, row, one = _lone_cells(lines, k)
        kept = batch.select(["way_id", "geometry"]).filter(pa.array(one))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(lines.proper[one]), pa.array(column[one].astype(np.int64)),
             pa.array(row[one].astype(np.int64))], ["way_id", "geometry", "proper", "cx", "cy"])


def road_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The cells that each other road passes through: way_id, n_cells (null for a line that is not proper), cx, cy."""
    for batch in batches:
        lines = _Lines(batch.column("geometry"))
        one = _lone_cells(lines, k)[2]
        s = np.flatnonzero(~one[lines.row] & ~np.isnan(lines.x1 + lines.y1 + lines.x2 + lines.y2))
        x1, y1, x2, y2 = lines.x1[s], lines.y1[s], lines.x2[s], lines.y2[s]
        least, most = np.minimum(x1, x2), np.maximum(x1, x2)
        first = np.floor(least * k).astype(np.int64)
        i, c = _spread(first, np.floor(most * k).astype(np.int64) - first + 1)
        upright, run = (x1 == x2)[i], np.where(x1 == x2, 1.0, x2 - x1)[i]
        ya = y1[i] + (np.maximum(least[i], c / k) - x1[i]) * (y2 - y1)[i] / run
        yb = y1[i] + (np.minimum(most[i], (c + 1) / k) - x1[i]) * (y2 - y1)[i] / run
        ya, yb = np.where(upright, y1[i], ya), np.where(upright, y2[i], yb)
        row = np.floor((np.minimum(ya, yb) - PAD) * k).astype(np.int64)
        n, r = _spread(row, np.floor((np.maximum(ya, yb) + PAD) * k).astype(np.int64) - row + 1)
        road, cx = lines.row[s][i][n], c[n]
        order = np.lexsort((r, cx, road))
        road, cx, cy = road[order], cx[order], r[order]
        new = np.ones(len(road), bool)
        new[1:] = (road[1:] != road[:-1]) | (cx[1:] != cx[:-1]) | (cy[1:] != cy[:-1])
        road, cx, cy = road[new], cx[new], cy[new]
        n_cells = np.bincount(road, minlength=batch.num_rows)[road]
        yield pa.RecordBatch.from_arrays(
            [batch.column("way_id").take(pa.array(road)), pa.array(n_cells.astype(np.int32), mask=~lines.proper[road]),
             pa.array(cx), pa.array(cy)], ["way_id", "n_cells", "cx", "cy"])


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose lines and edges are compared at once."""
    parts, n_parts = _unpack(batch.column("geometry"))
    cells, n_cells = _unpack(batch.column("cells"))

    def total(sizes: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(np.repeat(np.arange(batch.num_rows), of), sizes, batch.num_rows)

    work = total(_unpack(parts)[1], n_parts) * (n_cells + total(_unpack(pc.struct_field(cells, "edges"))[1], n_cells))
    cuts = np.flatnonzero(np.diff(np.cumsum(work) // CHUNK)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def place_roads(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Leaves out roads outside of the area, and keeps cells and geometry only of those at its edge.

    Rows have area_id, way_id, cells and geometry; the last two are null for roads known to be inside.
    """
    for whole in batches:
        for batch in _chunks(whole):
            edge, inside = _placed(batch, k)
            yield batch.filter(pa.array(edge))
            kept = batch.select(["area_id", "way_id"]).filter(pa.array(inside))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *[pa.nulls(kept.num_rows, batch.schema.field(c).type) for c in ("cells", "geometry")]],
                schema=batch.schema)


def _placed(batch: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each road comes close to an edge of the area, and whether it lies inside whole."""
    known = batch.column("cells").is_null().to_numpy(zero_copy_only=False)
    lines, cells = _Lines(batch.column("geometry")), _Cells(batch.column("cells"), k)
    # A line that is off all edges lies inside or outside whole, as its first point does.
    simple = lines.proper & (lines.n_parts == 1) & ~known
    row = np.repeat(cells.row, cells.n_edges)
    e = np.flatnonzero(simple[row])
    row, ax, ay, bx, by = row[e], cells.ax[e], cells.ay[e], cells.bx[e], cells.by[e]
    left, right, low, high = (v[row] for v in lines.extent())
    apart = ((np.maximum(ax, bx) < left - PAD) | (np.minimum(ax, bx) > right + PAD)
             | (np.maximum(ay, by) < low - PAD) | (np.minimum(ay, by) > high + PAD))
    first = _starts(lines.n_points)
    if len(e):
        i, p = _spread(first[row], lines.n_points[row])
        ex, ey = bx - ax, by - ay
        offset = ex[i] * (lines.y[p] - ay[i]) - ey[i] * (lines.x[p] - ax[i])
        margin, begin = ON_EDGE * (np.abs(ex) + np.abs(ey)), _starts(lines.n_points[row])
        apart |= (np.minimum.reduceat(offset, begin) > margin) | (np.maximum.reduceat(offset, begin) < -margin)
    off = simple & (np.bincount(row[~apart], minlength=batch.num_rows) == 0)

    c = np.flatnonzero(off[cells.row])
    x, y = lines.x[first[cells.row[c]]], lines.y[first[cells.row[c]]]
    here = (np.floor(x * k / cells.side[c]) == cells.cx[c]) & (np.floor(y * k / cells.side[c]) == cells.cy[c])
    c, x, y = c[here], x[here], y[here]
    inside = known.copy()
    inside[cells.row[c[cells.hold(c, x, y)]]] = True
    return ~known & ~off, inside


def cut_roads(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The part of every road inside the area: area_id, way_id and pieces; rows without a common point go.

    Rows have area_id, way_id, cells and geometry. ``pieces`` are in order along the road, none where it
    only touches the area.
    """
    for whole in batches:
        for batch in _chunks(whole):
            with np.errstate(invalid="ignore", over="ignore"):
                meets, pieces = _cut(batch, k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("area_id"), batch.column("way_id"), pieces], ["area_id", "way_id", "pieces"]
            ).filter(pa.array(meets))


def _cut(batch: pa.RecordBatch, k: int) -> tuple[np.ndarray, pa.Array]:
    lines, cells = _Lines(batch.column("geometry")), _Cells(batch.column("cells"), k)
    # Each segment is clipped to the rectangle of each cell on its road.
    s, c = _spread(_starts(cells.n)[lines.row], cells.n[lines.row])
    x1, y1, side = lines.x1[s], lines.y1[s], cells.side[c]
    rx, ry = lines.x2[s] - x1, lines.y2[s] - y1

    def within(p: np.ndarray, d: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin, end, still = at * side / k, (at + 1) * side / k, d == 0
        ta, tb = (begin - p) / np.where(still, 1.0, d), (end - p) / np.where(still, 1.0, d)
        inside = (p >= begin) & (p <= end)
        return (np.where(still, np.where(inside, 0.0, 2.0), np.minimum(ta, tb)),
                np.where(still, np.where(inside, 1.0, -1.0), np.maximum(ta, tb)))

    (xa, xb), (ya, yb) = within(x1, rx, cells.cx[c]), within(y1, ry, cells.cy[c])
    t0, t1 = np.maximum(0.0, np.maximum(xa, ya)), np.minimum(1.0, np.minimum(xb, yb))
    # A portion lying on a cell border is reached from both neighbouring cells; only the cell
    # holding the portion's midpoint keeps it. A portion may be a single point (a segment
    # touching the cell's border), which still matters when a polygon edge passes there.
    tm = (t0 + t1) / 2
    own = np.flatnonzero((t1 >= t0) & (np.floor((x1 + tm * rx) * k / side) == cells.cx[c])
                         & (np.floor((y1 + tm * ry) * k / side) == cells.cy[c]))
    s, c, x1, y1, rx, ry, t0, t1 = (v[own] for v in (s, c, x1, y1, rx, ry, t0, t1))

    # Only edges whose extent meets that of the segment can touch it.
    i, e = _spread(cells.first_edge[c], cells.n_edges[c])
    x2, y2 = lines.x2[s], lines.y2[s]
    close = ((np.minimum(cells.ax[e], cells.bx[e]) <= np.maximum(x1, x2)[i] + PAD)
             & (np.maximum(cells.ax[e], cells.bx[e]) >= np.minimum(x1, x2)[i] - PAD)
             & (np.minimum(cells.ay[e], cells.by[e]) <= np.maximum(y1, y2)[i] + PAD)
             & (np.maximum(cells.ay[e], cells.by[e]) >= np.minimum(y1, y2)[i] - PAD))
    i, e = i[close], e[close]
    at, t = _meetings(x1[i], y1[i], rx[i], ry[i], cells.ax[e], cells.ay[e], cells.bx[e], cells.by[e])
    at = i[at]
    ok = (t >= t0[at]) & (t <= t1[at])
    at, t = at[ok], t[ok]

    # The portion between two neighbouring meetings lies inside or outside whole, as its midpoint does.
    portions = np.arange(len(s))
    owner, cut = np.concatenate([portions, portions, at]), np.concatenate([t0, t1, t])
    order = np.lexsort((cut, owner))
    owner, cut = owner[order], cut[order]
    between = np.flatnonzero((owner[1:] == owner[:-1]) & (cut[1:] > cut[:-1]))
    p, lo, hi = owner[between], cut[between], cut[between + 1]
    mx, my = x1[p] + (lo + hi) / 2 * rx[p], y1[p] + (lo + hi) / 2 * ry[p]
    inside = cells.hold(c[p], mx, my)
    n_close = np.bincount(i, minlength=len(s))
    m, near = _spread(_starts(n_close)[p], n_close[p])
    near = e[near]
    ex, ey = cells.bx[near] - cells.ax[near], cells.by[near] - cells.ay[near]
    wx, wy = mx[m] - cells.ax[near], my[m] - cells.ay[near]
    length2, cross, dot = ex * ex + ey * ey, ex * wy - ey * wx, ex * wx + ey * wy
    inside[m[(cross * cross <= ON_EDGE * ON_EDGE * length2) & (dot >= 0) & (dot <= length2)]] = True
    p, lo, hi = p[inside], lo[inside], hi[inside]

    meets = np.zeros(batch.num_rows, bool)
    meets[lines.row[s[at]]] = meets[lines.row[s[p]]] = True
    return meets, _pieces(lines, s[p], lo, hi, batch.num_rows)


def _meetings(x1, y1, rx, ry, ax, ay, bx, by) -> tuple[np.ndarray, np.ndarray]:
    """Where segments meet edges: places in the arrays and parameters in [0, 1] along the segment."""
    ex, ey, qx, qy = bx - ax, by - ay, ax - x1, ay - y1
    denom = rx * ey - ry * ex
    safe = np.where(denom == 0, 1.0, denom)
    t, u = (qx * ey - qy * ex) / safe, (qx * ry - qy * rx) / safe
    crossing = np.flatnonzero((denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1))
    rr = rx * rx + ry * ry
    ta, tb = (qx * rx + qy * ry) / rr, ((bx - x1) * rx + (by - y1) * ry) / rr
    lo, hi = np.maximum(0.0, np.minimum(ta, tb)), np.minimum(1.0, np.maximum(ta, tb))
    along = np.flatnonzero((denom == 0) & (qx * ry - qy * rx == 0) & (lo <= hi))
    return np.concatenate([crossing, along, along]), np.concatenate([t[crossing], lo[along], hi[along]])


def _pieces(lines: _Lines, s: np.ndarray, lo: np.ndarray, hi: np.ndarray, rows: int) -> pa.Array:
    """The intervals lo to hi of segments ``s`` joined to the longest pieces, as one list per row."""
    order = np.lexsort((lo, s))
    s, lo, hi = s[order], lo[order], hi[order]
    start = np.ones(len(s), bool)
    start[1:] = ~((lines.part[s[1:]] == lines.part[s[:-1]])
                  & (((s[1:] == s[:-1]) & (hi[:-1] >= lo[1:] - T_TOL))
                     | ((s[1:] == s[:-1] + 1) & (hi[:-1] >= 1 - T_TOL) & (lo[1:] <= T_TOL))))
    last = np.ones(len(s), bool)
    last[:-1] = start[1:]
    x1, y1, x2, y2 = lines.x1[s], lines.y1[s], lines.x2[s], lines.y2[s]

    def point(t: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(t <= 0, a, np.where(t >= 1, b, a + t * (b - a)))

    # A piece has its first point, the vertices that it passes and its last point.
    vertex = ~last & (hi >= 1 - T_TOL)
    given = np.stack([start, last | vertex], axis=1).ravel()
    x = np.stack([point(lo, x1, x2), np.where(vertex, x2, point(hi, x1, x2))], axis=1).ravel()[given]
    y = np.stack([point(lo, y1, y2), np.where(vertex, y2, point(hi, y1, y2))], axis=1).ravel()[given]
    n_points = np.bincount(np.repeat(np.cumsum(start) - 1, 2)[given], minlength=int(start.sum()))
    n_pieces = np.bincount(lines.row[s[start]], minlength=rows)

    def offsets(sizes: np.ndarray) -> pa.Array:
        return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))

    points = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    return pa.ListArray.from_arrays(offsets(n_pieces), pa.ListArray.from_arrays(offsets(n_points), points))
