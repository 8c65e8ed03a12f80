"""Areas whose boundaries cannot be measured fail alone, with the reason."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from veloscope.functions.boundaries import boundary_fault
from veloscope.plans import run as RUN
from veloscope.schemas import NUTS, TAGS, LINES
from veloscope.sources import regions as R

RUN_TS = dt.datetime(2026, 12, 1, 10, 30)
SQUARE = [(0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.0, 0.1), (0.0, 0.0)]
NAN = float("nan")

#: Made-up boundaries and the fault expected of each.
BOUNDARIES = {
    "sound": ([[SQUARE]], None),
    "far": ([[[(x + 5, y) for x, y in SQUARE]]], None),
    "null": (None, "no_polygon"),
    "empty": ([], "no_polygon"),
    "null polygon": ([[SQUARE], None], "no_ring"),
    "ringless": ([[SQUARE], []], "no_ring"),
    "null vertex": ([[[*SQUARE[:2], None, *SQUARE[2:]]]], "bad_coordinate"),
    "null x": ([[[*SQUARE[:2], (None, 0.1), *SQUARE[2:]]]], "bad_coordinate"),
    "not a number": ([[[*SQUARE[:2], (NAN, 0.1), *SQUARE[2:]]]], "bad_coordinate"),
    "off the globe": ([[[*SQUARE[:2], (0.1, 90.5), *SQUARE[2:]]]], "bad_coordinate"),
    "null ring and bad vertex": ([[None, [(200.0, 0.0)]]], "bad_coordinate"),
    "null ring": ([[SQUARE, None]], "bad_ring"),
    "empty ring": ([[SQUARE, []]], "bad_ring"),
    "short ring": ([[[(0.0, 0.0), (0.1, 0.1), (0.0, 0.0)]]], "bad_ring"),
    "open ring": ([[SQUARE[:4]]], "bad_ring"),
}


def _regions(spark):
    return spark.createDataFrame([(name, "XX", name, shape) for name, (shape, _) in BOUNDARIES.items()], NUTS)


def test_first_fault_is_named(spark):
    rows = _regions(spark).select("NUTS_ID", boundary_fault(F.col("geometry"))).collect()
    assert dict(map(tuple, rows)) == {name: fault for name, (_, fault) in BOUNDARIES.items()}


def test_faulty_areas_fail_alone_and_are_tried_again(spark):
    areas = R.nuts_areas(R.rename_nuts(_regions(spark))).select(*R.AREA_COLUMNS)
    roads = spark.createDataFrame(
        [(1, "primary", {"highway": "primary"}, [[(-0.05, 0.05), (0.05, 0.05)]])],
        "way_id long, highway string, tags " + TAGS.simpleString() + ", geometry " + LINES.simpleString())
    store = RUN.Store(spark, os.path.join(tempfile.mkdtemp(prefix="veloscope-faults-"), "store"))

    first = RUN.run_measurement(store, areas, roads, RUN_TS)
    assert [(r.area_id, round(r.main_km, 2)) for r in first.summary.collect()] == [("sound", 5.57)]

    expected = {name: ("failed", fault, 0) for name, (_, fault) in BOUNDARIES.items() if fault}
    expected |= {"sound": ("processed", None, 1), "far": ("empty", None, 0)}
    report = RUN.area_statuses(store, areas).collect()
    assert {r.area_id: (r.status, r.reason, r.n_roads) for r in report} == expected

    again = RUN.pending_areas(store, areas).where("stage = 'summary'").collect()
    assert {r.area_id for r in again} == {name for name, (_, fault) in BOUNDARIES.items() if fault}
