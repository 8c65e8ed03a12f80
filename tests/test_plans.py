"""Physical plans: the spatial join has no Cartesian product and the summary runs no Python."""

from __future__ import annotations

import datetime as dt

from veloscope.operators import facilities as FAC
from veloscope.operators import spatial as SP
from veloscope.plans import jobs as J
from veloscope.plans import network as N
from veloscope.plans import summary as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_an_equi_join(spark, sf001):
    areas = J._areas(spark, sf001).select("area_id", "geometry")
    roads = J._roads(spark, sf001).select("way_id", "geometry")
    plan = _plan(SP.clip_roads(areas, roads))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_summary_plan_runs_no_python(spark, sf001):
    areas = J._areas(spark, sf001)
    hw = N.highway_network(areas, J._roads(spark, sf001))
    summary = S.area_summary(areas, hw, FAC.extract_facilities(hw), dt.datetime(2026, 12, 1, 10, 30))
    plan = _plan(summary)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from veloscope.session import read_table
    from veloscope.sources import osm
    roads = osm.scan_highways(osm.current_ways(read_table(spark, sf001, "osm_ways")),
                              osm.node_states(read_table(spark, sf001, "osm_nodes")))
    plan = _plan(roads.select("way_id", "geometry"))
    # The node scan of the road assembly reads neither changeset nor ts.
    node_scans = [line for line in plan.splitlines() if "osm_nodes" in line and "FileScan" in line]
    assert node_scans and all("changeset" not in line and "ts#" not in line for line in node_scans)
