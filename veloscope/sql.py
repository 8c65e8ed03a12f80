"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

The statements run over the input tables registered as views under their own names. They
restate each job independently of the Spark plan, for checking the jobs on real tables.
Jobs that clip or measure geometry have none: DuckDB has no spatial functions here.
"""

from __future__ import annotations

from .operators import facilities
from .sources import layers, osm, places, regions
from .streaming import arrivals, changes


def reference_sql() -> dict[str, str]:
    """Job name to SQL text."""
    return {
        "current_ways": osm.CURRENT_WAYS_SQL,
        "current_nodes": osm.CURRENT_NODES_SQL,
        "assemble_ways": osm.ASSEMBLE_WAYS_SQL,
        "scan_highways": osm.SCAN_HIGHWAYS_SQL,
        "keep_linestrings": osm.KEEP_LINESTRINGS_SQL,
        "project_tags": osm.PROJECT_TAGS_SQL,
        "road_class": osm.ROAD_CLASS_SQL,
        "oneway_status": osm.ONEWAY_STATUS_SQL,
        "cycleway_type": facilities.CYCLEWAY_TYPE_SQL,
        "facility_attributes": facilities.FACILITY_ATTRIBUTES_SQL,
        "quarantine_bad_ways": osm.QUARANTINE_BAD_WAYS_SQL,
        "apply_way_changes": changes.APPLY_WAY_CHANGES_SQL,
        "late_change_audit": changes.LATE_CHANGE_AUDIT_SQL,
        "stream_late_watermark": arrivals.FIRST_DELIVERIES_SQL,
        "place_catalog": places.PLACE_CATALOG_SQL,
        "boundary_by_id": places.BOUNDARY_BY_ID_SQL,
        "boundary_by_name": places.BOUNDARY_BY_NAME_SQL,
        "union_boundaries": places.UNION_BOUNDARIES_SQL,
        "geocode_failures": places.GEOCODE_FAILURES_SQL,
        "scan_boundaries": regions.SCAN_BOUNDARIES_SQL,
        "rename_nuts": regions.RENAME_NUTS_SQL,
        "distinct_attribute": layers.DISTINCT_ATTRIBUTE_SQL,
        "split_by_attribute": layers.SPLIT_BY_ATTRIBUTE_SQL,
    }
