"""Every job with reference SQL returns what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest

from veloscope.plans import jobs as J
from veloscope.sql import reference_sql

from helpers import duck_rows, spark_rows

JOBS = {
    "current_ways": J.current_ways, "current_nodes": J.current_nodes, "assemble_ways": J.assemble_ways,
    "scan_highways": J.scan_highways, "keep_linestrings": J.keep_linestrings, "project_tags": J.project_tags,
    "road_class": J.road_class, "oneway_status": J.oneway_status, "cycleway_type": J.cycleway_type,
    "facility_attributes": J.facility_attributes, "quarantine_bad_ways": J.quarantine_bad_ways,
    "apply_way_changes": J.apply_way_changes, "late_change_audit": J.late_change_audit,
    "stream_late_watermark": J.stream_late_watermark,
    "place_catalog": J.place_catalog, "boundary_by_id": J.boundary_by_id, "boundary_by_name": J.boundary_by_name,
    "union_boundaries": J.union_boundaries, "geocode_failures": J.geocode_failures,
    "scan_boundaries": J.scan_boundaries, "rename_nuts": J.rename_nuts,
    "distinct_attribute": J.distinct_attribute, "split_by_attribute": J.split_by_attribute,
}


def test_every_statement_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = JOBS[name](spark, root)
    cols, expected = duck_rows(reference_sql()[name], root)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
