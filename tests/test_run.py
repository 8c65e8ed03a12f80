"""Stored runs: resuming after a stop, reruns, overwrite and pending work."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from veloscope.operators import facilities as FAC
from veloscope.plans import jobs as J
from veloscope.plans import run as RUN
from veloscope.schemas import SUMMARY_COLUMNS

from helpers import spark_rows

RUN_TS = dt.datetime(2026, 12, 1, 10, 30)


def _store(spark):
    return RUN.Store(spark, os.path.join(tempfile.mkdtemp(prefix="veloscope-run-"), "store"))


def _inputs(spark, root):
    return J._city_areas(spark, root, RUN_TS), J._roads(spark, root)


def test_resume_equals_uninterrupted_run(spark, sf001):
    areas, roads = _inputs(spark, sf001)
    whole = RUN.run_measurement(_store(spark), areas, roads, RUN_TS).summary.select(*SUMMARY_COLUMNS)
    expected = spark_rows(whole)

    store = _store(spark)
    RUN.run_measurement(store, areas, roads, RUN_TS, stop_after="highways")
    # A facility stage killed after writing rows but before committing them.
    orphan = FAC.extract_facilities(store.layer("highways"), with_geometry=True)
    store.write_layer("cycle_network", orphan, RUN.new_batch_id(), country=areas)
    pending = {(r.stage, r.area_id) for r in RUN.pending_areas(store, areas).collect()}
    ids = {r.area_id for r in areas.collect()}
    assert pending == {(s, a) for s in ("facilities", "summary") for a in ids}

    resumed = RUN.run_measurement(store, areas, roads, RUN_TS)
    assert spark_rows(resumed.summary.select(*SUMMARY_COLUMNS)) == expected
    statuses = {(r.stage, r.status) for r in resumed.statuses.collect()}
    assert ("highways", "skipped") in statuses and ("boundary", "skipped") in statuses
    n_cycle = store.layer("cycle_network").count()
    assert n_cycle == orphan.count()

    again = RUN.run_measurement(store, areas, roads, RUN_TS)
    assert spark_rows(again.summary.select(*SUMMARY_COLUMNS)) == expected
    assert {r.status for r in again.statuses.collect()} == {"skipped"}
    assert store.layer("cycle_network").count() == n_cycle
    assert RUN.pending_areas(store, areas).count() == 0


def test_stored_results_never_expire_unless_overwritten(spark, sf001):
    areas, roads = _inputs(spark, sf001)
    store = _store(spark)
    first = RUN.run_measurement(store, areas, roads, RUN_TS)
    expected = spark_rows(first.summary.select(*SUMMARY_COLUMNS))
    later = dt.datetime(2027, 1, 2, 8, 0)
    kept = RUN.run_measurement(store, areas, roads, later)
    assert spark_rows(kept.summary.select(*SUMMARY_COLUMNS)) == expected
    redone = RUN.run_measurement(store, areas, roads, later, overwrite=True)
    dates = {r.run_date for r in redone.summary.collect()}
    assert dates == {"2027-01-02 08:00"}
    assert redone.summary.count() == len(expected)
    assert store.layer("boundaries").count() == areas.count()


def test_layers_round_trip_with_string_partitions(spark, sf001):
    areas, roads = _inputs(spark, sf001)
    store = _store(spark)
    RUN.run_measurement(store, areas, roads, RUN_TS, stop_after="facilities")
    layer = store.layer("cycle_network")
    assert dict(layer.dtypes)["country_slug"] == "string"
    direct = FAC.extract_facilities(store.layer("highways"), with_geometry=True)
    assert spark_rows(layer.select(*direct.columns)) == spark_rows(direct)


def test_status_counts_include_zeros(spark, sf01):
    counts = J.run_status_counts(spark, sf01).collect()
    by = {(r.country, r.stage, r.status): r.n for r in counts}
    countries = {r.country for r in counts}
    assert len(by) == 7 * len(countries)
    catalog = J.place_catalog(spark, sf01)
    assert sum(n for (c, s, st), n in by.items() if s == "boundary") == catalog.count()
    assert all(n == 0 for (c, s, st), n in by.items() if st == "skipped")
