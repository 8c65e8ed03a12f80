"""The change feed in arrival order: first timely deliveries, restarts and forgotten ids."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import duck_rows, spark_rows
from veloscope.streaming import arrivals
from veloscope.streaming.arrivals import FIRST_DELIVERIES_SQL, take_arrivals

FILES = [f"way_arrivals_{x}.parquet" for x in "abcd"]
SCHEMA = ("change_id long, way_id long, version int, action string, changeset long, changed_at timestamp, "
          "received_at timestamp, tags map<string,string>, refs array<long>")


def test_restarts_between_files_change_nothing(spark, sf01, tmp_path):
    _, expected = duck_rows(FIRST_DELIVERIES_SQL, sf01)
    for stop in range(1, 5):
        take_arrivals(spark, sf01, FILES[:stop], str(tmp_path / "out"))
    found = take_arrivals(spark, sf01, FILES, str(tmp_path / "out"))
    assert spark_rows(found) == expected and len(expected) > 100


def _write(spark, folder, name, rows):
    """One made-up arrival file from (change_id, day made, day received, version)."""
    start = dt.datetime(2026, 12, 1)
    full = [(c, c * 10, v, "delete" if v == 9 else "modify", 1, start + dt.timedelta(made),
             start + dt.timedelta(received), None if v == 9 else {"highway": "path"}, None if v == 9 else [1, 2])
            for c, made, received, v in rows]
    path = folder / "parts"
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.parquet(str(path))
    shutil.copy(next(path.glob("part-*.parquet")), folder / name)
    shutil.rmtree(path)


@pytest.fixture
def feed(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    # 1 comes twice in the wrong order, 2 exactly seven days late, 3 just too late, 4 again in each file.
    _write(spark, folder, "a.parquet", [(1, 0, 3, 2), (1, 0, 2, 1), (1, 0, 3, 2), (4, 1, 1.5, 1)])
    _write(spark, folder, "b.parquet", [(2, 0.5, 7.5, 9), (3, 0.5, 7.6, 1), (4, 1, 7.9, 2), (1, 0, 6.9, 3)])
    _write(spark, folder, "c.parquet", [(5, 20, 20, 1), (4, 1, 20.5, 3), (3, 0.5, 21, 2)])
    return str(folder), ["a.parquet", "b.parquet", "c.parquet"]


def test_earliest_timely_delivery_counts(spark, feed, tmp_path):
    out = str(tmp_path / "out")
    found = take_arrivals(spark, *feed, out)
    assert {(r.change_id, r.version, r.refs and len(r.refs)) for r in found.collect()} == {
        (1, 1, 2), (2, 9, None), (4, 1, 2), (5, 1, 2)} and found.count() == 4
    held = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert {r.key.change_id for r in held.collect()} == {5}


def test_a_file_that_failed_half_way_is_taken_again(spark, feed, tmp_path, monkeypatch):
    folder, names = feed
    out = str(tmp_path / "out")
    take_arrivals(spark, folder, names[:1], out)
    whole = arrivals.first_deliveries

    def breaks(stream, delay):
        return whole(stream, delay).where("change_id <> 2 or raise_error('stop')")

    monkeypatch.setattr(arrivals, "first_deliveries", breaks)
    with pytest.raises(StreamingQueryException):
        take_arrivals(spark, folder, names[:2], out)
    monkeypatch.undo()
    found = take_arrivals(spark, folder, names, out)
    assert sorted((r.change_id, r.version) for r in found.collect()) == [(1, 1), (2, 9), (4, 1), (5, 1)]


def test_ids_are_kept_for_the_time_of_their_own_change(spark, tmp_path):
    """Changes without an id count as one, those without a time never; a clock ahead of the feed forgets nothing."""
    # 1 and 2 were made long before and long after their delivery, 3 in between.
    _write(spark, tmp_path, "a.parquet", [(1, 0, 6, 1), (2, 60, 6, 1), (3, 5, 6, 1)])
    _write(spark, tmp_path, "b.parquet", [(1, 0, 6.9, 2), (3, 5, 11.9, 2), (4, 5, 12, 1)])
    _write(spark, tmp_path, "c.parquet", [(2, 60, 50, 2), (5, 49, 50, 1)])
    _write(spark, tmp_path, "one.parquet", [(3, 5, 5.5, 1)])
    rows = spark.read.parquet(str(tmp_path / "one.parquet"))
    odd = rows.withColumn("change_id", F.lit(None).cast("long")).unionByName(
        rows.withColumns({"change_id": F.lit(6).cast("long"), "changed_at": F.lit(None).cast("timestamp")}))
    odd.unionByName(odd).coalesce(1).write.parquet(str(tmp_path / "d.parquet"))
    out = str(tmp_path / "out")
    found = take_arrivals(spark, str(tmp_path), ["d.parquet", "a.parquet", "b.parquet", "c.parquet"], out)
    assert sorted((r.change_id or 0, r.version) for r in found.collect()) == [(i, 1) for i in range(6)]
    held = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert {r.key.change_id for r in held.collect()} == {2, 5}


def test_deliveries_are_compared_without_python(spark, feed):
    folder, names = feed
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/{{{names[0]}}}")
    plan = arrivals.first_deliveries(stream)._jdf.queryExecution().analyzed().toString()
    assert "DeduplicateWithinWatermark" in plan and "Pandas" not in plan
